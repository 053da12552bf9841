"""A store of token ids with random access to every token.

Ids are kept as directly addressable codes. Each id is cut into bytes, and
level ``k`` holds the byte number ``k`` of all ids that have one. A bitmap per
level tells which ids continue on the next level, and a rank directory counts
the bitmap's ones before every block, so a token's place on the next level is
known without decoding anything before it.

On disk a store is a Parquet folder with one row per document, in ascending
order of the id over all files. ``part`` and ``start_in_part`` place a
document's first token within its write task; ``locate`` adds the sizes of
earlier parts. Documents of equal or NULL id stay side by side, NULL first;
a NULL text counts as empty and holds the end token only.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from pricelens.llm.batches import BATCH_ROWS, map_batches, table_of
from pricelens.llm.tokenizing import encoder
from pricelens.session import dropping_shuffles

#: Bits of a bitmap summed up by one entry of the rank directory.
RANK_BITS = 512

Levels = tuple[list[bytes], list[bytes], list[bytes]]


def to_levels(ids: np.ndarray) -> Levels:
    """Byte levels, continuation bitmaps and rank directories of unsigned 32-bit ids.

    The last level needs no bitmap: nothing continues after it.
    """
    chunks, bitmaps, ranks = [], [], []
    rest = ids
    while True:
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            return chunks, bitmaps, ranks
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BITS // 8), dtype=np.uint32)
        bitmaps.append(bits.tobytes())
        ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes())
        rest = rest[more]


def token_at(levels: Levels, position: int) -> int:
    """One token of a document; reads a byte, a bit and at most one bitmap block per level."""
    chunks, bitmaps, ranks = levels
    value = 0
    for k, chunk in enumerate(chunks):
        value |= chunk[position] << (8 * k)
        if k == len(bitmaps) or not bitmaps[k][position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_BITS
        before = bitmaps[k][block * RANK_BITS // 8 : (position >> 3) + 1]
        ones = int.from_bytes(before, "little") & ((1 << (position - block * RANK_BITS)) - 1)
        position = int.from_bytes(ranks[k][4 * block : 4 * block + 4], "little") + ones.bit_count()
    return value


def all_tokens(levels: Levels) -> np.ndarray:
    """Every token of a document as unsigned 32-bit numbers."""
    chunks, bitmaps, _ = levels
    ids = np.frombuffer(chunks[0], dtype=np.uint8).astype("<u4")
    at = np.arange(len(ids))
    for k, bitmap in enumerate(bitmaps):
        at = at[np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), count=len(at), bitorder="little").astype(bool)]
        ids[at] |= np.frombuffer(chunks[k + 1], dtype=np.uint8).astype("<u4") << np.uint32(8 * (k + 1))
    return ids


def write_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the store to the new folder ``path``.

    Texts are put in order before they are encoded, so only they are shuffled
    and each is encoded once.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"{id_col} {kind}, part int, start_in_part long, n_tokens long, "
        "chunks array<binary>, bitmaps array<binary>, ranks array<binary>"
    )
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(first, BATCH_ROWS)
                end = np.array([end_id], dtype="<u4").tobytes()
                texts = [t or "" for t in some.column(1).to_pylist()]
                ids = [np.frombuffer(e + end, dtype="<u4") for e in encoder(tokenizer).encode(texts)]
                sizes = np.array([len(i) for i in ids])
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                levels = zip(*map(to_levels, ids), strict=True)
                yield table_of([some.column(0), np.full(len(ids), part), starts, sizes, *levels], arrow)

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    with dropping_shuffles(docs.sparkSession):
        ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def locate(store: DataFrame) -> DataFrame:
    """The store with ``start``: the number of tokens in all documents before each one.

    Only the sizes of the parts, one row per write task, are summed in one place.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        store.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    )
    return store.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def read_back(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document, decoded from a written store."""

    def run(batch: pa.RecordBatch):
        crcs = [
            zlib.crc32(all_tokens(levels).tobytes())
            for levels in zip(*(batch.column(k).to_pylist() for k in (3, 4, 5)), strict=True)
        ]
        return [batch.column(0), batch.column(1), batch.column(2), crcs]

    store = locate(spark.read.parquet(path)).select(id_col, "start", "n_tokens", "chunks", "bitmaps", "ranks")
    kind = store.schema[id_col].dataType.simpleString()
    return map_batches(store, run, f"{id_col} {kind}, start long, n_tokens long, ids_crc32 long")
