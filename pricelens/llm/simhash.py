"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint summarises the word shingles of a text in 64 bits; similar
texts differ in few bits. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and duplicates are the connected
components of these links.

Links are found on distinct fingerprints only, so exact copies cost nothing
here. A fingerprint is cut into two halves. If two fingerprints differ in at
most ``d`` bits, then the first halves differ in at most ``d // 2`` bits, or
the second halves in fewer than the rest. So every fingerprint looks up all
values within that small distance of each half in a table of halves, and the
matches are kept if the complete distance is small enough.

NULL and empty texts have fingerprint 0 and link like any other. A row with a
NULL id gets its fingerprint, and its component is that of its fingerprint.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelens.llm.batches import map_batches, texts_of
from pricelens.llm.components import connected_components
from pricelens.session import materialize

SEED = 42
HALF_BITS = 32

#: Shingles whose bits are unpacked at once; bounds memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as an unsigned 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    shingles = list(joined) or [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start : start + _BLOCK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, print)`` per row; ``print`` is the fingerprint's bits as a signed long."""

    def run(batch: pa.RecordBatch):
        prints = np.array([fingerprint(t, shingle_words) for t in texts_of(batch.column(1))], dtype=np.uint64)
        return [batch.column(0), prints.view(np.int64)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"{id_col} {kind}, print long")


def ball(radius: int, bits: int = HALF_BITS) -> list[int]:
    """All bit patterns of ``bits`` bits with at most ``radius`` ones."""
    return [sum(1 << i for i in places) for n in range(radius + 1) for places in combinations(range(bits), n)]


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(print, other)`` of distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` must hold each fingerprint once.
    """
    halves = [F.shiftrightunsigned("print", HALF_BITS), F.col("print").bitwiseAND((1 << HALF_BITS) - 1)]
    radius, rest = divmod(max_bits, 2)
    found = None
    for k, half in enumerate(halves):
        reach = radius if k <= rest else radius - 1
        if reach < 0:
            continue
        probes = prints.select(
            F.col("print"), half.alias("half"), F.explode(F.array(*map(F.lit, ball(reach)))).alias("flips")
        ).select("print", F.col("half").cast("long").bitwiseXOR(F.col("flips").cast("long")).alias("half"))
        table = prints.select(F.col("print").alias("other"), half.cast("long").alias("half"))
        # Spark sizes the probes as if no value had been looked up in their place, and would
        # broadcast them, many times larger, from the driver. Merging keeps them spread out.
        pairs = probes.join(table.hint("merge"), "half").where(
            (F.col("print") < F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits)
        )
        pairs = pairs.select("print", "other")
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row.

    ``fingerprint`` is 16 lower-case hexadecimal digits; ``component_id`` is
    the smallest id that links lead to, the row's own included.
    """
    stored = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = materialize(stored.groupBy("print").agg(F.min(id_col).alias("first")), "classes")
    groups = connected_components(linked_prints(classes, max_bits), "print", "other")
    named = classes.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return stored.join(named.join(least, "component").select("print", "component_id"), "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
