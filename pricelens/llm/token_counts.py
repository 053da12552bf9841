"""Token counts of a corpus from the exact histogram of document lengths.

Documents are counted by encoded length. Sums over all longer documents then
answer, for any context limit, how many tokens there are, how many are left
if documents are truncated, and which length a share of documents reaches.
NULL and empty texts have length 0.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.batches import map_batches
from pricelens.llm.tokenizing import encoder

#: Lengths summed in one task; blocks of lengths are then summed over their totals.
BLOCK = 1024


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One ``length`` per row of ``docs``."""

    def run(batch: pa.RecordBatch):
        encoded = encoder(tokenizer).encode([t or "" for t in batch.column(0).to_pylist()])
        return [[len(ids) // 4 for ids in encoded]]

    return map_batches(docs.select(text_col), run, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``(length, documents)`` for every length that occurs."""
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with sums over all documents at least as long.

    Adds ``documents_from`` and ``tokens_from`` (documents of this length or
    more, and their tokens), ``truncated_tokens`` (tokens of the corpus if
    every document is cut to this length) and ``share_up_to`` (share of
    documents of this length or less). No task sees more than ``BLOCK``
    lengths or the totals of all blocks.
    """
    counted = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))
    tokens = F.col("length") * F.col("documents")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        counted.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
            F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
            F.sum("d").over(everything).alias("all_documents"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.join(blocks, "block").select(
        "length",
        "documents",
        (F.sum("documents").over(inside) + F.col("later_documents")).alias("documents_from"),
        (F.sum(tokens).over(inside) + F.col("later_tokens")).alias("tokens_from"),
        "all_documents",
        "all_tokens",
    )
    return summed.select(
        "length",
        "documents",
        "documents_from",
        "tokens_from",
        (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
        # One division of whole counts, so that a share such as 0.1 compares exactly.
        ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
    )


def truncated_total(limit: int) -> Column:
    """Aggregate over ``suffix_sums``: tokens of the corpus with documents cut to ``limit``."""
    return F.coalesce(F.sum(F.least("length", F.lit(limit)) * F.col("documents")), F.lit(0))


def length_quantile(share: float) -> Column:
    """Aggregate over ``suffix_sums``: the least length that ``share`` of the documents do not exceed."""
    return F.min(F.when(F.col("share_up_to") >= share, F.col("length")))
