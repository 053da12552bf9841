"""The corpus operators as pipeline stages: documents in, documents out.

Every stage takes a session, the documents and the folder of side tables. A
stage that drops documents keeps all columns of the others. Decisions belong
to ids, so rows that share an id stay or go together; rows without an id stay
where a decision needs one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import mixing, quality_ranker, queries, simhash, templates, token_store
from pricelens.session import fresh_dir


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``, in the columns of ``docs``."""
    ids = gone.select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["gone_id"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranker accepts."""
    ranker = quality_ranker.fit_ranker(docs, queries.training_labels(spark, folder))
    return docs.where(quality_ranker.scorer(ranker)("text") >= quality_ranker.CUT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash.duplicate_groups(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, templates.contaminated(docs, queries.table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the source mix passes over it."""
    return mixing.mix(docs, max_repeats=queries.MAX_REPEATS).select(docs.columns)


def store_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token store and read back each document's place, size and checksum."""
    path = fresh_dir(spark, "tokens")
    token_store.write_store(docs, path, queries.tokenizer_file(), queries.END_ID)
    return token_store.read_back(spark, path)
