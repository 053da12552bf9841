"""From raw documents to a token store for training, in five stages.

Each stage is ``(spark, docs, folder) -> DataFrame`` over what the stage before
it kept. All but the last return documents with their original columns; the
last returns the place, size and checksum of every document in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import stages
from pricelens.session import materialize

STAGES = [
    ("quality classifier", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_leaks),
    ("source mix", stages.mix_sources),
    ("token store", stages.store_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; each result is stored and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
