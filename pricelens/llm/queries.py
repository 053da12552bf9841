"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder holding ``documents``,
``benchmark`` and ``labels`` as Parquet, and covers whole tables and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    line_labels,
    mixing,
    phrases,
    quality_ranker,
    secret_ledger,
    sentence_spans,
    set_join,
    simhash,
    templates,
    token_alignment,
    token_counts,
    token_store,
)
from pricelens.session import fresh_dir, materialize

#: The token that ends every document.
END_ID = 2

#: Passes over the rarest source for one over the most frequent source.
MAX_REPEATS = 1.5

#: Words of a SimHash shingle, and differing bits up to which fingerprints link.
SHINGLE_WORDS, MAX_BITS = 3, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that models may learn from."""
    return table(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def line_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, line labels and the keep verdict of every document."""
    docs = table(spark, folder, "documents")
    field = line_labels.fit_field(docs, training_labels(spark, folder))
    return line_labels.label_lines(docs, field)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and duplicate group of every document."""
    return simhash.duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans as text.

    ``base_sha256`` digests the spans of the three base kinds alone, so it
    stays comparable when rules are added.
    """
    found = secret_ledger.scan_secrets(table(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(listed(F.filter("findings", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from preference pairs of labelled documents."""
    docs = table(spark, folder, "documents")
    ranker = quality_ranker.fit_ranker(docs, training_labels(spark, folder))
    return quality_ranker.score_documents(docs, ranker).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default that of the corpus, from the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_length_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with sums that answer any context limit."""
    lengths = token_counts.token_lengths(table(spark, folder, "documents"), tokenizer_file())
    return token_counts.suffix_sums(materialize(token_counts.length_histogram(lengths), "lengths"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, size and checksum, read back from a freshly written token store."""
    path = fresh_dir(spark, "tokens")
    token_store.write_store(table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_store.read_back(spark, path)


def repeated_sentences_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, with what is left of them."""
    return sentence_spans.without_repeats(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, re-parameterised ones included."""
    return templates.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix: every document with its passes and their order."""
    mixed = mixing.mix(table(spark, folder, "documents"), max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "mix_epoch", "mix_order")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual its pairs are."""
    docs = table(spark, folder, "documents")
    return token_alignment.align(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words occur together more often than apart."""
    return phrases.collocations(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return set_join.similar_documents(table(spark, folder, "documents"))
