"""Headed CSV and Parquet files: typed reads, writes that replace, optional reads.

Writes publish a new version and leave the previous one readable until it is
complete (see :mod:`pricelens.sources.versions`); reads find the current one.

CSV is written so that it reads back unchanged: NULL is an empty unquoted
field and an empty string a quoted ``""``; leading and trailing spaces are
kept; quotes are doubled; values may hold commas and line breaks. Reads use
FAILFAST, so a malformed file is an error rather than a row of NULLs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricelens.sources.versions import current_path, publish

# On write, NULL is an empty unquoted field and "" is written quoted.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an empty unquoted field is NULL and a quoted "" the empty string:
# the null token is one that never occurs in text, so only truly empty fields
# (which the reader maps to it) become NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Publish ``df`` as a headed CSV table at ``path``, replacing the previous one in full."""
    publish(df.sparkSession, path, df.write.options(**CSV_WRITE_OPTIONS).csv)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: list[str] | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` the columns are typed as declared; without it Spark infers
    the types, which costs an extra pass. ``null_tokens`` lists extra texts
    (such as ``"NA"``) to read as NULL in every column.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(current_path(spark, path))
    if null_tokens:
        df = df.select(
            *[
                F.when(F.col(c).cast("string").isin(list(null_tokens)), None).otherwise(F.col(c)).alias(c)
                for c in df.columns
            ]
        )
    return df


def csv_source(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """A delivered CSV file or folder, with columns found by name and typed as declared.

    The columns may come in any order, and others are left out. A missing
    column raises ``ValueError``; a value that does not fit its type fails the
    job. A file whose values hold no line breaks can be read with
    ``multi_line=False``, which lets Spark split it between tasks.
    """
    path = current_path(spark, path)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    names = reader.csv(path).columns
    missing = [c for c in schema.names if c not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    typed = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in names])
    return reader.option("enforceSchema", "false").schema(typed).csv(path).select(*schema.names)


def parquet_sink(df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None) -> None:
    """Publish ``df`` as a Parquet table at ``path``, replacing the previous one in full.

    If ``check`` raises on the written rows, the previous table stays.
    """
    spark = df.sparkSession
    look = check and (lambda folder: check(spark.read.parquet(folder)))
    publish(spark, path, df.write.parquet, look)


def parquet_sink_usable(labelled: DataFrame, path: str) -> DataFrame:
    """Publish the rows without a ``reason`` as a Parquet table at ``path``; returns the others, with theirs.

    All rows are computed and written once: the others lie next to the published folder.
    """
    spark, rows, usable = labelled.sparkSession, labelled.drop("reason"), "reason=none"
    folders = []

    def write(folder: str) -> None:
        folders.append(folder)
        labelled.withColumn("reason", F.coalesce("reason", F.lit("none"))).write.partitionBy("reason").parquet(folder)
        rows.limit(0).write.mode("append").parquet(f"{folder}/{usable}")  # readable even if no row is usable

    publish(spark, path, write, part=usable)
    stored = spark.read.schema(StructType([*rows.schema.fields, StructField("reason", StringType())])).parquet(folders[0])
    return stored.where("reason != 'none'")


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The Parquet table last published at ``path``, or an ordinary Parquet folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_path(spark, path))


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed only because its path does not exist."""
    return err.getCondition() == "PATH_NOT_FOUND"


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a reader; ``None`` when its path is absent. Any other failure, such as
    an existing but unreadable source, is raised."""
    try:
        return read()
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


def optional_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A headed CSV read with declared types, or ``None`` when the file is absent."""
    return read_if_present(lambda: csv_scan(spark, path, schema))


def load_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None, fmt: str = "csv"
) -> DataFrame:
    """Read a headed CSV (or Parquet with ``fmt="parquet"``) and register it as
    the temporary view ``name`` for SQL text; returns the DataFrame."""
    df = (parquet_scan if fmt == "parquet" else csv_scan)(spark, path, schema)
    df.createOrReplaceTempView(name)
    return df
