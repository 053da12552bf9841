"""Secret scans over versioned files, with a ledger of what was scanned before.

Every version of every path is addressed by the hash of its content. The
ledger records which blobs were scanned under which version of which rule, so
a scan reads only pairs that are new: unseen content, or content seen before a
rule changed. Findings belong to blobs and are joined back to all the paths
that hold them.

Everything runs as built-in Spark functions. A position is counted in code
points from 0, its end exclusive. A NULL text holds nothing and has no blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.session import materialize


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    Matches of ``pattern`` are taken from the left without overlap; those
    whose ``value_group`` has fewer than ``min_length`` characters are dropped
    afterwards. Raise ``version`` whenever the rule changes.
    """

    kind: str
    version: int
    pattern: str
    value_group: int = 0
    min_length: int = 1


#: Runs of unlimited length are stated with their least length where that finds the same matches.
ASSIGNED = Rule(
    "assign",
    1,
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    value_group=2,
    min_length=6,
)
ACCESS_KEY = Rule("access", 1, "AKIA[A-Z0-9]{16,}")
HEX_STRING = Rule("hex", 1, "[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private", 1, "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----")
RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING, PRIVATE_KEY)

LEDGER_SCHEMA = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def pieces(text: Column, rule: Rule) -> Column:
    """The lengths ``(gap, size, value)`` of every match in a text: what lies before it, itself, and its value.

    The text between matches and the matches alternate, so these lengths add up to positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.value_group))
    between = F.split(text, rule.pattern, -1)
    lengths = F.zip_with(
        F.slice(between, 1, F.size(whole)),
        F.arrays_zip(whole.alias("match"), value.alias("value")),
        lambda gap, m: F.struct(
            F.length(gap).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value")
        ),
    )
    # Most texts hold no secret; a plain search is much cheaper than taking them apart.
    return F.when(text.rlike(rule.pattern), lengths).otherwise(F.array().cast("array<struct<gap:int,size:int,value:int>>"))


def placed(scans: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``scans`` with the ``spans`` of their matches instead of ``pieces``.

    A running sum over the pieces of a blob gives the positions, in time that
    grows in line with their number.
    """
    upto = Window.partitionBy("blob", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = F.create_map(*(x for r in rules for x in (F.lit(r.kind), F.lit(r.min_length))))
    end = F.sum(F.col("piece.gap") + F.col("piece.size")).over(upto).cast("int")
    span = F.struct((F.col("end") - F.col("piece.size")).alias("start"), "end")
    return (
        scans.select("blob", "kind", "version", F.posexplode_outer("pieces").alias("place", "piece"))
        .withColumn("end", end)
        .groupBy("blob", "kind", "version")
        .agg(F.array_sort(F.collect_list(F.when(F.col("piece.value") >= least[F.col("kind")], span))).alias("spans"))
    )


def address(versions: DataFrame, text_col: str = "text") -> DataFrame:
    """Every version with the hash of its content in ``blob``."""
    return versions.withColumn("blob", F.sha2(F.col(text_col).cast("binary"), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """New ledger rows: the findings of every pair of blob and rule version that ``ledger`` lacks.

    Each blob is scanned once however many versions hold it. A pair without
    findings gets a row too, which is what keeps it from being scanned again.
    """
    blobs = address(versions.select(text_col), text_col).where("blob is not null").dropDuplicates(["blob"])
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
    todo = blobs.join(seen, "blob", "left").withColumn(
        "todo", F.array_except(current, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))
    )
    scans = F.array(
        *(
            F.when(
                F.array_contains(F.col("todo"), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
                F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), pieces(F.col(text_col), r).alias("pieces")),
            )
            for r in rules
        )
    )
    found = todo.where(F.size("todo") > 0).select("blob", F.explode(F.array_compact(scans)).alias("scan"))
    return placed(found.select("blob", "scan.*"), rules)


def read_ledger(spark: SparkSession, path: str | None) -> DataFrame:
    """The ledger stored at ``path``, or an empty one for None."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if path else spark.createDataFrame([], LEDGER_SCHEMA)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, findings)`` per version; findings are ``(kind, start, end)`` by start, then by rule order.

    With ``ledger_path`` only unseen pairs are scanned and their rows are
    appended there; an existing, possibly empty, ledger folder is expected.
    """
    spark = versions.sparkSession
    ledger = read_ledger(spark, ledger_path)
    fresh = materialize(scan_unseen(versions, ledger, rules, text_col), "scans")
    known = ledger.unionByName(fresh)
    rank = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))))
    current = F.create_map(*(x for r in rules for x in (F.lit(r.kind), F.lit(r.version))))
    by_blob = (
        known.where((F.size("spans") > 0) & (current[F.col("kind")] == F.col("version")))
        .select("blob", "kind", F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.collect_set(F.struct("span.start", rank[F.col("kind")].alias("rank"), "span.end", "kind")).alias("found"))
        .select(
            "blob",
            F.transform(
                F.array_sort("found"),
                lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
            ).alias("findings"),
        )
    )
    by_blob = materialize(by_blob, "findings")
    if ledger_path:
        fresh.write.mode("append").parquet(ledger_path)
    paths = address(versions.select(id_col, text_col), text_col).select(id_col, "blob")
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return paths.join(by_blob, "blob", "left").select(id_col, F.coalesce("findings", empty).alias("findings"))
