"""Session helpers: a tuned session for command-line runs and the shared work folder.

Jobs that store intermediate tables, stream state or published outputs put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared by all executors (HDFS, object store, NFS). Only a
local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "pricelens", master: str | None = None) -> SparkSession:
    """A session configured for the pricing jobs.

    Adaptive execution re-plans joins at run time: it turns a sort-merge join
    into a broadcast join once a side is measured small, splits skewed join
    partitions, and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream state.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, a private temporary folder is created and recorded in the
    session, so later calls agree. On a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="pricelens-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        # Some deployments reject runtime changes to core settings; the
        # context's checkpoint folder set above already records the choice.
        pass
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root, unique per call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files as soon as they end.

    For jobs of several stored steps: nothing reads a step's shuffle files once
    its result is written, and otherwise those of all steps pile up on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once under the work root and return it read back.

    Used where a product-grain table feeds several branches of one plan (its
    rows and its category means, or a mart and the prices scored from it):
    each branch prunes columns differently, so Spark would otherwise aggregate
    the sale lines once per branch. Reading the stored copy also cuts the
    lineage, so a lost executor recomputes from the stored table.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    with dropping_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
