"""The sales ledger kept current while sale lines are delivered.

Every batch stores the versions of its sale lines by sale date. A void or
correction carries the date of its sale, so a batch looks up earlier versions
of its own dates only. For the earlier lines it touches, it takes back what was
published and publishes what holds now: the difference per product goes to a
folder of the batch.

A batch that is retried after a stop writes the same folders again and never
reads its own, so no line is lost or counted twice. The ledger is the sum of
all differences, whatever the batches were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pricelens.operators.ledger import AMOUNTS, LINE_KEY, line_versions, settled, summed


@dataclass(frozen=True)
class StreamedLedger:
    """True units and revenue per product from a stream of deliveries.

    All files live under ``root``, which every executor must reach.
    """

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/lines/checkpoint"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/lines/versions"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/lines/changes"

    def _corrections(self, new: DataFrame, batch_id: int) -> DataFrame:
        """What lines of earlier batches that return in ``new`` change, beyond what ``new`` adds by itself."""
        days = [r.day for r in new.select("day").distinct().collect()]
        columns = StructType([*new.schema.fields, StructField("batch_id", LongType())])
        stored = new.sparkSession.read.schema(columns).parquet(self.versions_path)
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        same_line = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in LINE_KEY]
        touched = (
            earlier.alias("old")
            .join(new.alias("new"), same_line)
            .groupBy(*(F.col(f"new.{c}") for c in LINE_KEY))
            .agg(
                F.array_distinct(F.flatten(F.collect_list("old.versions"))).alias("before"),
                F.first("new.versions").alias("added"),
            )
        )

        def amounts(versions: Column, sign: int) -> DataFrame:
            lines = settled(touched.select(*LINE_KEY, versions.alias("versions")))
            return lines.select(*LINE_KEY, *((sign * F.col(name)).alias(name) for name in AMOUNTS))

        now = amounts(F.array_union("before", "added"), 1)
        return now.unionByName(amounts(F.col("before"), -1)).unionByName(amounts(F.col("added"), -1))

    def _settle(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.versions_path}/batch_id={batch_id}"
        lines = line_versions(batch)
        lines.write.mode("overwrite").partitionBy("day").parquet(folder)
        new = batch.sparkSession.read.schema(lines.schema).parquet(folder)
        amounts = settled(new)
        if batch_id > 0:
            amounts = amounts.unionByName(self._corrections(new, batch_id))
        summed(amounts).write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={batch_id}")

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start settling the stream ``lines``; a restart with the same ``root`` resumes it.

        With ``available_now`` the query settles what has arrived and stops.
        """
        writer = lines.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._settle)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The ledger after the last completed batch."""
        return summed(spark.read.parquet(self.changes_path).drop("batch_id"))
