"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def _towards_least(links: DataFrame, onto: DataFrame) -> DataFrame:
    """Each node's neighbours linked to the least of the node and its neighbours.

    ``onto`` holds the directed links ``(node, other)`` to look at. The least
    neighbour comes from an aggregation joined back, not from a window, so a
    node with very many links is not gathered in one task. It is merged, not
    broadcast: small files can hold more links than the driver can.
    """
    least = onto.groupBy("node").agg(F.min("other").alias("least"))
    return onto.join(least.hint("merge"), "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its least node.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its least neighbour, then link its smaller neighbours to the
    least of them. The number of rounds grows with the logarithm of the longest
    chain. Each round is stored, which cuts the lineage. Links with a NULL end
    are ignored.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
        .distinct(),
        "links",
    )

    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    now = state(edges)
    while now[0]:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _towards_least(edges, both)
            .where((F.col("other") > F.col("node")) & (F.col("other") != F.col("least")))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        met = _towards_least(large, large)
        small = (
            met.select("node", F.col("least").alias("other"))
            .unionByName(met.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct()
        )
        edges = materialize(small, "links")
        before, now = now, state(edges)
        if now == before:
            break
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
