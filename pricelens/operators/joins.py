"""Join helpers that keep heavily repeated keys splittable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the rows from which on a key counts as frequent.
FREQUENT_SHARE = 0.002

#: Parts that the rows of a frequent key are dealt to.
PARTS = 32


def dealt_in_parts(rows: DataFrame, others: DataFrame, key: str, by: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``part``, so that a join on ``key`` and ``part`` equals one on ``key``.

    The rows of a frequent key, and those without a key, are dealt to ``PARTS``
    parts by their column ``by``, and ``others`` repeats its rows of that key
    for each part. So no task gets all rows of one key. Any other key has one part.
    """
    keys = rows.where(F.col(key).isNotNull()).select(key).freqItems([key], FREQUENT_SHARE).first()[0] or []
    frequent = F.coalesce(F.col(key).isin(keys), F.lit(False))
    dealt = F.when(frequent | F.col(key).isNull(), F.pmod(F.xxhash64(by), F.lit(PARTS))).otherwise(0)
    every = F.when(frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("part", dealt.cast("int")), others.withColumn("part", F.explode(every))


def left_join_in_parts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)``, written as an inner join plus the
    left rows without a match (right columns NULL).

    An outer join lets adaptive execution split only its preserved side; the
    inner join can be split on either side, and the unmatched rows come from
    an anti join against the distinct keys of ``right``, which are combined on
    the map side. So a key repeated on a large share of ``right``'s rows
    is spread over many tasks.
    """
    matched = left.join(right, key, "inner")
    keys = right.where(F.col(key).isNotNull()).select(key).distinct()
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = left.join(keys, key, "left_anti").select(*left.columns, *missing)
    return matched.unionByName(unmatched)
