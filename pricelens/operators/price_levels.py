"""The dates on which a product's selling price moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_split(values: np.ndarray, run_cost: float) -> tuple[float, list[int]]:
    """The lowest cost of cutting ``values`` into runs, and where its runs but the first start.

    A run costs its squared distance from its own mean plus ``run_cost``. The best split up to each
    place extends the best split up to some earlier place, so all earlier places are tried at once.
    """
    centred = values - values.mean()
    sums = np.concatenate(([0.0], np.cumsum(centred)))
    squares = np.concatenate(([0.0], np.cumsum(centred**2)))
    best = np.zeros(len(values) + 1)
    start = np.zeros(len(values) + 1, dtype=int)
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        costs = best[:end] + np.maximum(spread, 0.0) + run_cost
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    starts, place = [], start[-1]
    while place > 0:
        starts.append(int(place))
        place = start[place]
    return float(best[-1]), starts[::-1]


def price_change_points(transactions: DataFrame, run_cost: float = 0.2) -> DataFrame:
    """Per product: days with a price, the cost of the best split into price levels, and where levels change.

    Levels are means of the logarithm of each day's mean price. Sale lines are averaged per product
    and date first, so a series is never longer than the calendar, however much a product sells.
    """
    series = (
        transactions.where("product_id is not null and transaction_date is not null and price > 0")
        .groupBy("product_id", F.col("transaction_date").alias("day"))
        .agg(F.log(F.avg("price")).alias("level"))
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", "level"))).alias("series"))
        .select("product_id", F.col("series.day").alias("day"), F.col("series.level").alias("level"))
    )

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cheapest_split(np.asarray(level, dtype=float), run_cost) for level in batch["level"]]
            yield pd.DataFrame({
                "product_id": batch["product_id"],
                "days": batch["level"].map(len),
                "cost": [cost for cost, _ in found],
                "change_dates": [[days[i] for i in starts] for days, (_, starts) in zip(batch["day"], found)],
            })

    return series.mapInPandas(split, "product_id string, days bigint, cost double, change_dates array<date>")
