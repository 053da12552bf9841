"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then
normalised. Exponent 1 keeps the natural shares and 0 makes all sources equal.
The exponent is found by bisection: the flattest mix that repeats no source
more than a limit, or the one whose weights have a wanted entropy.

The mix is then drawn without replacement. Each source has a token budget. It
gets as many whole passes over its documents as the budget holds. The rest of
the budget takes a random permutation of the source's blocks, each a random
part of its documents, and goes through the last block document by document.

The order of training spreads the budget of every source evenly over the whole
run, so any stretch of it holds the sources by their weights.

A NULL source is a source of its own. A document without tokens costs nothing
and passes once, as does every document of a source that has no tokens. Columns
whose names start with ``mix_`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.session import materialize

#: Blocks of a source, and pieces of the one block that is taken in part.
BLOCKS = 1024

#: Halvings of the exponent's range.
STEPS = 40


def word_count(text: Column) -> Column:
    """Words of a text: the measure of tokens unless another is given. NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def entropy(totals: DataFrame, exponent: float) -> float:
    """Shannon entropy in nats of the weights of sources with the given positive ``total`` tokens."""
    power, log = F.pow("total", F.lit(exponent)), F.ln("total")
    return totals.agg(F.ln(F.sum(power)) - F.lit(exponent) * F.sum(power * log) / F.sum(power)).first()[0]


def find_exponent(totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The least exponent within 0 to 1 that keeps to the repetition limit or has no more than the wanted entropy.

    ``totals`` has one row per source, of which none or any number may hold
    tokens. Repeats are the passes over the most repeated source when the
    least repeated one passes once. Both measures fall as the exponent grows,
    so bisection finds it. A target out of reach gives the nearest end.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    sized = totals.where("total > 0")
    least, most = sized.agg(F.min("total"), F.max("total")).first()
    if least is None:
        return 0.0

    def fits(exponent: float) -> bool:
        if target_entropy is None:
            return (most / least) ** (1 - exponent) <= max_repeats
        return entropy(sized, exponent) <= target_entropy

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def with_budgets(
    totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """``totals`` with the tokens that the mix takes of each source in ``wanted``.

    Without a ``budget``, the source that repeats least passes exactly once.
    """
    exponent = find_exponent(totals, max_repeats, target_entropy)
    power = F.pow("total", F.lit(exponent))
    sized = totals.where("total > 0")
    if budget is None:
        scale = sized.agg(F.max(F.col("total") / power)).first()[0]
    else:
        weights = sized.agg(F.sum(power)).first()[0]
        scale = weights and budget / weights
    return totals.withColumn("wanted", F.when(F.col("total") > 0, F.round(power * F.lit(scale))).otherwise(0).cast("long"))


def _plan(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Per source and block: its passes, and where it lies in its source's permutation.

    ``mix_left`` is the budget of one more pass over a block that is only taken in part, else NULL.
    """
    permuted = Window.partitionBy("mix_source").orderBy(F.xxhash64("mix_source", "mix_block", F.lit(seed)), "mix_block")
    earlier = F.sum("mix_size").over(permuted.rowsBetween(Window.unboundedPreceding, -1))
    left = F.expr("wanted % nullif(total, 0)") - F.col("mix_before")
    return (
        sizes.withColumn("mix_before", F.coalesce(earlier, F.lit(0)))
        .join(sources.withColumnRenamed("mix_source", "source"), F.col("mix_source").eqNullSafe(F.col("source")))
        .select(
            "mix_source", F.col("mix_block").alias("mix_place"), "mix_size", "mix_before",
            F.col("total").alias("mix_total"), F.col("wanted").alias("mix_wanted"),
            F.when(F.col("total") == 0, 1)
            .otherwise(F.expr("wanted div nullif(total, 0)") + ((left >= F.col("mix_size")) & (left > 0)).cast("int"))
            .cast("int").alias("mix_passes"),
            F.when((left > 0) & (left < F.col("mix_size")), left).alias("mix_left"),
        )
    )


def mix(
    docs: DataFrame,
    max_repeats: float | None = None,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 1,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """The rows of ``docs`` in the mix, repeated where a source passes more than once.

    Adds ``mix_epoch`` (which pass, from 0) and ``mix_order`` (0 to 1; sort by it
    for the order of training). ``budget`` is the number of tokens of the mix;
    without one, it is the least at which every document occurs.
    """
    docs = docs.drop(*(c for c in docs.columns if c.startswith("mix_")))
    size = tokens(F.col(text_col))
    random = F.xxhash64(F.col(id_col), F.lit(seed))
    block = F.pmod(random, F.lit(BLOCKS)).cast("int")
    within = F.shiftrightunsigned(random, 12) / F.lit(float(1 << 52))
    sizes = materialize(
        docs.groupBy(F.col(source_col).alias("mix_source"), block.alias("mix_block")).agg(F.sum(size).alias("mix_size")),
        "block-sizes",
    )
    totals = materialize(sizes.groupBy("mix_source").agg(F.sum("mix_size").alias("total")), "source-sizes")
    plan = materialize(_plan(sizes, with_budgets(totals, max_repeats, target_entropy, budget), seed), "mix-plan")
    planned = docs.withColumn("mix_block", block).join(
        plan, F.col(source_col).eqNullSafe(F.col("mix_source")) & (F.col("mix_block") == F.col("mix_place"))
    )
    # Tokens that the source has spent in this pass, were its documents all alike.
    spent = F.col("mix_before") + within * F.col("mix_size")
    whole = planned.where("mix_left is null").select(docs["*"], spent.alias("mix_spent"), "mix_total", "mix_wanted", "mix_passes")
    # One block per source is taken in part: documents in random order until its budget is spent.
    # It grows with its source, so it is cut into as many pieces again, and no task sums more than one.
    cut = planned.where("mix_left is not null").withColumn("mix_piece", F.floor(within * BLOCKS))
    earlier = Window.partitionBy("mix_source").orderBy("mix_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        cut.groupBy("mix_source", "mix_piece")
        .agg(F.sum(size).alias("size"))
        .select(
            F.col("mix_source").alias("mix_piece_source"),
            F.col("mix_piece").alias("mix_piece_place"),
            F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("mix_piece_before"),
        )
    )
    so_far = Window.partitionBy("mix_source", "mix_piece").orderBy(within, id_col).rowsBetween(Window.unboundedPreceding, 0)
    part = (
        cut.join(
            pieces,
            F.col("mix_source").eqNullSafe(F.col("mix_piece_source")) & (F.col("mix_piece") == F.col("mix_piece_place")),
        )
        .withColumn("mix_taken", F.col("mix_piece_before") + F.sum(size).over(so_far) - size)
        .select(
            *(F.col(c) for c in docs.columns), spent.alias("mix_spent"), "mix_total", "mix_wanted",
            (F.col("mix_passes") + (F.col("mix_taken") < F.col("mix_left")).cast("int")).alias("mix_passes"),
        )
    )
    order = (F.col("mix_epoch") * F.col("mix_total") + F.col("mix_spent")) / F.col("mix_wanted")
    return (
        whole.unionByName(part)
        .where("mix_passes > 0")
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("mix_passes") - 1)))
        .withColumn("mix_order", F.when(F.col("mix_total") > 0, order).otherwise(within))
        .drop("mix_spent", "mix_total", "mix_wanted", "mix_passes")
    )
