"""Document quality from preference pairs: Bradley-Terry ranking by logistic loss.

A labelled good document is preferred to a labelled bad one. The model gives
each document a utility, linear in its surface features, and is fitted so
that the sigmoid of a pair's utility difference predicts the preference. All
pairs of all labelled documents count. The cut between kept and rejected
documents is a quantile of the utilities: the share of bad documents among the
labelled ones. Scores are utilities moved so that the cut lies at ``CUT`` and
squeezed into 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import map_batches, texts_of
from pricelens.llm.profile import (
    BEYOND_ASCII,
    DIGIT,
    LOWER,
    MARK,
    SYMBOL,
    UPPER,
    count_kinds,
    repeated_lines,
    repeated_words,
)
from pricelens.session import materialize

#: Score at which a document counts as good.
CUT = 0.3

#: Utilities are compared in steps of this size, and up to this many steps from zero.
STEP, REACH = 0.04, 500


@dataclass(frozen=True)
class Ranker:
    """Standardised linear utilities and the utility at the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        utility = ((features - self.mean) / self.scale) @ self.weights
        x = np.clip(utility - self.cut + np.log(CUT / (1 - CUT)), -30.0, 30.0)
        return 1.0 / (1.0 + np.exp(-x))


def features_of(text: bytes) -> list[float]:
    """Surface features of one text; all lie near 0 to 1, an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * 12
    kinds = count_kinds(text)
    letters = kinds[UPPER] + kinds[LOWER] + kinds[BEYOND_ASCII]
    chars = letters + kinds[DIGIT] + kinds[MARK] + kinds[SYMBOL]
    lines, again = repeated_lines(text)
    n = len(words)
    repeated = repeated_words(words) / n
    symbols = kinds[SYMBOL] / chars
    return [
        1.0,
        symbols,
        min(1.0, 20 * symbols),
        kinds[UPPER] / max(1, letters),
        kinds[DIGIT] / chars,
        kinds[MARK] / chars,
        chars / n / 10,
        len(set(words)) / n,
        repeated,
        min(1.0, 3 * sum(map(eq, words, words[1:])) / n),
        again / lines,
        min(1.0, np.log1p(n) / 10),
    ]


def _features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batch: pa.RecordBatch):
        return [batch.column(0), [features_of(t) for t in texts_of(batch.column(1))]]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), run, f"id {kind}, features array<double>")


def _wrong(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """The model's probability that the worse document is preferred, for all pairs of utilities."""
    return 1.0 / (1.0 + np.exp(np.clip(better[:, None] - worse[None, :], -30, 30)))


def fit_pairs(rows: DataFrame, max_steps: int = 25, l2: float = 1e-4) -> Ranker:
    """Fit utilities on all pairs of a good and a bad row of ``(features, good)``.

    Newton's method. A document's part in the loss depends on its own utility
    and on how many documents of the other kind have which utility, so counts
    and sums per rounded utility stand for all pairs. Without both kinds every
    row scores above the cut.
    """
    width = len(features_of(b""))
    xs = [F.col("features")[k] for k in range(width)]
    first = rows.agg(
        F.count("good"), F.count_if("good"), F.array(*map(F.avg, xs)), F.array(*map(F.stddev_pop, xs))
    ).first()
    number, n_good = first[0], first[1]
    if n_good in (0, number):
        return Ranker(np.zeros(width), np.ones(width), np.zeros(width), -2.0)
    mean, scale = np.array(first[2]), np.array(first[3])
    scale = np.where(scale > 1e-9, scale, 1.0)
    pairs = float(n_good) * (number - n_good)

    def valued(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = (batch.column(0).flatten().to_numpy().reshape(-1, width) - mean) / scale
        return x, x @ weights

    def steps_of(utility: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(utility / STEP), -REACH, REACH).astype(np.int64)

    def by_utility(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Of the good and the bad rows: the utilities found, how many rows have each, and their sums."""

        def run(batch: pa.RecordBatch):
            x, utility = valued(batch, weights)
            return [batch.column(1), steps_of(utility), x.tolist()]

        sums = [F.sum(F.col("x")[k]) for k in range(width)]
        found = map_batches(rows, run, "good boolean, place int, x array<double>").groupBy("good", "place")
        found = found.agg(F.count("*").alias("n"), F.array(*sums).alias("x")).toPandas()
        kinds = [found[found["good"] == kind] for kind in (True, False)]
        return [(k["place"].to_numpy() * STEP, k["n"].to_numpy(dtype=float), np.array(k["x"].tolist())) for k in kinds]

    def spread(weights: np.ndarray, of_good: np.ndarray, of_bad: np.ndarray) -> np.ndarray:
        """The sum of every row's outer product, times the importance of its kind and utility."""

        def run(batch: pa.RecordBatch):
            x, utility = valued(batch, weights)
            at = steps_of(utility) + REACH
            importance = np.where(batch.column(1).to_numpy(zero_copy_only=False), of_good[at], of_bad[at])
            return [[((x * importance[:, None]).T @ x).ravel()]]

        parts = map_batches(rows, run, "part array<double>", rows=1 << 16).select(F.posexplode("part"))
        sums = parts.groupBy("pos").agg(F.sum("col").alias("sum")).toPandas().sort_values("pos")
        return sums["sum"].to_numpy().reshape(width, width)

    everywhere = np.arange(-REACH, REACH + 1) * STEP
    weights = np.zeros(width)
    for _ in range(max_steps):
        (at_b, n_b, x_b), (at_w, n_w, x_w) = by_utility(weights)
        wrong = _wrong(at_b, at_w)
        unsure = wrong * (1 - wrong)
        gradient = (x_b.T @ (wrong @ n_w) - x_w.T @ (n_b @ wrong)) / pairs - l2 * weights
        to_worse, to_better = _wrong(everywhere, at_w), _wrong(at_b, everywhere)
        importance = (to_worse * (1 - to_worse)) @ n_w, n_b @ (to_better * (1 - to_better))
        across = x_b.T @ unsure @ x_w
        curvature = (spread(weights, *importance) - across - across.T) / pairs + l2 * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    share = 1.0 - n_good / number
    around = [max(0.0, share - 0.005), min(1.0, share + 0.005)]
    utilities = map_batches(rows, lambda batch: [valued(batch, weights)[1]], "utility double")
    low, high = utilities.agg(F.percentile_approx("utility", around, 100_000)).first()[0]
    return Ranker(mean, scale, weights, (low + high) / 2)


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Ranker:
    """Fit on all labelled documents.

    Labels that are NULL or name no document are ignored. Of several labels of
    one id the worst counts, and of several documents one.
    """
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(F.col(label_col) == 1).alias("good"))
    )
    # Joined after the features are taken, so that no text is moved.
    found = _features(docs, id_col, text_col).join(known, "id").groupBy("id", "good").agg(F.min("features").alias("features"))
    return fit_pairs(materialize(found.select("features", "good"), "labelled-features"))


def scorer(ranker: Ranker):
    """A column function that gives each text its score; a NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(ranker.scores(np.array([features_of(t) for t in texts_of(text)])), pa.float64())

    return score


def score_documents(docs: DataFrame, ranker: Ranker, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row; ``predicted`` is 1 from ``CUT`` upwards."""
    scored = docs.select(id_col, scorer(ranker)(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
