"""Content and boilerplate lines, decoded with a linear-chain conditional random field.

Every line that holds a word is either content or boilerplate. The field
scores a labelling by each line's own features and by the labels of
neighbouring lines, so an odd line inside running text still reads as
content. Viterbi decoding finds the best labelling of a document; it is kept
when content lines hold enough of its words.

Two plain rules come first: a document with very few words, or one that
mostly repeats its own passages, is dropped whatever its lines say.

An empty or NULL text has no words, so the first rule drops it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.batches import map_batches, texts_of
from pricelens.llm.profile import (
    BEYOND_ASCII,
    CONTINUATION,
    DIGIT,
    LOWER,
    MARK,
    SEPARATOR,
    SYMBOL,
    UPPER,
    count_kinds,
    kinds_of,
    repeated_lines,
    repeated_words,
)

#: Fewest words of a kept document.
MIN_WORDS = 20

#: Per cent of words in repeated passages above which a document is dropped.
MAX_REPEATED_PERCENT = 30

#: Share of words on content lines from which a document is kept.
MIN_CONTENT_SHARE = 0.5

#: Labelled documents used for training at most, chosen by a hash of their id.
MAX_LABELLED = 2_000

#: Lines of one training sequence; longer documents train as several sequences.
SEQUENCE_LINES = 16

#: Penalties on squared weights per training line.
WEIGHT_PENALTY, MOVE_PENALTY = 1e-4, 0.1

FEATURES = 9


@dataclass(frozen=True)
class LineField:
    """Weights of the field. Labels: 0 boilerplate, 1 content.

    ``weights`` give content's score over boilerplate for one line;
    ``moves[a, b]`` is the score of a line labelled ``b`` after one labelled ``a``.
    """

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of consecutive lines, by Viterbi's algorithm; ties go to content."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        boiler, content = 0.0, 0.0
        came: list[tuple[int, int]] = []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                to0, to1 = content + m10 >= boiler + m00, content + m11 >= boiler + m01
                came.append((int(to0), int(to1)))
                boiler, content = (
                    (content + m10 if to0 else boiler + m00),
                    (content + m11 if to1 else boiler + m01),
                )
            content += score
        labels = [int(content >= boiler)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])


#: Labels every line as content; used where no labelled documents of both kinds exist.
UNTRAINED = LineField(np.eye(FEATURES)[0], np.zeros((2, 2)))


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and word counts of the lines that hold a word."""
    kinds = kinds_of(text)
    newline = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10)
    starts = np.concatenate(([0], newline + 1))
    starts = starts[starts < len(text)]
    if not len(starts):
        return np.empty((0, FEATURES)), np.empty(0, dtype=np.int64)

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64)

    gap = kinds == SEPARATOR
    begins = ~gap
    begins[1:] &= gap[:-1]
    words = per_line(begins)
    held = words > 0
    words = words[held]
    chars = per_line((kinds != CONTINUATION) & ~gap)[held]
    letters = per_line((kinds == UPPER) | (kinds == LOWER) | (kinds == BEYOND_ASCII))[held]
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    again = np.array([line in seen or bool(seen.add(line)) for line in lines])
    distinct = np.array([len(set(line.split())) for line in lines]) / words
    features = np.column_stack(
        [
            np.ones(len(words)),
            np.minimum(1.0, 10 * per_line(kinds == SYMBOL)[held] / chars),
            per_line(kinds == UPPER)[held] / np.maximum(1, letters),
            np.minimum(1.0, 3 * per_line(kinds == DIGIT)[held] / chars),
            np.minimum(1.0, 5 * per_line(kinds == MARK)[held] / chars),
            again,
            np.minimum(1.0, words / 20),
            np.where(words >= 8, 1 - distinct, 0.0),
            np.minimum(2.0, chars / words / 10),
        ]
    )
    return features, words


def train_field(sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 150) -> LineField:
    """Maximise the penalised conditional likelihood of the labels by gradient ascent.

    Labels come from whole documents, so neighbouring lines nearly always agree
    in training; the stronger penalty on moves keeps them from drowning out
    what the lines themselves say.

    Sequences are padded to equal length, and the forward and backward sums of
    all of them advance together.
    """
    if not labels or len(np.unique(np.concatenate(labels))) < 2:
        return UNTRAINED
    n, length = len(sequences), max(map(len, sequences))
    x, y, there = np.zeros((n, length, FEATURES)), np.zeros((n, length), dtype=int), np.zeros((n, length), dtype=bool)
    for i, (s, t) in enumerate(zip(sequences, labels, strict=True)):
        x[i, : len(s)], y[i, : len(s)], there[i, : len(s)] = s, t, True
    lines = there.sum()
    pairs = there[:, 1:]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    speed_w, speed_m = np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(steps):
        score = np.stack([np.zeros((n, length)), x @ weights], axis=2)
        score[~there] = 0.0
        ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            into = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None], into, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = back[:, t + 1] + score[:, t + 1]
            onto = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            back[:, t] = np.where(there[:, t + 1, None], onto, 0.0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.where(there, np.exp(ahead[:, :, 1] + back[:, :, 1] - total), 0.0)
        joint = ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[:, :, None, None]
        expected = np.exp(joint[pairs]).sum(axis=0)
        speed_w = 0.9 * speed_w + np.einsum("nlf,nl->f", x, (y - content) * there) / lines - WEIGHT_PENALTY * weights
        speed_m = 0.9 * speed_m + (seen_moves - expected) / lines - MOVE_PENALTY * moves
        weights, moves = weights + 0.5 * speed_w, moves + 0.5 * speed_m
    return LineField(weights, moves)


def fit_field(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> LineField:
    """Train on the lines of at most ``max_labelled`` labelled documents.

    A line of a good document is content and one of a bad document is
    boilerplate. Documents are chosen by a hash of their id; NULL labels are ignored.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
        .toPandas()
        .drop_duplicates("id")
    )
    if chosen.empty:
        return UNTRAINED
    label_of = dict(zip(chosen["id"].tolist(), (chosen["label"] == 1).tolist(), strict=True))
    # The labels number max_labelled at most, so they may be sent to every task.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen[["id"]]))

    def run(batch: pa.RecordBatch):
        return [batch.column(0), [line_features(t)[0].ravel().tolist() for t in texts_of(batch.column(1))]]

    kind = docs.schema[id_col].dataType.simpleString()
    found = map_batches(
        docs.join(wanted, docs[id_col] == wanted["id"], "left_semi").select(id_col, text_col),
        run,
        f"id {kind}, features array<double>",
    ).toPandas()
    sequences, marks = [], []
    for doc, values in sorted(zip(found["id"].tolist(), found["features"], strict=True), key=lambda r: r[0]):
        lines = np.asarray(values, dtype=float).reshape(-1, FEATURES)
        for start in range(0, len(lines), SEQUENCE_LINES):
            part = lines[start : start + SEQUENCE_LINES]
            sequences.append(part)
            marks.append(np.full(len(part), int(label_of[doc])))
    return train_field(sequences, marks)


def label_lines(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word statistics, line labels and the verdict for every document.

    Columns: the id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in passages of eight words that occur again),
    ``base_failed`` (one of the plain rules), ``kept``, ``content_words`` and
    ``line_labels`` (one digit per line that holds a word; 1 is content).
    """

    def run(batch: pa.RecordBatch):
        rows = []
        for text in texts_of(batch.column(1)):
            words = text.split()
            n = len(words)
            if not n:
                rows.append((0, 0, int(count_kinds(text)[SYMBOL]), 0, 0, True, False, 0, ""))
                continue
            kinds = count_kinds(text)
            chars = int(kinds.sum() - kinds[CONTINUATION] - kinds[SEPARATOR])
            repeated = repeated_words(words)
            failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
            features, sizes = line_features(text)
            labels = field.decode(features)
            content = int(sizes[labels == 1].sum())
            rows.append(
                (n, chars, int(kinds[SYMBOL]), repeated_lines(text)[1], repeated, failed,
                 not failed and content >= MIN_CONTENT_SHARE * n, content, "".join(map(str, labels.tolist())))
            )
        return [batch.column(0), *zip(*rows, strict=True)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col),
        run,
        f"{id_col} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_words long, line_labels string",
    )
