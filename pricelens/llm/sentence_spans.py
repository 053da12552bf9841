"""Repeated passages, found as sliding runs of consecutive sentences.

Every run of sentences, one starting at each sentence, is hashed and compared
over the whole corpus. The first occurrence of a run stays, by document id
and then by place; every sentence that lies in a later occurrence is removed.

A run has at least ``MIN_SENTENCES`` sentences and as many more as it takes to
reach ``MIN_WORDS`` words, so short remarks do not count as repeats on their
own. A text of a single sentence is a run of its own, and so is a whole text of
``MIN_TEXT_WORDS`` to ``MIN_WORDS`` words, which only goes as a copy. One shortest run starts
and one ends at every sentence, so a repeated passage that is long enough goes
as a whole, short sentences at its ends included.

A sentence of over ``MAX_WORDS`` words, such as text without punctuation, counts
as several. Its own words decide where it is cut, so copies are cut alike
wherever they stand; only words at the ends of a copy that starts or ends inside
such a sentence may stay.

White space within a sentence does not matter. In scripts written without
spaces, every character counts as a word. NULL and empty texts have no runs.
Rows that share an id are told apart by their texts; rows that agree in both
count as one document. A row without an id is left alone.
"""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh3_64_intdigest

from pricelens.llm.batches import map_batches, texts_of
from pricelens.session import materialize

MIN_SENTENCES = 2
MIN_WORDS = 15
MIN_TEXT_WORDS = 10

#: Words of the longest sentence that stays in one piece.
MAX_WORDS = 40

#: A longer one is cut before the least-hashed of every so many words in a row.
CUT_WORDS = 20

_CLOSING = r"""["')\]}»›”’」』）】》]*"""

#: Sentences end after closing punctuation, with the quotes and brackets it closes, and after a line.
#: The full stops of scripts that also use them without white space need none behind them.
_END = re.compile(rf"[.!?…．]{_CLOSING}(?=\s)|[。｡！？։؟۔।॥።။។]+{_CLOSING}|\n")

#: Thai to Burmese, Khmer, and Chinese and Japanese characters.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3001-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"

#: Endless words, such as encoded files, count as one word per 100 characters.
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,100}}")


def _words(text: str) -> list[str]:
    """All matches of ``_WORD``; splitting finds the same in most texts, and sooner."""
    if text.isascii():
        words = text.split()
        if len(text) <= 100 or max(map(len, words), default=0) <= 100:
            return words
    return _WORD.findall(text)


def _cut(sentence: str) -> list[str]:
    """The parts of an overlong sentence; any other sentence as it is."""
    if len(sentence) <= MAX_WORDS:
        return [sentence]
    words = _words(sentence)
    if len(words) <= MAX_WORDS:
        return [sentence]
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    ends = np.fromiter((w.end() for w in _WORD.finditer(sentence)), dtype=np.int64, count=len(words))
    near = np.lib.stride_tricks.sliding_window_view(hashes[1:], CUT_WORDS)
    # The end of the word before the least one, as the first word cannot be chosen.
    places = ends[np.unique(near.argmin(axis=1) + np.arange(len(near)))].tolist()
    return [sentence[a:b] for a, b in pairwise([0, *places, len(sentence)])]


def sentences(text: str) -> list[str]:
    """Pieces that add up to the text; each starts with the white space before its sentence.

    White space that no word follows joins the sentence before it.
    """
    whole: list[str] = []
    for start, end in pairwise([0, *(m.end() for m in _END.finditer(text)), len(text)]):
        piece = text[start:end]
        if whole and not piece.strip():
            whole[-1] += piece
        elif piece:
            whole.append(piece)
    return [part for sentence in whole for part in _cut(sentence)]


def runs_of(text: str) -> list[tuple[int, int, int]]:
    """``(hash, first sentence, number of sentences)`` of every run in a text."""
    plain = [_words(piece) for piece in sentences(text)]
    hashes = np.array([xxh64_intdigest(" ".join(words)) for words in plain], dtype="<u8").tobytes()
    before = list(accumulate(map(len, plain), initial=0))
    least = min(MIN_SENTENCES, len(plain))
    if before[-1] < MIN_WORDS:
        whole = (xxh3_64_intdigest(hashes), 0, len(plain))
        return [whole] if before[-1] >= MIN_TEXT_WORDS else []
    runs, end = set(), 0
    for start in range(len(plain) - least + 1):
        end = max(end, start + least)
        while end < len(plain) and before[end] - before[start] < MIN_WORDS:
            end += 1
        if before[end] - before[start] < MIN_WORDS:
            break
        runs.add((start, end))
    start = len(plain)
    for end in range(len(plain), least - 1, -1):
        start = min(start, end - least)
        while start > 0 and before[end] - before[start] < MIN_WORDS:
            start -= 1
        if before[end] - before[start] < MIN_WORDS:
            break
        runs.add((start, end))
    return [(xxh3_64_intdigest(hashes[8 * a : 8 * b]), a, b - a) for a, b in sorted(runs)]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, first, size)`` of every run that occurred before, in numbers of sentences."""

    def run(batch: pa.RecordBatch):
        found = [runs_of(t.decode(errors="replace")) for t in texts_of(batch.column(2))]
        flat = np.array([r for runs in found for r in runs], dtype=np.uint64).reshape(-1, 3)
        owner = np.repeat(np.arange(len(found)), [len(r) for r in found])
        owners = [batch.column(c).take(pa.array(owner, pa.int64())) for c in (0, 1)]
        return [flat[:, 0].view(np.int64) if len(flat) else [], *owners, flat[:, 1], flat[:, 2]]

    kind = docs.schema[id_col].dataType.simpleString()
    known = docs.where(F.col(id_col).isNotNull()).select(id_col, F.xxhash64(text_col).alias("text_key"), text_col)
    runs = materialize(map_batches(known, run, f"hash long, id {kind}, text_key long, first int, size int"), "runs")
    # Stored, so that the join below shuffles both sides afresh and Spark can split a very frequent run.
    origins = materialize(
        runs.groupBy("hash")
        .agg(F.min(F.struct("id", "text_key", "first")).alias("origin"), F.count("*").alias("times"))
        .where("times > 1")
        .drop("times"),
        "origins",
    )
    return (
        runs.join(origins, "hash")
        .where(F.struct("id", "text_key", "first") != F.col("origin"))
        .select(F.col("id").alias(id_col), "text_key", "first", "size")
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that lose sentences: ``(id, n_sentences, n_removed, text)``.

    ``text`` is what is left of the document; all other documents stay as they are.
    The parts of an overlong sentence count as sentences.
    """
    found = repeated_spans(docs, id_col, text_col)
    spans = found.groupBy(id_col, "text_key").agg(F.collect_set(F.struct("first", "size")).alias("spans"))

    def run(batch: pa.RecordBatch):
        rows = []
        for text, spans in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            pieces = sentences(text.decode(errors="replace"))
            drop = {k for s in spans for k in range(s["first"], s["first"] + s["size"])}
            kept = "".join(p for k, p in enumerate(pieces) if k not in drop)
            rows.append((len(pieces), len(drop), kept))
        return [batch.column(0), *zip(*rows, strict=True)]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_key"))
        .join(spans, [id_col, "text_key"])
        .select(id_col, text_col, "spans"),
        run,
        f"{id_col} {kind}, n_sentences long, n_removed long, text string",
    )
