"""Phrases whose words occur together more often than apart.

Phrases never cross punctuation or line breaks, and every language is counted
on its own. A phrase of ``f`` occurrences that is cut into a first part and a
rest scores ``f * f / (first * rest)``; its score is that of its worst cut.

Counting goes level by level. A phrase is frequent only if the phrases one
word shorter at its start and at its end are, so every level writes out just
the phrases whose two parts may be frequent. A bitmap of a fixed size tells
which may be: false alarms cost time, and nothing is missed.

The counts form streams that are read in two orders: sorted by the beginnings
of phrases, and sorted by their ends. Merging a stream with itself in either
order gives the counts of first parts, of rests, and of extensions by a word.
No table of counts is held in memory.

A NULL language counts as ``und``, a NULL text as empty. Rows are counted as
often as they occur.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_intdigest

from pricelens.llm.batches import BATCH_ROWS, map_batches, table_of, texts_of
from pricelens.llm.word_runs import run_hashes, word_hashes
from pricelens.session import materialize

#: Languages of texts that name none.
NO_LANGUAGE = "und"

#: Bits that tell which shorter phrases may be frequent; eight megabytes.
BITMAP_BITS = 1 << 26

#: Words counted together before their phrases are written out.
CHUNK_WORDS = 800_000

#: Parts of a language ranked apart before its best phrases meet.
RANKING_PARTS = 64

#: A byte that no UTF-8 text holds; it stands for a break between words.
_BREAK = b"\xff"

#: Lower-case ASCII letters, and a break for every character that ends a phrase.
_FOLDED = bytes(
    0xFF if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b
    for b in range(256)
)


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0


class _Counter:
    """Counts the phrases of one length in one language, a chunk of texts at a time."""

    def __init__(self, language: str, length: int, bitmap: np.ndarray | None):
        self.language, self.length, self.bitmap = language, length, bitmap
        self.texts: list[bytes] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        self.texts.append(text)
        self.size += len(text)

    def counted(self) -> tuple[pa.Array, np.ndarray]:
        """The phrases of the chunk with their counts; starts a new chunk."""
        joined = _BREAK.join(self.texts).translate(_FOLDED).replace(_BREAK, b" " + _BREAK + b" ")
        self.texts, self.size = [], 0
        words = joined.split()
        place = {_BREAK: 0}
        ids = np.array([place.setdefault(w, len(place)) for w in words], dtype=np.int64)
        n = self.length
        count = max(0, len(ids) - n + 1)
        whole = np.ones(count, dtype=bool)
        for k in range(n):
            whole &= ids[k : k + count] > 0
        if self.bitmap is not None and count:
            of_word = word_hashes(place)
            likely = _in_bitmap(self.bitmap, run_hashes(of_word[ids], n - 1, xxh64_intdigest(self.language)))
            whole &= likely[:-1] & likely[1:]
        at = np.flatnonzero(whole)
        keys = ids[at]
        for k in range(1, n):
            # Numbering the phrases so far keeps the next key within 64 bits.
            keys = np.unique(keys, return_inverse=True)[1] * len(place) + ids[at + k]
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        vocabulary = pa.array(list(place), type=pa.binary())
        columns = [vocabulary.take(pa.array(ids[at[first] + k])) for k in range(n)]
        phrases = columns[0] if n == 1 else pc.binary_join_element_wise(*columns, b" ")
        return phrases.cast(pa.string()), counts


def phrase_counts(docs: DataFrame, length: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, f)`` for the phrases of ``length`` words in ``(lang, text)`` rows.

    With ``bitmap``, phrases with a part that is surely not frequent are left out.
    """
    schema = "lang string, phrase string, f long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        counters: dict[str, _Counter] = {}

        def flushed(counter: _Counter):
            phrases, counts = counter.counted()
            return table_of([pa.repeat(counter.language, len(counts)), phrases, counts], arrow)

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(start, BATCH_ROWS)
                for language, text in zip(some.column(0).to_pylist(), texts_of(some.column(1)), strict=True):
                    if language not in counters:
                        counters[language] = _Counter(language, length, shared.value)
                    counters[language].add(text)
                # A word takes about six bytes; all languages together stay within the chunk.
                if sum(c.size for c in counters.values()) > 6 * CHUNK_WORDS:
                    yield from map(flushed, counters.values())
                    counters.clear()
        yield from map(flushed, counters.values())

    return docs.mapInArrow(run, schema).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def likely_bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """The bitmap of ``(lang, phrase)`` rows; its size does not depend on their number."""

    def run(batch: pa.RecordBatch):
        hashes = [
            run_hashes(word_hashes(phrase.split(b" ")), length, xxh64_intdigest(language))[0]
            for language, phrase in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True)
        ]
        places = np.array(hashes, dtype=np.uint64) & np.uint64(BITMAP_BITS - 1)
        return [(places >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (places & np.uint64(63))).view(np.int64)]

    slots = map_batches(phrases.select("lang", "phrase"), run, "slot long, bits long")
    merged = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.uint64)
    bitmap[merged.column(0).to_numpy()] = merged.column(1).to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, phrase, f)`` for phrases found ``min_count`` times or more, and ``(lang, n)``, all words."""
    levels, bitmap, totals = [], None, None
    for length in range(1, max_words + 1):
        counts = phrase_counts(docs, length, bitmap)
        if length == 1:
            counts = materialize(counts, "word-counts")
            totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
        level = materialize(counts.where(F.col("f") >= min_count), f"phrases-{length}")
        levels.append(level.select("lang", F.lit(length).alias("words"), "phrase", "f"))
        if length < max_words:
            bitmap = likely_bitmap(level, length)
    return reduce(DataFrame.unionByName, levels), totals


def _merged(stream: DataFrame, counts: DataFrame, part: str, f: str) -> DataFrame:
    """``stream`` with the count ``f`` of the phrase in its column ``part``, by merging sorted streams."""
    named = counts.select(F.col("lang"), F.col("phrase").alias(part), F.col("f").alias(f))
    return stream.join(named.hint("merge"), ["lang", part])


def collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its parts at the
    worst cut, ``n`` all words of the language, and ``score`` is ``a*a/(l*r)``
    in whole millionths. A phrase goes if a longer frequent one that contains
    it has at least ``contained_percent`` of its count.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = frequent_phrases(texts, max_words, min_count)
    parts = F.split("phrase", " ")
    exact = "decimal(16,0)"
    scored = None
    for words in range(2, max_words + 1):
        cuts = counts.where(F.col("words") == words)
        for k in range(1, words):
            cut = cuts.select("lang", "phrase", F.array_join(F.slice(parts, 1, k), " ").alias("first"),
                              F.array_join(F.slice(parts, k + 1, words), " ").alias("rest"), F.col("f").alias("a"))
            known = _merged(_merged(cut, counts, "first", "l"), counts, "rest", "r")
            rows = known.select("lang", F.lit(words).alias("words"), "phrase", "a", F.lit(k).alias("k"), "l", "r")
            scored = rows if scored is None else scored.unionByName(rows)
    scored = scored.withColumn(
        "score",
        F.expr(f"1000000 * cast(a as {exact}) * cast(a as {exact}) div (cast(l as {exact}) * cast(r as {exact}))"),
    )
    worst = scored.groupBy("lang", "words", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )

    # Every longer phrase names all shorter ones that lie inside it.
    inside = None
    for shorter in range(2, max_words):
        for longer in range(shorter + 1, max_words + 1):
            for start in range(longer - shorter + 1):
                rows = counts.where(F.col("words") == longer).select(
                    "lang", F.array_join(F.slice(parts, start + 1, shorter), " ").alias("phrase"), F.col("f").alias("more")
                )
                inside = rows if inside is None else inside.unionByName(rows)
    if inside is not None:
        most = inside.groupBy("lang", "phrase").agg(F.max("more").alias("more"))
        worst = worst.join(most.hint("merge"), ["lang", "phrase"], "left").where(
            F.col("more").isNull() | (100 * F.col("more") < contained_percent * F.col("a"))
        )

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    near = worst.withColumn("part", part).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    )
    ranked = near.where(F.col("place") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    )
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
