"""Benchmark questions found in documents even when their numbers, names or units were changed.

Texts are compared as templates: numbers, names and units become typed
placeholders, all other words lose case and outer punctuation. Windows of
template words are hash-joined between benchmark and documents. A document
holds an item when enough of the item's windows occur in it and its slots are
consistent: along one alignment, equal values of the item must have become
equal values in the document. The windows found must also cover enough of the
item's words: a usual opening such as "what is the sum of" may hold all telling
windows of an item that is mostly numbers. Such an item is found only with its
own numbers.

Templates say little about items in capitals or title case, or made mostly of
numbers. So windows of the plain words, numbers included and in lower case, are
joined as well: a document also holds an item when enough of these occur in it.

Items with fewer than ``WINDOW`` words are too short to be told apart and are
never found. NULL texts hold nothing, rows with a NULL id are ignored, and
repeated rows of a document or an item count once.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricelens.llm.batches import map_batches, texts_of
from pricelens.session import materialize

#: Template words that are compared together.
WINDOW = 5

#: Words of a window that must be words, not placeholders.
MIN_LITERALS = 3

#: Share of an item's windows a document must hold, and of its words that they must cover.
MIN_SHARE = 0.5

#: Benchmark windows sent to the tasks at once (8 bytes each); a larger benchmark takes several passes.
MAX_WINDOWS = 4_000_000

#: Units of measure and money.
UNITS = frozenset(
    b"mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hrs day days week weeks month months year years "
    b"second seconds minute minutes hour hours meter meters metre metres kilometers kilometres miles inches feet "
    b"grams kilograms pounds ounces liters litres gallons degrees percent % $ \xe2\x82\xac \xc2\xa3 dollars cents euros "
    b"mph kph km/h m/s w kw kwh v a hz khz mhz ghz kb mb gb tb".split()
)

_NUMBER = re.compile(rb"[-+$]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
_OUTER = b".,;:!?\"'()[]{}<>*_`"
_ENDS = (b".", b"!", b"?")

#: Template words for the placeholders; other words are even numbers above them, and plain words odd ones.
NUMBER, UNIT, NAME = 1, 3, 5

#: A word's hash in the upper bits; whether it is a number or a unit, starts with a capital, and ends a sentence.
_IS_NUMBER, _IS_UNIT, _CAPITAL, _END = 8, 4, 2, 1


class _Words(dict):
    """Codes of words, worked out once per worker."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_OUTER) or word
        lower = core.lower()
        kind = _IS_NUMBER if _NUMBER.fullmatch(core) else _IS_UNIT if lower in UNITS else 0
        first = core.decode(errors="replace")[:1]
        capital = not kind and first.isupper()
        ends = word.rstrip(b"\"')]").endswith(_ENDS)
        self[word] = value = xxh3_64_intdigest(lower) >> 4 << 4 | kind | capital * _CAPITAL | ends * _END
        return value


_WORDS = _Words()
_MAX_WORDS = 200_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def template(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The template word and the plain word of every word. A capital inside a sentence makes a name."""
    if len(_WORDS) > _MAX_WORDS:
        _WORDS.clear()
    codes = np.fromiter(map(_WORDS.__getitem__, words), dtype=np.uint64, count=len(words))
    plain = (codes >> np.uint64(4)) * np.uint64(2) + np.uint64(9)
    named = codes & np.uint64(_CAPITAL) > 0
    named[:1] = False
    named[1:] &= codes[:-1] & np.uint64(_END) == 0
    typed = plain - np.uint64(1)
    typed[named] = NAME
    typed[codes & np.uint64(_IS_NUMBER) > 0] = NUMBER
    typed[codes & np.uint64(_IS_UNIT) > 0] = UNIT
    return typed, plain


def _hashes(codes: np.ndarray) -> np.ndarray:
    """The hash of every window."""
    n = max(0, len(codes) - WINDOW + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        hashes = (hashes ^ codes[k : k + n]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of the template windows with enough literal words, the template, and hashes of all plain windows."""
    codes, plain = template(words)
    hashes = _hashes(codes)
    literals = np.zeros(len(hashes), dtype=np.int64)
    for k in range(WINDOW):
        literals += codes[k : k + len(hashes)] > NAME
    starts = np.flatnonzero(literals >= MIN_LITERALS)
    return hashes[starts], starts, codes, _hashes(plain)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _window_rows(texts: DataFrame, id_col: str, text_col: str, known: np.ndarray | None) -> DataFrame:
    """``(hash, id, start, slots, plain)`` of the windows, of those in the sorted array ``known`` if given.

    ``slots`` are the values behind a window's placeholders; plain windows have
    none. With ``known``, a text has each plain window once.
    """

    def run(batch: pa.RecordBatch):
        rows: list[tuple] = []
        for owner, text in enumerate(texts_of(batch.column(1))):
            words = text.split()
            hashes, starts, codes, plain = windows(words)
            places = np.arange(len(plain))
            if known is not None:
                hit = _among(hashes, known)
                hashes, starts = hashes[hit], starts[hit]
                plain, places = np.unique(plain[_among(plain, known)], return_index=True)
            for value, start in zip(hashes.view(np.int64).tolist(), starts.tolist(), strict=True):
                slots = [
                    words[k].strip(_OUTER).decode(errors="replace")
                    for k in range(start, start + WINDOW)
                    if codes[k] <= NAME
                ]
                rows.append((value, owner, start, slots, False))
            rows += [(v, owner, k, [], True) for v, k in zip(plain.view(np.int64).tolist(), places.tolist(), strict=True)]
        hashes, owners, starts, slots, kinds = zip(*rows, strict=True) if rows else ((), (), (), (), ())
        return [hashes, batch.column(0).take(pa.array(owners, pa.int64())), starts, slots, kinds]

    kind = texts.schema[id_col].dataType.simpleString()
    return map_batches(
        texts.where(F.col(id_col).isNotNull()).select(id_col, text_col),
        run,
        f"hash long, id {kind}, start int, slots array<string>, plain boolean",
    )


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(id, item, windows_found, share, verbatim)`` for every document that holds a benchmark item.

    ``verbatim`` is false where a number, name or unit was changed. The figures
    are those of the template windows, or of the plain ones if only these show the item.
    """
    items = materialize(_window_rows(benchmark, item_id_col, item_text_col, None).distinct(), "items")
    sizes = items.groupBy(F.col("id").alias("item"), "plain").agg(F.count_distinct("start").alias("windows"))
    lengths = items.where("plain").groupBy(F.col("id").alias("item")).agg((F.max("start") + WINDOW).alias("words"))
    distinct = items.select("hash").distinct()
    passes = 1 + distinct.count() // MAX_WINDOWS
    blocks = (
        distinct.where(F.pmod("hash", F.lit(passes)) == k).toPandas()["hash"].to_numpy(dtype=np.int64)
        for k in range(passes)
    )
    # Each pass is stored before the next block is fetched, so only one block is held at a time.
    found = reduce(
        DataFrame.unionByName,
        (materialize(_window_rows(docs, id_col, text_col, np.sort(block.view(np.uint64))), "windows") for block in blocks),
    )
    of_items = items.select("hash", "plain", F.col("id").alias("item"), F.col("start").alias("item_start"), F.col("slots").alias("item_slots"))
    aligned = (
        found.drop("plain")
        .join(of_items, "hash")
        .withColumn("shift", F.when(~F.col("plain"), F.col("start") - F.col("item_start")))
        .select("id", "item", "plain", "shift", "item_start", F.arrays_zip("item_slots", "slots").alias("slots"))
    )
    # One alignment holds each window of the item at most once, so these sets stay small.
    # Plain windows have no values to compare, so all of them count as one alignment.
    alignments = aligned.groupBy("id", "item", "plain", "shift").agg(
        F.collect_set("item_start").alias("starts"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    values = F.array_distinct(F.transform("slots", lambda s: s["item_slots"]))
    consistent = alignments.where(F.size("slots") == F.size(values)).withColumn(
        "same", F.forall("slots", lambda s: s["item_slots"] == s["slots"])
    )
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + WINDOW - 1))))
    return (
        consistent.select("id", "item", "plain", "same", F.explode("starts").alias("start"))
        .groupBy("id", "item", "plain")
        .agg(F.collect_set("start").alias("starts"), F.every("same").alias("verbatim"))
        .join(sizes, ["item", "plain"])
        .join(lengths, "item")
        .withColumn("windows_found", F.size("starts").cast("long"))
        .withColumn("share", F.col("windows_found") / F.col("windows"))
        .where((F.col("share") >= MIN_SHARE) & (F.size(covered) >= MIN_SHARE * F.col("words")))
        .withColumn("verbatim", F.col("verbatim") & (~F.col("plain") | (F.col("share") == 1)))
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col))
        .agg(F.min_by(F.struct("windows_found", "share", "verbatim"), "plain").alias("best"))
        .select(id_col, item_id_col, "best.*")
    )
