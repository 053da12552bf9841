"""Collocations against a plain count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricelens.llm import phrases


def counted(rows, max_words, min_count, top):
    """The wanted rows, from counts of every phrase in exact whole numbers."""
    f, n, more, found = Counter(), Counter(), {}, {}
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in range(1, max_words + 1):
                f.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}
    for (lang, words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = lang, words[i : i + k]
                more[part] = max(more.get(part, 0), a)
    for (lang, words), a in frequent.items():
        if 100 * more.get((lang, words), 0) >= 50 * a:
            continue
        cuts = [(f[lang, words[:k]], f[lang, words[k:]], k) for k in range(1, len(words))]
        score, _, left, rest = min((10**6 * a * a // (x * y), k, x, y) for x, y, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, rest))
    return {
        (lang, rank, p.decode(), -a, x, y, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, x, y) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 300)  # several chunks and languages per task
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "É", "é", "x\xa0y", "\x00", "中", "a-b"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "? "]
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))))
        for _ in range(150)
    ] + [("en", None), ("fr", ""), ("en", "new york city " * 30)] + [("de", "in the end")] * 12
    docs = spark.createDataFrame([(lang, t, "own") for lang, t in rows], "lang string, text string, phrase string")
    got = phrases.collocations(docs.repartition(3), max_words=max_words, top=40)
    assert {tuple(r) for r in got.collect()} == counted(rows, max_words, 10, 40)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
