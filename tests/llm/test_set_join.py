"""The recursive similarity join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from pricelens.llm import set_join


def compared(texts, percent=80):
    """``(n_shingles, group)`` of every text from all pairs; groups are named by their least position."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + 4]) for i in range(len(words) - 3)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("small_node", [64, 2])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, small_node):
    monkeypatch.setattr(set_join, "SMALL_NODE", small_node)  # with 2, trees grow deep
    rng = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "one two", "One  Two", "one two three", "two one", "a b c d", "a b c d a b c d", "é É"]
    for family in range(6):
        base = [rng.choice(words) for _ in range(120)]
        for edits in (0, 0, 1, 2, 2, 3, 4, 5, 6, 8, 12)[: 5 + family]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # A chain: each text is similar to the next, the first and the last are not.
    chain = [rng.choice(words) for _ in range(150)]
    texts += [" ".join(chain[k : k + 100]) for k in range(0, 50, 7)]
    # A passage that many otherwise different texts share.
    texts += [" ".join([*base[:60], *(rng.choice(words) for _ in range(50))]) for _ in range(40)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, b"own") for i, t in enumerate(texts)], "doc_id long, text string, set_id binary")
    got = {r.doc_id: r for r in set_join.similar_documents(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, (size, group) in enumerate(compared(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (size, group, i == group), texts[i]


def test_repeated_and_missing_ids(spark):
    text = "one and the same text in several rows"
    rows = [(None, text), (5, text), (5, text), (3, text), (None, "alone without an id"), (None, None), (4, None)]
    got = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (4, 4, True), (5, 3, False), (5, 3, False),
    ]


def test_no_documents(spark):
    assert set_join.similar_documents(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_texts_and_failed_pairs_are_handled_once(spark, monkeypatch):
    """However deep the trees grow, no pair is compared twice and all texts are read a fixed number of times."""
    monkeypatch.setattr(set_join, "SMALL_NODE", 1)
    pairs, reads, store, texts_of_classes = [], [], set_join.materialize, set_join._Join._texts

    def stored(df, name):
        table = store(df, name)
        if name == "pairs":
            pairs.extend(map(tuple, table.collect()))
        return table

    def texts(join, wanted):
        reads.append(any("documents-" in f for f in join.texts.inputFiles()))
        return texts_of_classes(join, wanted)

    monkeypatch.setattr(set_join, "materialize", stored)
    monkeypatch.setattr(set_join._Join, "_texts", texts)
    rng = random.Random(5)
    # Texts that share most of a passage, but too little to be linked.
    passage = [f"w{k}" for k in range(90)]
    rows = [(i, " ".join([*passage, *(f"x{rng.randrange(10**6)}" for _ in range(40))])) for i in range(12)]
    docs = store(spark.createDataFrame(rows, "doc_id long, text string"), "documents")
    got = set_join.similar_documents(docs).collect()
    assert all(r.kept for r in got)
    assert pairs and len(pairs) == len(set(pairs))
    assert len(reads) > 3 >= sum(reads)
