"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from pricelens.llm import (
    components,
    line_labels,
    mixing,
    quality_ranker,
    secret_ledger,
    sentence_spans,
    simhash,
    templates,
    token_counts,
    token_store,
)

SCHEMA = "doc_id long, text string, source string, score string, known boolean, start int"
RNG = random.Random(7)
WORDS = [f"{a}{b}{c}" for a in "bdkm" for b in ("an", "or", "ul") for c in ("ta", "ne", "si", "q")]


def prose(words: int) -> str:
    text = " ".join(RNG.choice(WORDS) + ("." if RNG.random() < 0.1 else "") for _ in range(words))
    return text.replace(". ", ".\n", words // 60)


PASSAGE = prose(60)
#: Odd texts on purpose: missing, empty, white space, accents, copies, and one very long text.
TEXTS = [
    None, "", " \n\t ", prose(80), prose(90), PASSAGE, PASSAGE, f"{prose(30)} {PASSAGE} {prose(20)}",
    "a" * 450, "héé " * 60, prose(3), f"{prose(40)}. {PASSAGE}", "x\n  y \n z  ", prose(12_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "own", None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_token_store_round_trip_and_random_access(spark, docs, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain, path, at = Tokenizer.from_file(tokenizer), str(tmp_path / "store"), 0
    token_store.write_store(docs, path, tokenizer, end_id=2)
    stored, got = by_id(spark.read.parquet(path)), by_id(token_store.read_back(spark, path))
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens) == (at, len(ids))
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        levels = tuple([bytes(x) for x in stored[i][c]] for c in ("chunks", "bitmaps", "ranks"))
        assert all(token_store.token_at(levels, k) == ids[k] for k in range(0, len(ids), 97))
        at += len(ids)


def test_length_sums(docs, tokenizer):
    lengths = token_counts.token_lengths(docs, tokenizer)
    values = np.array([r.length for r in lengths.collect()])
    sums = token_counts.suffix_sums(token_counts.length_histogram(lengths))
    for r in sums.collect():
        long = values >= r.length
        assert (r.documents_from, r.tokens_from) == (long.sum(), values[long].sum())
        assert r.truncated_tokens == np.minimum(values, r.length).sum()
    total, middle = sums.agg(token_counts.truncated_total(50), token_counts.length_quantile(0.5)).first()
    assert total == np.minimum(values, 50).sum() and middle == np.sort(values)[(len(values) + 1) // 2 - 1]


def test_simhash_groups_reach_along_chains(spark):
    prints = [0, 3, 15, 63 << 40, (63 << 40) | 1, -1]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = {frozenset(r) for r in simhash.linked_prints(table, 2).collect()}
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert links == expected


def test_looking_up_near_fingerprints_broadcasts_nothing(spark):
    links = simhash.linked_prints(spark.range(1000).toDF("print"), 2)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_steps_towards_components_broadcast_no_links(spark):
    links = [spark.range(1000).selectExpr("id as node", "id div 2 as other")] * 2
    assert "Broadcast" not in components._towards_least(*links)._jdf.queryExecution().executedPlan().toString()


def test_simhash_groups_copies(docs):
    got = by_id(simhash.duplicate_groups(docs))
    assert got[0].fingerprint == "0" * 16 and got[2].component_id == 0
    assert (got[5].component_id, got[6].component_id) == (5, 5) and got[3].component_id == 3


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(chain, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_secrets_and_unseen_pairs(spark, tmp_path):
    # Credentials made up for the test.
    texts = ["é password=abcdef1 token=token:abcdefgh", "AKIA" + "Z9" * 8 + " " + "ab12" * 6, "secret=abc", None]
    versions = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    secret_ledger.read_ledger(spark, None).write.parquet(ledger)
    first = by_id(secret_ledger.scan_secrets(versions, ledger))
    # The second "token" is taken as the value of the first, and is too short for one.
    assert [tuple(f) for f in first[4].findings] == [("assign", 2, 18)]
    assert [f.kind for f in first[1].findings] == ["access", "hex"] and not first[2].findings and not first[3].findings
    seen = secret_ledger.read_ledger(spark, ledger)
    assert seen.count() == 3 * len(secret_ledger.RULES)
    assert secret_ledger.scan_unseen(versions, seen).isEmpty()
    newer = (secret_ledger.Rule("hex", 2, "[0-9a-f]{8,}"),)
    assert secret_ledger.scan_unseen(versions, seen, newer).count() == 3
    assert by_id(secret_ledger.scan_secrets(versions, ledger)) == first


def test_secrets_equal_a_plain_search(spark):
    # Credentials made up for the test.
    alphabet = ["secret", "Token", "api_key", "=", ": ", '"', " ", "é", "AKIA", "ABCD1234", "ab12cd34", "ef56", "x.y-z", "\n"]
    texts = ["".join(RNG.choices(alphabet, k=n)) for n in (5, 50, 500, 5_000)] * 2
    found = by_id(secret_ledger.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        wanted = sorted(
            (m.start(), rank, rule.kind, m.end())
            for rank, rule in enumerate(secret_ledger.RULES)
            for m in re.finditer(rule.pattern, text)
            if len(m[rule.value_group]) >= rule.min_length
        )
        assert [tuple(f) for f in found[i].findings] == [(kind, start, end) for start, _, kind, end in wanted]


def test_changed_numbers_and_names_are_found(spark):
    item = "Yesterday Anna bought 12 apples for 30 dollars and gave 12 of them to her oldest brother Tom."
    changed = item.replace("12", "45").replace("30", "99").replace("Anna", "Maria").replace("dollars", "euros")
    mixed_up = "Yesterday Anna bought 12 apples for 30 dollars and gave 17 of them away"
    rows = [(1, f"so {item} and on"), (2, changed), (3, prose(50)), (4, None), (None, item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id int, text string")
    got = by_id(templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench))
    assert {(i, r.item_id, r.verbatim) for i, r in got.items()} == {(1, 7, True), (2, 7, False)}
    clash = spark.createDataFrame([(5, mixed_up)], "doc_id long, text string")
    assert templates.contaminated(clash, bench).isEmpty()


def test_a_usual_opening_is_no_leak(spark):
    item = "What is the sum of 12, 13, 14, 15, 16, 17, 18, 19, 20 and 21?"
    changed = "What is the sum of 32, 33, 34, 35, 36, 37, 38, 39, 40 and 41?"
    other = "How many apples does Tom have if he buys 3 bags of 12 apples each?"
    rows = [(1, "Tell me, what is the sum of 3 and 4?"), (2, f"First. {item} Then."), (3, changed.replace("32", "5")),
            (4, "How many apples does Ann have if he buys 7 bags of 15 apples each?"), (5, "How many apples does it take?")]
    bench = spark.createDataFrame([(7, item), (8, other)], "item_id int, text string")
    got = templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 7), (4, 8)}


@pytest.mark.parametrize(("share", "length"), [(0.1, 1), (0.3, 3), (0.7, 7), (0.95, 10), (1.0, 10)])
def test_length_quantiles_are_exact(spark, share, length):
    sums = token_counts.suffix_sums(token_counts.length_histogram(spark.range(1, 11).toDF("length")))
    assert sums.agg(token_counts.length_quantile(share)).first()[0] == length


def test_items_without_a_telling_template_are_found_word_for_word(spark):
    items = ["WHICH RIVER FLOWS THROUGH THE OLD TOWN", "The Old Man And The Sea By Night", "3 5 8 13 21 34 55"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = [(i, f"we read: {t} and went on") for i, t in enumerate(items)] + [(8, "4 6 9 14 22 35 56"), (9, "ANY OTHER WORDS IN CAPITALS GO HERE")]
    got = templates.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in got) == [(0, 0, True), (1, 1, True), (2, 2, True)]


def test_a_large_benchmark_is_held_one_block_at_a_time(spark, monkeypatch):
    steps, scan, store = [], templates._window_rows, templates.materialize
    monkeypatch.setattr(templates, "MAX_WINDOWS", 15)
    monkeypatch.setattr(templates, "_window_rows", lambda *a: steps.append("scan") or scan(*a))
    monkeypatch.setattr(templates, "materialize", lambda *a: steps.append("store") or store(*a))
    text = " ".join(WORDS[:25])
    docs = spark.createDataFrame([(1, f"so {text} and on"), (2, "other words")], "doc_id long, text string")
    got = templates.contaminated(docs, spark.createDataFrame([(7, text)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id, r.share) for r in got] == [(1, 7, 1.0)]
    assert len(steps) > 4 and steps == ["scan", "store"] * (len(steps) // 2)


def test_later_copies_of_passages_lose_their_sentences(spark):
    passage = "One two three four five six seven. Eight nine ten eleven twelve. Thirteen fourteen fifteen sixteen seventeen."
    rows = [(1, f"Start here. {passage}"), (2, f"Other words. {passage} The end."), (3, "Yes. No."), (4, "Yes. No."), (5, None)]
    got = by_id(sentence_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r.n_removed, r.text) for i, r in got.items()} == {2: (3, "Other words. The end.")}


@pytest.mark.parametrize(
    "passage",
    [
        "one sentence of more than ten words that is the whole text",
        " ".join(f"word{k}" for k in range(300)),
        "他昨天在城里买了三本新书。今天早上他把书送给了朋友。",
        "".join(chr(0x0E01 + k * k % 43) + chr(0x0E01 + k // 7) for k in range(200)),
        '"We left the old house early today." (Nobody had seen us go.) "It rained all day."',
        "One two three four five. Six seven eight nine ten. The end now.",
        "x" * 1_200,
    ],
)
def test_later_copies_go_whatever_ends_their_sentences(spark, passage):
    got = by_id(sentence_spans.without_repeats(spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")))
    assert {i: r.text for i, r in got.items()} == {2: ""}


def test_rows_that_share_an_id_keep_their_own_sentences(spark):
    copied, own = (" ".join(f"{name}{k}" for k in range(30)) for name in ("copied", "own"))
    rows = [(1, copied), (2, copied), (2, own), (2, own), (3, own[:60])]
    got = sentence_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in got] == [(2, "")]


def test_short_common_remarks_stay(spark):
    remark = "Thank you all for reading. See you here again next week."
    rows = [(i, f"Here is text number {i} of mine. {remark}") for i in range(3)] + [(7, remark), (8, remark)]
    got = by_id(sentence_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert set(got) == {8}


def test_passages_inside_endless_sentences_are_found(spark):
    # Text without punctuation, made up for the test.
    shared = [f"shared{k}" for k in range(100)]
    rows = [(i, " ".join([f"own{i}x{k}" for k in range(50)] + shared + [f"end{i}x{k}" for k in range(50)])) for i in (1, 2)]
    got = by_id(sentence_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert set(got) == {2}
    left = got[2].text.split()
    assert [w for w in left if w not in shared] == [w for w in rows[1][1].split() if w not in shared]
    assert len(left) <= 100 + 2 * sentence_spans.CUT_WORDS


def test_mix_keeps_every_document_and_the_limit(docs):
    mixed = mixing.mix(docs, max_repeats=2.0)
    assert {r.doc_id for r in mixed.collect()} == set(range(len(TEXTS)))


def test_exponent_meets_its_target(spark):
    shares = np.array([0.7, 0.2, 0.1])
    totals = spark.createDataFrame([(int(1000 * x),) for x in shares] + [(0,)], "total long")

    def weights(exponent):
        return shares**exponent / (shares**exponent).sum()

    passes = weights(mixing.find_exponent(totals, max_repeats=2.0)) / shares
    assert passes.max() / passes.min() == pytest.approx(2.0)
    found = weights(mixing.find_exponent(totals, target_entropy=1.0))
    assert -(found * np.log(found)).sum() == pytest.approx(1.0)


def test_every_stretch_of_the_mix_holds_the_sources_by_weight(spark):
    source = {0: "rare", 1: "some"}
    rows = [(i, "one two three", source.get(0 if i % 100 == 0 else 1 if i % 10 == 0 else 2)) for i in range(20_000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=3.0)
    order = [r.source for r in mixed.orderBy("mix_order").select("source").collect()]
    tenth = len(order) // 10
    assert order.count("rare") == 600  # 200 documents, three passes
    for name in ("rare", "some", None):
        share = order.count(name) / 10
        for start in range(0, 10 * tenth, tenth):
            # Five standard deviations of a random order; an even one stays well within.
            assert abs(order[start : start + tenth].count(name) - share) <= 5 * share**0.5


def test_sources_without_tokens_pass_once(spark):
    rows = [(1, None, "none"), (2, "", "none"), (3, "a b", "some"), (4, "", "some"), (5, "a", None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.0).collect()
    assert sorted(r.doc_id for r in mixed) == [1, 2, 3, 4, 5] and all(0 <= r.mix_order <= 1 for r in mixed)


def test_any_number_of_sources_mixes(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "'a b' as text", "cast(id div 2 as string) as source", "1 as mix_order")
    mixed = mixing.mix(rows, max_repeats=2.0)
    assert mixed.count() == mixed.select("doc_id").distinct().count() == 30_000


def test_mix_spends_its_budget(spark):
    rows = [(i, "one two three", None if i % 5 else "rare") for i in range(6_000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=1.0, budget=9_000)
    taken = [r.doc_id for r in mixed.collect()]
    # Shares stay as they are, and each source goes over its budget by less than one document.
    assert len(taken) == len(set(taken)) == 3_000 and sum(i % 5 == 0 for i in taken) == 600


def test_line_statistics_and_verdicts(docs):
    got = by_id(line_labels.label_lines(docs, line_labels.UNTRAINED))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
    assert got[9].n_repeat_words == 60 and got[9].base_failed and not got[9].kept and got[3].kept and not got[0].kept


def test_viterbi_equals_trying_all_labellings():
    rng = np.random.default_rng(3)
    field = line_labels.LineField(rng.normal(size=line_labels.FEATURES), rng.normal(size=(2, 2)))
    x = rng.normal(size=(7, line_labels.FEATURES))
    score = lambda y: sum(s for s, k in zip(x @ field.weights, y) if k) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
    best = max(([n >> k & 1 for k in range(7)] for n in range(128)), key=score)
    assert field.decode(x).tolist() == best


def test_ranking_on_held_out_documents(spark):
    good = [(i, prose(60)) for i in range(0, 200, 2)]
    junk = [(i, prose(60).replace(" ", "### ").upper()) for i in range(1, 200, 2)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    got = by_id(quality_ranker.score_documents(docs, quality_ranker.fit_ranker(docs, labels)))
    assert np.mean([got[i].predicted == 1 - i % 2 for i in range(100, 200)]) > 0.95


def test_ranking_is_fitted_on_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.random((300, len(quality_ranker.features_of(b""))))
    good = x[:, 3] + x[:, 7] + 0.5 * rng.normal(size=300) > 0.6
    rows = spark.createDataFrame([(r.tolist(), bool(g)) for r, g in zip(x, good)], "features array<double>, good boolean")
    ranker = quality_ranker.fit_pairs(rows.repartition(3), l2=1e-4)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    pairs = (z[good][:, None] - z[~good][None]).reshape(-1, z.shape[1])
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ ranker.weights))) / len(pairs) - 1e-4 * ranker.weights
    assert np.abs(slope).max() < 1e-3 and np.abs(ranker.weights).max() > 0.5
    assert np.mean(z @ ranker.weights < ranker.cut) == pytest.approx(1 - good.mean(), abs=0.01)
