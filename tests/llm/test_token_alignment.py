"""Token alignment against a plain walk over every text, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import token_alignment
from pricelens.llm.token_alignment import B_BITS, Aligner
from pricelens.llm.tokenizing import Encoder

#: Pieces that stress white space, marks, scripts and the strings of special tokens.
PIECES = [
    "a", "The", " ", " ", " ", "  ", "\n", "\n\n", "\t", ".", ",", "...", "'s", "é", "中", "1", "²", "_", "\xa0", "　",
    "<|endoftext|>", "<s>", "\x1c", "\x00", "́", "-", "\r\n", "ther", "tion", "▁", "un", "word",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(25))) for _ in range(3000)]
    return [*odd, "", " ", "\n", " a", "a ", "\ta", "word, word.\nThe word"]


@pytest.mark.parametrize("specials", [True, False])
def test_encoder_equals_the_library(paths, texts, specials):
    plain = Tokenizer.from_file(paths[0])
    plain.encode_special_tokens = not specials
    encoder = Encoder(paths[0], specials)
    for _ in range(3):  # words are remembered from their second sighting on
        for start in range(0, len(texts), 700):
            some = texts[start : start + 700]
            wanted = [np.array(e.ids, dtype="<u4").tobytes() for e in plain.encode_batch(some, add_special_tokens=False)]
            assert encoder.encode(some) == wanted


def walked(tools: Aligner, text: str | None):
    """Groups and links of one text, byte by byte; None without tokens."""
    if not text:
        return None
    whole = (" " + text).encode()
    a, b = tools.a.tokenizer.encode(" " + text, add_special_tokens=False).ids, tools.b.encode(text)
    if b"".join(tools.bytes_a[i] for i in a) != whole or b"".join(tools.bytes_b[i] for i in b) != whole:
        return None
    groups, left, right = [], [], []
    at_a = at_b = 0
    a, b = [(i, len(tools.bytes_a[i])) for i in a], [(i, len(tools.bytes_b[i])) for i in b]
    while a or b:
        if at_a <= at_b:
            i, size = a.pop(0)
            left.append(i)
            at_a += size
        else:
            i, size = b.pop(0)
            right.append(i)
            at_b += size
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_words_align_like_whole_texts(paths, texts):
    tools = Aligner(*paths)
    for start in range(0, len(texts), 700):
        some = texts[start : start + 700]
        for text, found in zip(some, tools.align(some), strict=True):
            groups = walked(tools, text)
            assert (found is None) == (groups is None), text
            if groups is not None:
                links = sorted((i << B_BITS) | j for x, y in groups for i in x for j in y)
                assert sorted(np.frombuffer(found[1], dtype="<i4").tolist()) == links
                assert found[2:] == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))


@pytest.mark.parametrize("block_pairs", [4_000_000, 40])
def test_counts_come_back_to_every_document(spark, paths, texts, block_pairs):
    tools = Aligner(*paths)
    rows = [(k // 2, t, 0) for k, t in enumerate([*texts[:150], None, *["the unthinkable word"] * 4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int").repartition(3)
    aligned = token_alignment.align_documents(docs, *paths)
    counts = token_alignment.pair_counts(aligned, *paths)
    got = token_alignment.with_link_sums(aligned, counts, block_pairs).collect()

    groups = [walked(tools, t) for _, t, _ in rows]
    links = [[(i, j) for x, y in g or [] for i in x for j in y] for g in groups]
    documents = Counter(pair for pairs in links for pair in set(pairs))
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    wanted = Counter()
    for (doc_id, _, _), g, pairs in zip(rows, groups, links, strict=True):
        digest = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g or [])
        wanted[
            doc_id, len(pairs), sum(documents[p] == best[p[0]] for p in pairs), sum(documents[p] for p in pairs),
            hashlib.sha256(digest.encode()).hexdigest() if g else "",
        ] += 1
    assert Counter((r.doc_id, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got) == wanted


def test_no_documents(spark, paths):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
