"""Which tokens of two tokenizers cover the same text.

Tokenizer A is byte-level, tokenizer B a SentencePiece model. The places in a
text where tokens of both end cut it into groups; within a group every A token
is linked to every B token. The count of an id pair is the number of documents
that hold it linked.

Most groups are one A token and one B token of the same bytes. Such pairs are
found with an array from A ids to B ids and counted in vectors as long as the
vocabulary, one per task. Only the other pairs are shuffled. Their counts come
back to the documents in blocks of a fixed size, so no broadcast grows with
the corpus.

Both tokenizers treat the words of a text alike wherever they stand, so every
repeated word is aligned once per worker.

Texts that are NULL or empty have no tokens, nor have those that a tokenizer
does not give back byte for byte.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pricelens.llm.batches import map_batches, table_of
from pricelens.llm.tokenizing import MAX_PIECE, SAFE_SPACE, Encoder
from pricelens.session import materialize

#: Bits of the B id in a pair's code; the A id stands above them.
B_BITS = 15

#: A ids are below this; the vocabulary-length vectors have this size.
A_IDS = 1 << 16

#: Aligned words remembered per worker.
MAX_KNOWN = 300_000

#: Pair counts broadcast at once.
BLOCK_PAIRS = 4_000_000

#: Documents whose pairs are counted together before the shuffle.
_COUNTED_ROWS = 4096

_SEEN_SLOTS = 1 << 24


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns words under both tokenizers; holds the words seen so far.

    An aligned word is ``(groups, codes, n_a)``: its groups as ``a1,a2|b1;``
    text, the codes of its links, and its A tokens. ``bad`` holds the words of
    the current texts whose bytes a tokenizer does not give back.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a = Encoder(path_a, specials=False)
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = _byte_letters()
        self.bytes_a = [b""] * A_IDS
        for token, i in self.a.tokenizer.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
        ids_b = range(self.b.get_piece_size())
        if len(self.b) > 1 << B_BITS:
            raise ValueError(f"the B vocabulary has more than {1 << B_BITS} pieces")
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in ids_b)
        ]
        self.length_a = np.array([len(x) for x in self.bytes_a])
        self.length_b = np.array([len(x) for x in self.bytes_b])
        b_of = {x: i for i, x in reversed([*enumerate(self.bytes_b)]) if not self.b.is_byte(i)}
        self.same = np.array([(a << B_BITS) | b_of.get(x, 0) if x in b_of else -1 for a, x in enumerate(self.bytes_a)])
        # Every id as text with each of the marks that may follow it.
        self.marked = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(A_IDS)]
        self.marked_length = np.array([len(x) for x in self.marked])
        self.marks = {}
        for mark in ".,":
            (a,), b = self.a.whole([mark])[0].tolist(), self.b.piece_to_id(mark)
            if not any(re.search(rf"[^\W\d_]\{mark}", self.b.id_to_piece(i)) for i in ids_b):
                self.marks[mark] = (b"%d|%d;" % (a, b), np.array([(a << B_BITS) | b], dtype="<i4").tobytes())
        self.known: dict[str, tuple[bytes, bytes, int]] = {}
        self.bad: set[str] = set()
        self.seen = np.zeros(_SEEN_SLOTS, dtype=bool)

    def _encoded(self, words: list[str]) -> tuple[list[str], list[bytes], list[list[int]]]:
        """The words, their A ids and their B ids.

        Ordinary words stand after a space; others bring their white space along.
        """
        plain = [w for w in words if not w[0].isspace()]
        lines = [w for w in words if w[0] == "\n"]
        parts = [w for w in words if w[0] == " "]
        in_a = self.a.spaced(plain) + [x.tobytes() for x in self.a.whole(lines + parts)]
        in_b = self.b.encode(plain + lines + [p[1:] for p in parts], num_threads=1)
        # The model puts a space before everything; before a line break it is a piece of its own.
        first = len(plain)
        in_b[first : first + len(lines)] = [ids[1:] for ids in in_b[first : first + len(lines)]]
        return plain + lines + parts, in_a, in_b

    def _gives_back(self, words: list[str], a: np.ndarray, b: list[int]) -> bool:
        """Whether the tokens of some words have exactly the words' bytes."""
        text = "".join([w if w[0].isspace() else " " + w for w in words]).encode()
        tokens_a = b"".join(map(self.bytes_a.__getitem__, a.tolist()))
        return tokens_a == text == b"".join(map(self.bytes_b.__getitem__, b))

    def _learn(self, new: set[str]) -> list[str]:
        """Align new words; the words added, stems included.

        Where neither tokenizer joins a last comma or full stop to a letter
        before it, such a word has the groups of its stem and that of the mark.
        """
        ended = [w for w in new if w[-1] in self.marks and w[-2:-1].isalpha()]
        missing = list(new.difference(ended).union([w[:-1] for w in ended]).difference(self.known))
        self._learn_whole(missing)
        self.bad.update([w for w in ended if w[:-1] in self.bad])
        for word in ended:
            if word not in self.bad:
                groups, codes, n_a = self.known[word[:-1]]
                mark_groups, mark_codes = self.marks[word[-1]]
                self.known[word] = (groups + mark_groups, codes + mark_codes, n_a + 1)
        return [w for w in [*missing, *ended] if w not in self.bad]

    def _learn_whole(self, words: list[str]) -> None:
        """Align words all in one go: each starts and ends a group."""
        if not words:
            return
        words, in_a, in_b = self._encoded(words)
        a, b = np.frombuffer(b"".join(in_a), dtype="<u4"), list(chain.from_iterable(in_b))
        if not self._gives_back(words, a, b):
            rows = zip(words, in_a, in_b, strict=True)
            fine = [r for r in rows if self._gives_back([r[0]], np.frombuffer(r[1], dtype="<u4"), r[2])]
            self.bad.update(set(words).difference([r[0] for r in fine]))
            if not fine:
                return
            words, in_a, in_b = zip(*fine, strict=True)
            a, b = np.frombuffer(b"".join(in_a), dtype="<u4"), list(chain.from_iterable(in_b))
        a, b = a.astype(np.int64), np.array(b, dtype=np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        size_b = np.bincount(group_b, minlength=len(ends))

        links = size_b[group_a]
        first_b = (np.cumsum(size_b) - size_b)[group_a]
        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        codes = ((np.repeat(a, links) << B_BITS) | b[np.repeat(first_b, links) + within]).astype("<i4").tobytes()

        last_a = np.diff(group_a, append=len(ends)) > 0
        last_b = np.diff(group_b, append=len(ends)) > 0
        marks = np.concatenate([a + A_IDS * last_a, b + 2 * A_IDS * last_b])
        marks = marks[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")]
        text = b"".join(map(self.marked.__getitem__, marks.tolist()))

        n_a, n_b = np.array([len(x) // 4 for x in in_a]), np.array([len(x) for x in in_b])
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        cut_text = np.cumsum(self.marked_length[marks])[to_a + to_b - 1].tolist()
        cut_codes = (4 * np.cumsum(links)[to_a - 1]).tolist()
        spans = zip([0, *cut_text[:-1]], cut_text, [0, *cut_codes[:-1]], cut_codes, n_a.tolist(), strict=True)
        self.known.update(zip(words, [(text[i:j], codes[k:m], n) for i, j, k, m, n in spans], strict=True))

    def align(self, texts: list[str]) -> list[tuple | None]:
        """``(groups, codes, n_a, n_b, n_groups)`` of every text with a space before it, or None."""
        parts = [t.replace("\n", " \n").split(" ") for t in texts]
        new = set().union(*parts).difference(self.known)
        odd = {w for w in new if not (body := w[w.startswith("\n") :]) or body != body.strip()}
        if odd:
            parts = [
                p if odd.isdisjoint(p) else SAFE_SPACE.split(" " + t) for p, t in zip(parts, texts, strict=True)
            ]
            new = set().union(*parts).difference(self.known)
        added = self._learn(new)
        aligned = []
        for text, words in zip(texts, parts, strict=True):
            if not text or (self.bad and not self.bad.isdisjoint(words)):
                aligned.append(None)
                continue
            groups, codes, n_a = zip(*map(self.known.__getitem__, words), strict=True)
            joined, n_a = b"".join(groups)[:-1], sum(n_a)
            n_groups = joined.count(b"|")
            aligned.append((joined, b"".join(codes), n_a, joined.count(b",") + 2 * n_groups - n_a, n_groups))
        self._forget(added)
        self.bad.clear()
        return aligned

    def _forget(self, added: list[str]) -> None:
        """Keep only new words seen before, while there is room."""
        slots = np.fromiter(map(hash, added), dtype=np.int64, count=len(added)) & (_SEEN_SLOTS - 1)
        again = self.seen[slots]
        self.seen[slots] = True
        room = MAX_KNOWN - (len(self.known) - len(added))
        for word, repeated in zip(added, again.tolist(), strict=True):
            if repeated and room > 0 and len(word) <= MAX_PIECE:
                room -= 1
            else:
                del self.known[word]


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner; tasks of the same worker share it."""
    return Aligner(path_a, path_b)


def align_documents(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row its sizes, the digest of its groups, and its distinct links with how often each occurs.

    Links between tokens of the same bytes are ``same`` (A ids, two bytes
    each), all others ``pairs`` (codes, four bytes each); ``same_times`` and
    ``pair_times`` hold four bytes per link.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"{id_col} {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "same binary, same_times binary, pairs binary, pair_times binary"
    )

    def run(batch: pa.RecordBatch):
        tools = aligner(path_a, path_b)
        rows = []
        for found in tools.align([t or "" for t in batch.column(1).to_pylist()]):
            if found is None:
                rows.append((0, 0, 0, 0, "", b"", b"", b"", b""))
                continue
            groups, codes, n_a, n_b, n_groups = found
            links, times = np.unique(np.frombuffer(codes, dtype="<i4"), return_counts=True)
            times = times.astype("<u4")
            same = tools.same[links >> B_BITS] == links
            rows.append(
                (
                    n_a, n_b, n_groups, len(codes) // 4, hashlib.sha256(groups).hexdigest(),
                    (links[same] >> B_BITS).astype("<u2").tobytes(), times[same].tobytes(),
                    links[~same].tobytes(), times[~same].tobytes(),
                )
            )
        return [batch.column(0), *zip(*rows, strict=True)]

    return map_batches(docs.select(id_col, text_col), run, schema)


def pair_counts(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``(code, same, documents)``: in how many documents each pair of ids is linked.

    ``same`` marks pairs of the same bytes: every task counts them in one
    vector, so they give at most a vocabulary of rows per task.
    """
    schema = "code int, same boolean, documents long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        same = np.zeros(A_IDS, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _COUNTED_ROWS):
                some = batch.slice(start, _COUNTED_ROWS)
                same += np.bincount(np.frombuffer(b"".join(some.column(0).to_pylist()), dtype="<u2"), minlength=A_IDS)
                pairs, times = np.unique(
                    np.frombuffer(b"".join(some.column(1).to_pylist()), dtype="<i4"), return_counts=True
                )
                yield table_of([pairs, np.zeros(len(pairs), dtype=bool), times], arrow)
        ids = np.flatnonzero(same)
        if len(ids):
            yield table_of([aligner(path_a, path_b).same[ids], np.ones(len(ids), dtype=bool), same[ids]], arrow)

    partial = aligned.select("same", "pairs").mapInArrow(run, schema)
    return partial.groupBy("code", "same").agg(F.sum("documents").alias("documents"))


def _vector(rows: pa.Table) -> np.ndarray:
    """``(A id, value)`` rows as a vector of the vocabulary's length."""
    vector = np.zeros(A_IDS, dtype=np.int64)
    vector[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return vector


def _sums(lengths: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` of the given lengths, which may be zero."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def with_link_sums(aligned: DataFrame, counts: DataFrame, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``aligned`` with ``count_sum``, the counts of all links, and ``n_best``.

    ``n_best`` counts the links whose pair has the highest count of all pairs
    of its A token, ties included. Two vectors of the vocabulary's length and
    ``block_pairs`` counts are broadcast at a time.
    """
    spark = aligned.sparkSession
    a_id = F.shiftright("code", B_BITS).alias("a")
    best = _vector(counts.groupBy(a_id).agg(F.max("documents")).toArrow())
    same_count = _vector(counts.where("same").select(a_id, "documents").toArrow())
    others = counts.where("not same")
    blocks = max(1, -(-others.count() // block_pairs))
    kinds = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    columns = kinds.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds.schema)

    def add(table: DataFrame, block: int) -> DataFrame:
        some = others.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block).select("code", "documents").toArrow()
        codes, documents = some.column(0).to_numpy(), some.column(1).to_numpy()
        order = np.argsort(codes)
        shared = spark.sparkContext.broadcast((codes[order], documents[order], best, same_count))

        def run(batch: pa.RecordBatch):
            codes, documents, best, same_count = shared.value
            row = {name: batch.column(k) for k, name in enumerate(columns)}
            n_best, count_sum = row["n_best"].to_numpy(), row["count_sum"].to_numpy()

            def flat(name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
                values = row[name].to_pylist()
                size = np.dtype(kind).itemsize
                return np.frombuffer(b"".join(values), dtype=kind), np.array([len(v) // size for v in values])

            def summed(lengths, times, counted, highest):
                return _sums(lengths, times * (counted == highest)), _sums(lengths, times * counted)

            if block == 0:
                ids, lengths = flat("same", "<u2")
                more, total = summed(lengths, flat("same_times", "<u4")[0].astype(np.int64), same_count[ids], best[ids])
                n_best, count_sum = n_best + more, count_sum + total
            if len(codes):
                pairs, lengths = flat("pairs", "<i4")
                at = np.minimum(np.searchsorted(codes, pairs), len(codes) - 1)
                times = flat("pair_times", "<u4")[0] * (codes[at] == pairs)
                more, total = summed(lengths, times.astype(np.int64), documents[at], best[pairs >> B_BITS])
                n_best, count_sum = n_best + more, count_sum + total
            return [*(row[name] for name in columns[:-2]), n_best, count_sum]

        return map_batches(table, run, schema)

    table = add(kinds, 0)
    for block in range(1, blocks):
        table = add(materialize(table, "alignment"), block)
    return table


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: sizes, links and their corpus-wide counts, and the digest of its groups."""
    aligned = materialize(align_documents(docs, path_a, path_b, id_col, text_col), "aligned")
    counts = materialize(pair_counts(aligned, path_a, path_b), "pair-counts")
    return with_link_sums(aligned, counts).select(
        id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
