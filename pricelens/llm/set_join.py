"""Near-duplicate documents by a recursive similarity join of their shingle sets.

A document is the set of its word shingles, and two documents are linked when
the Jaccard similarity of their sets reaches a threshold. Documents with equal
sets form one class, and the join runs on classes.

Every class has a sketch: its least shingle under each of many hash functions.
The join grows several independent trees. A tree starts with the nodes that
three of these functions part the classes into; similar classes often share
one, most others are alone in theirs and go no further. Every member of a node
is first paired with its leader, and confirming one such pair for each class
ties large groups of copies together in a linear number of comparisons. Then
the members outside a node's largest group are compared with all others, if
they are few. If they are many, the node branches: it chooses further
functions by its own path, and every class in it moves on to the node of its
least shingle under each. After the last branching every node is compared, so
none is left out. The number of trees follows from the wanted recall.

Sketches only choose what to compare: every link is confirmed on full sets.

Documents without words are linked with nothing. Repeated rows are copies.
Rows without an id are grouped like others, but do not name their group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pricelens.llm.batches import map_batches, texts_of
from pricelens.llm.components import connected_components
from pricelens.llm.word_runs import run_hashes, word_hashes
from pricelens.session import materialize

#: Hash functions of a sketch. Each gives a token for branching and a bit for quick comparisons.
SKETCH = 128

#: Bits in which the sketches of a pair worth checking may differ. Pairs of
#: similarity 0.8 differ in 13 on average; more than this happens once in ten million.
MAX_DIFFERENT = 33

#: Members outside a node's largest group up to which they are compared with all others.
SMALL_NODE = 64

#: Hash functions that the roots of a tree choose together. Few classes without a similar one share all of them.
ROOT_FUNCTIONS = 3

#: Times that a large node branches at most.
MAX_BRANCHINGS = 5

#: Keys up to which every executor gets all of them, so that the texts they choose from need not be moved.
HELD_KEYS = 2_000_000

#: Shingles put into a sketch at once; bounds memory for very long texts.
_BLOCK = 4096

_RANDOM = np.random.default_rng(20)
_FLIPS = _RANDOM.integers(0, 1 << 63, SKETCH, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted hashes; a shorter text is one shingle."""
    place: dict[bytes, int] = {}
    ids = [np.array([place.setdefault(w, len(place)) for w in t.lower().split()], dtype=np.int64) for t in texts]
    of_word = word_hashes(place)
    lengths = [min(shingle_words, len(i)) for i in ids]
    return [
        np.unique(run_hashes(of_word[i], n, seed=n)) if n else np.zeros(0, dtype=np.uint64)
        for i, n in zip(ids, lengths, strict=True)
    ]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        some = shingles[start : start + _BLOCK, None]
        least = np.minimum(least, ((some ^ _FLIPS) * _FACTORS).min(axis=0))
    return least


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _roots(tokens: np.ndarray, trees: int) -> np.ndarray:
    """The first node of every sketch in each of the trees."""
    functions = np.arange(trees * ROOT_FUNCTIONS).reshape(trees, ROOT_FUNCTIONS) % SKETCH
    nodes = np.broadcast_to(_mixed(np.arange(1, trees + 1, dtype=np.uint64)), (len(tokens), trees))
    for function in functions.T:
        nodes = _mixed(nodes ^ _mixed(tokens[:, function].astype(np.uint64) + np.uint64(1)))
    return nodes


def _sketched(docs: DataFrame, shingle_words: int, trees: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: size and key of its set, a key of its text, its sketch as tokens and as bits, and its first nodes."""

    def run(batch: pa.RecordBatch):
        sets = shingle_sets(texts_of(batch.column(2)), shingle_words)
        sketches = np.array([sketch(s) for s in sets], dtype=np.uint64).reshape(-1, SKETCH)
        bits = np.packbits((sketches >> np.uint64(32)).astype(np.uint8) & 1, axis=1).view("<i8")
        tokens = sketches.astype("<u4")
        return [
            batch.column(0), batch.column(1), [len(s) for s in sets], [xxh3_128_digest(s.tobytes()) for s in sets],
            [t.tobytes() for t in tokens], *bits.T, list(_roots(tokens, trees).view(np.int64)),
        ]

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, F.xxhash64(text_col).alias("text_key"), text_col)
    schema = (
        f"{id_col} {kind}, text_key long, n_shingles long, set_id binary, tokens binary, bits_a long, bits_b long, "
        "nodes array<long>"
    )
    return map_batches(rows, run, schema)


def trees_for(similarity: float, recall: float) -> int:
    """Trees after which a pair of the given similarity has met with probability ``recall``."""
    together = similarity**ROOT_FUNCTIONS
    return math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1


def _branch(members: DataFrame, similarity: float) -> DataFrame:
    """``(node, item)`` of the next level, from rows of ``item``, ``tokens`` and ``node``.

    A node chooses so many functions that a pair just as similar stays together
    in more than one child on average: few pairs are parted, however deep the tree.
    """
    functions = math.ceil(1.5 / similarity)

    def run(batch: pa.RecordBatch):
        tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u4").reshape(batch.num_rows, SKETCH)
        choice, children = _mixed(batch.column(2).to_numpy().view(np.uint64)), []
        for k in range(functions):
            # An odd step never comes back to a function chosen before.
            function = (choice + np.uint64(k) * ((choice >> np.uint64(8)) | np.uint64(1))) % np.uint64(SKETCH)
            token = tokens[np.arange(len(tokens)), function.astype(np.int64)].astype(np.uint64)
            children.append(_mixed(_mixed(choice + function + np.uint64(1)) ^ token))
        return [np.concatenate(children).view(np.int64), pa.concat_arrays([batch.column(0)] * functions)]

    return map_batches(members.select("item", "tokens", "node"), run, "node long, item long")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two classes are close enough in size and sketch for a comparison of their sets."""
    different = sum(F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("bits_a", "bits_b"))
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    # Even if one set holds the other, their similarity is at most the ratio of their sizes.
    return (different <= MAX_DIFFERENT) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))


def _held(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table, marked for sending to every executor unless there are too many."""
    return F.broadcast(keys) if keys.count() <= HELD_KEYS else keys


class _Join:
    """The join's state: classes, numbered as items, and the groups that confirmed links form so far."""

    def __init__(self, docs: DataFrame, classes: DataFrame, text_col: str, shingle_words: int, percent: int):
        self.texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
        self.classes, self.shingle_words, self.percent = classes, shingle_words, percent
        #: ``(item, group)`` of the linked classes. Any other is a group of its own.
        self.groups = classes.where("false").select("item", F.col("item").alias("group"))
        #: The pairs ``(a, b)`` whose sets have been compared.
        self.compared = classes.where("false").select(F.col("item").alias("a"), F.col("item").alias("b"))

    def grouped(self, rows: DataFrame, item: str = "item", group: str = "group") -> DataFrame:
        """``rows`` with the group of the class in column ``item``."""
        return rows.join(self.groups.toDF(item, group), item, "left").withColumn(group, F.coalesce(group, item))

    def described(self, rows: DataFrame, item: str, name: str) -> DataFrame:
        """``rows`` with size and bits of the class in column ``item``."""
        known = self.classes.select("item", F.struct("n_shingles", "bits_a", "bits_b"))
        return rows.join(known.toDF(item, name), item)

    def _texts(self, wanted: DataFrame) -> DataFrame:
        """``(item, text)``: one text of each class in ``wanted``."""
        keys = materialize(self.classes.join(wanted, "item", "left_semi").select("item", "text_key"), "text-keys")
        return self.texts.join(_held(keys), "text_key").groupBy("item").agg(F.min("text").alias("text"))

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """``(item, shingles)`` of the classes in ``wanted``."""
        shingle_words = self.shingle_words

        def run(batch: pa.RecordBatch):
            return [batch.column(0), [s.view(np.int64) for s in shingle_sets(texts_of(batch.column(1)), shingle_words)]]

        return map_batches(self._texts(wanted), run, "item long, shingles array<long>")

    def narrow(self, items: DataFrame, sketches: DataFrame) -> None:
        """Go on with the classes in ``items`` alone, so that later steps do not move all texts and sketches again."""
        classes = materialize(self.classes.drop("nodes").join(items, "item", "left_semi"), "classes")
        chosen = sketches.join(_held(classes.select("item", "set_id")), "set_id")
        tokens = chosen.groupBy("item").agg(F.min("tokens").alias("tokens"))
        self.texts = materialize(self._texts(items).withColumnRenamed("item", "text_key"), "texts")
        self.classes = materialize(classes.withColumn("text_key", F.col("item")).join(tokens, "item"), "classes")

    def confirm(self, pairs: DataFrame) -> None:
        """Join the groups of the pairs ``(a, b)``, ``a`` the lesser, whose full sets are similar enough."""
        pairs = materialize(pairs.join(self.compared, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            return
        self.compared = self.compared.unionByName(pairs)
        sets = materialize(self._sets(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()), "sets")
        both = pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - shared
        found = materialize(both.where(100 * shared >= self.percent * union).select("a", "b"), "similar")
        if not found.isEmpty():
            links = found.unionByName(self.groups.toDF("a", "b"))
            self.groups = materialize(connected_components(links, "a", "b").toDF("item", "group"), "groups")


def _grow(join: _Join, sketches: DataFrame, similarity: float) -> None:
    """Grow all trees level by level and confirm the pairs that meet."""
    level = join.classes.select(F.explode("nodes").alias("node"), "item")
    for branching in range(MAX_BRANCHINGS + 1):
        # Most nodes hold one class, which ends there.
        nodes = level.groupBy("node").agg(F.count("*").alias("size"), F.min("item").alias("leader")).where("size > 1")
        members = materialize(level.join(nodes.drop("size"), "node"), "members")
        led = members.where("item != leader").select(F.col("leader").alias("a"), F.col("item").alias("b")).distinct()
        led = join.grouped(join.grouped(led, "a", "group_a"), "b", "group_b").where("group_a != group_b")
        led = join.described(join.described(led, "a", "x"), "b", "y").where(_alike("x", "y", join.percent))
        # Copies of one text meet under few leaders, so one link ties most of them together.
        join.confirm(led.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))

        rows = materialize(join.grouped(members.select("node", "item")), "rows")
        sizes = rows.groupBy("node", "group").agg(F.count("*").alias("size")).groupBy("node").agg(
            F.max_by("group", "size").alias("main"), (F.sum("size") - F.max("size")).alias("outside")
        )
        rows = materialize(join.described(rows.join(sizes.where("outside > 0"), "node"), "item", "x"), "open-nodes")

        few = F.lit(True) if branching == MAX_BRANCHINGS else F.col("outside") <= SMALL_NODE
        outsiders = rows.where(few & (F.col("group") != F.col("main"))).select("node", "item", "x", "group")
        others = rows.where(few).select("node", F.col("item").alias("with"), F.col("x").alias("y"), F.col("group").alias("other"))
        met = outsiders.join(others, "node").where((F.col("group") != F.col("other")) & _alike("x", "y", join.percent))
        join.confirm(met.select(F.least("item", "with").alias("a"), F.greatest("item", "with").alias("b")).distinct())

        large = materialize(rows.where(~few).select("node", "item"), "large-nodes")
        if large.isEmpty():
            return
        if branching == 0:
            join.narrow(large, sketches)
        level = materialize(_branch(large.join(join.classes.select("item", "tokens"), "item"), similarity), "level")


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 4,
    percent: int = 80,
    recall: float = 0.99999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id that links of at least ``percent``
    similarity lead to, the row's own included; ``kept`` marks the rows with that id.
    """
    similarity = percent / 100
    rows = materialize(_sketched(docs, shingle_words, trees_for(similarity, recall), id_col, text_col), "sketches")
    worded = rows.where("n_shingles > 0")
    classes = worded.groupBy("set_id", "n_shingles", "bits_a", "bits_b").agg(
        F.min(id_col).alias("first"), F.min("text_key").alias("text_key"), F.first("nodes").alias("nodes")
    )
    classes = materialize(classes.withColumn("item", F.monotonically_increasing_id()), "classes")
    join = _Join(docs, classes, text_col, shingle_words, percent)
    _grow(join, worded.select("set_id", "tokens"), similarity)
    named = join.grouped(classes.select("item", "set_id", "first"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    found = worded.select(id_col, "n_shingles", "set_id").join(
        named.join(least, "group").select("set_id", "component_id"), "set_id"
    )
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col(id_col))
    columns = [id_col, "n_shingles", "component_id"]
    return found.select(columns).unionByName(alone.select(columns)).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id"))
    )
