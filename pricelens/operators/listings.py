"""Catalog listings that carry nearly the same name under different product ids.

A name is compared as the set of its words. Two sets that share enough words
also share several of their rarest ones, so listings meet on three rare words
at a time and only those that met are compared in full. How rare a word is
gets counted among names of the two sizes compared: a long sales text that
many names repeat is rare in the catalog but tells nothing about these names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

#: Names with more words than this meet on single words, as three at a time would be too many to list.
MAX_WORDS_FOR_TRIPLES = 40


def name_words(name: Column) -> Column:
    """The distinct runs of letters and digits of the lower-cased name, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))))


def _triples(words: Column) -> Column:
    """Hashes of all choices of three of the words, in the order given."""
    last = F.size(words) - 1

    def thirds(i: Column, j: Column) -> Column:
        return F.transform(F.sequence(j + 1, last), lambda k: F.xxhash64(words[i], words[j], words[k]))

    def seconds(i: Column) -> Column:
        return F.flatten(F.transform(F.sequence(i + 1, last - 1), lambda j: thirds(i, j)))

    return F.flatten(F.transform(F.sequence(F.lit(0), last - 2), seconds))


def _meeting_places(sets: DataFrame, percent: int) -> DataFrame:
    """``(small, large, need, place, n, ranked, ids)``: where a set of ``n`` words can meet its matches.

    ``small`` and ``large`` are the two sizes of a pair and ``need`` the words it must share; ``ranked``
    holds the set's words, rarest first. Any matching pair of different sets has at least one place in common.
    """
    n, m = F.col("n"), F.col("m")
    sized = sets.withColumn("n", F.size("words"))
    reach = F.sequence(F.ceil(n * percent / 100).cast("int"), F.floor(n * 100 / percent).cast("int"))
    # A word travels with the number of its set, not with the whole set: sets can be long.
    spread = (
        sized.withColumn("m", F.explode(reach))
        .join(sized.select(n.alias("m")).distinct(), "m", "left_semi")
        .select(
            "set", "n", "words", F.least(n, m).alias("small"), F.greatest(n, m).alias("large"),
            F.ceil((n + m) * percent / (100 + percent)).cast("int").alias("need"),
        )
        .where("need < large")  # otherwise only equal sets match
        .select("set", "n", "small", "large", "need", F.explode("words").alias("word"))
    )
    uses = materialize(spread.groupBy("small", "large", "word").agg(F.count(F.lit(1)).alias("uses")), "word-uses")
    by_rarity = (
        spread.join(uses, ["small", "large", "word"])
        .groupBy("set", "n", "small", "large", "need")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("ranked"))
        .join(sets.select("set", "ids"), "set")
    )
    rare = _rare(F.col("ranked"), F.col("n"))
    places = F.when(_in_threes(), _triples(rare)).otherwise(F.transform(rare, lambda w: F.xxhash64(w)))
    return by_rarity.select("small", "large", "need", F.explode(places).alias("place"), "n", "ranked", "ids")


def _in_threes() -> Column:
    return (F.col("need") >= 3) & (F.col("large") <= MAX_WORDS_FOR_TRIPLES)


def _rare(ranked: Column, n: Column) -> Column:
    """The rarest words of a set of ``n``, of which a match has three, or one, among its own rarest.

    Of the ``n`` words at most ``n - need`` are missing in the other set.
    """
    return F.slice(ranked, F.lit(1), n - F.col("need") + F.when(_in_threes(), 3).otherwise(1))


def similar_names(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``(ids_a, ids_b, similarity)`` of the pairs of different ``words`` that share ``percent`` of their words.

    ``sets`` holds each sorted array of words once, with a number ``set`` and the ``ids`` listed under it.
    A pair is returned once, in either order.
    """
    places = materialize(_meeting_places(sets, percent), "listing-places")
    key = ["small", "large", "need", "place"]
    a = places.where("n = small").select(*key, F.col("ranked").alias("a"), F.col("ids").alias("ids_a"))
    b = places.where("n = large").select(*key, F.col("ranked").alias("b"), F.col("ids").alias("ids_b"))
    # Pairs can share several places and count at the first: both rank their words in one order.
    common = F.array_intersect(_rare(F.col("a"), F.col("small")), _rare(F.col("b"), F.col("large")))
    first = F.when(_in_threes(), F.xxhash64(*(F.get(common, F.lit(k)) for k in range(3)))).otherwise(F.xxhash64(F.get(common, F.lit(0))))
    return (
        a.join(b, key)
        .where((F.col("small") < F.col("large")) | (F.col("a") < F.col("b")))
        .withColumn("shared", F.size(F.array_intersect("a", "b")))
        .where((F.col("shared") >= F.col("need")) & (F.col("place") == first))
        .select("ids_a", "ids_b", (F.col("shared") / (F.col("small") + F.col("large") - F.col("shared"))).alias("similarity"))
    )


def listing_matches(products: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of product ids whose names share at least ``percent`` of their words, with the highest similarity.

    Names that are NULL or without words match nothing. An id with several names takes part with each.
    """
    listed = products.select("product_id", name_words(F.col("product_name")).alias("words"))
    named = materialize(listed.where("size(words) > 0 and product_id is not null").distinct(), "listing-words")
    a = named.select(F.col("product_id").alias("id_a"), "words")
    b = named.select(F.col("product_id").alias("id_b"), "words")
    equal = a.join(b, "words").where("id_a < id_b").select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    sets = named.groupBy("words").agg(F.collect_list("product_id").alias("ids"))
    sets = materialize(sets.withColumn("set", F.monotonically_increasing_id()), "word-sets")
    similar = (
        similar_names(sets, percent)
        .select(F.explode("ids_a").alias("id_a"), "ids_b", "similarity")
        .select("id_a", F.explode("ids_b").alias("id_b"), "similarity")
        .where("id_a != id_b")
    )
    pairs = equal.unionByName(similar).select(
        F.least("id_a", "id_b").alias("product_a"), F.greatest("id_a", "id_b").alias("product_b"), "similarity"
    )
    # Few pairs repeat, so they are dealt first: combining them before would only fill memory.
    return pairs.repartition("product_a", "product_b").groupBy("product_a", "product_b").agg(F.max("similarity").alias("similarity"))
