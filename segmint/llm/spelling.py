"""Spelling variants: words that differ in one character, found through pivotal grams.

A gram is a pair of neighbouring characters.  A word's prefix holds its three
rarest grams, its pivots are the two of them that don't overlap and are rarest
together, chosen by dynamic programming.  One changed character spoils only
one pivot, so the other stands in the prefix of the near word, at most one
place further.  Words are therefore joined on a gram, its place and the word's
length, and only then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.tables import staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "A-Za-zÀ-ÿ"
# Words have at least so many characters and occurrences.
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form occurs at least so many times as often as its variant.
MORE = 2
PREFIX = 3


def word_counts(rows: DataFrame) -> DataFrame:
    """``(word, n)``: the distinct values of ``word`` that are long and frequent enough; others play no part."""
    long = rows.where(F.char_length("word") >= LEAST_LENGTH)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def pivots_of(grams: Column) -> Column:
    """Of an array ``(count, gram, place)`` in order of place, the two that don't overlap and are rarest together.

    Goes through the array once and keeps the last entry, the rarest one
    before it, and the best pair so far.
    """
    entry = "struct<count:bigint,gram:string,place:int>"
    start = F.lit(None).cast(f"struct<rarest:{entry},last:{entry},pair:struct<sum:bigint,one:{entry},two:{entry}>>")

    def step(state: Column, gram: Column) -> Column:
        seen = F.least(state["rarest"], state["last"])
        # Only the last entry can overlap this one.
        apart = F.when(state["last"]["place"] < gram["place"] - 1, seen).otherwise(state["rarest"])
        pair = F.when(apart.isNotNull(), F.struct((apart["count"] + gram["count"]).alias("sum"), apart.alias("one"), gram.alias("two")))
        return F.struct(seen.alias("rarest"), gram.alias("last"), F.least(state["pair"], pair).alias("pair"))

    return F.aggregate(grams, start, step, lambda state: F.array(state["pair"]["one"], state["pair"]["two"]))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of words that differ by one inserted, deleted or replaced character, each pair once."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    grams = words.select("word", F.explode(places).alias("place")).withColumn("gram", F.expr("substring(word, place, 2)"))
    # Two letters out of some ninety, so at most a few thousand rows.
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("count"))
    ranked = grams.join(F.broadcast(counts), "gram").groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("count", "gram", "place"))).alias("grams")
    )
    # All places of the last gram belong to the prefix, as a near word may have it elsewhere.
    last = F.struct(F.col("grams")[PREFIX - 1]["count"], F.col("grams")[PREFIX - 1]["gram"])
    prefixed = staged(
        ranked.withColumn("last", last).select(
            "word", F.char_length("word").alias("length"), "last",
            F.filter("grams", lambda g: F.struct(g["count"], g["gram"]) <= F.col("last")).alias("prefix"),
        ), "prefixes",
    )
    by_place = F.array_sort("prefix", lambda x, y: x["place"] - y["place"])
    pivots = prefixed.select("word", "length", "last", F.explode(pivots_of(by_place)).alias("pivot"))

    def moved(longer: int, further: int) -> Column:
        return F.struct((F.col("length") + longer).alias("length"), (F.col("pivot.place") + further).alias("place"))

    # Where a pivot can stand in a word of the same length, a longer one, and a shorter one.
    wanted = pivots.select(
        F.col("word").alias("a"), F.col("last").alias("last_a"), F.col("pivot.gram").alias("gram"),
        F.inline(F.array(moved(0, 0), moved(1, 0), moved(1, 1), moved(-1, 0), moved(-1, -1))),
    )
    index = prefixed.select(F.col("word").alias("b"), F.col("last").alias("last_b"), "length", F.inline("prefix")).drop("count")
    # The word whose prefix ends first must find the other.
    first = F.struct("last_a", "a") < F.struct("last_b", "b")
    return (
        wanted.join(index, ["gram", "length", "place"]).where(first & (F.levenshtein("a", "b", 1) == 1))
        .select("a", "b").distinct()
    )


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where following the forms ends.

    Each round doubles the steps that a row has taken.  Forms are ever more
    frequent, so there are no circles.
    """
    found = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = staged(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame) -> DataFrame:
    """Distinct words ``(word, n)`` with the form that each is a variant of: ``word, form, root, n, n_near, form_n``.

    The form is the most frequent near word, ties to the first in code-point
    order, if it occurs at least twice as often.  ``root`` is where the forms
    lead to, the word itself where it has none.
    """
    words = staged(words, "words")
    pairs = staged(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    most = both.join(words.toDF("b", "n"), "b").groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("minus"), "b")).alias("most")
    )
    enough = -F.col("most.minus") >= MORE * F.col("n")
    formed = staged(words.join(most, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("most.b")).alias("form"), F.when(enough, -F.col("most.minus")).alias("form_n"),
    ), "forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every long run of letters in the texts, A to Z in lower case.  NULL texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"[{LETTERS}]{{{LEAST_LENGTH},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))
