"""Spelling variants against a comparison of all pairs."""

import random

from segmint.llm import spelling

RNG = random.Random(11)


def differ_in_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    near = {a: [b for b in counts if differ_in_one(a, b)] for a in counts}
    most = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in most.items() if counts[b] >= 2 * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_are_those_of_all_pairs(spark):
    # Two letters only, so that grams repeat within words and most words are near others.
    counts = {"".join(RNG.choices("abé", k=RNG.randint(5, 8))): RNG.randint(3, 200) for _ in range(600)}
    # A chain in which each word is a variant of the next.
    counts |= {"x" * k: 3 * 2 ** (k - 5) for k in range(5, 20)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == expected(counts)


def test_words_and_their_counts(spark):
    rows = [(1, "Häuser HÄUSER häuser, house-house houses"), (1, "häuser"), (None, "häuser"), (2, None), (3, ""), (4, "houses Houses" * 5000)]
    words = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string"))
    counts = {r.word: r.n for r in spelling.word_counts(words).collect()}
    assert counts == {"häuser": 4, "houses": 3, "houseshouses": 4999}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
