"""Corpus operators against brute-force versions, on small rows built here."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmint.llm import decontamination, langid, mixing, near_duplicates, pii, repeats, sharding, topk, toxicity

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(3000)]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: a shared passage, copies, a near copy, and odd rows."""
    shared, base = prose(70), prose(200)
    changed = base.split()
    changed[100] = "changed"
    return [
        (1, f"{prose(30)} {shared} {prose(20)}"), (2, f"{prose(5)}\n{shared}\t{prose(90)}"), (3, base), (4, base),
        (5, " ".join(changed)), (6, prose(49)), (7, None), (8, ""), (9, " \n "), (10, "é" * 80), (11, "é" * 79 + "è"),
        (12, prose(20_000)), (13, f"{shared} {shared}"), (14, "Two words"), (15, "two, words!"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "a" if i % 3 else None, i, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, row string")


def without_repeats(texts, unit):
    units = {i: WORDS.findall(t or "") if unit == "word" else [bytes([b]) for b in (t or "").encode()] for i, t in texts}
    first, found = {}, {}
    for i, u in sorted(units.items()):
        for k in range(len(u) - 49):
            first.setdefault(tuple(u[k:k + 50]), i)
    for i, u in units.items():
        gone = [False] * len(u)
        for k in range(len(u) - 49):
            if first[tuple(u[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        kept = [x for x, g in zip(u, gone) if not g]
        raw = " ".join(kept).encode() if unit == "word" else b"".join(kept)
        found[i] = (len(u), sum(gone), hashlib.sha256(raw).hexdigest())
    return found


@pytest.mark.parametrize("unit", ["word", "byte"])
def test_repeats_are_removed_exactly(docs, texts, unit):
    got = repeats.remove_repeats(docs, unit).collect()
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got} == without_repeats(texts, unit)


@pytest.mark.parametrize("gram", [8, 28])
def test_windows_with_one_mark_are_handled_together(gram):
    parts = [b"", b"a" * 49, b"a" * 50, b"a" * 500, b"", prose(100).encode(), b"b" * 20, b"b" * 51, b""]
    first = np.cumsum([0, *map(len, parts)])
    begin, size, text, marks, hashes = repeats.stretches(np.frombuffer(b"".join(parts), np.uint8), first, gram)
    grams = hashes.windows(gram)
    expected = []
    for i, part in enumerate(parts):
        for k in range(first[i], first[i] + len(part) - 49):
            mark = grams[k:k + 51 - gram].min()
            if expected and expected[-1][2:] == [i, mark]:
                expected[-1][1] += 1
            else:
                expected.append([k, 1, i, mark])
    assert [list(row) for row in zip(begin, size, text, marks)] == expected
    assert size[text == 3].tolist() == [451]


def test_windows_are_matched_in_parts(docs, texts, monkeypatch):
    found, keep = {}, repeats.Steps.keep

    def counted(steps, df, name, last_use_of=()):
        table = keep(steps, df, name, last_use_of)
        found[name] = table.count()
        return table

    monkeypatch.setattr(repeats.Steps, "keep", counted)
    monkeypatch.setattr(repeats, "PARTS", 3)
    got = repeats.remove_repeats(docs, "byte").collect()
    assert all(found[f"repeated-windows-{part}"] > 0 for part in range(3))
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got} == without_repeats(texts, "byte")


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert classes[3] == classes[4] == classes[5] == 3
    assert classes[14] == classes[15] == 14
    assert classes[7] == classes[8] == classes[9] == 7
    assert [classes[i] for i in (1, 2, 6, 12)] == [1, 2, 6, 12]
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}.isdisjoint({4, 5, 8, 9, 15})


def test_edited_copies_are_classed_as_by_comparing_all_pairs(spark, monkeypatch):
    # Each copy has three other words, so that most pairs lie just below the limit and some above.
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)
    base, copies = prose(200).split(), []
    for i in range(400):
        words = list(base)
        for k in RNG.sample(range(200), 3):
            words[k] = f"edit{i}x{k}"
        copies.append(" ".join(words))
    shingled = [[tuple(w[k:k + 5]) for k in range(196)] for w in map(str.split, copies)]
    sets, label = [set(s) for s in shingled], list(range(400))
    for i in range(400):
        for j in range(i):
            # Changed words keep their places, so common shingles are in order.
            both = len(sets[i] & sets[j])
            if both / (392 - both) >= near_duplicates.SIMILAR and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(label))


def test_comparing_many_short_texts_takes_little_memory():
    texts = pa.array([prose(8) for _ in range(2000)])
    tracemalloc.start()
    try:
        assert near_duplicates.joined_classes(texts, np.arange(2000), np.zeros(2000, dtype=np.int64)) == []
        assert tracemalloc.get_traced_memory()[1] < 90e6
    finally:
        tracemalloc.stop()


def test_shards_are_gapless_even_and_keep_equal_texts_together(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 900).cast("int")).alias("text"))
    got = sharding.assign_shards(rows, shards=8).toPandas()
    assert len(got) == 4000 and got.groupby("text")["shard"].nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean()
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_smallest_capacity_is_found(spark):
    atoms = spark.createDataFrame([(0, 7), (1, 2), (2, 5), (3, 10), (4, 8)], "atom int, bytes long")
    # The best two parts are 7 + 2 + 5 and 10 + 8.
    assert sharding.cut_points(atoms, 2) == [3]


def test_targets_share_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("0a", 10), ("0b", 100), ("0c", 100), ("1", 0)], "source_key string, source_size long")
    target = {r.source_key: r.target for r in mixing.source_targets(sizes).collect()}
    # "0a" would get 5/13 of 210 but stops at 30; the weights 2 and 1 share the other 180.
    assert target == pytest.approx({"0a": 30, "0b": 120, "0c": 60, "1": 0})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(1 + i % 40), "abc"[i % 3]) for i in range(1500)] + [(1500, None, None)]
    found = mixing.sample_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert found["copies"].max() <= 3
    for target, part in found[found["size"] > 0].groupby("target"):
        assert (part["copies"] * part["size"]).sum() == pytest.approx(target, rel=0.05)


# Invented addresses and numbers; the card and account numbers only pass their checksums.
@pytest.mark.parametrize(("text", "kinds"), [
    ("write to jo.doe@example.org, 10.0.0.255", ["email", "ip"]),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", ["card"]),
    ("+44 (20) 7946-0958, 10.0.0.256", ["phone"]),
    ("account GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("call 555-010-1234", ["local_phone"]), ("part 555-010-1234", []), (None, []), ("a@b", []),
])
def test_personal_data(text, kinds):
    assert [pii.KINDS[k] for k, *_ in pii.spans_of(text)] == kinds


def test_emails_match_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(RNG.choices("ab.@- é", k=30))
        assert list(pii.emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_search_is_exact(spark):
    vectors = [[RNG.gauss(0, 1) for _ in range(12)] for _ in range(700)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(700, None), (701, [float("nan")] * 12), (702, vectors[3])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    whole = {r.id: [int(x // (1 / 1024)) for x in r.vector] for r in table.collect() if r.id < 700 or r.id == 702}
    got = topk.search(table, table.where("id % 100 = 0")).collect()
    for query in range(0, 700, 100):
        scores = sorted((-sum(map(int.__mul__, whole[query], v)), i) for i, v in whole.items() if i != query)
        assert sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == query) == [
            (k, *s) for k, s in enumerate(scores[:10], 1)
        ]


def test_search_spreads_over_tasks_without_a_broadcast(spark):
    index = spark.range(64).select(F.array("id").alias("ids"), F.lit(4).alias("width"))
    asked = spark.range(1).select(F.array("id").alias("query_ids"), F.lit(4).alias("query_width"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        tasks = [r.task for r in topk.paired(index, asked).select(F.spark_partition_id().alias("task")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 64 and len(set(tasks)) > 4


def test_benchmark_items_are_found_verbatim_and_paraphrased(spark):
    items = [(i, prose(40)) for i in range(30)]
    changed = items[4][1].split()
    changed[3::10] = ["other"] * len(changed[3::10])
    rows = [(i, prose(300)) for i in range(60)] + [
        (100, f"{prose(90)} {items[2][1].upper()}. {prose(50)}"), (101, f"{prose(200)} {' '.join(changed)}"), (102, None), (103, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(100, 2), (101, 4)}
    assert decontamination.drop_leaks(docs, benchmark).count() == 62


def test_every_verbatim_item_of_a_large_benchmark_is_found(spark):
    items = [(i, prose(40)) for i in range(1000)]
    rows = [(i, f"{prose(37)} {text} {prose(50)}") for i, text in items] + [(i, prose(120)) for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {(d, i) for d, text in rows for i, item in items if item in text}
    leaks = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == expected


def test_long_and_short_benchmark_items_are_found_verbatim(spark):
    items = [(i, prose(n)) for i, n in enumerate((400, 170, 36, 20, 8, 5))]
    rows = [(i, f"{prose(203)} {text} {prose(150)}") for i, text in items] + [(i, prose(300)) for i in range(100, 130)]
    leaks = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(i, i) for i, _ in items}


def test_common_words_apart_are_no_leak(spark):
    rows = [(1, f"the {prose(3)} of {prose(2)} and then to {prose(2)} a {prose(60)}"), (2, f"{prose(40)} the of and to a {prose(40)}")]
    leaks = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, "The of and, to a?")], "item_id long, text string")
    )
    assert [r.doc_id for r in leaks.collect()] == [2]


def test_copies_of_a_text_train_a_language_once(spark, monkeypatch):
    monkeypatch.setattr(langid, "TEXTS_PER_LANGUAGE", 5)
    rows = [("a", word) for word in ("one", "two", "three", "four", "five", "six", "seven") for _ in range(10)]
    model = langid.train(spark.createDataFrame(rows, "lang string, text string"))
    assert sum(entry.startswith("0") for entry in model["rows"]) == 5


def test_numbers_have_no_language():
    model = {"rows": {}, "logs": np.zeros((0, 2), dtype="float32")}
    scores = langid.TokenScores(model)
    assert [langid.predict(t, ["de", "fr"], scores)[0] for t in ("½ ²", "12 !", "", None)] == ["und"] * 4
    assert langid.predict("½ a", ["de", "fr"], scores)[0] == "de"


def test_a_million_digits_hold_no_address():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in ("1.2.3.4.5.6.7.8", "12.3.4 5.6.7.8.9", "9" * 50 + ".1.2.3", "1..2.3.4.5"):
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in plain.finditer(text)]
    assert pii.spans_of("7" * 1_000_000) == []


def test_languages_of_unseen_texts(spark, small):
    rows = langid.predicted_languages(spark, small).join(
        spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    model = {"languages": [], "rows": {}, "logs": langid.np.zeros((0, 0))}
    assert {r.lang_pred for r in langid.identify(odd, model).collect()} == {"und"}


def test_toxic_texts_are_told_from_clean_ones(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.where("doc_id % 4 != 0")
    scored = toxicity.classify(docs, toxicity.train_on_labels(docs, seen)).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    toxic = scored["p_toxic"] >= toxicity.THRESHOLD
    assert toxic[scored["toxic"] == 0].mean() < 0.05 and toxic[scored["toxic"] == 1].mean() > 0.4


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1, 1)], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 2
