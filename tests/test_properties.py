"""Properties: string operations against plain-Python models, and invariance of the evaluator."""

from brute import as_counter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import golden
from segmint.functions.segment_strings import clean_tokens, dedupe_tokens
from segmint.operators.membership import merge_sets, opted_in, recipient_sets, recipient_sets_of_rows
from segmint.operators.rules import CompiledRule
from segmint.plans.marketing import marketing_membership_frame

tokens = st.lists(st.one_of(st.integers(0, 300).map(str), st.just("")), max_size=12)


def _py_dedupe(s):
    return "#".join(sorted({t for t in s.split("#") if t != "0"}, key=lambda t: (t == "", int(t) if t else 0)))


def _py_clean(s):
    return "#".join(t for t in s.split("#") if t != "")


@settings(max_examples=25, deadline=None)
@given(st.lists(tokens, min_size=1, max_size=8))
def test_segment_strings_match_python_and_are_idempotent(spark, samples):
    raws = ["#".join(t) for t in samples]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    out = df.select(
        "raw",
        dedupe_tokens(F.col("raw")).alias("d"),
        clean_tokens(F.col("raw")).alias("c"),
        dedupe_tokens(dedupe_tokens(F.col("raw"))).alias("dd"),
        clean_tokens(clean_tokens(F.col("raw"))).alias("cc"),
    ).collect()
    for r in out:
        assert r.c == _py_clean(r.raw)
        assert r.cc == r.c and r.dd == r.d
        if "" not in r.raw.split("#"):
            assert r.d == _py_dedupe(r.raw)


def test_fixed_examples(spark):
    df = spark.createDataFrame([("3#0#3#1",), ("0#0",), ("10#0",), ("#1##2###3#",), ("###",)], "raw string")
    got = [(r.d, r.c) for r in df.select(dedupe_tokens(F.col("raw")).alias("d"), clean_tokens(F.col("raw")).alias("c")).collect()]
    assert [g[0] for g in got[:3]] == ["1#3", "", "10"]
    assert [g[1] for g in got[3:]] == ["1#2#3", ""]


def test_rule_order_and_partitioning_do_not_matter(spark, small):
    from segmint.sources.tables import FolderSource

    src = FolderSource(spark, small)
    profiles, rules = src.read("profiles"), src.read("segment_definitions")
    base = as_counter(marketing_membership_frame(spark, profiles, rules))
    shuffled = rules.orderBy(F.rand(7)).repartition(3)
    assert as_counter(marketing_membership_frame(spark, profiles.repartition(7), shuffled)) == base
    assert as_counter(marketing_membership_frame(spark, profiles.coalesce(1), rules)) == base


def test_halves_merged_equal_whole(spark):
    t = golden.frames(spark)
    rules = t["rules"]
    whole = recipient_sets(marketing_membership_frame(spark, t["profiles"], rules))
    left = recipient_sets(marketing_membership_frame(spark, t["profiles"], rules.where("id % 2 = 0")))
    right = recipient_sets(marketing_membership_frame(spark, t["profiles"], rules.where("id % 2 = 1")))
    keys = ["tpid", "eapid", "email_address"]
    full_left = whole.select(*keys).join(left, keys, "left").fillna({"email_address": ""})
    full_left = full_left.withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    merged = {(r.email_address, tuple(r.merged_ids)) for r in merge_sets(full_left, right, keys).collect()}
    assert merged == {(r.email_address, tuple(r.ids)) for r in whole.collect()}


def test_sets_from_bits_equal_sets_from_memberships(spark, small, odd):
    from segmint.plans.marketing import marketing_rules
    from segmint.sources.tables import FolderSource

    for folder in (small, odd):
        src = FolderSource(spark, folder)
        profiles, rules = src.read("profiles"), src.read("segment_definitions")
        want = recipient_sets(marketing_membership_frame(spark, profiles, rules))
        got = recipient_sets_of_rows(spark, opted_in(profiles), marketing_rules(spark, profiles, rules))
        assert got.schema.simpleString() == want.schema.simpleString()
        assert as_counter(got.withColumn("ids", F.concat_ws("#", "ids"))) == as_counter(
            want.withColumn("ids", F.concat_ws("#", "ids"))
        )


def test_more_segments_than_one_number_holds(spark):
    rules = [CompiledRule(1, 0, 1000 + 3 * i, f"n % 150 = {i}") for i in range(150)] + [CompiledRule(2, 0, 7, "n > 0")]
    rows = spark.range(600).selectExpr(
        "cast(if(id < 450, 1, 2) as int) as tpid", "0 as eapid", "cast(id as int) as n",
        "if(id = 5, null, concat('a', id % 2)) as email_address",
    )
    want = {(1, "a0"): [], (1, "a1"): [], (2, "a0"): [7], (2, "a1"): [7]}
    for i in range(150):
        want[1, f"a{i % 2}"].append(1000 + 3 * i)
    got = {(r.tpid, r.email_address): r.ids for r in recipient_sets_of_rows(spark, rows, rules).collect()}
    assert got == want
    assert recipient_sets_of_rows(spark, rows, []).count() == 0


def test_rule_semantics_restore_the_session_after_errors(spark):
    import pytest

    from segmint.session import RULE_CONF, rule_semantics

    before = {k: spark.conf.get(k, None) for k in RULE_CONF}
    with pytest.raises(RuntimeError):
        with rule_semantics(spark):
            assert spark.conf.get("spark.sql.ansi.enabled") == "false"
            raise RuntimeError("made up for the test")
    assert {k: spark.conf.get(k, None) for k in RULE_CONF} == before
