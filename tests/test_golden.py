"""The golden case: small invented tables with known memberships."""

import datetime as dt

import golden
import pytest
from pyspark.sql import functions as F

from segmint.operators.rules import classify_rules, compile_rules, normalize_criteria, usable_rules
from segmint.plans.loyalty import loyalty_membership_frame, loyalty_rules
from segmint.plans.marketing import marketing_membership_frame
from segmint.plans.runs import RunError, locale_marketing_frame


def _rows(df):
    return sorted(
        (r.email_address, r.test_keys, r.segment_type_id, r.segment_type_id_concat) for r in df.collect()
    )


def test_marketing_golden(spark):
    t = golden.frames(spark)
    out = marketing_membership_frame(spark, t["profiles"], t["rules"])
    assert out.columns == [
        "tpid", "eapid", "locale", "email_address", "test_keys", "segment_type_id", "segment_type_id_concat",
    ]
    assert _rows(out) == sorted(golden.EXPECTED_MARKETING, key=lambda r: (r[0], r[1] or "", r[2]))
    assert {(r.tpid, r.eapid, r.locale) for r in out.collect()} == {("1", "0", "en_us")}
    from segmint.sources.sinks import MEMBERSHIP_SCHEMA

    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in MEMBERSHIP_SCHEMA]


def test_locale_run_stamps_run_values(spark):
    t = golden.frames(spark)
    out, tenant = locale_marketing_frame(spark, t["profiles"], t["rules"], "en_us")
    assert tenant == (1, 0)
    assert {(r.tpid, r.eapid, r.locale) for r in out.collect()} == {("1", "0", "en_us")}
    assert len(out.collect()) == len(golden.EXPECTED_MARKETING)


def test_rule_statuses(spark):
    t = golden.frames(spark)
    classified = classify_rules(spark, t["rules"], t["profiles"].schema)
    status = {r.id: r.status for r in classified.collect()}
    assert status == {
        1: "valid", 2: "valid", 3: "valid", 4: "valid", 5: "blocked", 6: "deleted", 7: "valid",
        8: "valid", 9: "valid", 10: "no_id", 11: "valid", 12: "valid",
    }


@pytest.mark.parametrize(
    "launch, expected",
    [(golden.LAUNCH, golden.EXPECTED_LOYALTY), (dt.date(2024, 1, 16), []), (dt.date(2024, 1, 17), [])],
)
def test_loyalty_golden(spark, launch, expected):
    t = golden.frames(spark)
    catalog = {k: t[k] for k in ("rules", "campaigns", "templates", "segment_modules", "modules")}
    rules = loyalty_rules(spark, t["profiles"].schema, catalog, launch, program=golden.PROGRAM)
    assert sorted({r.value for r in rules}) == ([101, 108] if launch == golden.LAUNCH else [])
    out = loyalty_membership_frame(spark, t["profiles"], catalog, launch, program=golden.PROGRAM)
    assert _rows(out) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_duplicate_emails_keep_their_own_matches(spark):
    schema = "tpid int, eapid int, locale string, email_address string, test_keys int, mer_status int, x int"
    profiles = spark.createDataFrame(
        [(1, 0, "en_US", "same@example.com", 1, 1, 3), (1, 0, "en_US", "same@example.com", 2, 1, 20)], schema
    )
    rules = spark.createDataFrame(
        [(i, 1, 0, 1000 + i, f"[x] = {i}", 0) for i in range(1, 26)], golden.RULE_SCHEMA
    )
    out = marketing_membership_frame(spark, profiles, rules)
    assert sorted((r.test_keys, r.segment_type_id_concat) for r in out.collect()) == [("1", "1003"), ("2", "1020")]


def test_null_email_gets_all_matches(spark):
    schema = "tpid int, eapid int, locale string, email_address string, test_keys int, mer_status int, x int"
    profiles = spark.createDataFrame([(1, 0, "en_US", None, 1, 1, 15)], schema)
    rules = spark.createDataFrame([(i, 1, 0, 2000 + i, f"[x] = {i}", 0) for i in range(1, 26)], golden.RULE_SCHEMA)
    out = marketing_membership_frame(spark, profiles, rules).collect()
    assert [(r.email_address, r.segment_type_id) for r in out] == [(None, "2015")]


@pytest.mark.parametrize("blocked_last", [True, False])
def test_blocked_rule_anywhere_is_skipped(spark, blocked_last):
    t = golden.frames(spark)
    rows = [(1, 1, 0, 101, "[market] = 'BUILDING'", 0)] if blocked_last else []
    rows.append((2, 1, 0, 105, "[point_balance_available] > 1", 0))
    rules = spark.createDataFrame(rows, golden.RULE_SCHEMA)
    out = marketing_membership_frame(spark, t["profiles"], rules).collect()
    assert sorted(r.email_address for r in out) == (["a@example.com"] if blocked_last else [])


def test_normalization_only_outside_literals(spark):
    df = spark.createDataFrame(
        [("[e_member_tier_id] = 1 AND [market] = '[x]'",), ("[member_tier_id] = 2 AND [a] = 'it''s [member_tier_id]'",)],
        "c string",
    )
    got = [r[0] for r in df.select(normalize_criteria(F.col("c"))).collect()]
    assert got == [
        "e_member_tier_id = 1 AND market = '[x]'",
        "e_member_tier_id = 2 AND a = 'it''s [member_tier_id]'",
    ]


def test_tenant_must_be_unique_without_explicit_tenant(spark):
    t = golden.frames(spark)
    two = t["profiles"].unionByName(t["profiles"].withColumn("tpid", F.lit(2)))
    with pytest.raises(RunError, match="ambiguous tenant"):
        locale_marketing_frame(spark, two, t["rules"], "en_us")
    with pytest.raises(RunError, match="no tenant"):
        locale_marketing_frame(spark, t["profiles"].where(F.lit(False)), t["rules"], "en_us")


def test_invalid_and_null_rules_are_set_aside_with_reason(spark):
    t = golden.frames(spark)
    rules = spark.createDataFrame(
        [
            (1, 1, 0, 101, "[no_such_column] = 1", 0),
            (2, 1, 0, 102, None, 0),
            (3, 1, 0, 103, "[balance]", 0),
            (4, 1, 0, 104, "[market] = 'BUILDING' AND", 0),
            (5, 1, 0, 105, "count(*) > 1", 0),
            (6, 1, 0, 106, "[balance] / 0 > 1", 0),
        ],
        golden.RULE_SCHEMA,
    )
    classified = {r.id: r for r in classify_rules(spark, rules, t["profiles"].schema).collect()}
    assert classified[1].status == "invalid" and "no_such_column" in classified[1].reason
    assert classified[2].status == "null_criteria"
    assert classified[3].status == "invalid" and "NOT_BOOLEAN" in classified[3].reason
    assert classified[4].status == "invalid"
    assert classified[5].status == "invalid"
    assert classified[6].status == "valid"
    out = marketing_membership_frame(spark, t["profiles"], rules).collect()
    assert out == []


def test_rule_semantics_do_not_depend_on_session(spark):
    schema = "tpid int, eapid int, locale string, email_address string, test_keys int, mer_status int, n int, ts timestamp"
    rows = [(1, 0, "en_US", "z@example.com", 1, 1, 0, dt.datetime(2024, 1, 15, 23, 30, tzinfo=dt.timezone.utc))]
    rules_rows = [(1, 1, 0, 501, "hour([ts]) = 23", 0), (2, 1, 0, 502, "10 / [n] > 1", 0),
                  (3, 1, 0, 503, "cast('abc' as int) IS NULL", 0)]
    saved_tz = spark.conf.get("spark.sql.session.timeZone")
    saved_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.ansi.enabled", "true")
        profiles = spark.createDataFrame(rows, schema)
        rules = spark.createDataFrame(rules_rows, golden.RULE_SCHEMA)
        out = marketing_membership_frame(spark, profiles, rules).collect()
        assert sorted(r.segment_type_id for r in out) == ["501", "503"]
        assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved_tz)
        spark.conf.set("spark.sql.ansi.enabled", saved_ansi)


def test_compiled_rules_drop_duplicates(spark):
    t = golden.frames(spark)
    twice = t["rules"].unionByName(t["rules"].withColumn("id", F.col("id") + 100))
    rules = compile_rules(usable_rules(classify_rules(spark, twice, t["profiles"].schema)))
    assert len(rules) == len(set(rules))
    assert _rows(marketing_membership_frame(spark, t["profiles"], twice)) == _rows(
        marketing_membership_frame(spark, t["profiles"], t["rules"])
    )


def test_rule_flags_agree_with_segment_sets(spark, small):
    from segmint.plans.marketing import recipient_segment_sets
    from segmint.plans.steps import rule_flags

    flags = rule_flags(spark, small).collect()
    sets = recipient_segment_sets(spark, small).collect()
    assert len(flags) == len(sets)
    got = sorted((r.email_address or "", r.test_keys or -1, tuple(sorted({f for f in r.flags if f}))) for r in flags)
    want = sorted((r.email_address or "", r.test_keys or -1, tuple(r.segment_ids)) for r in sets)
    assert got == want
    assert all(len(r.rule_ids) == len(r.flags) for r in flags)


def test_trailing_comment_and_multiline_rules(spark):
    t = golden.frames(spark)
    rules = spark.createDataFrame(
        [
            (1, 1, 0, 102, "[balance] > 7500 -- big spenders", 0),
            (2, 1, 0, 103, "  [member_tier_id] IN (2, 3)\n  and [balance] >= 0\n", 0),
        ],
        golden.RULE_SCHEMA,
    )
    out = sorted((r.email_address, r.segment_type_id) for r in marketing_membership_frame(spark, t["profiles"], rules).collect())
    assert out == [("a@example.com", "102"), ("a@example.com", "103")]
