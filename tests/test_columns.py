"""What depends on a snapshot column, against a catalog without the rules that fail when it is gone."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.rules import classify_rules
from segmint.plans import columns
from segmint.plans.marketing import marketing_membership_frame
from segmint.sources.tables import FolderSource, load_catalog


def test_names_leave_out_literals_and_parts_of_names(spark):
    texts = [
        ("Age > 3 AND city = 'tier'", ["age", "and", "city"]),
        ("city = \"age\" OR note = 'it''s a tier'", ["city", "or", "note"]),
        (r"note = 'a\'tier' AND `Tier_x` = 1", ["note", "and", "tier_x"]),
        ("", []),
    ]
    rows = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", columns.names_in(F.col("t")).alias("names"))
    got = {r.t: [n for n in r.names if not n.isdigit()] for r in rows.collect()}
    assert got == dict(texts)


def test_impact_equals_a_catalog_without_the_rules(spark, odd):
    src = FolderSource(spark, odd)
    profiles, catalog = src.read("profiles"), load_catalog(src, drop_id=False)
    got = {r.column_name: r for r in columns.column_impact(spark, profiles, catalog).collect()}
    assert list(got) and set(got) == set(profiles.columns)
    every = catalog["rules"]
    valid = {r.id: r for r in classify_rules(spark, every, profiles.schema).where("status = 'valid'").collect()}
    total = marketing_membership_frame(spark, profiles, every).count()
    busiest = sorted(got, key=lambda c: -got[c].rules)
    for column in (*busiest[:3], busiest[-1]):
        without = T.StructType([f for f in profiles.schema if f.name != column])
        left = {r.id for r in classify_rules(spark, every, without).where("status = 'valid'").collect()}
        users = [r for i, r in valid.items() if i not in left]
        kept = every.where(~F.col("id").isin([r.id for r in users]))
        row = got[column]
        assert row.rules == len(users), column
        assert row.segments == len({(r.tpid, r.eapid, r.segment_type_id) for r in users})
        assert row.lost_rows == total - marketing_membership_frame(spark, profiles, kept).count()
    assert got[busiest[0]].campaigns > 0 and got[busiest[-1]].rules == 0


def test_another_rule_of_the_segment_holds_a_row(spark, odd):
    src = FolderSource(spark, odd)
    profiles = src.read("profiles").where("tpid = 1 and eapid = 0")
    # Made up for the test: one segment with two rules, another with one.
    rules = spark.createDataFrame(
        [(1, 1, 0, 7, 0, "test_keys < 60"), (2, 1, 0, 7, 0, "mer_status = 1 AND test_keys >= 40"), (3, 1, 0, 8, 0, "locale IS NULL")],
        "id int, tpid int, eapid int, segment_type_id int, segment_deleted_flag int, segment_criteria string",
    )
    lost = columns.lost_memberships(spark, profiles, columns.rules_with_columns(spark, profiles, rules))
    opted = profiles.where("mer_status = 1")
    assert {r.name: r.lost_rows for r in lost.collect()} == {
        "test_keys": opted.where("test_keys is not null").count(),
        "mer_status": opted.where("test_keys >= 60").count(),
        "locale": opted.where("locale is null").count(),
    }
