"""Effects of rule edits against the catalog evaluated twice, once with each text."""

from collections import defaultdict

from brute import numbered, rule_hits
from pyspark.sql import functions as F

from segmint.plans import rule_edits
from segmint.sources.tables import FolderSource


def test_impact_equals_two_full_evaluations(spark, odd, scratch):
    src = FolderSource(spark, odd)
    profiles, log = src.read("profiles"), src.read("rule_changes")
    # A few tenants, as every text takes a query of its own here.
    rules = src.read("segment_definitions").where("tpid between 2 and 8")
    rows = numbered(profiles)
    _, hits = rule_hits(spark, rows, rules, value="id")
    edits = rule_edits.edited_texts(log, rules)
    # Every text becomes a rule of its own.
    texts = edits.withColumn("id", (F.col("change_id") * 2 + (F.col("side") == "after").cast("int")).cast("int"))
    _, text_hits = rule_hits(spark, rows, texts, value="id")
    of_rule, of_text = defaultdict(set), defaultdict(set)
    for row, rule in hits:
        of_rule[rule].add(row)
    for row, text in text_hits:
        of_text[text].add(row)
    segments = defaultdict(set)
    for r in rules.collect():
        segments[r.tpid, r.eapid, r.segment_type_id].add(r.id)
    want = {}
    for e in edits.where("side = 'before'").collect():
        key = (e.tpid, e.eapid, e.segment_type_id)
        others = set().union(*[of_rule[i] for i in segments[key] - {e.rule_id}])
        before, after = (others | of_text[e.change_id * 2 + side] for side in (0, 1))
        want[(e.change_id, *key)] = (len(before), len(after), len(after - before), len(before - after))

    found = rule_edits.change_impact(spark, profiles, rules, log, scratch).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == want and len(found) == len(want)
    moved = spark.read.parquet(f"{scratch}/memberships").groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in moved} == {"gained": sum(w[2] for w in want.values()), "lost": sum(w[3] for w in want.values())}
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.where("change_id is null or reason is null").isEmpty() and bad.where("status = 'invalid'").count() > 0
