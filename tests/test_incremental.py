"""Incremental nights equal full runs; changed rules and a stopped night are no exception."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from segmint.plans import history, incremental
from segmint.sources.sinks import MEMBERSHIP_SCHEMA, new_audit_log
from segmint.sources.tables import FolderSource

COLUMNS = ["run_date", *MEMBERSHIP_SCHEMA.names]


def test_every_night_equals_a_full_run(spark, odd, scratch):
    src = FolderSource(spark, odd)
    table, rules = src.read("profile_history"), src.read("segment_definitions")
    audit = new_audit_log(spark, f"{scratch}/audit")
    got = incremental.incremental_runs(spark, table, rules, f"{scratch}/nights", audit).collect()
    full = history.nightly_memberships(spark, table, rules).select(COLUMNS)
    assert Counter(tuple(r)[:-1] for r in got) == Counter(tuple(r) for r in full.withColumn("run_date", F.to_date("run_date")).collect())

    runs, rows = defaultdict(set), defaultdict(Counter)
    for r in table.collect():
        runs[r.tpid, r.eapid].add(r.snapshot_date)
        rows[r.snapshot_date][repr(tuple(r)[1:])] += r.mer_status == 1
    carried = {}
    for night, found in rows.items():
        carried[night] = 0
        for r in {repr(tuple(r)[1:]): r for r in table.where(F.col("snapshot_date") == F.lit(night)).collect()}.values():
            before = max((d for d in runs[r.tpid, r.eapid] if d < night), default=None)
            key = repr(tuple(r)[1:])
            carried[night] += found[key] if before and key in rows[before] else 0
    logged = spark.read.parquet(audit.detail_path).where("Status like 'rows carried over%'").collect()
    assert {r.Status[-10:]: r.RowCounts for r in logged} == {str(night): n for night, n in carried.items()}
    assert sum(carried.values()) > 0


def test_rules_that_changed_are_evaluated_again(spark, odd, scratch):
    src = FolderSource(spark, odd)
    rows = src.read("profiles").where("tpid = 1 and eapid = 0")
    audit, state = new_audit_log(spark, f"{scratch}/audit"), None
    seen = []
    # The third night repeats the second, as after a stop.
    for day, text in ((1, "test_keys < 50"), (2, "test_keys >= 50"), (2, "test_keys >= 50")):
        rules = [incremental.CompiledRule(1, 0, 7, text)]
        after = incremental.run_night(spark, rows, rules, dt.date(2024, 1, day), scratch, state, audit)
        state = state or after
        found = incremental.read_published(spark, scratch, "prod", incremental.NIGHT_SCHEMA).where(F.col("run_date") == f"2024-01-0{day}")
        seen.append(Counter(int(r.test_keys) >= 50 for r in found.collect()))
    opted = rows.where("mer_status = 1")
    low, high = opted.where("test_keys < 50").count(), opted.where("test_keys >= 50").count()
    assert seen == [{False: low}, {True: high}, {True: high}] and low and high


def test_rules_that_read_the_clock_have_a_version_per_night():
    rule = [incremental.CompiledRule(1, 0, 7, "last_booking_date > date_sub(current_date(), 30)")]
    plain = [incremental.CompiledRule(1, 0, 7, "test_keys < 50")]
    nights = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert len({incremental.rule_versions(rule, n)[0] for n in nights}) == 2
    assert len({incremental.rule_versions(plain, n)[0] for n in nights}) == 1
