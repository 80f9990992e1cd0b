"""Missed runs against a plain reading of the log, and a backfill with a run that fails."""

import datetime as dt
import os
from collections import Counter
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from segmint.plans import backfill, history
from segmint.sources.sinks import new_audit_log, read_run_folders, run_folder
from segmint.sources.tables import FolderSource


def plain_missed(processes, log, dates):
    locales = {}
    for p in processes:
        locales.setdefault(p.Locale.strip().lower(), set()).add(p.id)
    last = {}
    for r in log:
        if r.SourceName != "audience_membership":
            continue
        india = r.StartDate.replace(tzinfo=ZoneInfo("America/Los_Angeles")).astimezone(ZoneInfo("Asia/Kolkata")).date()
        for locale, ids in locales.items():
            if r.SourceID in ids:
                last[locale, india] = max(last.get((locale, india), ()), (r.StartDate, r.LogID, r.IsComplete == 1 and r.Status == "membership written"))
    return {(locale, date) for locale in locales for date in dates if not last.get((locale, date), (False,))[-1]}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_missed_runs(spark, request, which):
    src = FolderSource(spark, request.getfixturevalue(which))
    nights = src.read("profile_history").select("snapshot_date")
    found = backfill.missed_runs(src.read("process_config"), src.read("run_log"), nights)
    dates = {r[0] for r in nights.distinct().collect() if r[0]}
    want = plain_missed(src.read("process_config").collect(), src.read("run_log").collect(), dates)
    assert {(r.locale, r.run_date) for r in found.collect()} == want and found.count() == len(want)


def test_backfill_writes_and_logs_what_was_missed(spark, odd, scratch):
    src = FolderSource(spark, odd)
    table, rules = src.read("profile_history"), src.read("segment_definitions")
    processes, log = src.read("process_config").where("Locale in ('en_US', 'fr_FR', 'en_NZ')"), src.read("run_log")
    missed = backfill.missed_runs(processes, log, table.select("snapshot_date"))
    runs = sorted((r.locale, r.run_date) for r in missed.collect())
    broken = {run for run in runs if run[0] == "fr_fr"}
    # A file stands where the folder of a locale should be; a finished run has its rows already.
    os.makedirs(os.path.join(scratch, "FR"))
    with open(os.path.join(scratch, "FR", "fr_fr"), "w"):
        pass
    finished = run_folder(scratch, "en_us", "prod", "2024-01-09")
    spark.range(3).write.parquet(finished)
    audit = new_audit_log(spark, os.path.join(scratch, "audit"))
    folders = backfill.backfill(spark, table, rules, missed, scratch, audit)
    assert len(folders) == len(runs) - len(broken) and broken and spark.read.parquet(finished).count() == 3

    keys = {(str(date), locale) for locale, date in runs if (locale, date) not in broken}
    want = Counter(tuple(r) for r in history.nightly_memberships(spark, table, rules).select(
        "run_date", *read_run_folders(spark, []).columns[1:]).collect() if (str(r.run_date), r.locale) in keys)
    assert want and Counter(tuple(r) for r in read_run_folders(spark, folders).collect()) == want

    rows = spark.read.parquet(audit.detail_path)
    assert Counter(r.Status for r in rows.collect()) == {
        "failed": len(broken), "profiles imported": len(folders), "rules imported": len(folders), "membership written": len(folders)}
    # With these rows in the log, only the runs that failed are still missed.
    numbered = rows.withColumn("LogID", F.monotonically_increasing_id() + 10**9)
    longer = log.unionByName(numbered, allowMissingColumns=True)
    again = backfill.missed_runs(processes, longer, table.select("snapshot_date"))
    assert {(r.locale, r.run_date) for r in again.collect()} == broken


def test_a_night_that_cannot_be_evaluated_fails_alone(spark, odd, scratch):
    src = FolderSource(spark, odd)
    bad = F.raise_error(F.lit("damaged")).cast("int")
    table = src.read("profile_history").withColumn("mer_status", F.when(F.col("snapshot_date") == "2024-01-11", bad).otherwise(F.col("mer_status")))
    missed = spark.createDataFrame([("en_us", dt.date(2024, 1, d), 1) for d in (10, 11)], "locale string, run_date date, process_id int")
    audit = new_audit_log(spark, os.path.join(scratch, "audit"))
    folders = backfill.backfill(spark, table, src.read("segment_definitions"), missed, scratch, audit)
    assert [f.rsplit("/", 1)[1] for f in folders] == ["2024-01-10"]
    assert spark.read.parquet(audit.detail_path).where("IsComplete = 0 and ErrorMessage like '%damaged%'").count() == 1
