"""Nightly marketing runs that look at each tenant's snapshot first and fall back to its last good one.

A snapshot that is missing, much shorter than the one before or without any
opt-in value would empty a tenant's audiences, so its run uses older rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.membership import folded, opted_in, unfolded, with_segment_ids
from segmint.plans.history import ENVIRONMENT, NIGHTS, TENANT
from segmint.plans.marketing import marketing_rules
from segmint.session import broadcast_if_small, fresh_dir, materialize
from segmint.settings import MARKETING_SOURCE
from segmint.sources.sinks import AuditEvent, AuditLog, new_audit_log, read_run_folders, run_folder, write_run_folders
from segmint.sources.tables import FolderSource, read_profiles, read_rules

GOOD = "struct<run_date:date,rows:bigint>"
RUNS = "array<struct<run_date:date,rows:bigint,state:string,snapshot_used:date>>"


def judged_runs(history: DataFrame) -> DataFrame:
    """``(tpid, eapid, run_date, rows, state, snapshot_used)`` of every tenant on every date of ``history``.

    A snapshot is short with less than half the rows of the last good one,
    so each night is judged after the one before it, in a fold over the
    tenant's nights.  Only counts per tenant and night are shuffled.
    """
    dated = history.where("snapshot_date is not null")
    dates = [r[0] for r in dated.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    nights = dated.groupBy(*TENANT, "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count("mer_status").alias("known")
    )
    found = nights.groupBy(*TENANT).agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_date", F.struct("rows", "known")))).alias("found")
    )

    def judge(so_far: Column, date: Column) -> Column:
        night, last = F.col("found")[date], so_far["good"]
        rows = F.coalesce(night["rows"], F.lit(0)).cast("bigint")
        state = (
            F.when(rows == 0, "missing").when(night["known"] == 0, "no_opt_in")
            .when(rows * 2 < last["rows"], "short").otherwise("good")
        )
        good = F.when(state == "good", F.struct(date.alias("run_date"), rows.alias("rows"))).otherwise(last)
        run = F.struct(date.alias("run_date"), rows.alias("rows"), state.alias("state"), good["run_date"].alias("snapshot_used"))
        return F.struct(good.cast(GOOD).alias("good"), F.concat(so_far["runs"], F.array(run)).cast(RUNS).alias("runs"))

    start = F.struct(F.lit(None).cast(GOOD).alias("good"), F.array().cast(RUNS).alias("runs"))
    every_date = F.array(*map(F.lit, dates)).cast("array<date>")
    return found.select(*TENANT, F.inline(F.aggregate(every_date, start, judge, lambda end: end["runs"])))


def guarded_runs(spark: SparkSession, history: DataFrame, rules_table: DataFrame, root: str, audit: AuditLog) -> DataFrame:
    """Write the memberships of every run below ``root``; gives the judged runs with their number of memberships.

    A run folder holds all tenants of its locale, each from the snapshot that
    its run uses.  Rows are evaluated once, even if several runs fall back to
    them.  Every run that isn't good gets an audit row with the reason.
    """
    start = dt.datetime.now(dt.timezone.utc)
    runs = materialize(judged_runs(history))
    used = runs.where("snapshot_used is not null").groupBy(*TENANT, F.col("snapshot_used").alias("snapshot_date")).agg(
        F.collect_list("run_date").alias("run_dates")
    )
    rules = marketing_rules(spark, history.drop("snapshot_date"), rules_table)
    rows = opted_in(history).join(broadcast_if_small(used), [*TENANT, "snapshot_date"])
    sets = folded(with_segment_ids(spark, rows, rules), ("run_dates",))
    dated = sets.select("*", F.explode("run_dates").alias("run_date")).drop("run_dates")
    dates = [str(r[0]) for r in runs.select("run_date").distinct().collect()]
    written = write_run_folders(dated, root, ENVIRONMENT, dates=dates, finish=unfolded)

    end = dt.datetime.now(dt.timezone.utc)
    # One row per tenant and night without a good snapshot.
    events = [
        AuditEvent(MARKETING_SOURCE, None, 0, f"snapshot of tenant {r.tpid}/{r.eapid} on {r.run_date} not used", start, end,
                   r.state, r.rows)
        for r in runs.where("state != 'good'").collect()
    ]
    done, errors = [], []
    for (locale, night), result in written.items():
        leaf = run_folder(root, locale, ENVIRONMENT, night)
        if isinstance(result, Exception):
            errors.append(result)
            events.append(AuditEvent(MARKETING_SOURCE, None, 0, "failed", start, end, str(result), 0, leaf))
        else:
            done.append(AuditEvent(MARKETING_SOURCE, None, 1, "membership written", start, end, " ", result, leaf))
    audit.steps(events)
    audit.completions(done)
    if errors:
        raise errors[0]
    counts = read_run_folders(spark, [run.file_path for run in done]).groupBy(
        *[F.col(c).cast("int").alias(c) for c in TENANT], "run_date"
    ).agg(F.count(F.lit(1)).alias("memberships"))
    return runs.join(counts, [*TENANT, "run_date"], "left").select(
        "run_date", *TENANT, "rows", "state", "snapshot_used", F.coalesce("memberships", F.lit(0)).alias("memberships")
    )


def guarded_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept night's run per tenant: the state of its snapshot, the one used instead, and its memberships."""
    src = FolderSource(spark, folder)
    return guarded_runs(spark, read_profiles(src, NIGHTS), read_rules(src), fresh_dir(spark, "guarded"), new_audit_log(spark))
