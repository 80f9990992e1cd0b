"""Memberships of many nights: sizes over time, periods of validity, and removal of recipients who opted out.

A tenant's runs are numbered by date, so "the run before" is a number less one.
Each recipient and segment then has a small set of run numbers, from which
joining, leaving and unbroken periods follow without comparing nights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators.membership import folded, opted_in, unfolded, with_segment_ids
from segmint.plans.marketing import marketing_rules
from segmint.plans.profiles import recipient_key
from segmint.session import broadcast_if_small, fresh_dir, materialize
from segmint.settings import MARKETING_SOURCE
from segmint.sources.sinks import (
    MEMBERSHIP_SCHEMA,
    AuditEvent,
    AuditLog,
    folder_locale,
    new_audit_log,
    read_run_folders,
    run_folder,
    write_run_folders,
)
from segmint.sources.tables import FolderSource, read_profiles, read_rules

ENVIRONMENT = "prod"
TENANT = ["tpid", "eapid"]
NIGHTS = "profile_history"


def nightly_sets(spark: SparkSession, history: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Memberships of every night in short form with their ``run_date``, all in one pass.

    Rules are checked without the date's column, so none can test it.
    """
    rules = marketing_rules(spark, history.drop("snapshot_date"), rules_table)
    rows = opted_in(history).where("snapshot_date is not null").withColumnRenamed("snapshot_date", "run_date")
    return folded(with_segment_ids(spark, rows, rules), ("run_date",))


def nightly_memberships(spark: SparkSession, history: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Membership rows of every night with their ``run_date``."""
    return unfolded(nightly_sets(spark, history, rules_table), ("run_date",))


def write_nights(spark: SparkSession, folder: str, root: str) -> list[str]:
    """Write the memberships of all nights below ``root``, one folder per locale and night; gives the folders."""
    src = FolderSource(spark, folder)
    written = write_run_folders(
        nightly_sets(spark, read_profiles(src, NIGHTS), read_rules(src)), root, ENVIRONMENT, finish=unfolded
    )
    for result in written.values():
        if isinstance(result, Exception):
            raise result
    return [run_folder(root, locale, ENVIRONMENT, night) for locale, night in written]


def tenant_runs(history: DataFrame) -> DataFrame:
    """``(tpid, eapid, run_date, run)``: every date on which a tenant has rows, numbered from 1."""
    dates = history.select(*TENANT, F.col("snapshot_date").alias("run_date")).where("run_date is not null").distinct()
    return materialize(dates.withColumn("run", F.row_number().over(Window.partitionBy(*TENANT).orderBy("run_date"))))


def numbered(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Membership rows with integer tenant and segment and the number of their run."""
    typed = rows.select(
        *[F.col(c).cast("int").alias(c) for c in (*TENANT, "segment_type_id")], "email_address", "run_date"
    )
    return typed.join(broadcast_if_small(runs), [*TENANT, "run_date"]).drop("run_date")


def run_sets(rows: DataFrame) -> DataFrame:
    """Per recipient and segment the runs that hold it, with those that begin and end an unbroken series."""

    def without_neighbour(step: int) -> Column:
        return F.array_sort(F.array_except("runs", F.transform("runs", lambda run: run + step)))

    return (
        rows.where("email_address is not null").groupBy(*TENANT, "email_address", "segment_type_id")
        .agg(F.collect_set("run").alias("runs"))
        .withColumns({"begins": without_neighbour(1), "ends": without_neighbour(-1)})
    )


def segment_sizes_by_run(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows, recipients, joined and departed recipients of every segment and run.

    A segment also has a row in the run after its last members, with zeros.
    """
    rows = numbered(members, runs)
    segment, counts = [*TENANT, "segment_type_id"], ["rows", "recipients", "joined", "departed"]

    def event(run: Column, name: str | None, n: Column = F.lit(1)) -> Column:
        values = [(n if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts]
        return F.struct(run.cast("int").alias("run"), *values)

    in_run = rows.groupBy(*segment, "run").agg(F.count(F.lit(1)).alias("n")).select(
        *segment, F.inline(F.array(event(F.col("run"), "rows", F.col("n")), event(F.col("run") + 1, None)))
    )
    changes = run_sets(rows).select(*segment, F.inline(F.concat(
        F.transform("runs", lambda run: event(run, "recipients")),
        F.transform("begins", lambda run: event(run, "joined")),
        F.transform("ends", lambda run: event(run + 1, "departed")),
    )))
    sums = in_run.unionByName(changes).groupBy(*segment, "run").agg(*[F.sum(c).alias(c) for c in counts])
    # Runs after a tenant's last one have no date and go here.
    return sums.join(broadcast_if_small(runs), [*TENANT, "run"]).select(
        "run_date", *segment, "rows", "recipients",
        *[F.when(F.col("run") > 1, F.col(c)).alias(c) for c in ("joined", "departed")],
    )


def segment_size_history(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes of every nightly run, taken from the written folders, with who joined and who left."""
    written = read_run_folders(spark, write_nights(spark, folder, fresh_dir(spark, "nights")))
    return segment_sizes_by_run(written, tenant_runs(FolderSource(spark, folder).read(NIGHTS)))


def periods(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Unbroken series of runs that hold a membership, as dates; current when the tenant's latest run is the last."""
    dates = runs.groupBy(*TENANT).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("run", "run_date"))), lambda r: r["run_date"]).alias("dates")
    )
    series = run_sets(numbered(members, runs)).select(
        *TENANT, "email_address", "segment_type_id", F.inline(F.arrays_zip("begins", "ends"))
    )
    return series.join(broadcast_if_small(dates), TENANT).select(
        *TENANT, "email_address", "segment_type_id",
        F.element_at("dates", F.col("begins")).alias("valid_from"), F.element_at("dates", F.col("ends")).alias("valid_to"),
        (F.col("ends") == F.size("dates")).alias("is_current"),
    )


def membership_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly memberships condensed into periods of validity."""
    src = FolderSource(spark, folder)
    history = read_profiles(src, NIGHTS)
    return periods(nightly_memberships(spark, history, read_rules(src)), tenant_runs(history))


def opted_out_keys(history: DataFrame) -> DataFrame:
    """``(tpid, eapid, email_key)`` of recipients with an opted-out row on their tenant's latest date."""
    latest = history.groupBy(*TENANT).agg(F.max("snapshot_date").alias("snapshot_date"))
    rows = history.where("mer_status = 0").join(broadcast_if_small(latest), [*TENANT, "snapshot_date"])
    keyed = rows.select(*[F.col(c).cast("string").alias(c) for c in TENANT], recipient_key(F.col("email_address")).alias("email_key"))
    return keyed.where("email_key is not null").distinct()


def purge(spark: SparkSession, root: str, folders: list[str], keys: DataFrame, audit: AuditLog) -> int:
    """Remove the membership rows of ``keys`` from run folders; gives the number of rows removed.

    Only folders that hold such rows are replaced.  What stays is written
    beside them first, so a stopped purge can simply run again.
    """
    start = dt.datetime.now(dt.timezone.utc)
    keys = broadcast_if_small(materialize(keys))
    on = [*TENANT, "email_key"]
    rows = read_run_folders(spark, folders).withColumn("email_key", recipient_key(F.col("email_address")))
    # One row for each folder with something to remove.
    hit = rows.join(keys, on, "left_semi").groupBy(folder_locale().alias("locale"), F.col("run_date").cast("string")).count().collect()
    removed = sum(r["count"] for r in hit)
    if hit:
        runs = [(r[0], r[1]) for r in hit]
        affected = read_run_folders(spark, [run_folder(root, locale, ENVIRONMENT, night) for locale, night in runs])
        kept = affected.withColumn("email_key", recipient_key(F.col("email_address"))).join(keys, on, "left_anti").drop("email_key")
        for result in write_run_folders(kept, root, ENVIRONMENT, runs).values():
            if isinstance(result, Exception):
                raise result
    audit.completion(AuditEvent(MARKETING_SOURCE, None, 1, "opted-out recipients removed", start,
                                dt.datetime.now(dt.timezone.utc), " ", removed, root))
    return removed


def opt_out_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Write all nights' memberships, remove everyone who has since opted out, and return what is left."""
    root = fresh_dir(spark, "nights")
    folders = write_nights(spark, folder, root)
    purge(spark, root, folders, opted_out_keys(FolderSource(spark, folder).read(NIGHTS)), new_audit_log(spark))
    return read_run_folders(spark, folders).select("run_date", *MEMBERSHIP_SCHEMA.names)
