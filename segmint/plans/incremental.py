"""Nightly memberships kept current: only profile rows that are new or changed are evaluated.

A night leaves behind the segment set of every opted-in row, told by a digest
of the row.  The next night takes the sets of rows it finds there and evaluates
the rest.  Rules may change between nights, so a tenant's sets hold only as
long as its rules stay the same and none of them reads the clock.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.membership import SEGMENT_IDS, folded, opted_in, unfolded
from segmint.operators.rules import CompiledRule, matched_values
from segmint.plans.history import ENVIRONMENT, NIGHTS, TENANT
from segmint.plans.marketing import marketing_rules
from segmint.plans.profiles import row_digest
from segmint.session import fresh_dir, rule_semantics
from segmint.settings import MARKETING_SOURCE
from segmint.sources.published import publish, read_published
from segmint.sources.sinks import MEMBERSHIP_SCHEMA, AuditEvent, AuditLog, new_audit_log
from segmint.sources.tables import FolderSource, read_profiles, read_rules

# Functions whose result changes from night to night.
CLOCK = re.compile(r"\b(current_date|current_timestamp|curdate|now|localtimestamp|unix_timestamp)\b", re.IGNORECASE)
STATE = "tpid int, eapid int, digest struct<a:bigint,b:bigint>, rules string, kept array<int>"
NIGHT_SCHEMA = T.StructType([*MEMBERSHIP_SCHEMA, T.StructField("carried_over", T.BooleanType())])


def rule_versions(rules: list[CompiledRule], night: dt.date) -> list[tuple[int, int, str]]:
    """``(tpid, eapid, version)``: a digest of each tenant's rules, never the same twice when they read the clock."""
    texts = defaultdict(list)
    for rule in rules:
        texts[rule.tpid, rule.eapid].append(f"{rule.value}:{rule.text}")
    return [
        (*tenant, hashlib.sha256("\0".join([*own, str(night) if any(map(CLOCK.search, own)) else ""]).encode()).hexdigest())
        for tenant, own in texts.items()
    ]


def night_sets(spark: SparkSession, rows: DataFrame, rules: list[CompiledRule], state: DataFrame, night: dt.date) -> DataFrame:
    """Opted-in rows of a night with their segment set, taken from ``state`` where that still holds.

    ``carried_over`` tells rows that the tenant's previous run had as well.
    """
    versions = spark.createDataFrame(rule_versions(rules, night), "tpid int, eapid int, version string")
    # One row per tenant with rules; the rules themselves are on the driver.
    known = opted_in(rows).withColumn("digest", row_digest(rows)).join(F.broadcast(versions), TENANT, "left").join(
        state, [*TENANT, "digest"], "left"
    )
    with rule_semantics(spark):
        # The second branch is evaluated only for rows that need it.
        ids = F.when(F.col("kept").isNotNull() & F.col("rules").eqNullSafe(F.col("version")), F.col("kept")).otherwise(
            matched_values(rules)
        )
        return known.select(
            *TENANT, "locale", "email_address", "test_keys", "digest", F.coalesce("version", F.lit("")).alias("version"),
            ids.alias(SEGMENT_IDS), F.col("kept").isNotNull().alias("carried_over"),
        )


def run_night(spark: SparkSession, rows: DataFrame, rules: list[CompiledRule], night: dt.date, root: str, state: str | None,
              audit: AuditLog) -> str:
    """Bring the published memberships below ``root`` up to ``night``; gives the folder with the state for the next one.

    ``rows`` is that night's snapshot and ``state`` the folder that the night
    before gave, ``None`` before the first.  A tenant without any rows
    tonight has no run and keeps its state.  Nothing earlier is changed, so a
    night that stopped can simply run again.
    """
    start = dt.datetime.now(dt.timezone.utc)
    before = spark.read.schema(STATE).parquet(state) if state else spark.createDataFrame([], STATE)
    sets, following = fresh_dir(spark, "night"), fresh_dir(spark, "night-state")
    night_sets(spark, rows, rules, before, night).write.parquet(sets)
    found = spark.read.parquet(sets)
    # Equal rows have equal sets, so each is kept once; the partial aggregation thins out copies before the shuffle.
    tonight = found.groupBy(*TENANT, "digest").agg(F.first("version").alias("rules"), F.first(SEGMENT_IDS).alias("kept"))
    absent = before.join(rows.select(*TENANT).distinct(), TENANT, "left_anti")
    tonight.unionByName(absent).write.parquet(following)

    extra = ("carried_over",)
    written = publish(folded(found, extra).withColumn("run_date", F.lit(str(night))), root, ENVIRONMENT, dates=[str(night)],
                      finish=lambda rows: unfolded(rows, extra))
    counts = {r.carried_over: r["count"] for r in found.groupBy("carried_over").count().collect()}
    end, errors = dt.datetime.now(dt.timezone.utc), [rows for rows in written.values() if isinstance(rows, Exception)]
    audit.steps([
        AuditEvent(MARKETING_SOURCE, None, 1, f"rows carried over on {night}", start, end, " ", counts.get(True, 0), root),
        AuditEvent(MARKETING_SOURCE, None, 1, f"rows evaluated on {night}", start, end, " ", counts.get(False, 0), root),
        *[AuditEvent(MARKETING_SOURCE, None, 0, "failed", start, end, str(err), 0, root) for err in errors],
    ])
    if errors:
        raise errors[0]
    audit.completion(AuditEvent(MARKETING_SOURCE, None, 1, f"memberships written on {night}", start, end, " ",
                                sum(written.values()), root))
    return following


def incremental_runs(spark: SparkSession, history: DataFrame, rules_table: DataFrame, root: str, audit: AuditLog) -> DataFrame:
    """Run every night of ``history`` after the one before it; gives the published memberships of all nights."""
    rules = marketing_rules(spark, history.drop("snapshot_date"), rules_table)
    state = None
    for row in history.select("snapshot_date").where("snapshot_date is not null").distinct().orderBy("snapshot_date").collect():
        rows = history.where(F.col("snapshot_date") == F.lit(row[0])).drop("snapshot_date")
        state = run_night(spark, rows, rules, row[0], root, state, audit)
    return read_published(spark, root, ENVIRONMENT, NIGHT_SCHEMA)


def incremental_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships of every kept night, each evaluated only where it differs from the tenant's run before."""
    src = FolderSource(spark, folder)
    return incremental_runs(spark, read_profiles(src, NIGHTS), read_rules(src), fresh_dir(spark, "nights"), new_audit_log(spark))
