"""Audited runs: one locale, or every configured locale in one job.

A locale run resolves its snapshot from the control tables, evaluates the
marketing pass, opens the loyalty pass when a statement campaign launches,
writes both outputs to ``root/MARKET/locale/env/date`` and appends an audit row
for every step.  Row counts come from observations made during the writes, so
no output is counted in a second pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.locale import canonical_text, market_of_text, normalized_locale
from segmint.operators.campaigns import due_campaigns, reached_for_date
from segmint.operators.control import process_ids, resolve_snapshots
from segmint.operators.membership import folded, memberships, opted_in, unfolded
from segmint.operators.rules import classify_rules, compile_rules, usable_rules
from segmint.plans.loyalty import loyalty_sets
from segmint.plans.marketing import marketing_sets_frame
from segmint.plans.snapshots import SnapshotRun, log_snapshots, run_snapshots
from segmint.session import fresh_dir
from segmint.settings import (
    INDIA_ZONE,
    LAUNCH_CUTOFF_HOUR,
    LOYALTY_SOURCE,
    MARKETING_SOURCE,
    PACIFIC_ZONE,
    RunSettings,
)
from segmint.sources.sinks import (
    MEMBERSHIP_SCHEMA,
    NO_LOCALE,
    AuditEvent,
    AuditLog,
    membership_leaf,
    new_audit_log,
    read_run_folders,
    run_folder,
    write_membership,
    write_membership_by_locale,
    write_quarantine,
    write_run_folders,
)
from segmint.sources.tables import (
    LOYALTY_PROFILE_COLUMNS,
    PROFILE_COLUMNS,
    FolderSource,
    load_catalog,
    read_loyalty_profiles,
    read_profiles,
    read_rules,
    read_snapshot,
)


class RunError(RuntimeError):
    """A run step failed; the message names the step and what was missing."""


def quarantine_leaf(settings: RunSettings, scope: str, date_text: str) -> str:
    """Where a run keeps the rules it sets aside; a rerun replaces that table only."""
    return "/".join([settings.quarantine_root.rstrip("/"), scope, settings.environment, date_text])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_dates_of(settings: RunSettings) -> tuple[dt.date, dt.date, dt.date]:
    """(input date, output date, launch date) of a run.

    Output folders carry the India date; the launch date is the India date
    once the Pacific hour passes the cut-over and the Pacific date before it;
    input paths use the UTC date.  Explicit dates in the settings win.
    """
    from zoneinfo import ZoneInfo

    instant = settings.instant()
    pacific = instant.astimezone(ZoneInfo(PACIFIC_ZONE))
    india = instant.astimezone(ZoneInfo(INDIA_ZONE)).date()
    launch = india if pacific.hour > LAUNCH_CUTOFF_HOUR else pacific.date()
    return (
        settings.input_date or instant.date(),
        settings.output_date or india,
        settings.launch_date or launch,
    )


def snapshot_tenant(snapshot: DataFrame) -> tuple[int, int]:
    """The only tenant among a snapshot's opted-in rows; fails naming what was found otherwise."""
    found = sorted(
        (r.tpid, r.eapid) for r in opted_in(snapshot).select("tpid", "eapid").distinct().collect()
    )
    if not found:
        raise RunError("no tenant: the snapshot has no opted-in rows")
    if len(found) > 1:
        raise RunError(f"ambiguous tenant: the snapshot holds tenants {found}")
    return found[0]


def locale_snapshot(profiles: DataFrame, locale: str) -> DataFrame:
    """Rows whose locale, trimmed, equals ``locale`` ignoring case."""
    return profiles.where(normalized_locale(F.col("locale")) == F.lit(locale.strip().lower()))


def locale_marketing_frame(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame, locale: str,
                           tenant: tuple[int, int] | None = None,
                           observation: Observation | None = None, **texts) -> tuple[DataFrame, tuple[int, int]]:
    """Memberships of one locale and tenant, stamped with the tenant and the locale as typed."""
    snapshot = locale_snapshot(profiles, locale)
    if tenant is None:
        tenant = snapshot_tenant(snapshot)
    tpid, eapid = tenant
    snapshot = snapshot.where((F.col("tpid") == tpid) & (F.col("eapid") == eapid))
    rules = compile_rules(
        usable_rules(classify_rules(spark, rules_table.where((F.col("tpid") == tpid) & (F.col("eapid") == eapid)),
                                    profiles.schema, **texts))
    )
    eligible = opted_in(snapshot)
    if observation is not None:
        eligible = eligible.observe(observation, F.count(F.lit(1)).alias("rows"))
    return memberships(spark, eligible, rules, tpid=tpid, eapid=eapid, locale=locale), tenant


def locale_marketing_run(spark: SparkSession, folder: str) -> DataFrame:
    """The marketing pass as one locale run computes it: locale 'en_us', tenant (1, 0).

    The rows are written to the run's folder, with audit rows, and read back.
    """
    src, settings = FolderSource(spark, folder), default_run_settings(spark, folder)
    audit, start, observed = new_audit_log(spark, settings.audit_root), _now(), Observation("opted_in_rows")
    date_text = run_dates_of(settings)[1].isoformat()
    leaf = run_folder(settings.output_root, settings.locale, settings.environment, date_text)
    try:
        frame, _ = locale_marketing_frame(
            spark, read_profiles(src), read_rules(src), settings.locale, settings.tenant, observed
        )
        rows = write_membership(frame, leaf)
    except Exception as err:
        audit.step(AuditEvent(MARKETING_SOURCE, None, 0, "failed", start, _now(), str(err), 0, leaf))
        raise
    audit.step(AuditEvent(MARKETING_SOURCE, None, 1, "profile snapshot read", start, _now(), " ",
                          int(observed.get["rows"]), src.path("profiles")))
    audit.completion(AuditEvent(MARKETING_SOURCE, None, 1, "segment mapping completed", start, _now(), " ", rows, leaf))
    return spark.read.schema(MEMBERSHIP_SCHEMA).parquet(leaf)


@dataclass
class RunResult:
    audit: AuditLog
    marketing_path: str | None = None
    marketing_rows: int = 0
    loyalty_path: str | None = None
    loyalty_rows: int = 0


def _resolve_process_id(source, settings: RunSettings) -> int:
    rows = (
        process_ids(source.read("process_config"))
        .where((F.col("Locale") == canonical_text(settings.locale)) & (F.col("brand") == settings.brand))
        .select("process_id")
        .collect()
    )
    if not rows:
        raise RunError(f"no process id for locale {canonical_text(settings.locale)!r} and brand {settings.brand!r}")
    return int(rows[0][0])


def snapshot_path(settings: RunSettings, path: str) -> str:
    """A path from the run log, below the snapshot root if there is one."""
    return f"{settings.snapshot_root.rstrip('/')}/{path}" if settings.snapshot_root else path


def _resolve_snapshot_path(source, settings: RunSettings, input_date: dt.date) -> str:
    if settings.marketing_snapshot:
        return settings.marketing_snapshot
    rows = (
        resolve_snapshots(source.read("etl_config"), source.read("run_log"), input_date)
        .where(F.col("locale") == settings.locale.strip().lower())
        .select("path")
        .collect()
    )
    if not rows or rows[0][0] is None:
        raise RunError(f"no completed snapshot load for locale {settings.locale!r}")
    return snapshot_path(settings, rows[0][0])


def run_locale(spark: SparkSession, source, settings: RunSettings, audit: AuditLog) -> RunResult:
    """One audited run of a locale: marketing pass, then the loyalty pass when its gate opens.

    Every step appends an audit row; a failing step appends a failure row
    with the reason and re-raises the original exception.
    """
    input_date, output_date, launch_date = run_dates_of(settings)
    run_start = _now()
    date_text = output_date.isoformat()
    result = RunResult(audit)

    step_start = _now()
    try:
        market = market_of_text(settings.locale)
        process_id = _resolve_process_id(source, settings)
    except Exception as err:
        audit.step(AuditEvent(MARKETING_SOURCE, None, 0, "failed", step_start, _now(), str(err)))
        raise
    audit.step(AuditEvent(MARKETING_SOURCE, process_id, 1, "parameters accepted", step_start, _now()))

    step_start = _now()
    path = " "
    try:
        path = _resolve_snapshot_path(source, settings, input_date)
        profiles = read_snapshot(spark, path, PROFILE_COLUMNS)
    except Exception as err:
        audit.step(AuditEvent(MARKETING_SOURCE, process_id, 0, "failed", step_start, _now(),
                              f"profile snapshot not read: {err}", 0, path))
        raise
    profiles_step = (step_start, path)

    step_start = _now()
    try:
        catalog = load_catalog(source, drop_id=False, names=settings.catalog_names())
        classified = classify_rules(spark, catalog["rules"], profiles.schema, **settings.rule_texts())
        if settings.quarantine_root:
            write_quarantine(classified, quarantine_leaf(settings, settings.locale, date_text))
    except Exception as err:
        audit.step(AuditEvent(MARKETING_SOURCE, process_id, 0, "failed", step_start, _now(),
                              f"rule catalog not read: {err}"))
        raise
    rules_step = step_start

    observed = Observation("opted_in_rows")
    leaf = membership_leaf(settings.output_root, market, settings.locale, settings.environment, date_text)
    step_start = _now()
    try:
        frame, tenant = locale_marketing_frame(
            spark, profiles, catalog["rules"], settings.locale, settings.tenant, observed, **settings.rule_texts()
        )
        rows = write_membership(frame, leaf)
    except Exception as err:
        audit.step(AuditEvent(MARKETING_SOURCE, process_id, 0, "failed", step_start, _now(),
                              f"segment mapping failed: {err}", 0, leaf))
        raise
    end = _now()
    audit.step(AuditEvent(MARKETING_SOURCE, process_id, 1, "profile snapshot read", profiles_step[0], end, " ",
                          int(observed.get.get("rows", 0)), profiles_step[1]))
    audit.step(AuditEvent(MARKETING_SOURCE, process_id, 1, "segment definition imported", rules_step, end))
    audit.completion(AuditEvent(MARKETING_SOURCE, process_id, 1, "segment mapping completed", run_start, end, " ",
                                rows, leaf))
    result.marketing_path, result.marketing_rows = leaf, rows

    loyalty_leaf = membership_leaf(
        settings.loyalty_output_root or settings.output_root, market, settings.locale, settings.environment, date_text
    )
    tpid, eapid = tenant
    try:
        gate_open = not due_campaigns(catalog["campaigns"], launch_date, settings.program_type).where(
            (F.col("tpid") == tpid) & (F.col("eapid") == eapid)
        ).isEmpty()
    except Exception as err:
        audit.step(AuditEvent(LOYALTY_SOURCE, process_id, 0, "failed", run_start, _now(),
                              f"campaigns not read: {err}", 0, loyalty_leaf))
        raise
    if not gate_open:
        audit.completion(AuditEvent(LOYALTY_SOURCE, process_id, 1, "no loyalty campaign launches today", run_start,
                                    _now(), " ", 0, loyalty_leaf))
        return result

    step_start = _now()
    loyalty_path = settings.loyalty_snapshot or " "
    try:
        loyalty = read_snapshot(spark, loyalty_path, LOYALTY_PROFILE_COLUMNS)
    except Exception as err:
        audit.step(AuditEvent(LOYALTY_SOURCE, process_id, 0, "failed", step_start, _now(),
                              f"loyalty snapshot not read: {err}", 0, loyalty_path))
        raise
    loyalty_read = step_start
    step_start = _now()
    observed_loyalty = Observation("loyalty_rows")
    try:
        reached = reached_for_date(catalog, launch_date, settings.program_type, settings.published_statuses)
        valid = (
            usable_rules(classify_rules(spark, catalog["rules"], loyalty.schema, **settings.rule_texts()))
            .where((F.col("tpid") == tpid) & (F.col("eapid") == eapid))
            .join(reached, ["tpid", "eapid", "segment_type_id"], "left_semi")
        )
        loyalty_rules = compile_rules(valid)
        loyalty_rows_in = loyalty.observe(observed_loyalty, F.count(F.lit(1)).alias("rows"))
        loyalty_frame = memberships(
            spark, loyalty_rows_in, loyalty_rules, tpid=tpid, eapid=eapid, locale=settings.locale
        )
        rows = write_membership(loyalty_frame, loyalty_leaf)
    except Exception as err:
        audit.step(AuditEvent(LOYALTY_SOURCE, process_id, 0, "failed", step_start, _now(),
                              f"loyalty segment mapping failed: {err}", 0, loyalty_leaf))
        raise
    end = _now()
    audit.step(AuditEvent(LOYALTY_SOURCE, process_id, 1, "loyalty snapshot read", loyalty_read, end, " ",
                          int(observed_loyalty.get.get("rows", 0)), loyalty_path))
    audit.step(AuditEvent(LOYALTY_SOURCE, process_id, 1, "loyalty segment definition imported", step_start, end))
    audit.completion(AuditEvent(LOYALTY_SOURCE, process_id, 1, "loyalty segment mapping completed", run_start, end,
                                " ", rows, loyalty_leaf))
    result.loyalty_path, result.loyalty_rows = loyalty_leaf, rows
    return result


def default_run_settings(spark: SparkSession, folder: str, locale: str = "en_us") -> RunSettings:
    """Settings for a run over a folder of tables, writing into fresh folders of the work area."""
    root = fresh_dir(spark, "run")
    src = FolderSource(spark, folder)
    return RunSettings(
        locale=locale,
        environment="prod",
        brand="Brand North",
        tenant=(1, 0),
        run_instant=dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc),
        output_root=f"{root}/membership",
        loyalty_output_root=f"{root}/loyalty_membership",
        audit_root=f"{root}/audit",
        quarantine_root=f"{root}/quarantine",
        marketing_snapshot=src.path("profiles"),
        loyalty_snapshot=src.path("loyalty_profiles"),
    )


def audited_run(spark: SparkSession, source, settings: RunSettings) -> DataFrame:
    """Run one locale end to end and return its audit trail (detail log)."""
    audit = new_audit_log(spark, settings.audit_root)
    run_locale(spark, source, settings, audit)
    return spark.read.parquet(audit.detail_path)


def write_pass(frame: DataFrame, root: str, settings: RunSettings, audit: AuditLog, source_name: str,
               start: dt.datetime, locales: list[str] | None = None,
               finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write one pass of all tenants into a folder per locale, log every folder, and read the rows back.

    Without a list of locales, those with an earlier table of the date but no rows now get an empty one.
    The first folder that can't be written fails the pass, after all were tried and logged.
    """
    date_text = run_dates_of(settings)[1].isoformat()
    runs = None if locales is None else [(locale, date_text) for locale in locales]
    written = write_run_folders(frame.withColumn("run_date", F.lit(date_text)), root, settings.environment, runs, [date_text], finish)
    leaves = {run: run_folder(root, run[0], settings.environment, run[1]) for run in written}
    errors = {run: rows for run, rows in written.items() if isinstance(rows, Exception)}
    audit.steps([AuditEvent(source_name, None, 0, "failed", start, _now(), str(err), 0, leaves[run])
                 for run, err in errors.items()])
    audit.completions([AuditEvent(source_name, None, 1, "segment mapping completed", start, _now(), " ", rows, leaves[run])
                       for run, rows in written.items() if run not in errors])
    for err in errors.values():
        raise err
    return read_run_folders(frame.sparkSession, list(leaves.values())).drop("run_date")


def marketing_membership_run(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every opted-in profile row to the segments whose live rule it satisfies, and write the result.

    All tenants are evaluated at once and written to ``root/MARKET/locale/env/date``.
    Rules that are set aside go to a quarantine table, and audit rows tell what
    was read and written.  Returns the written rows.
    """
    src, settings, start = FolderSource(spark, folder), default_run_settings(spark, folder), _now()
    audit, observed = new_audit_log(spark, settings.audit_root), Observation("opted_in_rows")
    profiles, rules = read_profiles(src), read_rules(src)
    date_text = run_dates_of(settings)[1].isoformat()
    write_quarantine(classify_rules(spark, rules, profiles.schema), quarantine_leaf(settings, "all", date_text))
    audit.step(AuditEvent(MARKETING_SOURCE, None, 1, "segment definition imported", start, _now()))
    sets = folded(marketing_sets_frame(spark, profiles, rules, observed))
    rows = write_pass(sets, settings.output_root, settings, audit, MARKETING_SOURCE, start, finish=unfolded)
    audit.step(AuditEvent(MARKETING_SOURCE, None, 1, "profile snapshot read", start, _now(), " ",
                          int(observed.get["rows"]), src.path("profiles")))
    return rows


def loyalty_membership_run(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty memberships of the 2024-01-15 statement, written per locale and logged.

    Tenants without a due statement write nothing and log a success of zero
    rows.  A locale of a tenant with one gets a table even without members.
    """
    src, settings, start = FolderSource(spark, folder), default_run_settings(spark, folder), _now()
    audit, launch_date = new_audit_log(spark, settings.audit_root), run_dates_of(settings)[2]
    profiles, catalog = read_loyalty_profiles(src), load_catalog(src, drop_id=False)
    due = due_campaigns(catalog["campaigns"], launch_date, settings.program_type).select("tpid", "eapid").distinct()
    # One row per tenant and spelling of a locale.
    present = profiles.groupBy("tpid", "eapid", normalized_locale(F.col("locale")).alias("locale")).count()
    present = present.join(due.withColumn("due", F.lit(True)), ["tpid", "eapid"], "left").collect()
    closed = sorted({(r.tpid, r.eapid) for r in present if not r.due})
    audit.step(AuditEvent(LOYALTY_SOURCE, None, 1, "loyalty snapshot read", start, _now(), " ",
                          sum(r["count"] for r in present), src.path("loyalty_profiles")))
    audit.completions([AuditEvent(LOYALTY_SOURCE, None, 1, f"no loyalty campaign launches today for tenant {tenant}",
                                  start, _now()) for tenant in closed])
    sets = folded(loyalty_sets(spark, profiles, catalog, launch_date))
    audit.step(AuditEvent(LOYALTY_SOURCE, None, 1, "loyalty segment definition imported", start, _now()))
    locales = sorted({r.locale or NO_LOCALE for r in present if r.due})
    return write_pass(sets, settings.loyalty_output_root, settings, audit, LOYALTY_SOURCE, start, locales, unfolded)


def nightly_run(spark: SparkSession, source, settings: RunSettings, audit: AuditLog) -> DataFrame:
    """Every configured locale in one job, the marketing pass first and then the loyalty pass.

    Locales without a usable snapshot load or process id get a failure row and
    are left out.  The others are evaluated together, as far as their snapshots
    agree, and written one by one, each with its own audit rows: what was read
    and written, or the reason of a failure, which stops neither the other
    locales nor the other pass.
    """
    input_date, output_date, launch_date = run_dates_of(settings)
    run_start = _now()
    date_text = output_date.isoformat()
    config = (
        process_ids(source.read("process_config"))
        .where(F.col("brand") == settings.brand)
        .select(F.lower(F.trim("Locale")).alias("locale"), "process_id")
    )
    resolved = resolve_snapshots(source.read("etl_config"), source.read("run_log"), input_date)
    # One row per configured locale: bounded by the size of the process configuration.
    plan = config.join(resolved, "locale", "left").select("locale", "process_id", "path").collect()
    ids = {row.locale: row.process_id for row in plan}
    paths = {row.locale: settings.marketing_snapshot or snapshot_path(settings, row.path) for row in plan if row.path is not None}
    audit.steps([
        AuditEvent(MARKETING_SOURCE, ids[locale], 0, "failed", run_start, _now(),
                   f"no completed snapshot load for locale {locale}")
        for locale in ids if locale not in paths
    ])
    if not paths:
        return audit.frame()

    try:
        quarantine = settings.quarantine_root and quarantine_leaf(settings, "all", date_text)
        results = run_snapshots(
            spark, paths, T.StructType([T.StructField(c, t) for c, t in PROFILE_COLUMNS.items() if t]),
            read_rules(source, settings.catalog_names()["rules"]), settings.output_root, settings.environment, date_text, quarantine, **settings.rule_texts(),
        )
    except Exception as err:
        # The pass failed as a whole; the other pass still runs.
        results = {locale: SnapshotRun(error=err) for locale in paths}
    log_snapshots(results, audit, run_start, settings.output_root, settings.environment, date_text, ids)

    locales = [locale for locale, run in results.items() if not run.error]
    root, status = settings.loyalty_output_root or settings.output_root, "loyalty segment mapping completed"
    try:
        catalog = load_catalog(source, drop_id=False, names=settings.catalog_names())
        if due_campaigns(catalog["campaigns"], launch_date, settings.program_type).isEmpty():
            status, written = "no loyalty campaign launches today", dict.fromkeys(locales, 0)
        else:
            loyalty = read_snapshot(spark, settings.loyalty_snapshot, LOYALTY_PROFILE_COLUMNS)
            sets = loyalty_sets(
                spark, loyalty.where(normalized_locale(F.col("locale")).isin(locales)), catalog, launch_date,
                settings.program_type, settings.published_statuses, **settings.rule_texts(),
            )
            written = write_membership_by_locale(folded(sets), root, settings.environment, date_text, locales, unfolded)
    except Exception as err:
        written = dict.fromkeys(locales, err)
    done, broken = [], []
    for locale, rows in written.items():
        leaf = run_folder(root, locale, settings.environment, date_text)
        if isinstance(rows, Exception):
            broken.append(AuditEvent(LOYALTY_SOURCE, ids[locale], 0, "failed", run_start, _now(), str(rows), 0, leaf))
        else:
            done.append(AuditEvent(LOYALTY_SOURCE, ids[locale], 1, status, run_start, _now(), " ", rows, leaf))
    audit.steps(broken)
    audit.completions(done)
    return audit.frame()
