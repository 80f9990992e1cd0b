"""Audited runs: folders, replacement, audit rows and clear failures."""

import datetime as dt
import os
from dataclasses import replace

import golden
import pytest
from pyspark.sql import functions as F

from segmint.plans.profiles import load_profile_snapshot
from segmint.plans.runs import RunError, default_run_settings, run_locale
from segmint.settings import RunSettings
from segmint.sources.sinks import AuditLog
from segmint.sources.tables import FolderSource, SnapshotSchemaError


def golden_folder(spark, scratch):
    """Write the golden tables (plus the control tables a run needs) as a folder of Parquet files."""
    t = golden.frames(spark)
    names = {
        "profiles": t["profiles"],
        "loyalty_profiles": t["profiles"].drop("mer_status"),
        "segment_definitions": t["rules"],
        "campaign_definitions": t["campaigns"],
        "template_definitions": t["templates"],
        "segment_module_links": t["segment_modules"],
        "module_definitions": t["modules"],
        "process_config": spark.createDataFrame(
            [(4, "en_US", "BRAND_B"), (5, "en_US", "BRAND_A"), (6, "en_NZ", "BRAND_A")], "id int, Locale string, brand string"
        ),
    }
    folder = os.path.join(scratch, "tables")
    for name, df in names.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def settings_for(spark, folder, scratch, **changes):
    base = RunSettings(
        locale="en_us",
        environment="prod",
        brand="BRAND_A",
        run_instant=dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc),
        output_root=os.path.join(scratch, "membership"),
        loyalty_output_root=os.path.join(scratch, "loyalty"),
        marketing_snapshot=FolderSource(spark, folder).path("profiles"),
        loyalty_snapshot=FolderSource(spark, folder).path("loyalty_profiles"),
        program_type=golden.PROGRAM,
    )
    return replace(base, **changes)


def test_run_writes_both_passes_and_audits(spark, scratch):
    folder = golden_folder(spark, scratch)
    settings = settings_for(spark, folder, scratch)
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    result = run_locale(spark, FolderSource(spark, folder), settings, audit)
    assert result.marketing_path.endswith("/US/en_us/prod/2024-01-15")
    assert result.marketing_rows == len(golden.EXPECTED_MARKETING)
    assert spark.read.parquet(result.marketing_path).count() == len(golden.EXPECTED_MARKETING)
    assert result.loyalty_rows == len(golden.EXPECTED_LOYALTY)
    detail = spark.read.parquet(audit.detail_path).collect()
    runs = spark.read.parquet(audit.run_path).collect()
    assert {r.SourceID for r in detail} == {5}
    assert sorted(r.RowCounts for r in runs) == sorted([len(golden.EXPECTED_MARKETING), len(golden.EXPECTED_LOYALTY)])
    read_row = [r for r in detail if r.Status == "profile snapshot read"][0]
    assert read_row.RowCounts == 5


def test_closed_gate_logs_zero_rows_and_writes_nothing(spark, scratch):
    folder = golden_folder(spark, scratch)
    settings = settings_for(spark, folder, scratch, launch_date=dt.date(2024, 1, 17))
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    result = run_locale(spark, FolderSource(spark, folder), settings, audit)
    assert result.loyalty_path is None
    assert not os.path.exists(os.path.join(scratch, "loyalty"))
    loyalty_rows = [r for r in spark.read.parquet(audit.run_path).collect() if "loyalty" in r.SourceName]
    assert [(r.IsComplete, r.RowCounts) for r in loyalty_rows] == [(1, 0)]


def test_rerun_replaces_only_its_folder(spark, scratch):
    folder = golden_folder(spark, scratch)
    first = settings_for(spark, folder, scratch, output_date=dt.date(2024, 1, 14))
    audit = AuditLog(spark, os.path.join(scratch, "a/d"), os.path.join(scratch, "a/r"))
    earlier = run_locale(spark, FolderSource(spark, folder), first, audit).marketing_path
    before = sorted(os.listdir(earlier))
    second = settings_for(spark, folder, scratch)
    leaf = run_locale(spark, FolderSource(spark, folder), second, audit).marketing_path
    # A deliberately broken part file, made up for the test: what a stopped attempt could leave.
    with open(os.path.join(leaf, "part-99999-left-over.parquet"), "wb") as handle:
        handle.write(b"not parquet, left by an attempt that stopped")
    run_locale(spark, FolderSource(spark, folder), second, audit)
    assert not os.path.exists(os.path.join(leaf, "part-99999-left-over.parquet"))
    assert spark.read.parquet(leaf).count() == len(golden.EXPECTED_MARKETING)
    assert sorted(os.listdir(earlier)) == before


def test_missing_process_id_fails_with_a_named_reason(spark, scratch):
    folder = golden_folder(spark, scratch)
    settings = settings_for(spark, folder, scratch, brand="NO_SUCH_BRAND")
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    with pytest.raises(RunError, match="NO_SUCH_BRAND"):
        run_locale(spark, FolderSource(spark, folder), settings, audit)
    failed = spark.read.parquet(audit.detail_path).collect()
    assert [(r.IsComplete, r.Status) for r in failed] == [(0, "failed")]


def test_snapshot_schema_is_checked_first(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    golden.frames(spark)["profiles"].withColumn("mer_status", F.col("mer_status").cast("string")).write.parquet(path)
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    with pytest.raises(SnapshotSchemaError, match="mer_status"):
        load_profile_snapshot(spark, path, audit)
    assert [r.Status for r in spark.read.parquet(audit.detail_path).collect()] == ["failed"]
    missing = os.path.join(scratch, "missing.parquet")
    golden.frames(spark)["profiles"].drop("email_address").write.parquet(missing)
    with pytest.raises(SnapshotSchemaError, match="email_address"):
        load_profile_snapshot(spark, missing)


def test_default_settings_read_the_given_tables(spark, small):
    settings = default_run_settings(spark, small)
    assert settings.marketing_snapshot.endswith("profiles.parquet")


def test_open_gate_without_reached_rules_writes_an_empty_table(spark, scratch):
    folder = golden_folder(spark, scratch)
    settings = settings_for(spark, folder, scratch, launch_date=dt.date(2024, 1, 16))
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    result = run_locale(spark, FolderSource(spark, folder), settings, audit)
    written = spark.read.parquet(result.loyalty_path)
    assert written.count() == 0 and result.loyalty_rows == 0
    assert written.columns == [
        "tpid", "eapid", "locale", "email_address", "test_keys", "segment_type_id", "segment_type_id_concat",
    ]


def test_nightly_run_isolates_locales_without_a_snapshot(spark, scratch):
    from segmint.plans.runs import nightly_run

    folder = golden_folder(spark, scratch)
    spark.createDataFrame(
        [(2, "late", "06:00", "en_us", 1)], "ID int, Job_Name string, ScheduleTimes string, Locale string, IsFinal int"
    ).write.parquet(os.path.join(folder, "etl_config.parquet"))
    spark.createDataFrame(
        [(2, 2, "ETL", 1, dt.datetime(2024, 1, 15, 6), "v2/{}/{}/{}")],
        "LogID bigint, SourceID int, SourceName string, IsComplete int, StartDate timestamp_ntz, FilePath string",
    ).write.parquet(os.path.join(folder, "run_log.parquet"))
    settings = settings_for(spark, folder, scratch, tenant=None, launch_date=golden.LAUNCH)
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    rows = {(r.SourceName, r.SourceID, r.IsComplete): r for r in nightly_run(
        spark, FolderSource(spark, folder), settings, audit).collect()}
    assert rows[("audience_membership", 6, 0)].ErrorMessage.endswith("en_nz")
    assert rows[("audience_membership", 5, 1)].RowCounts == len(golden.EXPECTED_MARKETING)
    assert os.listdir(settings.output_root) == ["US"]
    written = spark.read.parquet(os.path.join(settings.output_root, "US/en_us/prod/2024-01-15"))
    assert written.count() == len(golden.EXPECTED_MARKETING)


def test_all_tenant_passes_return_what_they_write(spark, small):
    from segmint.plans import loyalty, marketing, runs

    for run, plain in ((runs.marketing_membership_run, marketing.marketing_membership),
                       (runs.loyalty_membership_run, loyalty.loyalty_membership)):
        written, expected = run(spark, small), plain(spark, small)
        assert written.columns == expected.columns
        assert written.exceptAll(expected).isEmpty() and expected.exceptAll(written).isEmpty()
        folders = {os.path.dirname(path).split("/")[-4:][2] for path in written.inputFiles()}
        assert folders == {"prod"}


def test_unusable_locale_is_logged(spark, scratch):
    folder = golden_folder(spark, scratch)
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    with pytest.raises(ValueError, match="no country"):
        run_locale(spark, FolderSource(spark, folder), settings_for(spark, folder, scratch, locale="en"), audit)
    assert [r.Status for r in spark.read.parquet(audit.detail_path).collect()] == ["failed"]


def test_quarantine_of_a_run_is_replaced(spark, scratch):
    folder = golden_folder(spark, scratch)
    settings = settings_for(spark, folder, scratch, quarantine_root=os.path.join(scratch, "quarantine"))
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    found = []
    for _ in range(2):
        run_locale(spark, FolderSource(spark, folder), settings, audit)
        found.append(spark.read.parquet(os.path.join(scratch, "quarantine/en_us/prod/2024-01-15")).count())
    assert found[0] == found[1] > 0


def test_the_environment_picks_the_catalog(spark, scratch):
    folder = golden_folder(spark, scratch)
    source = FolderSource(spark, folder)
    names = {role: f"{name}_{{environment}}" for role, name in RunSettings().catalog_tables.items()}
    for name in RunSettings().catalog_tables.values():
        table = source.read(name)
        table.write.parquet(source.path(f"{name}_prod"))
        (table.limit(0) if name == "segment_definitions" else table).write.parquet(source.path(f"{name}_test"))
    rows = {}
    for environment in ("prod", "test"):
        settings = settings_for(spark, folder, scratch, environment=environment, catalog_tables=names)
        audit = AuditLog(spark, os.path.join(scratch, environment, "detail"), os.path.join(scratch, environment, "runs"))
        rows[environment] = run_locale(spark, source, settings, audit).marketing_rows
    assert rows == {"prod": len(golden.EXPECTED_MARKETING), "test": 0}
