"""Snapshot health reports: consent, duplicates, key defects, freshness and load checks.

All are single aggregations over the snapshot with map-side partial
aggregation; the expected-result SQL beside each job states the same result for the
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.clock import run_dates
from segmint.functions.locale import parse_locale
from segmint.session import materialize
from segmint.sources.sinks import AuditEvent, AuditLog, new_audit_log
from segmint.sources.tables import PROFILE_COLUMNS, FolderSource, SnapshotSchemaError, check_profile_schema

# Rows whose last change is at or after this instant arrived after the snapshot cut.
SNAPSHOT_CUT = dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)


def _instant(moment: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def recipient_key(email: Column) -> Column:
    """Recipient key: the address without surrounding white space, lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(key != F.lit(""), key)


def opt_in_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: snapshot rows opted in, opted out and of unknown status."""
    p = FolderSource(spark, folder).read("profiles")
    status = F.col("mer_status")
    return (
        p.groupBy("tpid", "eapid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(status == 1, F.lit(1))).alias("opted_in"),
            F.count(F.when(status.isNotNull() & (status != 1), F.lit(1))).alias("opted_out"),
            F.count(F.when(status.isNull(), F.lit(1))).alias("unknown"),
        )
        .withColumn("opt_in_share", F.col("opted_in") / F.col("rows"))
    )


OPT_IN_RATES_SQL = """
SELECT tpid, eapid, count(*) AS rows,
       count(*) FILTER (WHERE mer_status = 1) AS opted_in,
       count(*) FILTER (WHERE mer_status IS NOT NULL AND mer_status <> 1) AS opted_out,
       count(*) FILTER (WHERE mer_status IS NULL) AS unknown,
       (count(*) FILTER (WHERE mer_status = 1))::DOUBLE / count(*) AS opt_in_share
FROM profiles GROUP BY tpid, eapid
"""


def consent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient keys with both opted-in and opted-out rows in a tenant."""
    p = FolderSource(spark, folder).read("profiles")
    keyed = p.withColumn("email_key", recipient_key(F.col("email_address"))).where(F.col("email_key").isNotNull())
    status = F.col("mer_status")
    counts = keyed.groupBy("tpid", "eapid", "email_key").agg(
        F.count(F.when(status == 1, F.lit(1))).alias("opted_in_rows"),
        F.count(F.when(status == 0, F.lit(1))).alias("opted_out_rows"),
        F.count(F.when(status.isNull(), F.lit(1))).alias("unknown_rows"),
    )
    return counts.where((F.col("opted_in_rows") > 0) & (F.col("opted_out_rows") > 0))


CONSENT_CONFLICTS_SQL = r"""
WITH k AS (
  SELECT tpid, eapid, mer_status,
         nullif(lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')), '') AS email_key
  FROM profiles)
SELECT tpid, eapid, email_key,
       count(*) FILTER (WHERE mer_status = 1) AS opted_in_rows,
       count(*) FILTER (WHERE mer_status = 0) AS opted_out_rows,
       count(*) FILTER (WHERE mer_status IS NULL) AS unknown_rows
FROM k WHERE email_key IS NOT NULL
GROUP BY tpid, eapid, email_key
HAVING count(*) FILTER (WHERE mer_status = 1) > 0 AND count(*) FILTER (WHERE mer_status = 0) > 0
"""


def row_digest(df: DataFrame) -> Column:
    """128-bit digest of a whole row.  NULLs are marked, since the hash functions skip them."""
    cells = []
    for field in df.schema:
        cell = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cell = F.to_json(cell)
        cells += [cell.isNull(), cell]
    return F.struct(F.xxhash64(F.lit(1), *cells).alias("a"), F.xxhash64(F.lit(2), *cells).alias("b"))


def duplicate_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient keys held by two or more snapshot rows of a tenant, with spellings and exact repeats.

    Rows are shuffled as key, address and digest only.  Equal rows are counted
    first, so a placeholder address that many records share is spread by its
    digests and reaches its key's task as one partial count per task.
    """
    p = FolderSource(spark, folder).read("profiles")
    keys = ["tpid", "eapid", "email_key"]
    rows = p.select(
        "tpid", "eapid", recipient_key(F.col("email_address")).alias("email_key"), "email_address",
        row_digest(p).alias("digest"),
    ).where(F.col("email_key").isNotNull())
    distinct_rows = rows.groupBy(*keys, "email_address", "digest").agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(
            F.sum("copies").alias("rows"),
            F.count_distinct("email_address").alias("spellings"),
            (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
        )
        .where(F.col("rows") >= 2)
    )


DUPLICATE_RECIPIENTS_SQL = r"""
WITH whole AS (
  SELECT *, count(*) AS copies FROM profiles GROUP BY ALL),
k AS (
  SELECT *, nullif(lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')), '') AS email_key FROM whole)
SELECT tpid, eapid, email_key, sum(copies)::BIGINT AS rows,
       count(DISTINCT email_address) AS spellings,
       (sum(copies) - count(*))::BIGINT AS exact_repeats
FROM k WHERE email_key IS NOT NULL
GROUP BY tpid, eapid, email_key HAVING sum(copies) >= 2
"""


def _quality_counts(snapshot: DataFrame, name: str, module_locales: DataFrame) -> DataFrame:
    email = F.col("email_address")
    locale = F.col("locale")
    flagged = snapshot.select("tpid", "eapid", "email_address", "locale").join(
        module_locales, ["tpid", "eapid", "locale"], "left"
    )
    return flagged.groupBy("tpid", "eapid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(email.isNull(), F.lit(1))).alias("null_email"),
        F.count(F.when(email == F.lit(""), F.lit(1))).alias("empty_email"),
        F.count(F.when((email != F.lit("")) & ~email.contains("@"), F.lit(1))).alias("no_at"),
        F.count(F.when(email != F.trim(email), F.lit(1))).alias("padded_email"),
        F.count(F.when(F.length(email) > 254, F.lit(1))).alias("long_email"),
        F.count(F.when(locale.isNull(), F.lit(1))).alias("null_locale"),
        F.count(F.when(locale.isNotNull() & F.col("_known").isNull(), F.lit(1))).alias("odd_locale"),
    ).select(F.lit(name).alias("snapshot"), "*")


def profile_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot and tenant: defects in recipient keys and locales that affect delivery."""
    src = FolderSource(spark, folder)
    module_locales = (
        src.read("module_definitions").select("tpid", "eapid", "locale").distinct().withColumn("_known", F.lit(True))
    )
    return _quality_counts(src.read("profiles"), "marketing", module_locales).unionByName(
        _quality_counts(src.read("loyalty_profiles"), "loyalty", module_locales)
    )


PROFILE_QUALITY_REPORT_SQL = """
WITH snap AS (
  SELECT 'marketing' AS snapshot, tpid, eapid, email_address, locale FROM profiles
  UNION ALL
  SELECT 'loyalty', tpid, eapid, email_address, locale FROM loyalty_profiles),
ml AS (SELECT DISTINCT tpid, eapid, locale FROM module_definitions)
SELECT snapshot, s.tpid, s.eapid, count(*) AS rows,
       count(*) FILTER (WHERE email_address IS NULL) AS null_email,
       count(*) FILTER (WHERE email_address = '') AS empty_email,
       count(*) FILTER (WHERE email_address <> '' AND strpos(email_address, '@') = 0) AS no_at,
       count(*) FILTER (WHERE email_address <> trim(email_address)) AS padded_email,
       count(*) FILTER (WHERE length(email_address) > 254) AS long_email,
       count(*) FILTER (WHERE s.locale IS NULL) AS null_locale,
       count(*) FILTER (WHERE s.locale IS NOT NULL AND ml.locale IS NULL) AS odd_locale
FROM snap s LEFT JOIN ml ON s.tpid = ml.tpid AND s.eapid = ml.eapid AND s.locale = ml.locale
GROUP BY snapshot, s.tpid, s.eapid
"""


def snapshot_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: newest change before the cut, oldest change, and rows changed after the cut."""
    p = FolderSource(spark, folder).read("profiles")
    ts = F.col("profile_updated_ts")
    cut = _instant(SNAPSHOT_CUT)
    return p.groupBy("tpid", "eapid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(ts < cut, ts)).alias("newest"),
        F.min(ts).alias("oldest"),
        F.count(F.when(ts >= cut, F.lit(1))).alias("late_rows"),
    )


SNAPSHOT_FRESHNESS_SQL = """
SELECT tpid, eapid, count(*) AS rows,
       max(profile_updated_ts) FILTER (WHERE profile_updated_ts < TIMESTAMPTZ '2024-01-16 00:00:00+00') AS newest,
       min(profile_updated_ts) AS oldest,
       count(*) FILTER (WHERE profile_updated_ts >= TIMESTAMPTZ '2024-01-16 00:00:00+00') AS late_rows
FROM profiles GROUP BY tpid, eapid
"""


def snapshot_load_counts(snapshot: DataFrame) -> DataFrame:
    """Per tenant: rows read, opted-in rows, NULL emails and late rows."""
    ts = F.col("profile_updated_ts")
    return snapshot.groupBy("tpid", "eapid").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("mer_status") == 1, F.lit(1))).alias("opted_in"),
        F.count(F.when(F.col("email_address").isNull(), F.lit(1))).alias("null_email"),
        F.count(F.when(ts >= _instant(SNAPSHOT_CUT), F.lit(1))).alias("late_rows"),
    )


def load_profile_snapshot(spark: SparkSession, path: str, audit: AuditLog | None = None,
                          source_name: str = "audience_membership", source_id: int | None = None) -> DataFrame:
    """Read a snapshot, check required columns and types first, and record the load in the audit log.

    A missing or mistyped column fails the load with :class:`SnapshotSchemaError`
    naming it, after a failed audit row is appended.
    """
    start = dt.datetime.now(dt.timezone.utc)
    df = spark.read.parquet(path)
    try:
        check_profile_schema(df.schema, PROFILE_COLUMNS)
    except SnapshotSchemaError as err:
        if audit is not None:
            audit.step(AuditEvent(source_name, source_id, 0, "failed", start, dt.datetime.now(dt.timezone.utc),
                                  str(err), 0, path))
        raise
    counts = snapshot_load_counts(df)
    if audit is not None:
        # One row per tenant, read for the audit row and by the caller.
        counts = materialize(counts)
    if audit is not None:
        total = counts.agg(F.sum("rows_read")).first()[0] or 0
        audit.step(AuditEvent(source_name, source_id, 1, "profile snapshot read", start,
                              dt.datetime.now(dt.timezone.utc), " ", int(total), path))
    return counts


def profile_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-checked load of the marketing snapshot with per-tenant counts; an audit row records it."""
    return load_profile_snapshot(spark, FolderSource(spark, folder).path("profiles"), new_audit_log(spark))


PROFILE_SNAPSHOT_LOAD_SQL = """
SELECT tpid, eapid, count(*) AS rows_read,
       count(*) FILTER (WHERE mer_status = 1) AS opted_in,
       count(*) FILTER (WHERE email_address IS NULL) AS null_email,
       count(*) FILTER (WHERE profile_updated_ts >= TIMESTAMPTZ '2024-01-16 00:00:00+00') AS late_rows
FROM profiles GROUP BY tpid, eapid
"""


def zoned_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct login instant: UTC and Pacific wall clock, India and Pacific dates, launch date."""
    p = FolderSource(spark, folder).read("profiles")
    instants = p.select("last_login_ts").where(F.col("last_login_ts").isNotNull()).distinct()
    dates = run_dates(F.col("last_login_ts"))
    return instants.select(*[c.alias(name) for name, c in dates.items()])


ZONED_RUN_DATES_SQL = """
WITH t AS (SELECT DISTINCT last_login_ts AS ts FROM profiles WHERE last_login_ts IS NOT NULL),
z AS (SELECT timezone('UTC', ts) AS utc, timezone('America/Los_Angeles', ts) AS pacific,
             CAST(timezone('Asia/Kolkata', ts) AS DATE) AS india_date FROM t)
SELECT utc, pacific, india_date, CAST(pacific AS DATE) AS pacific_date,
       CASE WHEN hour(pacific) > 20 THEN india_date ELSE CAST(pacific AS DATE) END AS launch_date
FROM z
"""


def locale_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct locale string used by the data, split into language, market and canonical form."""
    src = FolderSource(spark, folder)
    sources = [
        src.read("profiles").select(F.col("locale").alias("raw")),
        src.read("campaign_definitions").select(F.col("locale").alias("raw")),
        src.read("module_definitions").select(F.col("locale").alias("raw")),
        src.read("process_config").select(F.col("Locale").alias("raw")),
        src.read("etl_config").select(F.col("Locale").alias("raw")),
    ]
    raw = sources[0]
    for other in sources[1:]:
        raw = raw.unionByName(other)
    parsed = raw.where(F.col("raw").isNotNull()).distinct().withColumn("p", parse_locale(F.col("raw")))
    return parsed.select("raw", "p.language", "p.market", "p.canonical")


LOCALE_PARSING_SQL = """
WITH raw AS (
  SELECT locale AS raw FROM profiles UNION SELECT locale FROM campaign_definitions
  UNION SELECT locale FROM module_definitions UNION SELECT Locale FROM process_config
  UNION SELECT Locale FROM etl_config)
SELECT raw, split_part(raw, '_', 1) AS language,
       CASE WHEN strpos(raw, '_') > 0 THEN upper(split_part(raw, '_', 2)) END AS market,
       CASE WHEN strpos(raw, '_') > 0 THEN split_part(raw, '_', 1) || '_' || upper(split_part(raw, '_', 2)) END
         AS canonical
FROM raw WHERE raw IS NOT NULL
"""
