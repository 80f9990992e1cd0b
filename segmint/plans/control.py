"""Jobs over the control tables and the catalog as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.segment_strings import clean_tokens, dedupe_tokens
from segmint.operators.control import process_ids, resolve_snapshots, run_history
from segmint.session import materialize
from segmint.settings import CATALOG_TABLES
from segmint.sources.sinks import AuditEvent, AuditLog, new_audit_log
from segmint.sources.tables import FolderSource

DEFAULT_INPUT_DATE = dt.date(2024, 1, 15)


def process_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Process id (smallest id) and candidate count of every (Locale, brand) pair."""
    pc = FolderSource(spark, folder).read("process_config")
    return process_ids(pc).select(
        F.col("Locale").alias("locale"), "brand", F.col("process_id").cast("int").alias("process_id"), "candidates"
    )


PROCESS_LOOKUP_SQL = """
SELECT Locale AS locale, brand, min(id) AS process_id, count(*) AS candidates
FROM process_config GROUP BY Locale, brand
"""


def snapshot_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale: the final load job, its latest completed run and the rendered input path."""
    src = FolderSource(spark, folder)
    return resolve_snapshots(src.read("etl_config"), src.read("run_log"), DEFAULT_INPUT_DATE)


SNAPSHOT_RESOLUTION_SQL = """
WITH jobs AS (
  SELECT lower(trim(Locale)) AS locale, ID, ScheduleTimes,
         row_number() OVER (PARTITION BY lower(trim(Locale)) ORDER BY ScheduleTimes DESC, ID DESC) AS rn
  FROM etl_config
  WHERE IsFinal = 1 AND Job_Name IS NOT NULL AND Job_Name <> ' '),
runs AS (
  SELECT SourceID, LogID, FilePath,
         row_number() OVER (PARTITION BY SourceID ORDER BY StartDate DESC, LogID DESC) AS rn
  FROM run_log WHERE SourceName = 'ETL' AND IsComplete = 1),
j AS (
  SELECT jobs.locale, jobs.ID AS job_id, runs.LogID AS log_id, runs.FilePath,
         upper(split_part(jobs.locale, '_', 2)) AS market
  FROM jobs LEFT JOIN runs ON runs.SourceID = jobs.ID AND runs.rn = 1
  WHERE jobs.rn = 1)
SELECT locale, job_id, log_id,
       CASE WHEN FilePath IS NULL THEN NULL
            WHEN strpos(FilePath, '{0}') > 0 THEN
              replace(replace(replace(FilePath, '{0}', market), '{1}', locale), '{2}', '2024/01/15')
            ELSE split_part(FilePath, '{}', 1) || market || split_part(FilePath, '{}', 2) || locale
                 || split_part(FilePath, '{}', 3) || '2024/01/15' || split_part(FilePath, '{}', 4)
       END AS path
FROM j
"""


def run_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run-log source: runs, completions, failures, last completed start and mean duration."""
    return run_history(FolderSource(spark, folder).read("run_log"))


RUN_HISTORY_SUMMARY_SQL = """
SELECT SourceName, SourceID, count(*) AS runs,
       count(*) FILTER (WHERE IsComplete = 1) AS completed,
       count(*) FILTER (WHERE IsComplete = 0) AS failed,
       count(*) FILTER (WHERE IsComplete IS NULL) AS unknown,
       max(StartDate) FILTER (WHERE IsComplete = 1) AS last_completed_start,
       avg(date_diff('microsecond', StartDate, EndDate) / 1e6)
         FILTER (WHERE IsComplete = 1 AND EndDate IS NOT NULL AND EndDate >= StartDate) AS avg_seconds
FROM run_log GROUP BY SourceName, SourceID
"""


def catalog_load_report(spark: SparkSession, source, audit: AuditLog | None = None,
                        source_name: str = "audience_membership", source_id: int | None = None) -> DataFrame:
    """Read every catalog table, drop its ``id`` column and report rows and remaining columns.

    With an audit log, a success row for the rules read is appended, or a
    failure row naming the table that could not be read.
    """
    start = dt.datetime.now(dt.timezone.utc)
    parts = []
    for table in CATALOG_TABLES.values():
        try:
            df = source.read(table).drop("id")
        except Exception as err:
            if audit is not None:
                audit.step(AuditEvent(source_name, source_id, 0, "failed", start, dt.datetime.now(dt.timezone.utc),
                                      f"catalog table {table} could not be read: {err}", 0, " "))
            raise
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"),
                "rows",
                F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    if audit is not None:
        # Read the tables before their success is logged.
        try:
            out = materialize(out)
        except Exception as err:
            audit.step(AuditEvent(source_name, source_id, 0, "failed", start, dt.datetime.now(dt.timezone.utc),
                                  f"catalog tables could not be read: {err}", 0, " "))
            raise
        audit.step(AuditEvent(source_name, source_id, 1, "segment definition imported", start,
                              dt.datetime.now(dt.timezone.utc), " ", 0, " "))
    return out


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns (without ``id``) of the five catalog tables; an audit row records the load."""
    return catalog_load_report(spark, FolderSource(spark, folder), new_audit_log(spark))


def _tenant_tokens(rules: DataFrame, token) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("id"), token.alias("t"))))
    return rules.groupBy("tpid", "eapid").agg(F.array_join(F.transform(ordered, lambda s: s["t"]), "#").alias("raw"))


def dedupe_segment_string(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: the segment ids of its rules in id order as a '#' string, and its distinct non-zero ids."""
    rules = FolderSource(spark, folder).read("segment_definitions")
    sid = F.col("segment_type_id")
    raw = _tenant_tokens(rules, F.when(sid.isNotNull(), sid.cast("string")))
    return raw.select("tpid", "eapid", "raw", dedupe_tokens(F.col("raw")).alias("deduped"))


DEDUPE_SEGMENT_STRING_SQL = """
WITH r AS (
  SELECT tpid, eapid,
         coalesce(string_agg(CAST(segment_type_id AS VARCHAR), '#' ORDER BY id)
                  FILTER (WHERE segment_type_id IS NOT NULL), '') AS raw
  FROM segment_definitions GROUP BY tpid, eapid)
SELECT tpid, eapid, raw,
       array_to_string(list_sort(list_distinct(list_filter(
         list_transform(string_split(raw, '#'), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL AND x <> 0))), '#')
         AS deduped
FROM r
"""


def clean_segment_string(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: one token per rule in id order (empty for deleted rules), and the cleaned string."""
    rules = FolderSource(spark, folder).read("segment_definitions")
    live = (F.col("segment_deleted_flag") == 0) & F.col("segment_type_id").isNotNull()
    token = F.when(live, F.col("segment_type_id").cast("string")).otherwise(F.lit(""))
    raw = _tenant_tokens(rules, token)
    return raw.select("tpid", "eapid", "raw", clean_tokens(F.col("raw")).alias("cleaned"))


CLEAN_SEGMENT_STRING_SQL = """
WITH r AS (
  SELECT tpid, eapid,
         string_agg(CASE WHEN segment_deleted_flag = 0 AND segment_type_id IS NOT NULL
                         THEN CAST(segment_type_id AS VARCHAR) ELSE '' END, '#' ORDER BY id) AS raw
  FROM segment_definitions GROUP BY tpid, eapid)
SELECT tpid, eapid, raw, array_to_string(list_filter(string_split(raw, '#'), lambda x: x <> ''), '#') AS cleaned
FROM r
"""
