"""Nightly marketing runs in the run log: which snapshot load they could read, and which never finished.

Missing runs are made up for from the kept snapshots.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.locale import normalized_locale
from segmint.operators.control import completed_loads, latest_jobs, loads_as_of
from segmint.operators.membership import opted_in, unfolded
from segmint.plans.history import ENVIRONMENT, NIGHTS, nightly_sets
from segmint.session import broadcast_if_small, fresh_dir
from segmint.settings import INDIA_ZONE, MARKETING_SOURCE, PACIFIC_ZONE
from segmint.sources.sinks import AuditEvent, AuditLog, new_audit_log, read_run_folders, run_folder, write_run_folders
from segmint.sources.tables import FolderSource, read_profiles, read_rules

# What the log says of a marketing run whose memberships are in place.
FINISHED = "membership written"


def missed_runs(processes: DataFrame, log: DataFrame, dates: DataFrame) -> DataFrame:
    """``(locale, run_date, process_id)`` of every configured locale and date without a finished run.

    The last log row of a locale and date decides, under whichever of the
    locale's process ids it stands.  The log keeps Pacific time, a run's date
    is that of India.
    """
    processes = processes.select(normalized_locale(F.col("Locale")).alias("locale"), F.col("id").alias("SourceID"))
    date = F.to_date(F.convert_timezone(F.lit(PACIFIC_ZONE), F.lit(INDIA_ZONE), F.col("StartDate")))
    last = (
        log.where(F.col("SourceName") == MARKETING_SOURCE).withColumn("run_date", date).join(processes, "SourceID")
        .groupBy("locale", "run_date").agg(F.max(F.struct("StartDate", "LogID", "IsComplete", "Status")).alias("last"))
    )
    finished = last.where((F.col("last.IsComplete") == 1) & (F.col("last.Status") == FINISHED))
    expected = processes.groupBy("locale").agg(F.min("SourceID").alias("process_id")).where("locale is not null")
    # As many rows as locales and nights, without any data in common.
    return expected.join(F.broadcast(dates.toDF("run_date").where("run_date is not null").distinct())).join(
        finished, ["locale", "run_date"], "left_anti"
    )


def end_of_day(date: dt.date) -> dt.datetime:
    return dt.datetime.combine(date, dt.time.max, ZoneInfo(INDIA_ZONE))


def backfill(spark: SparkSession, history: DataFrame, rules: DataFrame, missed: DataFrame, root: str,
             audit: AuditLog) -> list[str]:
    """Evaluate and write the missed runs and log each of them; gives the folders written.

    All runs are evaluated in one pass.  If that fails, for instance on a
    damaged night, they are tried one by one, so the others still finish.
    Log rows start at the end of the run's own day: then they count as that
    day's last run, and the next backfill leaves it alone.
    """
    missed = missed.collect()  # one row per locale and night
    by_run = {(r.locale, str(r.run_date)): r for r in missed}
    if not by_run:
        return []

    def attempt(runs: list[tuple[str, str]]) -> tuple[dict, dict]:
        wanted = spark.createDataFrame([(*run,) for run in runs], "run_locale string, run_on string")
        on = (normalized_locale(F.col("locale")) == F.col("run_locale")) & (F.col("snapshot_date") == F.to_date("run_on"))
        # The dates are tested first, so other nights aren't read.
        dated = history.where(F.col("snapshot_date").isin([by_run[run].run_date for run in runs]))
        rows = dated.join(broadcast_if_small(wanted), on, "left_semi")
        counted = opted_in(rows).groupBy(normalized_locale(F.col("locale")), F.col("snapshot_date").cast("string")).count()
        read = {(r[0], r[1]): r["count"] for r in counted.collect()}
        return read, write_run_folders(nightly_sets(spark, rows, rules), root, ENVIRONMENT, runs, finish=unfolded)

    try:
        read, written = attempt(list(by_run))
    except Exception:
        read, written = {}, {}
        for run in by_run:
            try:
                one_read, one_written = attempt([run])
            except Exception as err:
                one_read, one_written = {}, {run: err}
            read, written = read | one_read, written | one_written

    steps, done, folders = [], [], []
    for run, rows in written.items():
        start, leaf, process = end_of_day(by_run[run].run_date), run_folder(root, run[0], ENVIRONMENT, run[1]), by_run[run].process_id
        end = max(dt.datetime.now(dt.timezone.utc), start)
        if isinstance(rows, Exception):
            steps.append(AuditEvent(MARKETING_SOURCE, process, 0, "failed", start, end, str(rows), 0, leaf))
            continue
        # The steps come before the last instant of the day, which belongs to the completion.
        before = start - dt.timedelta(seconds=1)
        steps.append(AuditEvent(MARKETING_SOURCE, process, 1, "profiles imported", before, end, " ", read.get(run, 0)))
        steps.append(AuditEvent(MARKETING_SOURCE, process, 1, "rules imported", before, end))
        done.append(AuditEvent(MARKETING_SOURCE, process, 1, FINISHED, start, end, " ", rows, leaf))
        folders.append(leaf)
    audit.steps(steps)
    audit.completions(done)
    return folders


def missed_run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships of the nightly runs that the run log doesn't show as finished, written and read back."""
    src = FolderSource(spark, folder)
    history = read_profiles(src, NIGHTS)
    missed = missed_runs(src.read("process_config"), src.read("run_log"), history.select("snapshot_date"))
    folders = backfill(spark, history, read_rules(src), missed, fresh_dir(spark, "backfill"), new_audit_log(spark))
    return read_run_folders(spark, folders)


def run_input_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """For every finished marketing run the snapshot load it could read, and a newer one that came too late."""
    src = FolderSource(spark, folder)
    log = src.read("run_log")
    jobs = latest_jobs(src.read("etl_config")).select("locale", F.col("job_id").cast("int").alias("job_id"))
    processes = src.read("process_config").select(F.col("id").alias("SourceID"), normalized_locale(F.col("Locale")).alias("locale"))
    runs = (
        log.where((F.col("SourceName") == MARKETING_SOURCE) & (F.col("IsComplete") == 1) & (F.col("Status") == FINISHED))
        .join(processes, "SourceID", "left").join(jobs, "locale", "left")
        .select(F.col("LogID").alias("log_id"), "locale", F.col("StartDate").alias("run_start"), "job_id")
    )
    loads = completed_loads(log).where("EndDate is not null").select(
        F.col("SourceID").alias("job_id"), F.col("LogID").alias("load_log_id"), F.col("StartDate").alias("load_start"),
        F.greatest("StartDate", "EndDate").alias("ready"),
    )
    return loads_as_of(runs, loads).select("log_id", "locale", "run_start", "job_id", "load_log_id", "load_start", "late_log_id")


# The same answer by comparing every run with every load of its job.
RUN_INPUT_LINEAGE_SQL = """
WITH jobs AS (
  SELECT lower(trim(Locale)) AS locale, ID AS job_id FROM etl_config
  WHERE IsFinal = 1 AND Job_Name IS NOT NULL AND Job_Name <> ' '
  QUALIFY row_number() OVER (PARTITION BY lower(trim(Locale)) ORDER BY ScheduleTimes DESC NULLS LAST, ID DESC) = 1),
runs AS (
  SELECT r.LogID AS log_id, lower(trim(p.Locale)) AS locale, r.StartDate AS run_start
  FROM run_log r LEFT JOIN process_config p ON p.id = r.SourceID
  WHERE r.SourceName = 'audience_membership' AND r.IsComplete = 1 AND r.Status = 'membership written'),
loads AS (
  SELECT SourceID, LogID, StartDate, greatest(StartDate, EndDate) AS ready FROM run_log
  WHERE SourceName = 'ETL' AND IsComplete = 1 AND EndDate IS NOT NULL),
found AS (
  SELECT runs.*, job_id,
         max((StartDate, LogID)) FILTER (WHERE ready <= run_start) AS usable,
         max((StartDate, LogID)) FILTER (WHERE StartDate <= run_start) AS started
  FROM runs LEFT JOIN jobs USING (locale) LEFT JOIN loads ON SourceID = job_id AND StartDate <= run_start
  GROUP BY ALL)
SELECT log_id, locale, run_start, job_id, usable[2] AS load_log_id, usable[1] AS load_start,
       CASE WHEN started[2] IS DISTINCT FROM usable[2] THEN started[2] END AS late_log_id
FROM found
"""
