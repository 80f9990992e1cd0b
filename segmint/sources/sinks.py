"""Writing membership tables, audit rows and quarantined rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.clock import utc_to_zone_wall_clock
from segmint.session import fresh_dir
from segmint.settings import PACIFIC_ZONE

# Output schema of the membership tables: seven nullable strings.
MEMBERSHIP_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in (
            "tpid",
            "eapid",
            "locale",
            "email_address",
            "test_keys",
            "segment_type_id",
            "segment_type_id_concat",
        )
    ]
)

# Audit rows; times are stored as US Pacific wall-clock time.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("SourceName", T.StringType(), True),
        T.StructField("SourceID", T.IntegerType(), True),
        T.StructField("IsComplete", T.IntegerType(), True),
        T.StructField("Status", T.StringType(), True),
        T.StructField("StartDate", T.TimestampNTZType(), True),
        T.StructField("EndDate", T.TimestampNTZType(), True),
        T.StructField("ErrorMessage", T.StringType(), True),
        T.StructField("RowCounts", T.LongType(), True),
        T.StructField("FilePath", T.StringType(), True),
    ]
)


def membership_leaf(root: str, market: str, locale: str, environment: str, date_text: str) -> str:
    """``root/MARKET/locale/env/date`` for one run."""
    return "/".join([root.rstrip("/"), market, locale, environment, date_text])


# Folder name of rows whose locale is missing, and market of a locale without a country.
NO_LOCALE = "unknown"
# Run folders written at the same time.
WRITERS = 8


def folder_locale() -> Column:
    """The locale that names a membership row's run folder."""
    return F.when(F.col("locale") != "", F.col("locale")).otherwise(NO_LOCALE)


def run_folder(root: str, locale: str, environment: str, date_text: str) -> str:
    """The run folder of a locale; its market is the upper-cased country part."""
    country = locale.split("_")[1:2]
    return membership_leaf(root, "".join(country).upper() or NO_LOCALE, locale, environment, date_text)


def write_membership(df: DataFrame, leaf: str) -> int:
    """Replace one run folder with ``df`` and return the number of rows written.

    Spark's overwrite replaces only this folder; task output stays under
    ``_temporary`` until the job commits, so a stopped attempt leaves nothing a
    Parquet reader picks up, and the next attempt replaces the folder whole.
    The row count is observed during the write instead of a second pass.
    """
    obs = Observation("membership_write")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(leaf)
    return int(obs.get["rows"])


def earlier_runs(spark: SparkSession, root: str, environment: str, dates: list[str]) -> set[tuple[str, str]]:
    """Runs ``(locale, date)`` that already have a table below ``root``."""
    found = set()
    for date in dates:
        try:
            files = spark.read.schema(MEMBERSHIP_SCHEMA).parquet(f"{root.rstrip('/')}/*/*/{environment}/{date}").inputFiles()
        except AnalysisException:
            continue  # no folder of that date
        found |= {(unquote(file).split("/")[-4], date) for file in files}
    return found


def write_run_folders(df: DataFrame, root: str, environment: str, runs: list[tuple[str, str]] | None = None,
                      dates: list[str] | None = None, finish: Callable[[DataFrame], DataFrame] | None = None,
                      version: str = "") -> dict[tuple[str, str], int | Exception]:
    """Replace the folder ``root/MARKET/locale/environment/date`` of every run ``(locale, date)``.

    ``df`` has a locale and ``run_date``.  It is evaluated once, into a staged
    table with a folder per run; ``finish`` turns its rows into those to write,
    so that wide results are staged in a short form.  Each run folder is then
    written by itself, so a listed run without rows gets an empty table instead
    of keeping an earlier one's, and a run that can't be written leaves the
    others alone.  Without a list, the runs found in the rows are written, and
    those that have an earlier table of the same ``dates``, by default the
    dates found in the rows.  With a ``version``, rows go to a folder of that
    name inside the run folder.  Gives the rows written, or the error, of every run.
    """
    spark = df.sparkSession
    staged = fresh_dir(spark, "memberships")
    rows = df.withColumns({"of": folder_locale(), "on": F.col("run_date").cast("string")}).drop("run_date")
    # Spark splits the large runs and joins the small ones, so few files are written.
    rows.hint("rebalance", F.col("of"), F.col("on")).write.partitionBy("of", "on").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    if runs is None:
        runs = {(r["of"], r["on"]) for r in rows.select("of", "on").distinct().collect()}
        if not version:
            runs |= earlier_runs(spark, root, environment, sorted({on for _, on in runs} if dates is None else dates))
        runs = sorted(runs)

    def write(run: tuple[str, str]) -> int | Exception:
        one = rows.where((F.col("of") == run[0]) & (F.col("on") == run[1])).drop("of", "on")
        leaf = run_folder(root, run[0], environment, run[1])
        try:
            return write_membership(finish(one) if finish else one, f"{leaf}/{version}" if version else leaf)
        except Exception as err:
            return err

    with ThreadPoolExecutor(WRITERS) as pool:
        return dict(zip(runs, pool.map(write, runs)))


def write_membership_by_locale(df: DataFrame, root: str, environment: str, date_text: str,
                               locales: list[str],
                               finish: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, int | Exception]:
    """Replace the run folders of one date, one for every listed locale; rows or error of each."""
    dated = df.withColumn("run_date", F.lit(date_text))
    written = write_run_folders(dated, root, environment, [(locale, date_text) for locale in locales], finish=finish)
    return {locale: rows for (locale, _), rows in written.items()}


def read_run_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The membership rows of run folders, with the ``run_date`` that the folder's name tells."""
    if not folders:
        return spark.createDataFrame([], T.StructType([T.StructField("run_date", T.DateType()), *MEMBERSHIP_SCHEMA]))
    # Runs for every row; a pattern would try each place of the path.
    date = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -2), "/", 1).cast("date")
    return spark.read.schema(MEMBERSHIP_SCHEMA).parquet(*folders).select(date.alias("run_date"), "*")


@dataclass
class AuditEvent:
    """One audit row before time-zone conversion; times are UTC instants."""

    source_name: str
    source_id: int | None
    is_complete: int
    status: str
    start: dt.datetime
    end: dt.datetime
    error_message: str = " "
    row_counts: int = 0
    file_path: str = " "


def audit_frame(spark: SparkSession, events: list[AuditEvent]) -> DataFrame:
    """Audit rows as a DataFrame with times shifted from UTC to Pacific wall clock."""

    def naive_utc(t: dt.datetime) -> dt.datetime:
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t

    rows = [
        (
            e.source_name,
            e.source_id,
            e.is_complete,
            e.status,
            naive_utc(e.start),
            naive_utc(e.end),
            e.error_message,
            e.row_counts,
            e.file_path,
        )
        for e in events
    ]
    df = spark.createDataFrame(rows, AUDIT_SCHEMA)
    return df.withColumns(
        {
            "StartDate": utc_to_zone_wall_clock(F.col("StartDate"), PACIFIC_ZONE),
            "EndDate": utc_to_zone_wall_clock(F.col("EndDate"), PACIFIC_ZONE),
        }
    )


class AuditLog:
    """Append-only audit tables: a detail log of steps and a run log of completions.

    Each is a Parquet folder, or a JDBC table when ``jdbc_url`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        detail_path: str,
        run_path: str,
        jdbc_url: str | None = None,
        jdbc_properties: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.detail_path = detail_path
        self.run_path = run_path
        self.jdbc_url = jdbc_url
        self.jdbc_properties = jdbc_properties or {}
        self.events: list[AuditEvent] = []

    def _recorded(self, target: str) -> DataFrame | None:
        """The rows of a log, or nothing before its first row; a log that can't be reached fails when written."""
        try:
            if self.jdbc_url:
                return self.spark.read.jdbc(self.jdbc_url, target, properties=dict(self.jdbc_properties))
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(target)
        except Exception:
            return None

    def _append(self, df: DataFrame, target: str) -> None:
        """Add the rows that the log lacks, so an append can be repeated when its outcome is unknown."""
        recorded = self._recorded(target)
        if recorded is not None:
            earlier = recorded.select(*[F.col(c).alias(f"old_{c}") for c in AUDIT_SCHEMA.names])
            same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in AUDIT_SCHEMA.names]
            df = df.join(earlier, reduce(lambda a, b: a & b, same), "left_anti")
        if self.jdbc_url:
            df.write.jdbc(self.jdbc_url, target, mode="append", properties=dict(self.jdbc_properties))
        else:
            df.coalesce(1).write.mode("append").parquet(target)

    def step(self, event: AuditEvent) -> None:
        """Record a step in the detail log."""
        self.events.append(event)
        self._append(audit_frame(self.spark, [event]), self.detail_path)

    def completion(self, event: AuditEvent) -> None:
        """Record a completed pass in both the detail log and the run log."""
        self.events.append(event)
        frame = audit_frame(self.spark, [event])
        self._append(frame, self.detail_path)
        self._append(frame, self.run_path)

    def steps(self, events: list[AuditEvent]) -> None:
        """Record several steps in the detail log with one write."""
        if events:
            self.events.extend(events)
            self._append(audit_frame(self.spark, events), self.detail_path)

    def completions(self, events: list[AuditEvent]) -> None:
        """Record several completed passes in both logs, one write per log."""
        if events:
            self.events.extend(events)
            frame = audit_frame(self.spark, events)
            self._append(frame, self.detail_path)
            self._append(frame, self.run_path)

    def frame(self) -> DataFrame:
        """The events this object recorded, as audit rows."""
        return audit_frame(self.spark, self.events)


def write_quarantine(classified_rules: DataFrame, path: str) -> int:
    """Replace one run's table of the rules that are set aside (neither valid nor deleted) with their reason."""
    bad = classified_rules.where(~F.col("status").isin("valid", "deleted"))
    obs = Observation("quarantine")
    bad.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def new_audit_log(spark: SparkSession, root: str | None = None) -> AuditLog:
    """An audit log below ``root``, or in a fresh folder of the work area."""
    root = root or fresh_dir(spark, "audit")
    return AuditLog(spark, f"{root}/detail", f"{root}/runs")
