"""Control tables: process ids, snapshot-load jobs and the run log.

"Latest" lookups are top-1-per-key aggregations (``max`` of a struct ordered
by the sort keys), which Spark aggregates partially on the map side, so a
job with many runs never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.locale import market_of
from segmint.functions.paths import render_path
from segmint.settings import ETL_SOURCE


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names (some control tables end names with a space)."""
    renames = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renames) if renames else df


def process_ids(process_config: DataFrame) -> DataFrame:
    """Per (Locale, brand) as stored: the smallest id and how many rows share the pair."""
    return process_config.groupBy("Locale", "brand").agg(
        F.min("id").alias("process_id"), F.count(F.lit(1)).alias("candidates")
    )


def latest_jobs(etl_config: DataFrame) -> DataFrame:
    """Per locale (trimmed, lower case): the final load job with the greatest schedule time, ties to the greater ID."""
    jobs = trim_column_names(etl_config)
    candidates = jobs.where(
        (F.col("IsFinal") == 1) & F.col("Job_Name").isNotNull() & (F.col("Job_Name") != " ")
    ).withColumn("locale", F.lower(F.trim("Locale")))
    best = candidates.groupBy("locale").agg(F.max(F.struct("ScheduleTimes", "ID")).alias("best"))
    return best.select("locale", F.col("best.ID").alias("job_id"), F.col("best.ScheduleTimes").alias("ScheduleTimes"))


def completed_loads(run_log: DataFrame) -> DataFrame:
    """Run-log rows of completed snapshot loads (source name exactly ``ETL``)."""
    return run_log.where((F.col("SourceName") == ETL_SOURCE) & (F.col("IsComplete") == 1))


def latest_runs(run_log: DataFrame) -> DataFrame:
    """Per load job (SourceID): its latest completed run, ties to the greater LogID."""
    best = completed_loads(run_log).groupBy("SourceID").agg(
        F.max(F.struct("StartDate", "LogID", "FilePath")).alias("best")
    )
    return best.select(
        "SourceID",
        F.col("best.LogID").alias("LogID"),
        F.col("best.StartDate").alias("StartDate"),
        F.col("best.FilePath").alias("FilePath"),
    )


def resolve_snapshots(etl_config: DataFrame, run_log: DataFrame, input_date: dt.date) -> DataFrame:
    """Per locale: the chosen job, its latest completed run and the rendered snapshot path."""
    jobs = latest_jobs(etl_config)
    runs = latest_runs(run_log)
    joined = jobs.join(runs, jobs["job_id"] == runs["SourceID"], "left")
    date_text = F.lit(input_date.strftime("%Y/%m/%d"))
    path = render_path(F.col("FilePath"), market_of(F.col("locale")), F.col("locale"), date_text)
    return joined.select(
        "locale",
        F.col("job_id").cast("int").alias("job_id"),
        F.col("LogID").cast("bigint").alias("log_id"),
        path.alias("path"),
    )


def loads_as_of(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Each run with the latest load that was ready when it began, and a later one that wasn't.

    ``runs`` has ``log_id, job_id, run_start``, ``loads`` has ``job_id,
    load_log_id, load_start, ready``.  Of several loads the one that started
    last counts, ties to the greater id.  Loads become two events each, started
    and ready, runs become one, and a running maximum over a job's events
    answers every run without pairing it with loads.
    """
    load = F.struct("load_start", "load_log_id")
    nothing = F.lit(None).cast("struct<load_start:timestamp_ntz,load_log_id:bigint>")
    events = (
        loads.select("job_id", F.inline(F.array(
            F.struct(F.col("load_start").alias("at"), load.alias("started"), nothing.alias("usable")),
            F.struct(F.col("ready").alias("at"), nothing.alias("started"), load.alias("usable")),
        ))).withColumn("log_id", F.lit(None).cast("bigint"))
        .unionByName(runs.where("job_id is not null").select(
            "job_id", F.col("run_start").alias("at"), nothing.alias("started"), nothing.alias("usable"), "log_id"
        ))
    )
    # Days are worked on by themselves, so a busy job spreads over tasks; each starts from the days before it.
    events, kinds = events.withColumn("day", F.to_date("at")), ("started", "usable")
    earlier = Window.partitionBy("job_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("job_id", "day").agg(*[F.max(c).alias(c) for c in kinds]).select(
        "job_id", "day", *[F.max(c).over(earlier).alias(f"{c}_before") for c in kinds]
    )
    # A range frame takes in all events of the same instant, in whatever order they stand.
    so_far = Window.partitionBy("job_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumns({c: F.max(c).over(so_far) for c in kinds}).where("log_id is not null").join(
        carried, ["job_id", "day"]
    ).withColumns({c: F.greatest(c, f"{c}_before") for c in kinds})
    late = F.when(F.col("started.load_log_id").eqNullSafe(F.col("usable.load_log_id")), None).otherwise(F.col("started.load_log_id"))
    return runs.join(
        found.select("log_id", "usable.load_log_id", "usable.load_start", late.alias("late_log_id")),
        "log_id", "left",
    )


def run_history(run_log: DataFrame) -> DataFrame:
    """Per (SourceName, SourceID) as stored: runs, completions, failures and typical duration."""
    completed = F.col("IsComplete") == 1
    usable = completed & F.col("EndDate").isNotNull() & (F.col("EndDate") >= F.col("StartDate"))
    duration = F.timestamp_diff("MICROSECOND", F.col("StartDate"), F.col("EndDate")) / F.lit(1_000_000.0)
    return run_log.groupBy("SourceName", "SourceID").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(completed, F.lit(1))).alias("completed"),
        F.count(F.when(F.col("IsComplete") == 0, F.lit(1))).alias("failed"),
        F.count(F.when(F.col("IsComplete").isNull(), F.lit(1))).alias("unknown"),
        F.max(F.when(completed, F.col("StartDate"))).alias("last_completed_start"),
        F.avg(F.when(usable, duration)).alias("avg_seconds"),
    )
