"""Run folders that readers can use while they are replaced.

A run is written to a folder of its own inside ``root/MARKET/locale/env/date``,
named for its version.  Then one file is added to the table ``root/published``,
which names the version of every run written.  A reader takes the newest
version named there: the old one until that file is in place, the new one from
then on, for all runs of the job at once.  Versions stay until their owner
removes them, so a reader that has begun can finish.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.sources.sinks import MEMBERSHIP_SCHEMA, run_folder, write_run_folders

VERSIONS = "environment string, locale string, run_date string, version string, rows bigint"


def published_runs(spark: SparkSession, root: str, environment: str) -> DataFrame:
    """``(locale, run_date, version, rows)``: the version to read of every run."""
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{root.rstrip('/')}/published")
    except AnalysisException:
        versions = spark.createDataFrame([], VERSIONS)  # nothing published yet
    newest = versions.where(F.col("environment") == environment).groupBy("locale", "run_date").agg(
        F.max(F.struct("version", "rows")).alias("newest")
    )
    return newest.select("locale", "run_date", "newest.*")


def publish(df: DataFrame, root: str, environment: str, runs: list[tuple[str, str]] | None = None,
            dates: list[str] | None = None,
            finish: Callable[[DataFrame], DataFrame] | None = None) -> dict[tuple[str, str], int | Exception]:
    """Write runs as :func:`write_run_folders` does, then let readers see all of them at once.

    Runs ``(locale, date)`` that aren't listed come from the rows.  On
    ``dates``, runs published earlier that have no rows now become empty.  A run
    that couldn't be written keeps its old version.
    """
    spark = df.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    written = write_run_folders(df, root, environment, runs, finish=finish, version=version)
    if dates:
        earlier = published_runs(spark, root, environment).where(F.col("run_date").isin(dates)).collect()
        lost = [(r.locale, r.run_date) for r in earlier if (r.locale, r.run_date) not in written]
        written |= write_run_folders(df.limit(0), root, environment, lost, finish=finish, version=version)
    entries = [(environment, *run, version, rows) for run, rows in written.items() if not isinstance(rows, Exception)]
    if entries:
        spark.createDataFrame(entries, VERSIONS).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")
    return written


def read_published(spark: SparkSession, root: str, environment: str,
                   schema: T.StructType = MEMBERSHIP_SCHEMA) -> DataFrame:
    """The rows of all published runs, each in its newest version, with their ``run_date``."""
    folders = [
        f"{run_folder(root, r.locale, environment, r.run_date)}/{r.version}"
        for r in published_runs(spark, root, environment).collect()
    ]
    if not folders:
        return spark.createDataFrame([], T.StructType([T.StructField("run_date", T.DateType()), *schema]))
    date = F.substring_index(F.substring_index(F.col("_metadata.file_path"), "/", -3), "/", 1).cast("date")
    return spark.read.schema(schema).parquet(*folders).select(date.alias("run_date"), "*")
