"""Streaming versions of the membership passes and the run-log monitors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.control import completed_loads
from segmint.operators.membership import (
    SEGMENT_IDS, explode_memberships, membership_projection, opted_in, sizes_of_sets, with_segment_ids,
)
from segmint.operators.rules import CompiledRule
from segmint.plans.loyalty import catalog_with_ids, loyalty_rules
from segmint.plans.marketing import marketing_rules
from segmint.session import fresh_dir
from segmint.sources.tables import FolderSource, read_rules

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str


def table_glob(folder: str, pattern: str) -> str:
    """A path that matches tables stored as one file and as a folder of files alike.

    Spark only expands a path with a wildcard, hence the one-letter class.
    """
    return f"{folder}/{pattern[:-1]}[{pattern[-1]}]"


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables of ``folder`` whose names match ``pattern``, read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(folder, pattern))


def _batch_writer(output: str, transform: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    return write


def run_to_end(stream: DataFrame, paths: StreamPaths, transform: Callable[[DataFrame], DataFrame],
               output_mode: str = "append", until_available: bool = True):
    """Run ``stream`` through ``transform`` into per-batch folders; with ``until_available`` stop when caught up."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(_batch_writer(paths.output, transform))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if until_available else writer
    query = writer.start()
    if until_available:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Everything the batches wrote, without the batch column."""
    return spark.read.parquet(output)


def membership_transform(rules: list[CompiledRule], marketing: bool) -> Callable[[DataFrame], DataFrame]:
    """Per-batch evaluation: each arriving row alone against the rules compiled at start."""

    def transform(batch: DataFrame) -> DataFrame:
        rows = opted_in(batch) if marketing else batch
        sets = with_segment_ids(batch.sparkSession, rows, rules)
        exploded = explode_memberships(sets, ["tpid", "eapid", "locale", "email_address", "test_keys"])
        return membership_projection(exploded)

    return transform


def stream_marketing_membership(spark: SparkSession, folder: str, pattern: str, rules_table: DataFrame,
                                paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append marketing memberships of profile rows as they arrive; returns everything written so far."""
    schema = spark.read.parquet(table_glob(folder, pattern)).schema
    stream = file_stream(spark, folder, pattern, schema, max_files_per_trigger)
    rules = marketing_rules(spark, spark.createDataFrame([], schema), rules_table)
    run_to_end(stream, paths, membership_transform(rules, marketing=True))
    return read_batches(spark, paths.output).drop(BATCH_COLUMN)


def stream_loyalty_membership(spark: SparkSession, folder: str, pattern: str, catalog: dict[str, DataFrame],
                              launch_date: dt.date, paths: StreamPaths,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append loyalty memberships for one launch date as loyalty rows arrive."""
    schema = spark.read.parquet(table_glob(folder, pattern)).schema
    stream = file_stream(spark, folder, pattern, schema, max_files_per_trigger)
    rules = loyalty_rules(spark, schema, catalog, launch_date)
    run_to_end(stream, paths, membership_transform(rules, marketing=False))
    return read_batches(spark, paths.output).drop(BATCH_COLUMN)


def stream_segment_sizes(spark: SparkSession, folder: str, pattern: str, rules_table: DataFrame,
                         paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Segment sizes kept current as profile rows arrive.

    State is one running row count per (tenant, recipient, set of segments),
    kept by Spark's state store across restarts; each batch writes the keys it
    changed.  Sizes come from the latest count per key.
    """
    schema = spark.read.parquet(table_glob(folder, pattern)).schema
    stream = file_stream(spark, folder, pattern, schema, max_files_per_trigger)
    rules = marketing_rules(spark, spark.createDataFrame([], schema), rules_table)
    key = ["tpid", "eapid", "email_address", SEGMENT_IDS]
    counts = with_segment_ids(spark, opted_in(stream), rules).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    run_to_end(counts, paths, lambda batch: batch, output_mode="update")
    latest = fresh_dir(spark, "latest-counts")
    read_batches(spark, paths.output).groupBy(*key).agg(F.max("rows").alias("rows")).write.parquet(latest)
    return sizes_of_sets(spark, spark.read.parquet(latest))


def stream_latest_completed_runs(spark: SparkSession, folder: str, pattern: str, paths: StreamPaths,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest completed snapshot load per job, updated as run-log rows arrive in any order."""
    schema = spark.read.parquet(table_glob(folder, pattern)).schema
    stream = file_stream(spark, folder, pattern, schema, max_files_per_trigger)
    best = completed_loads(stream).groupBy("SourceID").agg(F.max(F.struct("StartDate", "LogID", "FilePath")).alias("best"))
    run_to_end(best, paths, lambda batch: batch, output_mode="update")
    final = read_batches(spark, paths.output).groupBy("SourceID").agg(F.max("best").alias("best"))
    return final.select(
        "SourceID", F.col("best.LogID").alias("LogID"), F.col("best.StartDate").alias("StartDate"),
        F.col("best.FilePath").alias("FilePath"),
    )


def stream_run_failures_by_hour(spark: SparkSession, folder: str, pattern: str, paths: StreamPaths,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Failed runs per hour (Pacific wall clock, as stored) and source, counting late rows too.

    No watermark is set: an hour's count stays open for rows however late.
    """
    schema = spark.read.parquet(table_glob(folder, pattern)).schema
    stream = file_stream(spark, folder, pattern, schema, max_files_per_trigger)
    failures = (
        stream.where(F.col("IsComplete") == 0)
        .groupBy(F.window("StartDate", "1 hour").alias("w"), "SourceName")
        .agg(F.count(F.lit(1)).alias("failed"))
        .select(F.col("w.start").alias("hour"), "SourceName", "failed")
    )
    run_to_end(failures, paths, lambda batch: batch, output_mode="update")
    return read_batches(spark, paths.output).groupBy("hour", "SourceName").agg(F.max("failed").alias("failed"))


def _paths(spark: SparkSession, name: str) -> StreamPaths:
    root = fresh_dir(spark, name)
    return StreamPaths(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def streaming_marketing_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing memberships computed by streaming the profiles table."""
    src = FolderSource(spark, folder)
    return stream_marketing_membership(
        spark, folder, "profiles.parquet", read_rules(src), _paths(spark, "stream-marketing")
    )


def streaming_loyalty_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty memberships for 2024-01-15 computed by streaming the loyalty table."""
    return stream_loyalty_membership(
        spark, folder, "loyalty_profiles.parquet", catalog_with_ids(spark, folder), dt.date(2024, 1, 15),
        _paths(spark, "stream-loyalty"),
    )


def streaming_segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes maintained from a stream of profile rows."""
    src = FolderSource(spark, folder)
    return stream_segment_sizes(
        spark, folder, "profiles.parquet", read_rules(src), _paths(spark, "stream-sizes")
    )


def streaming_latest_completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Latest completed load per job, from the run log read as a stream."""
    return stream_latest_completed_runs(spark, folder, "run_log.parquet", _paths(spark, "stream-latest-runs"))


def streaming_run_failures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per hour and source, from the run log read as a stream."""
    return stream_run_failures_by_hour(spark, folder, "run_log.parquet", _paths(spark, "stream-failures"))
