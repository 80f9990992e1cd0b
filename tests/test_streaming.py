"""Streaming jobs give the batch answer whatever the batch boundaries, arrival order and restarts."""

import os
from collections import Counter

import pyarrow.parquet as pq
from brute import as_counter

from segmint.plans import control, marketing
from segmint.sources.tables import FolderSource
from segmint.streaming.jobs import (
    StreamPaths,
    stream_latest_completed_runs,
    stream_marketing_membership,
    stream_run_failures_by_hour,
    stream_segment_sizes,
)


def split_table(source_file, folder, name, parts, reverse=False):
    """Write a table as ``parts`` files (optionally in reverse row order) and return their paths."""
    table = pq.read_table(source_file)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(scratch, source_file, name, parts, reverse=False):
    """Split into a holding folder; files are moved into the stream's folder in two waves."""
    hold = os.path.join(scratch, "hold")
    live = os.path.join(scratch, "live")
    os.makedirs(hold)
    os.makedirs(live)
    files = split_table(source_file, hold, name, parts, reverse)
    return live, files


def arrive(files, live):
    for path in files:
        os.replace(path, os.path.join(live, os.path.basename(path)))


def test_streaming_marketing_membership_resumes_exactly_once(spark, small, scratch):
    src = FolderSource(spark, small)
    live, files = staged(scratch, src.path("profiles"), "profiles", 5)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    arrive(files[:2], live)
    stream_marketing_membership(spark, live, "profiles-*.parquet", src.read("segment_definitions"), paths, 1)
    arrive(files[2:], live)
    got = stream_marketing_membership(
        spark, live, "profiles-*.parquet", src.read("segment_definitions"), paths, 2
    )
    assert as_counter(got) == as_counter(marketing.marketing_membership(spark, small))


def test_streaming_segment_sizes_match_batch(spark, small, scratch):
    src = FolderSource(spark, small)
    live, files = staged(scratch, src.path("profiles"), "profiles", 4, reverse=True)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    arrive(files[:1], live)
    stream_segment_sizes(spark, live, "profiles-*.parquet", src.read("segment_definitions"), paths, 1)
    arrive(files[1:], live)
    got = stream_segment_sizes(spark, live, "profiles-*.parquet", src.read("segment_definitions"), paths, 1)
    assert as_counter(got) == as_counter(marketing.segment_sizes(spark, small))


def test_streaming_latest_runs_any_arrival_order(spark, medium, scratch):
    src = FolderSource(spark, medium)
    live, files = staged(scratch, src.path("run_log"), "run_log", 6, reverse=True)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    arrive(files[:3], live)
    stream_latest_completed_runs(spark, live, "run_log-*.parquet", paths, 1)
    arrive(files[3:], live)
    got = stream_latest_completed_runs(spark, live, "run_log-*.parquet", paths, 1)
    from segmint.operators.control import latest_runs

    want = latest_runs(src.read("run_log")).select("SourceID", "LogID", "StartDate", "FilePath")
    assert as_counter(got) == as_counter(want)
    assert control.snapshot_resolution(spark, medium).count() > 0


def test_streaming_failures_by_hour_count_late_rows(spark, medium, scratch):
    from pyspark.sql import functions as F

    src = FolderSource(spark, medium)
    live, files = staged(scratch, src.path("run_log"), "run_log", 5, reverse=True)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    arrive(files[:2], live)
    stream_run_failures_by_hour(spark, live, "run_log-*.parquet", paths, 1)
    arrive(files[2:], live)
    got = Counter({(r.hour, r.SourceName): r.failed for r in
                   stream_run_failures_by_hour(spark, live, "run_log-*.parquet", paths, 2).collect()})
    rows = src.read("run_log").where(F.col("IsComplete") == 0).collect()
    want = Counter((r.StartDate.replace(minute=0, second=0, microsecond=0), r.SourceName) for r in rows)
    assert got == want


def test_streaming_loyalty_membership_resumes(spark, small, scratch):
    import datetime as dt

    from segmint.plans import loyalty
    from segmint.streaming.jobs import stream_loyalty_membership

    src = FolderSource(spark, small)
    live, files = staged(scratch, src.path("loyalty_profiles"), "loyalty", 3, reverse=True)
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    catalog = loyalty.catalog_with_ids(spark, small)
    arrive(files[:1], live)
    stream_loyalty_membership(spark, live, "loyalty-*.parquet", catalog, dt.date(2024, 1, 15), paths, 1)
    arrive(files[1:], live)
    got = stream_loyalty_membership(spark, live, "loyalty-*.parquet", catalog, dt.date(2024, 1, 15), paths, 1)
    assert as_counter(got) == as_counter(loyalty.loyalty_membership(spark, small))
