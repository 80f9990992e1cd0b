"""Control tables and clocks on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from segmint.functions.clock import launch_date, run_dates, utc_to_zone_wall_clock, zone_date
from segmint.functions.locale import parse_locale
from segmint.functions.paths import render_path
from segmint.operators.control import latest_jobs, latest_runs, process_ids, resolve_snapshots, trim_column_names


def etl_config(spark):
    # Column names end in a space, as some control tables have them.
    return spark.createDataFrame(
        [
            (1, "early", "02:00", "en_us", 1),
            (2, "late", "06:00", "en_us", 1),
            (3, " ", "09:00", "en_us", 1),
            (4, None, "10:00", "en_us", 1),
            (5, "staging", "11:00", "en_us", 0),
            (6, "other", "12:00", "en_nz", 1),
        ],
        "`ID ` int, `Job_Name ` string, `ScheduleTimes ` string, Locale string, IsFinal int",
    )


def run_log(spark):
    rows = [
        (1, 2, "ETL", 1, dt.datetime(2024, 1, 14, 6), "v1/{}/{}/{}"),
        (2, 2, "ETL", 1, dt.datetime(2024, 1, 15, 6), "v2/{}/{}/{}"),
        (3, 2, "ETL", 0, dt.datetime(2024, 1, 15, 7), "failed/{}/{}/{}"),
        (4, 2, "OTHER", 1, dt.datetime(2024, 1, 15, 8), "other/{}/{}/{}"),
        (5, 1, "ETL", 1, dt.datetime(2024, 1, 15, 9), "early/{}/{}/{}"),
    ]
    return spark.createDataFrame(
        rows, "LogID bigint, SourceID int, SourceName string, IsComplete int, StartDate timestamp_ntz, FilePath string"
    )


def test_trim_column_names(spark):
    assert trim_column_names(etl_config(spark)).columns == ["ID", "Job_Name", "ScheduleTimes", "Locale", "IsFinal"]


def test_latest_job_run_and_path(spark):
    jobs = {r.locale: r.job_id for r in latest_jobs(etl_config(spark)).collect()}
    assert jobs == {"en_us": 2, "en_nz": 6}
    runs = {r.SourceID: r.LogID for r in latest_runs(run_log(spark)).collect()}
    assert runs == {2: 2, 1: 5}
    resolved = {r.locale: (r.job_id, r.log_id, r.path)
                for r in resolve_snapshots(etl_config(spark), run_log(spark), dt.date(2024, 1, 15)).collect()}
    assert resolved == {"en_us": (2, 2, "v2/US/en_us/2024/01/15"), "en_nz": (6, None, None)}


def test_positional_templates(spark):
    df = spark.createDataFrame([("a/{0}/{1}/{2}",), ("b/{}/{}/{}",)], "t string")
    got = [r[0] for r in df.select(render_path(F.col("t"), F.lit("US"), F.lit("en_us"), F.lit("2024/01/15"))).collect()]
    assert got == ["a/US/en_us/2024/01/15", "b/US/en_us/2024/01/15"]


def test_process_id_is_smallest_of_the_pair(spark):
    pc = spark.createDataFrame(
        [(4, "en_US", "BRAND_B"), (5, "en_US", "BRAND_A"), (6, "en_NZ", "BRAND_A"), (9, "en_US", "BRAND_A")],
        "id int, Locale string, brand string",
    )
    got = {(r.Locale, r.brand): r.process_id for r in process_ids(pc).collect()}
    assert got[("en_US", "BRAND_A")] == 5


def test_locale_parts(spark):
    df = spark.createDataFrame([("en_nz",), ("EN_us_x",), ("fr",), ("",)], "raw string")
    got = [tuple(r.p) for r in df.select(parse_locale(F.col("raw")).alias("p")).collect()]
    assert got == [("en", "NZ", "en_NZ"), ("EN", "US", "EN_US"), ("fr", None, None), ("", None, None)]


def test_clock_rows_do_not_depend_on_session_zone(spark):
    utc = [
        (dt.datetime(2024, 1, 15, 18, 29, 59), dt.datetime(2024, 1, 15, 10, 29, 59), dt.date(2024, 1, 15), dt.date(2024, 1, 15)),
        (dt.datetime(2024, 1, 15, 18, 30, 0), dt.datetime(2024, 1, 15, 10, 30, 0), dt.date(2024, 1, 16), dt.date(2024, 1, 15)),
        (dt.datetime(2024, 1, 16, 4, 59, 59), dt.datetime(2024, 1, 15, 20, 59, 59), dt.date(2024, 1, 16), dt.date(2024, 1, 15)),
        (dt.datetime(2024, 1, 16, 5, 0, 0), dt.datetime(2024, 1, 15, 21, 0, 0), dt.date(2024, 1, 16), dt.date(2024, 1, 16)),
        (dt.datetime(2024, 7, 16, 4, 0, 0), dt.datetime(2024, 7, 15, 21, 0, 0), dt.date(2024, 7, 16), dt.date(2024, 7, 16)),
    ]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            epochs = [(int(u.replace(tzinfo=dt.timezone.utc).timestamp()),) for u, *_ in utc]
            instants = spark.createDataFrame(epochs, "e long").select(F.timestamp_seconds("e").alias("ts"))
            dates = run_dates(F.col("ts"))
            got = [(r.utc, r.pacific, r.india_date, r.launch_date)
                   for r in instants.select(*[c.alias(n) for n, c in dates.items()]).collect()]
            assert got == utc
            ntz = spark.createDataFrame([(u,) for u, *_ in utc], "u timestamp_ntz")
            more = ntz.select(
                utc_to_zone_wall_clock(F.col("u"), "America/Los_Angeles").alias("p"),
                zone_date(F.col("u"), "Asia/Kolkata").alias("i"),
                launch_date(F.col("u")).alias("l"),
            ).collect()
            assert [(r.p, r.i, r.l) for r in more] == [(p, i, lo) for _, p, i, lo in utc]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_ties_go_to_the_greater_id(spark):
    jobs = spark.createDataFrame(
        [(1, "a", "06:00", "en_us", 1), (7, "b", "06:00", "en_us", 1), (3, "c", "05:00", "en_us", 1)],
        "ID int, Job_Name string, ScheduleTimes string, Locale string, IsFinal int",
    )
    assert [r.job_id for r in latest_jobs(jobs).collect()] == [7]
    when = dt.datetime(2024, 1, 15, 6)
    runs = spark.createDataFrame(
        [(10, 7, "ETL", 1, when, "x/{}/{}/{}"), (12, 7, "ETL", 1, when, "y/{}/{}/{}"), (11, 7, "ETL", 1, when, "z/{}/{}/{}")],
        "LogID bigint, SourceID int, SourceName string, IsComplete int, StartDate timestamp_ntz, FilePath string",
    )
    assert [(r.LogID, r.FilePath) for r in latest_runs(runs).collect()] == [(12, "y/{}/{}/{}")]
