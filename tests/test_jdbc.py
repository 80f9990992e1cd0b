"""Catalog reads and audit appends over JDBC, against an in-process Derby database."""

import datetime as dt
import uuid

from segmint.operators.control import process_ids
from segmint.sources.sinks import AuditEvent, AuditLog
from segmint.sources.tables import JdbcSource, load_catalog

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:segmint{uuid.uuid4().hex[:8]};create=true"


def test_process_config_over_jdbc(spark):
    url = derby_url()
    rows = [(4, "en_US", "BRAND_B"), (5, "en_US", "BRAND_A"), (6, "en_NZ", "BRAND_A"), (7, "en_US", "BRAND_A")]
    (
        spark.createDataFrame(rows, "id int, Locale string, brand string")
        .write.option("createTableColumnTypes", "Locale VARCHAR(32), brand VARCHAR(32)")
        .jdbc(url, "process_config", properties=DRIVER)
    )
    source = JdbcSource(spark, url, properties=DRIVER)
    got = {(r.Locale, r.brand): (r.process_id, r.candidates) for r in process_ids(source.read("process_config")).collect()}
    assert got == {("en_US", "BRAND_B"): (4, 1), ("en_US", "BRAND_A"): (5, 2), ("en_NZ", "BRAND_A"): (6, 1)}


def test_catalog_load_drops_ids_over_jdbc(spark):
    url = derby_url()
    spark.createDataFrame([(1, 10, 7)], "id int, template_id int, segment_module_map_id int").write.jdbc(
        url, "template_definitions", properties=DRIVER
    )
    source = JdbcSource(spark, url, properties=DRIVER)
    tables = load_catalog(source, names={"templates": "template_definitions"})
    assert [c.lower() for c in tables["templates"].columns] == ["template_id", "segment_module_map_id"]


def test_audit_rows_append_over_jdbc(spark):
    url = derby_url()
    audit = AuditLog(spark, "DETAIL_LOG", "RUN_LOG", jdbc_url=url, jdbc_properties=DRIVER)
    start = dt.datetime(2024, 1, 15, 18, 0, tzinfo=dt.timezone.utc)
    audit.step(AuditEvent("audience_membership", 5, 1, "parameters accepted", start, start))
    audit.completion(AuditEvent("audience_membership", 5, 1, "done", start, start + dt.timedelta(minutes=5),
                                " ", 42, "/out/US/en_us/prod/2024-01-15"))
    detail = spark.read.jdbc(url, "DETAIL_LOG", properties=DRIVER).collect()
    runs = spark.read.jdbc(url, "RUN_LOG", properties=DRIVER).collect()
    assert len(detail) == 2 and len(runs) == 1
    assert runs[0].RowCounts == 42
    assert runs[0].StartDate == dt.datetime(2024, 1, 15, 10, 0)


def test_tasks_read_a_table_by_ranges_of_its_key(spark):
    url = derby_url()
    rows = [(None if i % 7 == 0 else i * i - 500, i) for i in range(300)]
    spark.createDataFrame(rows, "id int, n int").coalesce(1).write.jdbc(url, "run_log", properties=DRIVER)
    source = JdbcSource(spark, url, properties=DRIVER, keys={"run_log": "id"}, rows_per_task=50)
    log = source.read("run_log")
    assert log.rdd.getNumPartitions() == 6
    assert sorted(r.n for r in log.collect()) == list(range(300))
    assert log.where("id is null").count() == 43
    assert JdbcSource(spark, url, properties=DRIVER).read("run_log").rdd.getNumPartitions() == 1


def test_ranges_need_keys_that_differ(spark):
    url = derby_url()
    for name, key in (("empty", None), ("keyless", None), ("same", 4)):
        rows = [(key, i) for i in range(0 if name == "empty" else 20)]
        spark.createDataFrame(rows, "id int, n int").coalesce(1).write.jdbc(url, name, properties=DRIVER)
    source = JdbcSource(spark, url, properties=DRIVER, keys=dict.fromkeys(("empty", "keyless", "same"), "id"), rows_per_task=5)
    assert [source.read(name).count() for name in ("empty", "keyless", "same")] == [0, 20, 20]


def test_dates_split_a_table(spark):
    url = derby_url()
    days = spark.range(100).selectExpr("date_add(date'2024-01-01', cast(id as int)) as day")
    days.coalesce(1).write.jdbc(url, "days", properties=DRIVER)
    read = JdbcSource(spark, url, properties=DRIVER, keys={"days": "day"}, rows_per_task=30).read("days")
    assert read.rdd.getNumPartitions() == 4
    assert read.distinct().count() == read.count() == 100
