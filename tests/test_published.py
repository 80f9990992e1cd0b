"""Published runs: readers see whole versions, reruns leave nothing behind, audit rows come once."""

import datetime as dt
import os

import pytest

from segmint.plans.runs import write_pass
from segmint.settings import RunSettings
from segmint.sources import published
from segmint.sources.sinks import AuditEvent, AuditLog, new_audit_log

COLUMNS = "tpid string, eapid string, locale string, email_address string, test_keys string, " \
          "segment_type_id string, segment_type_id_concat string, run_date string"
NIGHT = "2024-01-15"


def rows(spark, **of_locale):
    return spark.createDataFrame(
        [("1", "0", locale, f"{tag}{i}", str(i), "101", "101", NIGHT) for locale, tags in of_locale.items()
         for tag in tags for i in range(3)], COLUMNS
    )


def seen(frame):
    return sorted({(r.locale, r.email_address[0]) for r in frame.collect()})


def test_a_reader_keeps_the_version_it_began_with(spark, scratch):
    published.publish(rows(spark, en_us="a", fr_fr="a"), scratch, "prod", dates=[NIGHT])
    before = published.read_published(spark, scratch, "prod")
    published.publish(rows(spark, en_us="b"), scratch, "prod", dates=[NIGHT])
    assert seen(before) == [("en_us", "a"), ("fr_fr", "a")]
    assert seen(published.read_published(spark, scratch, "prod")) == [("en_us", "b")]
    assert {str(r.run_date) for r in before.collect()} == {NIGHT}


def test_written_but_unpublished_rows_are_not_seen(spark, scratch, monkeypatch):
    published.publish(rows(spark, en_us="a", fr_fr="a"), scratch, "prod")
    write = published.write_run_folders

    def stopped(*args, **kwargs):
        write(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(published, "write_run_folders", stopped)
    with pytest.raises(KeyboardInterrupt):
        published.publish(rows(spark, en_us="b", fr_fr="b"), scratch, "prod")
    assert seen(published.read_published(spark, scratch, "prod")) == [("en_us", "a"), ("fr_fr", "a")]


def test_a_run_that_cannot_be_written_keeps_its_rows(spark, scratch):
    published.publish(rows(spark, en_us="a"), scratch, "prod")
    os.makedirs(os.path.join(scratch, "FR"))
    with open(os.path.join(scratch, "FR", "fr_fr"), "w"):
        pass  # a file where the locale's folder should be
    written = published.publish(rows(spark, en_us="b", fr_fr="b"), scratch, "prod")
    assert isinstance(written["fr_fr", NIGHT], Exception) and written["en_us", NIGHT] == 3
    assert seen(published.read_published(spark, scratch, "prod")) == [("en_us", "b")]


def test_nothing_published_yet(spark, scratch):
    assert published.read_published(spark, scratch, "prod").count() == 0


def test_a_locale_that_lost_its_rows_is_emptied_by_the_next_pass(spark, scratch):
    settings = RunSettings(output_date=dt.date(2024, 1, 15), launch_date=dt.date(2024, 1, 15))
    audit, start = new_audit_log(spark, os.path.join(scratch, "audit")), dt.datetime(2024, 1, 15)
    root = os.path.join(scratch, "out")
    write_pass(rows(spark, en_us="a", fr_fr="a").drop("run_date"), root, settings, audit, "pass", start)
    write_pass(rows(spark, en_us="b").drop("run_date"), root, settings, audit, "pass", start)
    assert seen(spark.read.parquet(f"{root}/*/*/prod/{NIGHT}")) == [("en_us", "b")]


def test_a_repeated_append_adds_no_second_row(spark, scratch):
    audit = AuditLog(spark, os.path.join(scratch, "detail"), os.path.join(scratch, "runs"))
    start = dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc)
    first = AuditEvent("pass", None, 1, "done", start, start, " ", 7, "x")
    other = AuditEvent("pass", 4, 1, "done", start, start, " ", 7, "x")
    for events in ([first], [first], [first, other]):
        audit.completions(events)
    assert spark.read.parquet(audit.run_path).count() == spark.read.parquet(audit.detail_path).count() == 2
