"""Memberships in short form: what is shuffled and staged, and what it unfolds to."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmint.operators.membership import folded, sizes_of_sets, unfolded
from segmint.plans import guarded, history, runs, snapshots
from segmint.plans.audience import first_members
from segmint.plans.rule_edits import member_changes
from segmint.sources.sinks import new_audit_log
from segmint.sources.tables import FolderSource

ROW = "tpid int, eapid int, locale string, email_address string, test_keys int, segment_ids array<int>"


def test_unfolds_to_one_row_per_segment(spark):
    sets = spark.createDataFrame(
        [(1, 0, " en_US", "a", 7, [3, 12]), (1, 0, "en_us", None, None, [3]), (1, 0, "en_us", "b", 7, [])], ROW
    )
    assert folded(sets).count() == 2
    assert Counter(tuple(r) for r in unfolded(folded(sets)).collect()) == Counter([
        ("1", "0", "en_us", "a", "7", "3", "3#12"), ("1", "0", "en_us", "a", "7", "12", "3#12"),
        ("1", "0", "en_us", None, None, "3", "3"),
    ])


class Staged(Exception):
    """Ends a run at the table that it hands over to be staged."""


@pytest.mark.parametrize("module", [history, guarded, snapshots, runs])
def test_runs_stage_one_row_per_profile_row(spark, small, scratch, monkeypatch, module):
    seen = []

    def stop(df, *args, **options):
        seen.append(df.columns)
        raise Staged

    monkeypatch.setattr(module, "write_run_folders", stop)
    src = FolderSource(spark, small)
    rules = src.read("segment_definitions")
    if module is snapshots:
        profiles = src.read("profiles")
        found = snapshots.run_snapshots(spark, {"en_us": src.path("profiles")}, profiles.schema, rules, scratch, "prod", "2024-01-15")
        assert isinstance(found["en_us"].error, Staged)
    else:
        with pytest.raises(Staged):
            if module is history:
                history.write_nights(spark, small, scratch)
            elif module is guarded:
                guarded.guarded_runs(spark, src.read("profile_history"), rules, scratch, new_audit_log(spark, scratch))
            else:
                runs.marketing_membership_run(spark, small)
    assert seen and all("segment_ids" in columns and "segment_type_id_concat" not in columns for columns in seen)


def test_sizes_count_rows_and_distinct_recipients(spark):
    many = list(range(100, 170))
    sets = spark.createDataFrame(
        [(1, 0, "a", [100, 169], 2), (1, 0, "a", [100], 1), (1, 0, None, [100, 101], 4), (1, 0, "b", many, 1), (2, 0, "a", [5], 1)],
        "tpid int, eapid int, email_address string, segment_ids array<int>, rows long",
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sizes_of_sets(spark, sets).collect()}
    assert got == {(1, 0, s): (1, 1) for s in many} | {
        (1, 0, 100): (8, 2), (1, 0, 101): (5, 1), (1, 0, 169): (3, 2), (2, 0, 5): (1, 1)
    }


def test_a_task_hands_on_few_rows_of_a_segment():
    def batch(sets):
        n = len(sets)
        return pa.record_batch({
            "tpid": pa.array([1] * n, pa.int32()), "eapid": pa.array([0] * n, pa.int32()),
            "segment_ids": pa.array(sets, pa.list_(pa.int32())),
        })

    out = list(first_members(2)(iter([batch([[4, 9]] * 3), batch([[4]] * 5), batch([[9], [7]])])))
    assert Counter(i for b in out for i in b.column("segment_type_id").to_pylist()) == {4: 2, 9: 2, 7: 1}


def test_only_moved_rows_are_listed_for_an_edit(spark):
    rows = spark.createDataFrame([(1, 0, "a", [0]), (1, 0, "b", [0, 1]), (1, 0, "c", [1])],
                                 "tpid int, eapid int, email_address string, texts array<int>")
    edit = spark.createDataFrame([(5, 1, 0, 100, [0], [1])], "change_id long, tpid int, eapid int, segment_type_id int, before array<int>, after array<int>")
    assert {r.email_address for r in member_changes(rows, edit).collect()} == {"a", "b", "c"}
    moved = member_changes(rows, edit, moved_only=True).where(F.col("before") != F.col("after"))
    assert {r.email_address for r in moved.collect()} == {r.email_address for r in member_changes(rows, edit, True).collect()} == {"a", "c"}
