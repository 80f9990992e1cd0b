"""Jobs over many nights against plain-Python answers, from each night evaluated by itself."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmint.plans import history
from segmint.plans.marketing import marketing_membership_frame
from segmint.sources.sinks import new_audit_log, read_run_folders
from segmint.sources.tables import FolderSource


@pytest.fixture(scope="module")
def nights(spark, odd):
    """Membership rows of every night, and the dates on which each tenant has rows."""
    src = FolderSource(spark, odd)
    table, rules = src.read("profile_history"), src.read("segment_definitions")
    dates = defaultdict(list)
    for r in table.select("tpid", "eapid", "snapshot_date").distinct().orderBy("snapshot_date").collect():
        dates[r.tpid, r.eapid].append(r.snapshot_date)
    members = {}
    for night in sorted({d for tenant in dates.values() for d in tenant}):
        rows = table.where(F.col("snapshot_date") == F.lit(night)).drop("snapshot_date")
        members[night] = [tuple(r) for r in marketing_membership_frame(spark, rows, rules).collect()]
    return members, dates


def test_segment_sizes_of_every_run(spark, odd, nights):
    members, dates = nights
    want = {}
    for (tpid, eapid), runs in dates.items():
        before = None
        for night in runs:
            now = defaultdict(list)
            for t, e, _, email, _, segment, _ in members[night]:
                if (int(t), int(e)) == (tpid, eapid):
                    now[int(segment)].append(email)
            for segment in {*now, *(before or {})}:
                new, old = ({x for x in rows.get(segment, []) if x is not None} for rows in (now, before or {}))
                change = (None, None) if before is None else (len(new - old), len(old - new))
                want[night, tpid, eapid, segment] = (len(now.get(segment, [])), len(new), *change)
            before = now
    got = {tuple(r)[:4]: tuple(r)[4:] for r in history.segment_size_history(spark, odd).collect()}
    assert got == want


def test_periods_give_back_every_night(spark, odd, nights):
    members, dates = nights
    want = {(night, int(t), int(e), email, int(s)) for night, rows in members.items()
            for t, e, _, email, _, s, _ in rows if email is not None}
    got = []
    for r in history.membership_periods(spark, odd).collect():
        runs = dates[r.tpid, r.eapid]
        inside = [d for d in runs if r.valid_from <= d <= r.valid_to]
        got += [(d, r.tpid, r.eapid, r.email_address, r.segment_type_id) for d in inside]
        assert r.is_current == (r.valid_to == runs[-1])
        # A period is as long as it can be.
        following = runs[runs.index(r.valid_to) + 1:][:1]
        assert not following or (following[0], r.tpid, r.eapid, r.email_address, r.segment_type_id) not in want
    assert len(got) == len(set(got)) and set(got) == want


def test_purge_removes_opted_out_recipients_once(spark, odd, nights, scratch):
    members, dates = nights
    table = FolderSource(spark, odd).read("profile_history")
    out = {(str(r.tpid), str(r.eapid), r.email_address.strip().lower()) for r in table.where("mer_status = 0").collect()
           if r.email_address and r.email_address.strip() and r.snapshot_date == dates[r.tpid, r.eapid][-1]}
    want = Counter((night, *row) for night, rows in members.items() for row in rows
                   if (row[0], row[1], (row[3] or "").strip().lower()) not in out)
    folders = history.write_nights(spark, odd, scratch)
    audit, keys = new_audit_log(spark), history.opted_out_keys(table)
    removed = history.purge(spark, scratch, folders, keys, audit)
    assert removed == sum(map(len, members.values())) - want.total() > 0
    assert Counter(tuple(r) for r in read_run_folders(spark, folders).collect()) == want
    assert history.purge(spark, scratch, folders, keys, audit) == 0
    assert [r.RowCounts for r in spark.read.parquet(audit.run_path).orderBy(F.desc("RowCounts")).collect()] == [removed, 0]
