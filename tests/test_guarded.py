"""Guarded nights against a plain reading of the rules for falling back."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from segmint.plans import guarded, history
from segmint.sources.sinks import new_audit_log
from segmint.sources.tables import FolderSource


def plain_runs(rows, members):
    """Every tenant and date: rows, state, snapshot used and memberships."""
    known, nights = Counter(), Counter()
    for r in rows:
        nights[r.tpid, r.eapid, r.snapshot_date] += 1
        known[r.tpid, r.eapid, r.snapshot_date] += r.mer_status is not None
    want = {}
    for tenant in {key[:2] for key in nights}:
        good = None
        for date in sorted({key[2] for key in nights}):
            n = nights[*tenant, date]
            if n == 0:
                state = "missing"
            elif known[*tenant, date] == 0:
                state = "no_opt_in"
            elif good and n < nights[*tenant, good] / 2:
                state = "short"
            else:
                state, good = "good", date
            want[date, *tenant] = (n, state, good, members[*tenant, good] if good else 0)
    return want


def test_bad_snapshots_fall_back(spark, odd, scratch):
    src = FolderSource(spark, odd)
    table, rules = src.read("profile_history"), src.read("segment_definitions")
    first, second, third, *_ = [r[0] for r in table.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    tenants = [tuple(r) for r in table.groupBy("tpid", "eapid").count().orderBy(F.desc("count"), "tpid", "eapid").select("tpid", "eapid").take(5)]

    def night(tenant, *dates):
        return (F.col("tpid") == tenant[0]) & (F.col("eapid") == tenant[1]) & F.col("snapshot_date").isin(*dates)

    # Made up for the test: missing nights, nights without opt-in values and short ones, the first night included.
    missing = night(tenants[0], second, third) | night(tenants[1], first)
    unknown = night(tenants[2], second) | night(tenants[3], first)
    short = night(tenants[4], second, third) & (F.pmod(F.xxhash64("email_address"), F.lit(5)) != 0)
    table = table.where(~missing & ~F.coalesce(short, F.lit(False))).withColumn(
        "mer_status", F.when(~unknown, F.col("mer_status"))
    ).checkpoint()

    members = Counter()
    for r in history.nightly_memberships(spark, table, rules).groupBy("tpid", "eapid", "run_date").count().collect():
        members[int(r.tpid), int(r.eapid), r.run_date] = r["count"]
    want = plain_runs(table.collect(), members)
    audit = new_audit_log(spark, f"{scratch}/audit")
    got = guarded.guarded_runs(spark, table, rules, f"{scratch}/runs", audit).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    states = defaultdict(int, Counter(state for _, state, _, _ in want.values()))
    assert all(states[state] for state in ("missing", "no_opt_in", "short", "good"))
    logged = spark.read.parquet(audit.detail_path).where("IsComplete = 0").collect()
    assert Counter(r.ErrorMessage for r in logged) == {state: n for state, n in states.items() if state != "good"}


def test_no_nights(spark, odd, scratch):
    src = FolderSource(spark, odd)
    empty = src.read("profile_history").where("false")
    assert guarded.guarded_runs(spark, empty, src.read("segment_definitions"), scratch, new_audit_log(spark)).count() == 0
