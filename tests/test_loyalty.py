"""Loyalty pass against brute force, and the reports built on it against plain-Python answers."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from brute import as_counter, expected_memberships
from pyspark.sql import functions as F

from segmint.operators.campaigns import open_gates, reached_for_date
from segmint.plans import loyalty, marketing
from segmint.sources.tables import FolderSource

LAUNCH = dt.date(2024, 1, 15)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_loyalty_membership_equals_brute_force(spark, request, which):
    small = request.getfixturevalue(which)
    catalog = loyalty.catalog_with_ids(spark, small)
    reached = reached_for_date(catalog, LAUNCH)
    gates = open_gates(catalog["campaigns"], LAUNCH)
    rules = (
        catalog["rules"]
        .join(reached, ["tpid", "eapid", "segment_type_id"], "left_semi")
        .join(gates, ["tpid", "eapid"], "left_semi")
    )
    profiles = FolderSource(spark, small).read("loyalty_profiles")
    want = expected_memberships(spark, profiles, rules, marketing=False)
    got = as_counter(loyalty.loyalty_membership(spark, small))
    assert sum(got.values()) > 0
    assert got == want


def _keys(df):
    return {(int(r.tpid), int(r.eapid), r.email_address, int(r.segment_type_id))
            for r in df.where(F.col("email_address").isNotNull()).collect()}


def test_membership_changes_are_set_differences(spark, small):
    before = _keys(loyalty.loyalty_membership_for(spark, small, dt.date(2023, 12, 15)))
    after = _keys(loyalty.loyalty_membership_for(spark, small, LAUNCH))
    want = Counter([k + ("dropped",) for k in before - after] + [k + ("added",) for k in after - before])
    assert as_counter(loyalty.loyalty_membership_changes(spark, small)) == want


def test_merged_sets_are_unions(spark, small):
    left, right = defaultdict(set), defaultdict(set)
    for t, e, m, s in _keys(marketing.marketing_membership(spark, small)):
        left[(t, e, m)].add(s)
    for t, e, m, s in _keys(loyalty.loyalty_membership(spark, small)):
        right[(t, e, m)].add(s)
    got = {(r.tpid, r.eapid, r.email_address): (r.marketing_ids, r.segment_type_id_concat)
           for r in loyalty.merge_segment_sets(spark, small).collect()}

    def enc(ids):
        return "#".join(str(i) for i in sorted(ids))

    assert got == {k: (enc(v), enc(v | right.get(k, set()))) for k, v in left.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_statement_coverage_counts_every_member_once(spark, request, which):
    folder = request.getfixturevalue(which)
    catalog = loyalty.catalog_with_ids(spark, folder)
    gates = {tuple(r) for r in open_gates(catalog["campaigns"], LAUNCH).collect()}
    profiles = FolderSource(spark, folder).read("loyalty_profiles")
    members = Counter((r.tpid, r.eapid, r.e_member_tier_id) for r in profiles.collect() if (r.tpid, r.eapid) in gates)
    sets = loyalty.loyalty_sets(spark, profiles, catalog, LAUNCH)
    reached = Counter((r.tpid, r.eapid, r.e_member_tier_id) for r in sets.collect() if r.segment_ids)
    got = {(r.tpid, r.eapid, r.e_member_tier_id): (r.members, r.reached, r.reached_share)
           for r in loyalty.loyalty_statement_coverage(spark, folder).collect()}
    assert got == {k: (n, reached[k], reached[k] / n) for k, n in members.items()}
