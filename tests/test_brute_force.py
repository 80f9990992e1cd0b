"""The single-projection evaluator equals one filter per rule, on the real tables and the odd ones."""

from collections import Counter

import pytest
from brute import as_counter, expected_memberships, numbered, rule_hits

from segmint.plans import marketing
from segmint.sources.tables import FolderSource


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_marketing_membership_equals_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    src = FolderSource(spark, folder)
    got = as_counter(marketing.marketing_membership(spark, folder))
    want = expected_memberships(spark, src.read("profiles"), src.read("segment_definitions"))
    assert sum(got.values()) > 0
    assert got == want


def test_rule_match_counts_equal_brute_force(spark, small):
    src = FolderSource(spark, small)
    rows = numbered(src.read("profiles"))
    valid, hits = rule_hits(spark, rows, src.read("segment_definitions"), value="id")
    want = Counter(rule_id for _, rule_id in hits)
    got = {r.id: r.matches for r in marketing.rule_match_counts(spark, small).collect()}
    assert set(got) == {r.id for r in valid}
    assert all(got[i] == want.get(i, 0) for i in got)


def test_recipient_sets_and_unmatched_agree(spark, small):
    sets = marketing.recipient_segment_sets(spark, small).collect()
    unmatched = {(r.tpid, r.eapid): (r.opted_in, r.unmatched) for r in marketing.unmatched_recipients(spark, small).collect()}
    per_tenant = Counter((r.tpid, r.eapid) for r in sets)
    empty = Counter((r.tpid, r.eapid) for r in sets if r.segment_count == 0)
    assert unmatched == {k: (per_tenant[k], empty.get(k, 0)) for k in per_tenant}
    assert all(list(r.segment_ids) == sorted(set(r.segment_ids)) for r in sets)
