"""Approximate and sampled reports stay within their stated error of the exact answers."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from segmint.operators.membership import opted_in
from segmint.plans import audience, marketing
from segmint.sources.tables import FolderSource


def test_reach_estimate_within_bounds(spark, medium):
    exact = {(r.tpid, r.eapid, r.segment_type_id): r.recipients for r in marketing.segment_sizes(spark, medium).collect()}
    est = {(r.tpid, r.eapid, r.segment_type_id): r.recipients_estimate
           for r in audience.approx_segment_reach(spark, medium).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 20 else 0.1 * n
        assert abs(est[key] - n) <= allowed, (key, n, est[key])


def _exact_overlap(spark, folder):
    pairs = audience._member_pairs(spark, folder).where("email_address is not null").distinct().collect()
    members = defaultdict(set)
    for r in pairs:
        members[(r.tpid, r.eapid, r.segment_type_id)].add(r.email_address)
    return members


def test_overlap_exact_against_python_sets(spark, small):
    members = _exact_overlap(spark, small)
    got = {(r.tpid, r.eapid, r.segment_a, r.segment_b): (r.shared, r.size_a, r.size_b, r.jaccard)
           for r in audience.segment_overlap(spark, small).collect()}
    want = {}
    by_tenant = defaultdict(list)
    for (t, e, s) in members:
        by_tenant[(t, e)].append(s)
    for (t, e), segs in by_tenant.items():
        for a in segs:
            for b in segs:
                if a < b:
                    shared = len(members[(t, e, a)] & members[(t, e, b)])
                    if shared:
                        union = len(members[(t, e, a)] | members[(t, e, b)])
                        want[(t, e, a, b)] = (shared, len(members[(t, e, a)]), len(members[(t, e, b)]), shared / union)
    assert set(got) == set(want)
    for key in want:
        assert got[key][:3] == want[key][:3]
        assert abs(got[key][3] - want[key][3]) < 1e-9


def test_overlap_estimate_within_005(spark, small):
    members = _exact_overlap(spark, small)
    rows = audience.approx_segment_overlap(spark, small).collect()
    segs = defaultdict(set)
    for (t, e, s) in members:
        segs[(t, e)].add(s)
    assert len(rows) == sum(len(v) * (len(v) - 1) // 2 for v in segs.values())
    for r in rows:
        a, b = members[(r.tpid, r.eapid, r.segment_a)], members[(r.tpid, r.eapid, r.segment_b)]
        assert abs(r.jaccard_estimate - len(a & b) / len(a | b)) <= 0.05


def test_clusters_are_components_of_similar_segments(spark, small):
    overlap = audience.segment_overlap(spark, small).collect()
    clusters = {(r.tpid, r.eapid, r.segment_type_id): (r.cluster_id, r.cluster_size)
                for r in audience.segment_similarity_clusters(spark, small).collect()}
    parent = {k: k for k in clusters}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for r in overlap:
        if r.jaccard >= 0.8:
            x, y = find((r.tpid, r.eapid, r.segment_a)), find((r.tpid, r.eapid, r.segment_b))
            parent[max(x, y)] = min(x, y)
    groups = defaultdict(list)
    for k in clusters:
        groups[find(k)].append(k)
    for root, nodes in groups.items():
        for k in nodes:
            assert clusters[k] == (min(n[2] for n in nodes), len(nodes))


def test_quantiles_within_rank_error(spark, medium):
    p = opted_in(FolderSource(spark, medium).read("profiles")).toPandas()
    for r in audience.approx_attribute_quantiles(spark, medium).collect():
        values = p[(p.tpid == r.tpid) & (p.eapid == r.eapid)][r.attribute].dropna().astype(float)
        below = (values < r.value).mean()
        at_or_below = (values <= r.value).mean()
        assert below <= r.q + 0.01 and at_or_below >= r.q - 0.01


def test_preview_returns_min_k_n_real_rows(spark, small):
    full = marketing.marketing_membership(spark, small).toPandas()
    preview = audience.sampled_segment_preview(spark, small).toPandas()
    sizes = full.groupby(["tpid", "eapid", "segment_type_id"]).size()
    shown = preview.groupby(["tpid", "eapid", "segment_type_id"]).size()
    assert (shown == sizes.clip(upper=5)).all() and len(shown) == len(sizes)
    merged = preview.merge(full.drop_duplicates(), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    cols = list(full.columns)
    have = full.fillna("<null>").value_counts(subset=cols)
    used = preview.fillna("<null>").value_counts(subset=cols)
    assert all(used[k] <= have[k] for k in used.index)


def test_selectivity_close_to_exact(spark, medium):
    exact = {r.id: (r.matches / r.eligible) for r in marketing.rule_match_counts(spark, medium).collect() if r.eligible}
    est = {r.id: r.share_estimate for r in audience.rule_selectivity_estimate(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[i] - exact[i]) <= 0.03 for i in est)


def test_lookalikes_are_the_nearest_other_segments(spark, small):
    names = audience.LOOKALIKE_FEATURES
    rows = marketing.marketing_sets(spark, small).select(
        "tpid", "eapid", "segment_ids", *[F.col(c).cast("double").alias(c) for c in names]
    ).toPandas()
    want = []
    for tenant, group in rows.groupby(["tpid", "eapid"]):
        x = group[names].astype(float)
        z = ((x - x.mean()) / x.std(ddof=0).replace(0, np.nan)).fillna(0).to_numpy()
        sets = [set(ids) for ids in group["segment_ids"]]
        centroids = {s: z[[s in ids for ids in sets]].mean(axis=0) for s in set().union(*sets)}
        for row, ids in zip(z, sets):
            far = [np.sqrt(((row - c) ** 2).sum()) for s, c in centroids.items() if s not in ids]
            if far:
                want.append((*tenant, 1 / (1 + min(far))))
    got = audience.lookalike_segment_scores(spark, small).select("tpid", "eapid", "score").collect()
    assert len(got) == len(want) > 0
    assert np.allclose(sorted(map(tuple, got)), sorted(want))
