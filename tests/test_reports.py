"""Catalog and rule reports agree with the tables and with each other."""

from collections import Counter

import pyarrow.parquet as pq

from segmint.plans import control, marketing
from segmint.sources.tables import FolderSource


def test_catalog_load_counts_rows_and_drops_ids(spark, odd):
    src = FolderSource(spark, odd)
    got = {r.table_name: (r.rows, list(r.columns)) for r in control.catalog_load(spark, odd).collect()}
    assert set(got) == {"segment_definitions", "campaign_definitions", "template_definitions",
                        "segment_module_links", "module_definitions"}
    for name, (rows, columns) in got.items():
        table = pq.read_table(src.path(name))
        assert rows == table.num_rows
        assert columns == [c for c in table.column_names if c != "id"]


def test_inventory_and_quarantine_agree_with_validation(spark, odd):
    validation = marketing.rule_validation(spark, odd).collect()
    per_group = Counter((r.tpid, r.eapid, r.status) for r in validation)
    inventory = {(r.tpid, r.eapid, r.status): r.rules for r in marketing.tenant_rule_inventory(spark, odd).collect()}
    assert inventory == dict(per_group)
    quarantined = {r.id: r for r in marketing.rule_quarantine(spark, odd).collect()}
    assert set(quarantined) == {r.id for r in validation if r.status not in ("valid", "deleted")}
    assert all(r.reason for r in quarantined.values())
    for r in validation:
        assert (r.normalized_criteria is not None) == (r.status in ("valid", "invalid"))


def _pdf(df):
    return df.toPandas()


def test_run_row_counts_and_test_key_split(spark, small):
    import pandas as pd

    profiles = _pdf(FolderSource(spark, small).read("profiles"))
    opted = profiles[profiles.mer_status == 1].copy()
    opted["locale_key"] = opted.locale.map(lambda v: v.strip(" ").lower() if isinstance(v, str) else None)
    got = {(r.tpid, r.eapid, r.locale): (r.input_rows, r.output_rows, r.recipients)
           for r in marketing.run_row_counts(spark, small).collect()}
    members = _pdf(marketing.marketing_membership(spark, small))
    members["tpid"] = members.tpid.astype(int)
    members["eapid"] = members.eapid.astype(int)
    want_inputs = opted.groupby(["tpid", "eapid", opted.locale_key.fillna("<null>")]).size()
    for (t, e, loc), n in want_inputs.items():
        key = (t, e, None if loc == "<null>" else loc)
        part = members[(members.tpid == t) & (members.eapid == e)
                       & (members.locale.fillna("<null>") == loc)]
        assert got[key] == (n, len(part), part.email_address.dropna().nunique())
    split = {(r.tpid, r.eapid, r.segment_type_id, r.test_keys): r.rows
             for r in marketing.segment_test_key_split(spark, small).collect()}
    members["test_keys_int"] = members.test_keys.map(lambda v: None if v is None else int(v))
    want = Counter((r.tpid, r.eapid, int(r.segment_type_id), None if pd.isna(r.test_keys_int) else int(r.test_keys_int))
                   for r in members.itertuples())
    assert split == dict(want)


def test_loyalty_reports_against_memberships(spark, small):
    from segmint.plans import loyalty

    members = _pdf(loyalty.loyalty_membership(spark, small))
    members["tpid"] = members.tpid.astype(int)
    members["eapid"] = members.eapid.astype(int)
    members["sid"] = members.segment_type_id.astype(int)
    profiles = _pdf(FolderSource(spark, small).read("profiles"))
    opted_out = {}
    for r in profiles[profiles.email_address.notna()].itertuples():
        key = (r.tpid, r.eapid, r.email_address)
        opted_out[key] = opted_out.get(key, True) and r.mer_status == 0
    seen = {}
    for r in members[members.email_address.notna()].itertuples():
        key = (r.tpid, r.eapid, r.email_address)
        if opted_out.get(key):
            seen.setdefault(key, set()).add(r.sid)
    want = {k: len(v) for k, v in seen.items()}
    got = {(r.tpid, r.eapid, r.email_address): r.segments for r in loyalty.loyalty_opted_out_members(spark, small).collect()}
    assert got == want

    sizes = {}
    for r in loyalty.campaign_audience_size(spark, small).collect():
        sizes[r.id] = (r.tpid, r.eapid, r.segments, r.recipients, r.memberships)
    from segmint.plans.steps import campaign_segments

    reach = {}
    for r in campaign_segments(spark, small).collect():
        reach.setdefault(r.campaign_id, set()).add(r.segment_type_id)
    for cid, (t, e, n_seg, n_rec, n_mem) in sizes.items():
        segs = reach.get(cid, set())
        part = members[(members.tpid == t) & (members.eapid == e) & members.sid.isin(segs)]
        assert (n_seg, n_rec, n_mem) == (len(segs), part.email_address.dropna().nunique(), len(part))


def test_tier_mix_counts_membership_rows(spark, small):
    from segmint.plans import loyalty

    got = {(r.tpid, r.eapid, r.segment_type_id, r.e_member_tier_id): r.rows
           for r in loyalty.segment_tier_mix(spark, small).collect()}
    total = loyalty.loyalty_membership(spark, small).count()
    assert sum(got.values()) == total
    per_segment = Counter()
    for (t, e, s, _), n in got.items():
        per_segment[(t, e, s)] += n
    members = loyalty.loyalty_membership(spark, small).groupBy("tpid", "eapid", "segment_type_id").count().collect()
    assert dict(per_segment) == {(int(r.tpid), int(r.eapid), int(r.segment_type_id)): r["count"] for r in members}


def test_catalog_load_logs_the_missing_table(spark, small, scratch):
    import os
    import shutil

    import pytest

    from segmint.sources.sinks import AuditLog

    folder = os.path.join(scratch, "catalog")
    os.makedirs(folder)
    for name in ("segment_definitions", "campaign_definitions", "template_definitions", "module_definitions"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    audit = AuditLog(spark, os.path.join(scratch, "audit/detail"), os.path.join(scratch, "audit/runs"))
    with pytest.raises(Exception):
        control.catalog_load_report(spark, FolderSource(spark, folder), audit)
    rows = spark.read.parquet(audit.detail_path).collect()
    assert [(r.IsComplete, r.Status) for r in rows] == [(0, "failed")]
    assert "segment_module_links" in rows[0].ErrorMessage

    complete = AuditLog(spark, os.path.join(scratch, "audit2/detail"), os.path.join(scratch, "audit2/runs"))
    control.catalog_load_report(spark, FolderSource(spark, small), complete)
    assert [r.IsComplete for r in spark.read.parquet(complete.detail_path).collect()] == [1]
