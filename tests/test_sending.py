"""Send lists and contact pressure against plain Python over the written memberships."""

import datetime as dt
from collections import defaultdict

import pytest

from segmint.plans import marketing, sending
from segmint.sources.tables import FolderSource


def plain_content(src, first=dt.date.min, last=dt.date.max):
    """(campaign, locale, segment, placement, module) by nested loops over the catalog."""
    read = lambda name: src.read(name).collect()
    modules = {(m.locale, m.module_type_id, m.tpid, m.eapid, m.placement_type, m.channel) for m in read("module_definitions")}
    live = {(r.tpid, r.eapid, r.segment_type_id) for r in read("segment_definitions") if r.segment_deleted_flag == 0}
    templates, links = defaultdict(list), defaultdict(list)
    for t in read("template_definitions"):
        if t.template_deleted_flag == 0:
            templates[t.template_id].append(t)
    for link in read("segment_module_links"):
        if link.seg_mod_deleted_flag == 0:
            links[link.segment_module_map_id].append(link)
    for c in read("campaign_definitions"):
        if (c.program_type == "REWARDS_MONTHLY_STATEMENT" or c.status not in ("active published", "test published")
                or c.LaunchDate is None or not first <= c.LaunchDate <= last or c.template_id is None or c.locale is None):
            continue
        for t in templates[c.template_id]:
            for link in links[t.segment_module_map_id]:
                if ((c.locale, link.module_type_id, c.tpid, c.eapid, t.placement_type, c.channel) in modules
                        and (c.tpid, c.eapid, link.segment_type_id) in live):
                    yield c, c.locale.strip().lower(), link.segment_type_id, t.placement_type, link.module_type_id


def members(spark, folder):
    found = defaultdict(set)
    for r in marketing.marketing_membership(spark, folder).collect():
        found[int(r.tpid), int(r.eapid), r.locale, int(r.segment_type_id)].add(r.email_address)
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_send_list_and_pressure(spark, request, which):
    folder = request.getfixturevalue(which)
    src, of_segment = FolderSource(spark, folder), members(spark, folder)
    want = defaultdict(set)
    for c, locale, segment, placement, module in plain_content(src, *sending.PERIOD):
        for email in of_segment[c.tpid, c.eapid, locale, segment] - {None}:
            want[c.id, c.tpid, c.eapid, c.LaunchDate, email, placement, module].add(segment)
    got = [tuple(r) for r in sending.campaign_send_list(spark, folder).collect()]
    assert got and len(got) == len(want)
    assert {r[:-1]: r[-1] for r in got} == {key: sorted(ids) for key, ids in want.items()}

    contacts = defaultdict(set)
    for c, locale, segment, _, _ in plain_content(src):
        for email in of_segment[c.tpid, c.eapid, locale, segment] - {None}:
            if email.strip():
                contacts[c.tpid, c.eapid, email.strip().lower()].add((c.LaunchDate, c.id))
    pressure = {}
    for key, found in contacts.items():
        counts = {day: sum(0 <= (other - day).days < 7 for other, _ in found) for day, _ in found}
        peak = max(counts.values())
        pressure[key] = (len(found), peak, min(day for day, n in counts.items() if n == peak))
    got = [tuple(r) for r in sending.campaign_contact_pressure(spark, folder).collect()]
    assert len(got) == len(pressure) and {r[:3]: r[3:] for r in got} == pressure
