"""Campaign catalog: which segments do published loyalty campaigns reach?

A campaign uses a template; the template's segment/module map links segment
ids to module types; a link counts only when a module exists for the
campaign's tenant, locale and channel in the template's placement, and a
segment counts only when its tenant has a live rule for it.  All joins are
inner equi-joins on small catalog tables, so Spark broadcasts by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.settings import LOYALTY_PROGRAM, PUBLISHED_STATUSES

MODULE_KEYS = ["locale", "module_type_id", "tpid", "eapid", "placement_type", "channel"]


def program_campaigns(campaigns: DataFrame, program: str = LOYALTY_PROGRAM) -> DataFrame:
    """Campaigns of the loyalty-statement program with a launch date."""
    return campaigns.where((F.col("program_type") == program) & F.col("LaunchDate").isNotNull())


def due_campaigns(campaigns: DataFrame, launch_date: dt.date, program: str = LOYALTY_PROGRAM) -> DataFrame:
    """Campaigns of ``program`` launching on ``launch_date``, whatever their status."""
    return campaigns.where((F.col("program_type") == program) & (F.col("LaunchDate") == F.lit(launch_date)))


def published(campaigns: DataFrame, statuses: tuple[str, ...] = PUBLISHED_STATUSES) -> DataFrame:
    """Campaigns whose status is exactly one of ``statuses`` (case and spaces matter)."""
    return campaigns.where(F.col("status").isin(*statuses))


def open_gates(campaigns: DataFrame, launch_date: dt.date, program: str = LOYALTY_PROGRAM) -> DataFrame:
    """Tenants whose loyalty pass runs on ``launch_date``: at least one due campaign, any status."""
    return due_campaigns(campaigns, launch_date, program).select("tpid", "eapid").distinct()


def campaign_links(campaigns: DataFrame, templates: DataFrame, segment_modules: DataFrame,
                   modules: DataFrame) -> DataFrame:
    """Campaign rows joined to live templates, live links and existing modules.

    Output keeps ``campaign_id``, tenant, ``LaunchDate``, ``link_id`` and
    ``segment_type_id``.  Surrogate ids of the catalog tables are kept apart
    so that they never take part in a join.
    """
    c = campaigns.select(
        F.col("id").alias("campaign_id"), "tpid", "eapid", "LaunchDate", "template_id", "locale", "channel", "status"
    )
    t = templates.where(F.col("template_deleted_flag") == 0).select(
        "template_id", "segment_module_map_id", "placement_type"
    )
    links = segment_modules.where(F.col("seg_mod_deleted_flag") == 0).select(
        F.col("id").alias("link_id"), "segment_module_map_id", "segment_type_id", "module_type_id"
    )
    m = modules.select(*MODULE_KEYS).distinct()
    return c.join(t, "template_id").join(links, "segment_module_map_id").join(m, MODULE_KEYS, "left_semi")


def live_rule_segments(rules: DataFrame) -> DataFrame:
    """Distinct (tenant, segment id) with a rule whose deleted flag is 0."""
    return rules.where(F.col("segment_deleted_flag") == 0).select("tpid", "eapid", "segment_type_id").distinct()


def campaign_segments(campaigns: DataFrame, templates: DataFrame, segment_modules: DataFrame,
                      modules: DataFrame, rules: DataFrame) -> DataFrame:
    """Per campaign, the segment ids it reaches (distinct)."""
    reached = campaign_links(campaigns, templates, segment_modules, modules).join(
        live_rule_segments(rules), ["tpid", "eapid", "segment_type_id"], "left_semi"
    )
    return reached.select("campaign_id", "tpid", "eapid", "LaunchDate", "segment_type_id").distinct()


def campaign_rule_reach_frame(catalog: dict[str, DataFrame], program: str = LOYALTY_PROGRAM,
                              statuses: tuple[str, ...] = PUBLISHED_STATUSES) -> DataFrame:
    """Distinct (tpid, eapid, launch_date, segment_type_id) reached by published program campaigns."""
    campaigns = published(program_campaigns(catalog["campaigns"], program), statuses)
    per_campaign = campaign_segments(
        campaigns, catalog["templates"], catalog["segment_modules"], catalog["modules"], catalog["rules"]
    )
    return per_campaign.select(
        "tpid", "eapid", F.col("LaunchDate").alias("launch_date"), "segment_type_id"
    ).distinct()


def reached_for_date(catalog: dict[str, DataFrame], launch_date: dt.date, program: str = LOYALTY_PROGRAM,
                     statuses: tuple[str, ...] = PUBLISHED_STATUSES) -> DataFrame:
    """(tpid, eapid, segment_type_id) reached on one launch date."""
    reach = campaign_rule_reach_frame(catalog, program, statuses)
    return reach.where(F.col("launch_date") == F.lit(launch_date)).select("tpid", "eapid", "segment_type_id")
