"""Loyalty pass and the campaign reports built on it.

The loyalty pass evaluates every row of the loyalty snapshot (it has no opt-in
filter) of the tenants whose gate is open on the launch date, against only the
live rules that published loyalty-statement campaigns reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.segment_strings import encode_set
from segmint.operators.campaigns import (
    MODULE_KEYS,
    campaign_rule_reach_frame,
    campaign_segments,
    live_rule_segments,
    open_gates,
    program_campaigns,
    published,
    reached_for_date,
)
from segmint.operators.membership import (
    SEGMENT_IDS,
    explode_memberships,
    membership_projection,
    merge_sets,
    recipient_sets_of_rows,
    with_segment_ids,
)
from segmint.operators.rules import CompiledRule, classify_rules, compile_rules, rule_tenants, usable_rules
from segmint.plans.marketing import marketing_recipient_sets
from segmint.session import broadcast_if_small
from segmint.settings import LOYALTY_PROGRAM, PUBLISHED_STATUSES
from segmint.sources.tables import FolderSource, load_catalog, read_loyalty_profiles

DEFAULT_LAUNCH = dt.date(2024, 1, 15)


def catalog_with_ids(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The catalog tables with their surrogate ids (needed to name campaigns and links)."""
    return load_catalog(FolderSource(spark, folder), drop_id=False)


def loyalty_rules(spark: SparkSession, loyalty_schema, catalog: dict[str, DataFrame], launch_date: dt.date,
                  program: str = LOYALTY_PROGRAM,
                  statuses: tuple[str, ...] = PUBLISHED_STATUSES, **texts) -> list[CompiledRule]:
    """Valid rules (over the loyalty snapshot) of open-gate tenants whose segment is reached on the date."""
    reached = reached_for_date(catalog, launch_date, program, statuses)
    gates = open_gates(catalog["campaigns"], launch_date, program)
    valid = (
        usable_rules(classify_rules(spark, catalog["rules"], loyalty_schema, **texts))
        .join(reached, ["tpid", "eapid", "segment_type_id"], "left_semi")
        .join(gates, ["tpid", "eapid"], "left_semi")
    )
    return compile_rules(valid)


def _rule_tenant_rows(df: DataFrame, rules: list[CompiledRule]) -> DataFrame:
    tenants = rule_tenants(rules)
    return df.where(F.col("tpid").isin(tenants)) if tenants else df.where(F.lit(False))


def loyalty_sets(spark: SparkSession, loyalty_profiles: DataFrame, catalog: dict[str, DataFrame],
                 launch_date: dt.date, program: str = LOYALTY_PROGRAM,
                 statuses: tuple[str, ...] = PUBLISHED_STATUSES, **texts) -> DataFrame:
    """Loyalty rows of tenants with reachable rules, with their segment set."""
    rules = loyalty_rules(spark, loyalty_profiles.schema, catalog, launch_date, program, statuses, **texts)
    return with_segment_ids(spark, _rule_tenant_rows(loyalty_profiles, rules), rules)


def loyalty_membership_frame(spark: SparkSession, loyalty_profiles: DataFrame, catalog: dict[str, DataFrame],
                             launch_date: dt.date, program: str = LOYALTY_PROGRAM,
                             statuses: tuple[str, ...] = PUBLISHED_STATUSES, **texts) -> DataFrame:
    """Loyalty membership rows for one launch date, all tenants."""
    sets = loyalty_sets(spark, loyalty_profiles, catalog, launch_date, program, statuses, **texts)
    exploded = explode_memberships(sets, ["tpid", "eapid", "locale", "email_address", "test_keys"])
    return membership_projection(exploded)


def loyalty_membership_for(spark: SparkSession, folder: str, launch_date: dt.date) -> DataFrame:
    src = FolderSource(spark, folder)
    return loyalty_membership_frame(spark, read_loyalty_profiles(src), catalog_with_ids(spark, folder), launch_date)


def loyalty_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty memberships for the 2024-01-15 statement: every loyalty row of an open-gate tenant
    against the live rules its published statement campaigns reach; membership columns as in marketing."""
    return loyalty_membership_for(spark, folder, DEFAULT_LAUNCH)


def _typed_loyalty(spark: SparkSession, folder: str, launch_date: dt.date, keep: list[str]) -> DataFrame:
    src = FolderSource(spark, folder)
    sets = loyalty_sets(spark, read_loyalty_profiles(src), catalog_with_ids(spark, folder), launch_date)
    return explode_memberships(sets, keep).withColumn("segment_type_id", F.col("segment_type_id").cast("int"))


def campaign_rule_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and launch date, the segment ids that published loyalty-statement campaigns reach."""
    return campaign_rule_reach_frame(catalog_with_ids(spark, folder))


def loyalty_gate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and statement date: due campaigns, published ones, and how many segments are reached."""
    catalog = catalog_with_ids(spark, folder)
    due = (
        program_campaigns(catalog["campaigns"])
        .groupBy("tpid", "eapid", F.col("LaunchDate").alias("launch_date"))
        .agg(
            F.count(F.lit(1)).alias("due"),
            F.count(F.when(F.col("status").isin(*PUBLISHED_STATUSES), F.lit(1))).alias("published"),
        )
    )
    reached = (
        campaign_rule_reach_frame(catalog)
        .groupBy("tpid", "eapid", "launch_date")
        .agg(F.count_distinct("segment_type_id").alias("reached"))
    )
    return due.join(reached, ["tpid", "eapid", "launch_date"], "left").select(
        "tpid", "eapid", "launch_date", "due", "published", F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached")
    )


def campaign_audience_size(spark: SparkSession, folder: str) -> DataFrame:
    """For each published statement campaign due on 2024-01-15: reached segments, recipients and memberships."""
    launch = DEFAULT_LAUNCH
    catalog = catalog_with_ids(spark, folder)
    due = published(program_campaigns(catalog["campaigns"])).where(F.col("LaunchDate") == F.lit(launch))
    segments = campaign_segments(
        due, catalog["templates"], catalog["segment_modules"], catalog["modules"], catalog["rules"]
    ).select("campaign_id", "tpid", "eapid", "segment_type_id")
    members = _typed_loyalty(spark, folder, launch, ["tpid", "eapid", "email_address"])
    per_campaign = (
        members.join(broadcast_if_small(segments), ["tpid", "eapid", "segment_type_id"])
        .groupBy("campaign_id")
        .agg(F.count_distinct("email_address").alias("recipients"), F.count(F.lit(1)).alias("memberships"))
    )
    seg_counts = segments.groupBy("campaign_id").agg(F.count_distinct("segment_type_id").alias("segments"))
    return (
        due.select(F.col("id").alias("campaign_id"), "tpid", "eapid")
        .join(seg_counts, "campaign_id", "left")
        .join(per_campaign, "campaign_id", "left")
        .select(
            F.col("campaign_id").alias("id"),
            "tpid",
            "eapid",
            F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
            F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
            F.coalesce("memberships", F.lit(0)).cast("bigint").alias("memberships"),
        )
    )


def campaign_catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Every campaign with the counts along its chain; broken when it reaches no live segment."""
    catalog = catalog_with_ids(spark, folder)
    campaigns = catalog["campaigns"]
    templates = catalog["templates"]
    template_counts = templates.groupBy("template_id").agg(
        F.count(F.lit(1)).alias("templates"),
        F.count(F.when(F.col("template_deleted_flag") == 0, F.lit(1))).alias("live_templates"),
    )
    c = campaigns.select(F.col("id").alias("campaign_id"), "tpid", "eapid", "template_id", "locale", "channel")
    live_t = templates.where(F.col("template_deleted_flag") == 0).select(
        "template_id", "segment_module_map_id", "placement_type"
    )
    links = catalog["segment_modules"].where(F.col("seg_mod_deleted_flag") == 0).select(
        F.col("id").alias("link_id"), "segment_module_map_id", "segment_type_id", "module_type_id"
    )
    chained = c.join(live_t, "template_id").join(links, "segment_module_map_id")
    with_module = chained.join(catalog["modules"].select(*MODULE_KEYS), MODULE_KEYS, "left_semi")
    live_links = chained.groupBy("campaign_id").agg(F.count_distinct("link_id").alias("live_links"))
    module_links = with_module.groupBy("campaign_id").agg(F.count_distinct("link_id").alias("module_links"))
    reached = (
        with_module.join(live_rule_segments(catalog["rules"]), ["tpid", "eapid", "segment_type_id"], "left_semi")
        .groupBy("campaign_id")
        .agg(F.count_distinct("segment_type_id").alias("reached"))
    )
    zero = F.lit(0).cast("bigint")
    out = (
        c.select("campaign_id", "template_id")
        .join(template_counts, "template_id", "left")
        .join(live_links, "campaign_id", "left")
        .join(module_links, "campaign_id", "left")
        .join(reached, "campaign_id", "left")
    )
    return out.select(
        F.col("campaign_id").alias("id"),
        F.coalesce("templates", zero).alias("templates"),
        F.coalesce("live_templates", zero).alias("live_templates"),
        F.coalesce("live_links", zero).alias("live_links"),
        F.coalesce("module_links", zero).alias("module_links"),
        F.coalesce("reached", zero).alias("reached"),
        (F.coalesce("reached", zero) == 0).alias("broken"),
    )


def _membership_keys(spark: SparkSession, folder: str, launch_date: dt.date) -> DataFrame:
    rows = _typed_loyalty(spark, folder, launch_date, ["tpid", "eapid", "email_address"])
    return rows.where(F.col("email_address").isNotNull()).select(
        "tpid", "eapid", "email_address", "segment_type_id"
    )


def loyalty_membership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships added or dropped between the 2023-12-15 and 2024-01-15 statements.

    Both statements' rule sets are evaluated in one pass over the loyalty
    snapshot; each row's two sets become (membership, side) pairs that are
    reduced per membership with a map-side-combined aggregation.
    """
    before, after = dt.date(2023, 12, 15), dt.date(2024, 1, 15)
    loyalty = FolderSource(spark, folder).read("loyalty_profiles")
    catalog = catalog_with_ids(spark, folder)
    rules_before = loyalty_rules(spark, loyalty.schema, catalog, before)
    rules_after = loyalty_rules(spark, loyalty.schema, catalog, after)
    rows = _rule_tenant_rows(loyalty.where(F.col("email_address").isNotNull()), rules_before + rules_after)
    both = with_segment_ids(spark, with_segment_ids(spark, rows, rules_before, "ids_before"), rules_after, "ids_after")

    def tagged(ids: str, side: int):
        return F.transform(ids, lambda x: F.struct(x.alias("segment_type_id"), F.lit(side).alias("side")))

    pairs = both.select(
        "tpid", "eapid", "email_address",
        F.explode(F.concat(tagged("ids_before", 1), tagged("ids_after", 2))).alias("m"),
    ).select("tpid", "eapid", "email_address", F.col("m.segment_type_id").cast("int").alias("segment_type_id"), "m.side")
    keys = ["tpid", "eapid", "email_address", "segment_type_id"]
    sides = pairs.groupBy(*keys).agg(
        F.max(F.col("side") == 1).alias("in_before"), F.max(F.col("side") == 2).alias("in_after")
    )
    return sides.where(F.col("in_before") != F.col("in_after")).select(
        *keys, F.when(F.col("in_after"), F.lit("added")).otherwise(F.lit("dropped")).alias("change")
    )


def loyalty_opted_out_members(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty-pass recipients whose every marketing-snapshot row of the tenant has opted out."""
    members = (
        _membership_keys(spark, folder, DEFAULT_LAUNCH)
        .groupBy("tpid", "eapid", "email_address")
        .agg(F.count_distinct("segment_type_id").alias("segments"))
    )
    profiles = FolderSource(spark, folder).read("profiles")
    opted_out = (
        profiles.where(F.col("email_address").isNotNull())
        .groupBy("tpid", "eapid", "email_address")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("mer_status") == 0, F.lit(1))).alias("zeros"))
        .where(F.col("n") == F.col("zeros"))
    )
    return members.join(opted_out, ["tpid", "eapid", "email_address"], "left_semi")


def segment_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per loyalty segment, membership rows per loyalty tier (NULL tier its own group)."""
    rows = _typed_loyalty(spark, folder, DEFAULT_LAUNCH, ["tpid", "eapid", "e_member_tier_id"])
    return rows.groupBy("tpid", "eapid", "segment_type_id", "e_member_tier_id").agg(F.count(F.lit(1)).alias("rows"))


def loyalty_statement_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant with a statement due on 2024-01-15 and loyalty tier: members, and how many the statement reaches.

    Tiers that the statement misses altogether are listed with 0, also those
    of a tenant whose campaigns reach no usable rule.
    """
    loyalty = read_loyalty_profiles(FolderSource(spark, folder))
    catalog = catalog_with_ids(spark, folder)
    gates = open_gates(catalog["campaigns"], DEFAULT_LAUNCH)
    rules = loyalty_rules(spark, loyalty.schema, catalog, DEFAULT_LAUNCH)
    members = loyalty.join(broadcast_if_small(gates), ["tpid", "eapid"], "left_semi")
    return (
        with_segment_ids(spark, members, rules)
        .groupBy("tpid", "eapid", "e_member_tier_id")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.size(SEGMENT_IDS) > 0).alias("reached"))
        .withColumn("reached_share", F.col("reached") / F.col("members"))
    )


def merge_segment_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each marketing recipient's segment set united with their 2024-01-15 loyalty set."""
    catalog, members = catalog_with_ids(spark, folder), read_loyalty_profiles(FolderSource(spark, folder))
    rules = loyalty_rules(spark, members.schema, catalog, DEFAULT_LAUNCH)
    loyalty = recipient_sets_of_rows(spark, _rule_tenant_rows(members, rules), rules)
    keys = ["tpid", "eapid", "email_address"]
    merged = merge_sets(marketing_recipient_sets(spark, folder), loyalty, keys)
    return merged.select(
        *keys,
        encode_set(F.col("ids")).alias("marketing_ids"),
        encode_set(F.col("merged_ids")).alias("segment_type_id_concat"),
    )


# Expected-result SQL for the campaign-chain reports (the chain joins spelled out).
CAMPAIGN_CHAIN_SQL = """
SELECT c.id AS campaign_id, c.tpid, c.eapid, c.LaunchDate, c.status, c.program_type,
       l.id AS link_id, l.segment_type_id
FROM campaign_definitions c
JOIN template_definitions t ON t.template_id = c.template_id AND t.template_deleted_flag = 0
JOIN segment_module_links l ON l.segment_module_map_id = t.segment_module_map_id AND l.seg_mod_deleted_flag = 0
WHERE EXISTS (SELECT 1 FROM module_definitions m
              WHERE m.locale = c.locale AND m.module_type_id = l.module_type_id AND m.tpid = c.tpid
                AND m.eapid = c.eapid AND m.placement_type = t.placement_type AND m.channel = c.channel)
"""

CAMPAIGN_RULE_REACH_SQL = f"""
WITH chain AS ({CAMPAIGN_CHAIN_SQL})
SELECT DISTINCT chain.tpid, chain.eapid, chain.LaunchDate AS launch_date, chain.segment_type_id
FROM chain
WHERE chain.program_type = 'REWARDS_MONTHLY_STATEMENT' AND chain.LaunchDate IS NOT NULL
  AND chain.status IN ('active published', 'test published')
  AND EXISTS (SELECT 1 FROM segment_definitions s
              WHERE s.tpid = chain.tpid AND s.eapid = chain.eapid
                AND s.segment_type_id = chain.segment_type_id AND s.segment_deleted_flag = 0)
"""

LOYALTY_GATE_CALENDAR_SQL = f"""
WITH reach AS ({CAMPAIGN_RULE_REACH_SQL}),
r AS (SELECT tpid, eapid, launch_date, count(DISTINCT segment_type_id) AS reached FROM reach GROUP BY ALL),
d AS (SELECT tpid, eapid, LaunchDate AS launch_date, count(*) AS due,
             count(*) FILTER (WHERE status IN ('active published', 'test published')) AS published
      FROM campaign_definitions
      WHERE program_type = 'REWARDS_MONTHLY_STATEMENT' AND LaunchDate IS NOT NULL GROUP BY ALL)
SELECT d.tpid, d.eapid, d.launch_date, d.due, d.published, coalesce(r.reached, 0)::BIGINT AS reached
FROM d LEFT JOIN r ON r.tpid = d.tpid AND r.eapid = d.eapid AND r.launch_date = d.launch_date
"""

CAMPAIGN_CATALOG_INTEGRITY_SQL = f"""
WITH chain AS ({CAMPAIGN_CHAIN_SQL}),
live AS (
  SELECT c.id AS campaign_id, l.id AS link_id
  FROM campaign_definitions c
  JOIN template_definitions t ON t.template_id = c.template_id AND t.template_deleted_flag = 0
  JOIN segment_module_links l ON l.segment_module_map_id = t.segment_module_map_id AND l.seg_mod_deleted_flag = 0),
tc AS (SELECT template_id, count(*) AS templates,
              count(*) FILTER (WHERE template_deleted_flag = 0) AS live_templates
       FROM template_definitions GROUP BY template_id),
ll AS (SELECT campaign_id, count(DISTINCT link_id) AS n FROM live GROUP BY campaign_id),
ml AS (SELECT campaign_id, count(DISTINCT link_id) AS n FROM chain GROUP BY campaign_id),
re AS (SELECT campaign_id, count(DISTINCT segment_type_id) AS n FROM chain
       WHERE EXISTS (SELECT 1 FROM segment_definitions s
                     WHERE s.tpid = chain.tpid AND s.eapid = chain.eapid
                       AND s.segment_type_id = chain.segment_type_id AND s.segment_deleted_flag = 0)
       GROUP BY campaign_id)
SELECT c.id, coalesce(tc.templates, 0)::BIGINT AS templates, coalesce(tc.live_templates, 0)::BIGINT AS live_templates,
       coalesce(ll.n, 0)::BIGINT AS live_links, coalesce(ml.n, 0)::BIGINT AS module_links,
       coalesce(re.n, 0)::BIGINT AS reached, coalesce(re.n, 0) = 0 AS broken
FROM campaign_definitions c
LEFT JOIN tc ON tc.template_id = c.template_id
LEFT JOIN ll ON ll.campaign_id = c.id
LEFT JOIN ml ON ml.campaign_id = c.id
LEFT JOIN re ON re.campaign_id = c.id
"""

DISTINCT_SEGMENTS_SQL = f"""
SELECT DISTINCT tpid, eapid, segment_type_id FROM ({CAMPAIGN_RULE_REACH_SQL}) WHERE launch_date = DATE '2024-01-15'
"""

CAMPAIGN_RULES_SQL = f"""
SELECT id, tpid, eapid, segment_type_id, segment_criteria FROM segment_definitions s
WHERE segment_deleted_flag = 0 AND EXISTS (
  SELECT 1 FROM ({CAMPAIGN_RULE_REACH_SQL}) r
  WHERE r.launch_date = DATE '2024-01-15' AND r.tpid = s.tpid AND r.eapid = s.eapid
    AND r.segment_type_id = s.segment_type_id)
"""
