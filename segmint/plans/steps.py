"""The individual steps of a run, each as a table over the given folder.

These expose the intermediate results of a locale run (which rows enter, which
rules survive each filter, which campaigns gate the loyalty pass, which load
job and run locate the snapshot) so that each step can be inspected and
tested on its own.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.locale import normalized_locale
from segmint.operators.campaigns import (
    campaign_segments as campaign_segments_frame,
)
from segmint.operators.campaigns import (
    due_campaigns as due_campaigns_frame,
)
from segmint.operators.campaigns import (
    live_rule_segments,
    program_campaigns,
    published,
    reached_for_date,
)
from segmint.operators.control import latest_jobs, latest_runs
from segmint.operators.membership import opted_in
from segmint.operators.rules import classify_rules, normalize_criteria, predicate, usable_rules
from segmint.plans.loyalty import DEFAULT_LAUNCH, catalog_with_ids
from segmint.session import rule_semantics
from segmint.settings import BLOCKED_TERMS
from segmint.sources.tables import FolderSource, read_profiles, read_rules

def opted_in_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing snapshot rows that consented (``mer_status = 1``)."""
    return opted_in(FolderSource(spark, folder).read("profiles"))


def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules of every tenant whose deleted flag is 0: tenant, segment id and text."""
    rules = FolderSource(spark, folder).read("segment_definitions")
    return rules.where(F.col("segment_deleted_flag") == 0).select(
        "id", "tpid", "eapid", "segment_type_id", "segment_criteria"
    )


def supported_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Active rules whose text names no blocked attribute (case-sensitive substring test)."""
    rules = active_rules(spark, folder)
    blocked = F.lit(False)
    for term in BLOCKED_TERMS:
        blocked = blocked | F.col("segment_criteria").contains(term)
    return rules.where(F.col("segment_criteria").isNotNull() & ~blocked)


def normalize_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Supported rules with brackets removed and the tier alias rewritten outside literals."""
    return supported_rules(spark, folder).withColumn(
        "normalized_criteria", normalize_criteria(F.col("segment_criteria"))
    )


def rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per opted-in row, the verdict of each valid rule of its own tenant.

    ``rule_ids`` lists the tenant's valid rule row ids in ascending order and
    ``flags`` holds, at the same position, the rule's segment id when it is
    TRUE on the row and 0 otherwise.  One ``CASE`` on the tenant picks the
    tenant's rules, so each row is evaluated once, in one projection.
    """
    src = FolderSource(spark, folder)
    profiles = read_profiles(src)
    valid = usable_rules(classify_rules(spark, read_rules(src), profiles.schema))
    # The valid rules (catalog-sized) become expressions on the driver.
    rows = sorted(
        (r.tpid, r.eapid, r.id, r.segment_type_id, r.normalized_criteria)
        for r in valid.select("tpid", "eapid", "id", "segment_type_id", "normalized_criteria").collect()
    )
    by_tenant: dict[tuple[int, int], list[tuple]] = defaultdict(list)
    for tpid, eapid, rule_id, segment, text in rows:
        by_tenant[(tpid, eapid)].append((rule_id, segment, text))
    ids_case = flags_case = None
    for (tpid, eapid), rules in sorted(by_tenant.items()):
        tenant = (F.col("tpid") == tpid) & (F.col("eapid") == eapid)
        ids = F.array(*[F.lit(int(rule_id)) for rule_id, _, _ in rules])
        flags = F.array(
            *[F.when(predicate(text), F.lit(int(segment))).otherwise(F.lit(0)) for _, segment, text in rules]
        )
        ids_case = F.when(tenant, ids) if ids_case is None else ids_case.when(tenant, ids)
        flags_case = F.when(tenant, flags) if flags_case is None else flags_case.when(tenant, flags)
    empty = F.array().cast("array<int>")
    with rule_semantics(spark):
        return opted_in(profiles).select(
            "tpid",
            "eapid",
            "email_address",
            "test_keys",
            (ids_case.otherwise(empty) if ids_case is not None else empty).alias("rule_ids"),
            (flags_case.otherwise(empty) if flags_case is not None else empty).alias("flags"),
        )


def due_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty-statement campaigns launching on 2024-01-15, whatever their status."""
    return due_campaigns_frame(FolderSource(spark, folder).read("campaign_definitions"), DEFAULT_LAUNCH)


def campaign_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant with any campaign row: whether the loyalty pass runs on 2024-01-15."""
    campaigns = FolderSource(spark, folder).read("campaign_definitions")
    due = F.col("program_type") == "REWARDS_MONTHLY_STATEMENT"
    return campaigns.groupBy("tpid", "eapid").agg(
        (F.count(F.when(due & (F.col("LaunchDate") == F.lit(DEFAULT_LAUNCH)), F.lit(1))) > 0).alias("gate_open"),
        F.count(F.when(due & (F.col("LaunchDate") == F.lit(DEFAULT_LAUNCH)), F.lit(1))).alias("due_campaigns"),
    )


def campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per published statement campaign due on 2024-01-15, the segment ids it reaches."""
    catalog = catalog_with_ids(spark, folder)
    due = published(program_campaigns(catalog["campaigns"])).where(F.col("LaunchDate") == F.lit(DEFAULT_LAUNCH))
    return campaign_segments_frame(
        due, catalog["templates"], catalog["segment_modules"], catalog["modules"], catalog["rules"]
    )


def distinct_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tenant, segment id) reached on 2024-01-15."""
    return reached_for_date(catalog_with_ids(spark, folder), DEFAULT_LAUNCH).distinct()


def campaign_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Live rules whose segment a published statement campaign reaches on 2024-01-15."""
    catalog = catalog_with_ids(spark, folder)
    reached = reached_for_date(catalog, DEFAULT_LAUNCH)
    return (
        catalog["rules"]
        .where(F.col("segment_deleted_flag") == 0)
        .join(reached, ["tpid", "eapid", "segment_type_id"], "left_semi")
        .select("id", "tpid", "eapid", "segment_type_id", "segment_criteria")
    )


def latest_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per locale, the final snapshot-load job with the latest schedule time."""
    return latest_jobs(FolderSource(spark, folder).read("etl_config"))


def latest_completed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per load job, its latest completed run and the path template it wrote."""
    return latest_runs(FolderSource(spark, folder).read("run_log"))


def snapshot_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot locale: the tenants among its opted-in rows, and whether exactly one is present.

    A locale run without an explicit tenant may proceed only where ``unique``
    is true.
    """
    rows = opted_in(FolderSource(spark, folder).read("profiles")).withColumn(
        "locale", normalized_locale(F.col("locale"))
    )
    tenants = rows.select("locale", "tpid", "eapid").distinct()
    return tenants.groupBy("locale").agg(
        F.array_sort(F.collect_list(F.struct("tpid", "eapid"))).alias("tenants"),
        (F.count(F.lit(1)) == 1).alias("unique"),
    )


def live_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (tenant, segment id) that have a rule with deleted flag 0."""
    return live_rule_segments(FolderSource(spark, folder).read("segment_definitions"))


__all__ = [
    "active_rules",
    "campaign_gate",
    "campaign_rules",
    "campaign_segments",
    "distinct_segments",
    "due_campaigns",
    "latest_completed_run",
    "latest_etl_job",
    "live_segments",
    "normalize_rules",
    "opted_in_profiles",
    "rule_flags",
    "snapshot_tenant",
    "supported_rules",
]


ACTIVE_RULES_SQL = """
SELECT id, tpid, eapid, segment_type_id, segment_criteria FROM segment_definitions WHERE segment_deleted_flag = 0
"""

SUPPORTED_RULES_SQL = """
SELECT id, tpid, eapid, segment_type_id, segment_criteria FROM segment_definitions
WHERE segment_deleted_flag = 0 AND segment_criteria IS NOT NULL
  AND strpos(segment_criteria, 'point_balance_available') = 0
"""

DUE_CAMPAIGNS_SQL = """
SELECT * FROM campaign_definitions
WHERE program_type = 'REWARDS_MONTHLY_STATEMENT' AND LaunchDate = DATE '2024-01-15'
"""

CAMPAIGN_GATE_SQL = """
SELECT tpid, eapid,
       count(*) FILTER (WHERE program_type = 'REWARDS_MONTHLY_STATEMENT' AND LaunchDate = DATE '2024-01-15') > 0
         AS gate_open,
       count(*) FILTER (WHERE program_type = 'REWARDS_MONTHLY_STATEMENT' AND LaunchDate = DATE '2024-01-15')
         AS due_campaigns
FROM campaign_definitions GROUP BY tpid, eapid
"""

LATEST_ETL_JOB_SQL = """
SELECT locale, job_id, ScheduleTimes FROM (
  SELECT lower(trim(Locale)) AS locale, ID AS job_id, ScheduleTimes,
         row_number() OVER (PARTITION BY lower(trim(Locale)) ORDER BY ScheduleTimes DESC, ID DESC) AS rn
  FROM etl_config WHERE IsFinal = 1 AND Job_Name IS NOT NULL AND Job_Name <> ' ')
WHERE rn = 1
"""

LATEST_COMPLETED_RUN_SQL = """
SELECT SourceID, LogID, StartDate, FilePath FROM (
  SELECT *, row_number() OVER (PARTITION BY SourceID ORDER BY StartDate DESC, LogID DESC) AS rn
  FROM run_log WHERE SourceName = 'ETL' AND IsComplete = 1)
WHERE rn = 1
"""

LIVE_SEGMENTS_SQL = """
SELECT DISTINCT tpid, eapid, segment_type_id FROM segment_definitions WHERE segment_deleted_flag = 0
"""
