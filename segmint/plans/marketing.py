"""Marketing pass and the reports built on its result.

Every job here takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected except the rule catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from segmint.operators.membership import (
    SEGMENT_IDS,
    explode_memberships,
    membership_projection,
    opted_in,
    recipient_sets_of_rows,
    sizes_of_sets,
    unfolded,
    with_segment_ids,
)
from segmint.operators.rules import CompiledRule, classify_rules, compile_rules, rule_tenants, usable_rules
from segmint.session import fresh_dir, materialize
from segmint.sources.sinks import write_quarantine
from segmint.sources.tables import FolderSource, read_profiles, read_rules


def marketing_rules(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame, **texts) -> list[CompiledRule]:
    """Usable rules for the marketing snapshot, keyed by segment id; ``texts`` are options of ``classify_rules``."""
    return compile_rules(usable_rules(classify_rules(spark, rules_table, profiles.schema, **texts)))


def _restrict_to_rule_tenants(df: DataFrame, rules: list[CompiledRule]) -> DataFrame:
    """Rows of tenants without usable rules cannot match; drop them at the scan."""
    tenants = rule_tenants(rules)
    if not tenants:
        return df.where(F.lit(False))
    return df.where(F.col("tpid").isin(tenants))


def marketing_sets_frame(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame,
                         observation: Observation | None = None, **texts) -> DataFrame:
    """Opted-in rows of tenants with rules and their segment set; an observation counts all opted-in rows."""
    rules = marketing_rules(spark, profiles, rules_table, **texts)
    eligible = opted_in(profiles)
    if observation is not None:
        eligible = eligible.observe(observation, F.count(F.lit(1)).alias("rows"))
    return with_segment_ids(spark, _restrict_to_rule_tenants(eligible, rules), rules)


def marketing_membership_frame(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame,
                               observation: Observation | None = None, **texts) -> DataFrame:
    """Membership rows of every opted-in row, for all tenants at once; an observation counts those rows."""
    return unfolded(marketing_sets_frame(spark, profiles, rules_table, observation, **texts))


def marketing_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every opted-in profile row to each segment whose live rule of its own tenant it satisfies.

    Columns: tpid, eapid, locale (trimmed, lower case), email_address,
    test_keys, segment_type_id and segment_type_id_concat (the row's whole set,
    ascending, joined by '#'), all strings; one row per (profile row, segment).
    """
    src = FolderSource(spark, folder)
    return marketing_membership_frame(spark, read_profiles(src), read_rules(src))


def marketing_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Opted-in profile rows with their segment set (``segment_ids``), all tenants."""
    src = FolderSource(spark, folder)
    profiles = read_profiles(src)
    rules = marketing_rules(spark, profiles, read_rules(src))
    return with_segment_ids(spark, opted_in(profiles), rules)


def marketing_recipient_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and address, the ids of all segments that any of its opted-in rows falls into."""
    src = FolderSource(spark, folder)
    profiles = read_profiles(src)
    rules = marketing_rules(spark, profiles, read_rules(src))
    return recipient_sets_of_rows(spark, _restrict_to_rule_tenants(opted_in(profiles), rules), rules)


def recipient_segment_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per opted-in profile row with its full, possibly empty, segment set."""
    sets = marketing_sets(spark, folder)
    return sets.select(
        "tpid",
        "eapid",
        "email_address",
        "test_keys",
        F.col(SEGMENT_IDS).alias("segment_ids"),
        F.size(SEGMENT_IDS).alias("segment_count"),
    )


def unmatched_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, opted-in rows that fall into no segment, and their share."""
    sets = marketing_sets(spark, folder)
    return (
        sets.groupBy("tpid", "eapid")
        .agg(
            F.count(F.lit(1)).alias("opted_in"),
            F.count(F.when(F.size(SEGMENT_IDS) == 0, F.lit(1))).alias("unmatched"),
        )
        .withColumn("unmatched_share", F.col("unmatched") / F.col("opted_in"))
    )


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts per output folder (tenant and normalized locale): input rows, output rows, recipients."""
    sets = marketing_sets(spark, folder).withColumn("locale", F.lower(F.trim("locale")))
    matched = F.size(SEGMENT_IDS) > 0
    return sets.groupBy("tpid", "eapid", "locale").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.sum(F.size(SEGMENT_IDS)).cast("bigint").alias("output_rows"),
        F.count_distinct(F.when(matched, F.col("email_address"))).alias("recipients"),
    )


def typed_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing membership rows with integer tenant, segment and test-key columns."""
    sets = marketing_sets(spark, folder)
    exploded = explode_memberships(sets, ["tpid", "eapid", "email_address", "test_keys", "e_member_tier_id"])
    return exploded.withColumn("segment_type_id", F.col("segment_type_id").cast("int"))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and segment: membership rows and distinct recipients (email as stored)."""
    src, path = FolderSource(spark, folder), fresh_dir(spark, "sets")
    sets = marketing_sets_frame(spark, read_profiles(src), read_rules(src))
    # Narrow rows, written once, so that the rules are evaluated in a single pass.
    sets.select("tpid", "eapid", "email_address", SEGMENT_IDS, F.lit(1).alias("rows")).write.parquet(path)
    return sizes_of_sets(spark, spark.read.parquet(path))


def segment_test_key_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment, membership rows per A/B test key (NULL its own group)."""
    rows = typed_memberships(spark, folder)
    return rows.groupBy("tpid", "eapid", "segment_type_id", "test_keys").agg(F.count(F.lit(1)).alias("rows"))


def rule_row_rules(spark: SparkSession, profiles: DataFrame, rules_table: DataFrame) -> tuple[DataFrame, list[CompiledRule]]:
    """Valid rules keyed by their row id, for per-rule counts."""
    valid = usable_rules(classify_rules(spark, rules_table, profiles.schema))
    return valid, compile_rules(valid, value_column="id")


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many opted-in rows of its tenant each valid rule matches on its own, zeros included.

    One pass over the snapshot: every opted-in row contributes one entry with
    a NULL rule id (its tenant's eligible count) plus one entry per rule that
    is TRUE on it, and a single partial aggregation counts both.
    """
    src = FolderSource(spark, folder)
    profiles = read_profiles(src)
    valid, by_row = rule_row_rules(spark, profiles, read_rules(src))
    with_rules = with_segment_ids(spark, opted_in(profiles), by_row, name="rule_ids")
    entries = with_rules.select(
        "tpid",
        "eapid",
        F.explode(F.concat(F.array(F.lit(None).cast("int")), F.col("rule_ids"))).alias("id"),
    )
    # One row per rule and tenant; written once because two branches read it.
    counts = materialize(entries.groupBy("tpid", "eapid", "id").agg(F.count(F.lit(1)).alias("n")))
    eligible = counts.where(F.col("id").isNull()).select("tpid", "eapid", F.col("n").alias("eligible"))
    hits = counts.where(F.col("id").isNotNull()).select("id", F.col("n").alias("matches"))
    return (
        valid.select("id", "tpid", "eapid", "segment_type_id")
        .join(hits, "id", "left")
        .join(eligible, ["tpid", "eapid"], "left")
        .select(
            "id",
            "tpid",
            "eapid",
            "segment_type_id",
            F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
            F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"),
        )
    )


def rule_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog rule row with its status and normalized text, checked against the marketing snapshot.

    Rules that are set aside are written to a quarantine table with their reason.
    """
    src = FolderSource(spark, folder)
    classified = classify_rules(spark, read_rules(src), read_profiles(src).schema)
    write_quarantine(classified, fresh_dir(spark, "quarantine"))
    return classified.select("id", "tpid", "eapid", "segment_type_id", "status", "normalized_criteria")


def rule_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rules set aside before evaluation (neither valid nor deleted), with the reason.

    For an invalid rule the reason is Spark's own analysis error for the
    normalized text, which tells the rule author what to fix.
    """
    src = FolderSource(spark, folder)
    classified = classify_rules(spark, read_rules(src), read_profiles(src).schema)
    return classified.where(~F.col("status").isin("valid", "deleted")).select(
        "id", "tpid", "eapid", "segment_type_id", "segment_criteria", "status", "reason"
    )


def tenant_rule_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and rule status: catalog rows and distinct segment ids."""
    src = FolderSource(spark, folder)
    classified = classify_rules(spark, read_rules(src), read_profiles(src).schema)
    return classified.groupBy("tpid", "eapid", "status").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_distinct("segment_type_id").alias("segment_ids"),
    )


__all__ = [
    "marketing_membership",
    "marketing_membership_frame",
    "marketing_rules",
    "marketing_sets",
    "membership_projection",
    "recipient_segment_sets",
    "rule_match_counts",
    "rule_quarantine",
    "rule_validation",
    "run_row_counts",
    "segment_sizes",
    "segment_test_key_split",
    "typed_memberships",
    "tenant_rule_inventory",
    "unmatched_recipients",
]
