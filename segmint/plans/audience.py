"""Audience analysis over the marketing result: overlaps, clusters, estimates, previews, lookalikes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.segment_strings import encode_set
from segmint.operators.membership import SEGMENT_IDS, folded, membership_projection, opted_in, with_segment_ids
from segmint.operators.overlap import connected_components, segment_overlap_frame
from segmint.operators.sketches import distinct_estimate, jaccard_estimates, quantiles, row_hash
from segmint.plans.marketing import (
    marketing_recipient_sets, marketing_sets, rule_row_rules, typed_memberships,
)
from segmint.session import broadcast_if_small, fresh_dir, materialize, work_dir
from segmint.sources.tables import FolderSource, read_profiles, read_rules

SIMILARITY_THRESHOLD = 0.8
PREVIEW_ROWS = 5
# Tenants with fewer opted-in rows than this are evaluated exactly; larger ones
# on a Bernoulli sample of about SAMPLE_ROWS rows (standard error <= 0.5 / sqrt(SAMPLE_ROWS)).
EXACT_BELOW = 10_000
SAMPLE_ROWS = 50_000
SAMPLE_SEED = 20240115
QUANTILE_ATTRIBUTES = ["bookings_12m", "lifetime_bookings", "gross_spend_12m", "loyalty_points"]
QUANTILE_LEVELS = [0.5, 0.9, 0.99]
LOOKALIKE_FEATURES = [
    "bookings_12m",
    "lifetime_bookings",
    "gross_spend_12m",
    "loyalty_points",
    "e_member_tier_id",
    "is_app_user",
]
# Tenants with their centroids (some ten kilobytes each) are broadcast only below this many.
BROADCAST_MAX_TENANTS = 10_000


def _member_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return typed_memberships(spark, folder).select("tpid", "eapid", "email_address", "segment_type_id")


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a tenant's segments that share a recipient: shared, sizes and Jaccard."""
    return segment_overlap_frame(marketing_recipient_sets(spark, folder))


def segment_similarity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of segments whose audiences have Jaccard >= 0.8, per tenant."""
    work_dir(spark)
    # Recipient sets feed both the nodes and the edges; write them once.
    sets = marketing_recipient_sets(spark, folder).checkpoint()
    nodes = sets.select("tpid", "eapid", F.explode("ids").alias("node")).distinct()
    edges = (
        segment_overlap_frame(sets)
        .where(F.col("jaccard") >= SIMILARITY_THRESHOLD)
        .select("tpid", "eapid", F.col("segment_a").alias("src"), F.col("segment_b").alias("dst"))
    )
    labels = connected_components(nodes, edges, ["tpid", "eapid"])
    sizes = labels.groupBy("tpid", "eapid", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["tpid", "eapid", "label"]).select(
        "tpid",
        "eapid",
        F.col("node").cast("int").alias("segment_type_id"),
        F.col("label").cast("int").alias("cluster_id"),
        "cluster_size",
    )


def approx_segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct recipients per tenant and segment (HyperLogLog, about 2 % error)."""
    est = distinct_estimate(_member_pairs(spark, folder), ["tpid", "eapid", "segment_type_id"], "email_address")
    return est.select("tpid", "eapid", "segment_type_id", F.col("estimate").cast("bigint").alias("recipients_estimate"))


def approx_segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated Jaccard similarity of every pair of a tenant's segments, from sketches only."""
    est = jaccard_estimates(_member_pairs(spark, folder), ["tpid", "eapid"], "segment_type_id", "email_address")
    return est.select(
        "tpid",
        "eapid",
        F.col("item_a").alias("segment_a"),
        F.col("item_b").alias("segment_b"),
        "jaccard_estimate",
    )


def approx_attribute_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of numeric attributes of opted-in rows, per tenant."""
    p = opted_in(FolderSource(spark, folder).read("profiles"))
    wide = p.select("tpid", "eapid", *[F.col(a).cast("double").alias(a) for a in QUANTILE_ATTRIBUTES])
    long = wide.unpivot(["tpid", "eapid"], QUANTILE_ATTRIBUTES, "attribute", "value")
    return quantiles(long, ["tpid", "eapid", "attribute"], "value", QUANTILE_LEVELS)


def first_members(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Profile rows with their sets to membership rows, at most the first ``most`` of a segment in each task."""
    segment = ["tpid", "eapid", "segment_type_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken: Counter = Counter()
        for batch in batches:
            sets = batch.column("segment_ids")
            at = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy(zero_copy_only=False))
            tenants = [batch.column(c).to_numpy(zero_copy_only=False)[at] for c in segment[:2]]
            members = pd.DataFrame(dict(zip(segment, [*tenants, sets.flatten().to_numpy(zero_copy_only=False)])))
            early = members[members.groupby(segment).cumcount() < most]
            kept = []
            for place, *of in early.itertuples(name=None):
                taken[*of] += 1
                if taken[*of] <= most:
                    kept.append(place)
            ids = pa.array(members["segment_type_id"].to_numpy()[kept], pa.int32())
            yield batch.take(pa.array(at[kept])).append_column("segment_type_id", ids)

    return run


def sampled_segment_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five example membership rows of every segment.

    Each task keeps the first five rows that it meets of every segment, so a
    huge segment costs no more than a small one and nothing is sorted before
    that.  Those few are ranked by a hash of their content.  Which rows are
    shown depends on how the table is dealt out to tasks.
    """
    sets = folded(marketing_sets(spark, folder)).withColumns({c: F.col(c).cast("string") for c in ("email_address", "test_keys")})
    schema = "tpid int, eapid int, locale string, email_address string, test_keys string, segment_ids array<int>"
    few = sets.mapInArrow(first_members(PREVIEW_ROWS), f"{schema}, segment_type_id int")
    rows = membership_projection(few.withColumn("segment_type_id_concat", encode_set(F.col(SEGMENT_IDS))))
    order = Window.partitionBy("tpid", "eapid", "segment_type_id").orderBy(row_hash(rows.columns))
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= PREVIEW_ROWS).drop("_rank")


def rule_selectivity_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of a tenant's opted-in rows each valid rule matches, from a per-tenant sample."""
    src = FolderSource(spark, folder)
    profiles = read_profiles(src)
    valid, by_row = rule_row_rules(spark, profiles, read_rules(src))
    eligible = opted_in(profiles)
    sizes = eligible.groupBy("tpid", "eapid").agg(F.count(F.lit(1)).alias("n"))
    # One row per tenant, written once: the size check and the join both read it.
    fractions = materialize(sizes.select(
        "tpid",
        "eapid",
        F.when(F.col("n") < EXACT_BELOW, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.lit(SAMPLE_ROWS) / F.col("n"))).alias("f"),
    ))
    sampled = eligible.join(broadcast_if_small(fractions), ["tpid", "eapid"]).where(F.rand(SAMPLE_SEED) < F.col("f"))
    # A NULL id stands for the row itself, so matches and sample size come from the same draw.
    entries = with_segment_ids(spark, sampled, by_row, name="rule_ids").select(
        "tpid", "eapid", F.explode(F.concat(F.array(F.lit(None).cast("int")), F.col("rule_ids"))).alias("id")
    )
    counts = materialize(entries.groupBy("tpid", "eapid", "id").agg(F.count(F.lit(1)).alias("n")))
    sample_sizes = counts.where(F.col("id").isNull()).select("tpid", "eapid", F.col("n").alias("sample_n"))
    hits = counts.where(F.col("id").isNotNull()).select("id", F.col("n").alias("matches"))
    return (
        valid.select("id", "tpid", "eapid")
        .join(sample_sizes, ["tpid", "eapid"])
        .join(hits, "id", "left")
        .select("id", (F.coalesce("matches", F.lit(0)) / F.col("sample_n")).alias("share_estimate"))
    )


def lookalike_segment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every opted-in row, the segment it isn't in whose members it resembles most, with the score.

    Attributes are standardised per tenant (missing values sit at the mean).
    The score is ``1 / (1 + distance)`` to the centroid of the segment's
    members; the smaller segment id wins a tie.  Rows that are in every
    segment of their tenant are left out.
    """
    keys = ["tpid", "eapid"]
    path = fresh_dir(spark, "lookalike-rows")
    # Narrow rows with their sets, written once, so rules are evaluated in a single pass.
    marketing_sets(spark, folder).select(
        *keys, "email_address", "test_keys", SEGMENT_IDS, *[F.col(c).cast("double").alias(c) for c in LOOKALIKE_FEATURES]
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    stats = materialize(rows.groupBy(*keys).agg(
        *[F.avg(c).alias(f"{c}_mean") for c in LOOKALIKE_FEATURES],
        *[F.stddev_pop(c).alias(f"{c}_std") for c in LOOKALIKE_FEATURES],
    ))

    def standardised(c: str) -> Column:
        spread = F.when(F.col(f"{c}_std") > 0, F.col(f"{c}_std"))
        return F.coalesce((F.col(c) - F.col(f"{c}_mean")) / spread, F.lit(0.0)).alias(c)

    scaled = rows.join(broadcast_if_small(stats), keys).select(
        *keys, "email_address", "test_keys", SEGMENT_IDS, *[standardised(c) for c in LOOKALIKE_FEATURES]
    )
    centroids = (
        scaled.select(*keys, F.explode(SEGMENT_IDS).alias("segment_type_id"), *LOOKALIKE_FEATURES)
        .groupBy(*keys, "segment_type_id").agg(*[F.avg(c).alias(c) for c in LOOKALIKE_FEATURES])
    )
    # One row per tenant, holding as many centroids as the tenant has segments.
    tenants = materialize(centroids.groupBy(*keys).agg(
        F.collect_list(F.struct("segment_type_id", *LOOKALIKE_FEATURES)).alias("centroids")
    ))

    def distance(centroid: Column) -> Column:
        return F.sqrt(sum((F.col(c) - centroid[c]) ** 2 for c in LOOKALIKE_FEATURES))

    others = F.filter("centroids", lambda x: ~F.array_contains(SEGMENT_IDS, x["segment_type_id"]))
    nearest = F.array_min(F.transform(
        others, lambda x: F.struct(distance(x).alias("distance"), x["segment_type_id"].alias("segment_type_id"))
    ))
    return (
        scaled.join(broadcast_if_small(tenants, BROADCAST_MAX_TENANTS), keys)
        .select(*keys, "email_address", "test_keys", nearest.alias("nearest"))
        .where(F.col("nearest").isNotNull())
        .select(*keys, "nearest.segment_type_id", "email_address", "test_keys",
                (1.0 / (1.0 + F.col("nearest.distance"))).alias("score"))
    )
