"""Approximate answers from mergeable sketches.

Each sketch is built as a partial aggregate inside the map tasks and merged
after the shuffle, so a hot segment or tenant costs one small sketch per task
rather than one large group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.session import materialize

# Relative standard error of the distinct-count estimate (HyperLogLog++).
REACH_RSD = 0.02

# log2 of the number of HyperLogLog buckets for union-based overlap estimates;
# relative error about 1.04 / sqrt(2 ** 16) = 0.4 % once a sketch leaves its
# exact small-set mode.
OVERLAP_LG_K = 16

QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list[str], value: str, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``keys``."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def jaccard_estimates(df: DataFrame, keys: list[str], item: str, member: str,
                      lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """Estimated Jaccard similarity of every pair ``item_a < item_b`` within ``keys``.

    One HyperLogLog sketch per item; |A u B| comes from the union of two
    sketches and |A n B| by inclusion-exclusion, clipped to [0, 1].  The pair
    list is all pairs of items within the same keys, as the report asks for
    every pair; items per key are bounded by the rule catalog.
    """
    # The sketch ignores empty strings, so every value gets a one-character
    # prefix: an empty address is still a member.
    tagged = F.concat(F.lit("m"), F.col(member).cast("string"))
    # One small row per item; written once because both sides of the pairing read it.
    sketches = materialize(
        df.where(F.col(member).isNotNull()).groupBy(*keys, item).agg(F.hll_sketch_agg(tagged, lg_k).alias("sketch"))
    )
    a = sketches.select(*keys, F.col(item).alias("item_a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(*keys, F.col(item).alias("item_b"), F.col("sketch").alias("sketch_b"))
    pairs = a.join(b, keys).where(F.col("item_a") < F.col("item_b"))
    n_a = F.hll_sketch_estimate("sketch_a")
    n_b = F.hll_sketch_estimate("sketch_b")
    n_u = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    jaccard = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (n_a + n_b - n_u) / n_u))
    return pairs.select(*keys, "item_a", "item_b", jaccard.alias("jaccard_estimate"))


def quantiles(df: DataFrame, keys: list[str], value: str, probabilities: list[float],
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles (rank error about 1 / accuracy) per ``keys``, one row per probability."""
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, qs, accuracy).alias("values")
    )
    return agg.select(*keys, F.posexplode("values").alias("pos", "value")).select(
        *keys, F.element_at(qs, F.col("pos") + 1).alias("q"), "value"
    )


def row_hash(columns: list[str]) -> Column:
    """A deterministic per-row sort key (stable across task retries)."""
    return F.xxhash64(*[F.col(c) for c in columns])
