"""Shared recipients between segments, and groups of near-identical segments.

Pair counts come from per-partition co-occurrence matrices: inside each task a
tenant's recipients become rows of a 0/1 matrix over its segments, and the
matrix product ``M^T M`` gives shared counts for every pair (the diagonal holds
the segment sizes).  Only non-zero cells leave the task, so the shuffle is
bounded by the number of segment pairs, not by the number of recipients, and
no recipient's pairs are ever materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.session import materialize, work_dir

PAIR_SCHEMA = "tpid int, eapid int, segment_a int, segment_b int, shared bigint"


def pair_counts(recipient_sets: DataFrame) -> DataFrame:
    """Exact shared-recipient counts for every co-occurring pair ``segment_a <= segment_b``.

    ``recipient_sets`` has one row per (tpid, eapid, recipient) with ``ids``,
    the recipient's distinct segment ids.  Pairs with ``a == b`` carry sizes.
    """
    # Defined here so that it is shipped to the Python workers by value: they
    # need numpy and pandas, not this package.
    def _cooccurrence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            out = []
            for (tpid, eapid), group in batch.groupby(["tpid", "eapid"], sort=False):
                sets = group["ids"].tolist()
                lengths = np.fromiter((len(ids) for ids in sets), dtype=np.int64, count=len(sets))
                if lengths.sum() == 0:
                    continue
                flat = np.concatenate([np.asarray(ids, dtype=np.int64) for ids in sets])
                segments = np.unique(flat)
                matrix = np.zeros((len(sets), segments.size), dtype=np.float32)
                matrix[np.repeat(np.arange(len(sets)), lengths), np.searchsorted(segments, flat)] = 1.0
                gram = matrix.T @ matrix
                a, b = np.nonzero(np.triu(gram))
                out.append(
                    pd.DataFrame(
                        {
                            "tpid": np.int32(tpid),
                            "eapid": np.int32(eapid),
                            "segment_a": segments[a].astype(np.int32),
                            "segment_b": segments[b].astype(np.int32),
                            "shared": gram[a, b].astype(np.int64),
                        }
                    )
                )
            if out:
                yield pd.concat(out, ignore_index=True)

    partial = recipient_sets.select("tpid", "eapid", "ids").mapInPandas(_cooccurrence, PAIR_SCHEMA)
    return partial.groupBy("tpid", "eapid", "segment_a", "segment_b").agg(F.sum("shared").alias("shared"))


def segment_overlap_frame(recipient_sets: DataFrame) -> DataFrame:
    """Pairs a < b sharing at least one recipient, with shared count, both sizes and Jaccard.

    The pair counts (at most one row per pair of a tenant's segments) are
    written once because three branches read them.
    """
    counts = materialize(pair_counts(recipient_sets))
    sizes = counts.where(F.col("segment_a") == F.col("segment_b")).select(
        "tpid", "eapid", F.col("segment_a").alias("segment"), F.col("shared").alias("size")
    )
    pairs = counts.where(F.col("segment_a") < F.col("segment_b"))
    size_a = sizes.withColumnsRenamed({"segment": "segment_a", "size": "size_a"})
    size_b = sizes.withColumnsRenamed({"segment": "segment_b", "size": "size_b"})
    joined = pairs.join(size_a, ["tpid", "eapid", "segment_a"]).join(size_b, ["tpid", "eapid", "segment_b"])
    return joined.select(
        "tpid",
        "eapid",
        "segment_a",
        "segment_b",
        F.col("shared").cast("bigint").alias("shared"),
        F.col("size_a").cast("bigint").alias("size_a"),
        F.col("size_b").cast("bigint").alias("size_b"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str], node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its component (within ``keys``).

    Over an undirected edge list ``(keys, src, dst)``, a node takes the
    smallest label among itself and its neighbours each round, and then the
    label of that label, so chains shorten by more than half a round.  Labels
    only fall, so the loop ends when none changes.  Nodes and edges are written
    to the checkpoint folder once, and labels after every round, so each round
    plans only joins and an aggregation over small tables.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    both = (
        edges.select(*keys, F.col("src"), F.col("dst"))
        .unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select(*keys, F.col(node).alias("node"), F.col(node).alias("label")).distinct().checkpoint()
    while True:
        spread = labels.join(both.withColumnRenamed("src", "node"), [*keys, "node"]).select(
            *keys, F.col("dst").alias("node"), "label"
        )
        near = labels.unionByName(spread).groupBy(*keys, "node").agg(F.min("label").alias("near")).checkpoint()
        jump = near.select(*keys, F.col("node").alias("near"), F.col("near").alias("far"))
        updated = (
            near.join(jump, [*keys, "near"], "left")
            .select(*keys, "node", F.least("near", F.coalesce("far", "near")).alias("label"))
            .checkpoint()
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), [*keys, "node"])
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels.withColumnRenamed("node", node)
