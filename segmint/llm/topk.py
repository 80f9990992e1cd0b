"""Exact top-k search by inner product over an impact-ordered index.

Vectors become whole numbers.  A block of vectors is indexed by impact: its
components fall into levels by size, each half the one above.  A search adds
up the levels from the highest down.  What the levels below can still add is
bounded by the norms of query and rest, so the search stops once only few
vectors can be among the best, and scores those exactly.  Without such a proof
it goes on to the last level, where all scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
LEVELS = 6
# Vectors of an index block, queries of a query block, and queries scored at once.
BLOCK = 16_384
QUERIES = 2_048
STEP = 128
# Stop when at most this many vectors per query are left to score exactly.
FEW = 64
# Parts of the index that meet the queries in tasks of their own.
PARTS = 32


def packed(size: int):
    """``(id, vector)`` rows to blocks ``(ids, width, matrix)`` of at most ``size`` vectors of one width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
            matrix = np.stack(rows).tobytes()
            return pa.record_batch([pa.array([ids], pa.list_(pa.int64())), pa.array([len(rows[0])], pa.int32()),
                                    pa.array([matrix], pa.binary())], ["ids", "width", "matrix"])

        waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for batch in batches:
            for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector"), strict=True):
                row = vector.values.to_numpy()
                ids, rows = waiting.setdefault(len(row), ([], []))
                ids.append(key)
                rows.append(row)
                if len(ids) == size:
                    yield block(*waiting.pop(len(row)))
        for ids, rows in waiting.values():
            yield block(ids, rows)

    return run


class ImpactIndex:
    """One block of vectors, its components in levels of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        above = np.iinfo(np.int64).max
        self.levels = []
        for level in range(1, LEVELS + 1):
            least = int(size.max(initial=0)) >> level if level < LEVELS else 0
            part = np.where((size >= least) & (size < above), vectors, 0).astype("float64")
            rest = np.where(size < least, vectors, 0).astype("float64")
            self.levels.append((part.T.copy(), np.sqrt((rest * rest).sum(axis=1))))
            above = least

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(query id, vector ids, scores)`` with the best ``top`` of the block, ties to the smaller id."""
        numbers = queries.astype("float64")
        norms = np.sqrt((numbers * numbers).sum(axis=1))[:, None]
        own = query_ids[:, None] == self.ids[None, :]
        scores = np.where(own, -np.inf, 0.0)
        for part, rest in self.levels:
            scores += numbers @ part
            # A little more than the bound makes up for rounding.
            open_ = norms * rest * (1 + 1e-9)
            low = scores - open_
            if len(self.ids) > top:
                possible = scores + open_ >= np.partition(low, -top, axis=1)[:, [-top]]
            else:
                possible = np.ones_like(own)
            if possible.sum() <= FEW * len(queries):
                break
        for i, key in enumerate(query_ids):
            at = np.flatnonzero(possible[i] & ~own[i])
            exact = self.vectors[at] @ queries[i]
            best = np.lexsort((self.ids[at], -exact))[:top]
            yield int(key), self.ids[at][best], exact[best]


def search_blocks(top: int):
    """Pairs of an index block and a query block to ``(query_id, vec_id, score)``."""

    def unpack(ids: list[int], width: int, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
        return np.array(ids, dtype=np.int64), np.frombuffer(matrix, np.int64).reshape(len(ids), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                index = ImpactIndex(*unpack(pair["ids"], pair["width"], pair["matrix"]))
                query_ids, queries = unpack(pair["query_ids"], pair["width"], pair["queries"])
                for i in range(0, len(query_ids), STEP):
                    found = list(index.search(query_ids[i:i + STEP], queries[i:i + STEP], top))
                    yield pa.record_batch(
                        [pa.array(np.repeat([k for k, _, _ in found], [len(v) for _, v, _ in found]).astype(np.int64)),
                         pa.array(np.concatenate([v for _, v, _ in found])),
                         pa.array(np.concatenate([s for _, _, s in found]))],
                        ["query_id", "vec_id", "score"],
                    )

    return run


def paired(index: DataFrame, asked: DataFrame) -> DataFrame:
    """Every index block with every query block of its width; query blocks are repeated for each part of the index."""
    index = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int"))
    asked = asked.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return index.join(asked, (F.col("width") == F.col("query_width")) & (F.col("part") == F.col("query_part"))).drop(
        "query_width", "part", "query_part"
    )


def search(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs are ``(id, vector)`` with floating-point components, which
    become ``floor(1024 * x)``.  Rows whose id or vector is NULL, and vectors
    with NULL or non-finite components, take no part; a query meets vectors
    of its own length only, and never its own id.
    """

    def whole(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite).select(
            F.col("id").cast("long").alias("id"),
            F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"),
        )

    block = "ids array<long>, width int, matrix binary"
    index = whole(vectors).mapInArrow(packed(BLOCK), block)
    asked = whole(queries).mapInArrow(packed(QUERIES), block).toDF("query_ids", "query_width", "queries")
    # Every query must see every vector: thousands of each meet in one pair of blocks.
    found = paired(index, asked).mapInArrow(search_blocks(top), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return search(rows, rows.where("id % 100 = 0"))
