"""Contiguous sharding of a corpus so that the largest shard is as small as it can be.

Texts hash into a fixed number of atoms, so equal texts always share a shard.
The atom sizes, in hash order, are one bounded array; a binary search over
the shard capacity, each step a greedy fill of that array, finds the smallest
feasible capacity, and the array is cut there.  Everything is DataFrame
functions; only the cut points (one integer per shard) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
# Equal texts fall into one atom; 1,024 atoms a shard keep sizes within about 0.1 %.
ATOMS = 16_384
# Rows of a shard are numbered in this many independent chunks.
CHUNKS = 1_024

_SHARDS_AT = """
aggregate(atoms, named_struct('n', 1, 'fill', 0L),
  (s, a) -> if(s.fill + a.bytes <= {capacity},
               named_struct('n', s.n, 'fill', s.fill + a.bytes),
               named_struct('n', s.n + 1, 'fill', a.bytes)),
  s -> s.n)
"""

# Smallest capacity for which the greedy fill needs no more than the wanted shards.
_CAPACITY = f"""
aggregate(sequence(1, 63), named_struct('low', lowest, 'high', lowest + biggest),
  (r, i) -> if(r.low >= r.high, r,
               if({_SHARDS_AT.format(capacity="((r.low + r.high) div 2)")} <= {{shards}},
                  named_struct('low', r.low, 'high', (r.low + r.high) div 2),
                  named_struct('low', (r.low + r.high) div 2 + 1, 'high', r.high))),
  r -> r.low)
"""

# First atoms of the shards when they are filled from the end: a cut before
# these would leave more than the remaining shards can hold.
_LATEST = """
aggregate(reverse(atoms), named_struct('fill', 0L, 'first', cast(null as int), 'starts', cast(array() as array<int>)),
  (s, a) -> if(s.fill + a.bytes <= capacity,
               named_struct('fill', s.fill + a.bytes, 'first', a.atom, 'starts', s.starts),
               named_struct('fill', a.bytes, 'first', a.atom, 'starts', array_append(s.starts, s.first))),
  s -> array_append(s.starts, s.first))
"""

# Cut where a shard has its even part of what is left, within the capacity.
_CUTS = """
aggregate(atoms, named_struct('fill', 0L, 'left', total, 'cuts', cast(array() as array<int>)),
  (s, a) -> if(s.fill > 0 and (s.fill + a.bytes > capacity
                 or (size(s.cuts) + 1 < {shards}
                     and s.fill + a.bytes / 2 > s.left / ({shards} - size(s.cuts))
                     and (size(latest) < {shards} - size(s.cuts) - 1
                          or a.atom >= latest[{shards} - size(s.cuts) - 2]))),
               named_struct('fill', a.bytes, 'left', s.left - s.fill, 'cuts', array_append(s.cuts, a.atom)),
               named_struct('fill', s.fill + a.bytes, 'left', s.left, 'cuts', s.cuts)),
  s -> s.cuts)
"""


def cut_points(atoms: DataFrame, shards: int) -> list[int]:
    """First atom of every shard but the first, from rows ``(atom, bytes)``; empty for an empty table."""
    row = (
        atoms.agg(F.array_sort(F.collect_list(F.struct("atom", "bytes"))).alias("atoms"))
        .withColumn("total", F.expr("aggregate(atoms, 0L, (s, a) -> s + a.bytes)"))
        .withColumn("biggest", F.expr("coalesce(array_max(transform(atoms, a -> a.bytes)), 0L)"))
        .withColumn("lowest", F.expr(f"greatest(biggest, (total + {shards - 1}) div {shards})"))
        .withColumn("capacity", F.expr(_CAPACITY.format(shards=shards)))
        .withColumn("latest", F.expr(_LATEST))
        .select(F.expr(_CUTS.format(shards=shards)).alias("cuts"))
        .first()
    )
    return list(row.cuts)


def assign_shards(docs: DataFrame, shards: int = SHARDS, atoms: int = ATOMS) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the UTF-8 length plus one; a NULL text counts as an empty one.
    Rows with equal texts stay in one shard.  Input columns with the names of
    the added ones are replaced.  An empty table gives an empty table.
    """
    added = ("size", "text_crc32", "shard", "slot")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
        F.col("doc_id").alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(atoms)).cast("int").alias("atom"),
    )
    cuts = cut_points(rows.groupBy("atom").agg(F.sum("size").alias("bytes")), shards)
    shard = sum((F.when(F.col("atom") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int")).withColumn(
        "chunk", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(CHUNKS)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "chunk").orderBy("id", "text_crc32")
    # At most shards * CHUNKS rows, so the broadcast is bounded.
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "chunk"])
        .select("row.*", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"))
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, sizes near equal in bytes, equal texts together."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
