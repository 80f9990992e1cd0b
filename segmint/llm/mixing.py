"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of all words; its documents get the same
expected number of copies.  Running through a source in order of size, the
expected copies add up, one random offset is added, and a document is taken
once for every whole number that its part of the sum crosses.  The running
sum is computed in bounded chunks, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
# A source is repeated at most this often.
MAX_COPIES = 3
SEED = 17
# Documents of similar size in one source are split over this many chunks.
SALTS = 64

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to rows ``(source_key, source_size)``, one per source.

    Sources in key order take ``weights`` in turn and share the sum of all
    sizes.  A share stops at ``max_copies`` times the source's size, and what
    is cut goes to the others by weight.  With the sources ordered by the
    share level at which they stop, the final level is the highest one that
    "all earlier sources are full" gives.
    """
    in_order = Window.orderBy("source_key")
    by_level = Window.orderBy("full_at", "source_key")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("most", F.col("source_size") * max_copies)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
            / F.sum("weight").over(later),
        )
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source_key", "source_size",
            F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def sample_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                  seed: int = SEED) -> DataFrame:
    """Rows of ``docs`` as struct ``row`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    NULL texts have no words; a NULL source is a source of its own, ordered
    last.  Documents without words are taken as often as their source's rate
    says, which costs nothing.  A source without any words takes none.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        # "0..." sorts before "1", and otherwise as the source itself does.
        F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source"))).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("class", F.when(F.col("size") > 0, F.floor(F.log2("size") * 8)).otherwise(-1).cast("int")).withColumn(
        "salt", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(SALTS)).cast("int")
    )
    chunk = ["source_key", "class", "salt"]
    # One row per source, size class and salt: the only thing the running sum needs beyond a chunk.
    chunks = rows.groupBy(*chunk).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    targets = source_targets(chunks.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, max_copies)
    before = Window.partitionBy("source_key").orderBy("class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        chunks.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, "source_key")
        .select(*chunk, "start", "source_size", "target")
    )
    # A multiple of 1/1024 keeps whole rates exact in floating point.
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1024)) / 1024
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    nth = F.col("start") + F.col("nth")
    return (
        rows.withColumn("nth", F.row_number().over(Window.partitionBy(*chunk).orderBy("size", "id")))
        .join(plan, chunk)
        .withColumn("copies", (F.floor(nth * rate + offset) - F.floor((nth - 1) * rate + offset)).cast("int"))
        .select("row", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each repeated as often as the sample takes it."""
    taken = sample_copies(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return sample_copies(docs).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
