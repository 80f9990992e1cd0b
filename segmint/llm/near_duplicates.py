"""Near-duplicate documents by order-preserving MinHash, confirmed by a banded alignment.

A text is its sequence of shingles of five words, each labelled with how often
it occurred before.  For every band the three shingles with the least hashes
are taken in text order: texts with a small edit distance agree in many bands.
Documents that share a band key are candidates; a banded alignment of their
shingles confirms a link at a similarity of 0.8.

Each document of a group is first compared with the member that has most
company, which connects the copies of one original, and with its neighbours
when the group is sorted by the keys of other bands.  Groups that are one class
by then need no more.  In all others every pair of different classes is
compared, in blocks: the shingles two texts have in common bound their
similarity, and only pairs that can reach 0.8 are aligned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.tables import if_small, staged
from segmint.llm.tokens import NO_LETTER, Hashes, mix, pieces, words
from segmint.operators.overlap import connected_components

SHINGLE = 5
SIMILAR = 0.8
# At a similarity of 0.8 two texts agree in a band with probability 0.5, so all BANDS miss them once in a million times.
BANDS = 20
MINIMA = 3
# Groups are sorted by the keys of the bands that follow at these distances.
NEIGHBOURS = (1, 7)
# Groups are compared in blocks of about this many shingles and texts at most, which bounds the memory of a task.
BLOCK = 100_000
TEXTS = 1_000
# Shingles counted at once.
STEP = 4_096


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of lower-case texts, first shingle of each text, and a hash of each text's words."""
    starts, ends, first = words(data, offsets, NO_LETTER)
    hashes = Hashes(Hashes(data).of(starts, ends))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = hashes.windows(SHINGLE)
    inside = text[:len(found)] == text[SHINGLE - 1:] if len(found) else np.zeros(0, dtype=bool)
    return found[inside], np.searchsorted(text[:len(found)][inside], np.arange(len(first))), hashes.of(first[:-1], first[1:])


def labelled(found: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of shingles together with how often each occurred before in its text."""
    keys = found ^ mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    places = np.arange(len(keys))
    before = np.empty(len(keys), dtype=np.uint64)
    before[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix(found + before)


def band_keys(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key per band for every text with at least MINIMA shingles, in rows."""
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    values = labelled(found, text)
    keys = np.zeros((len(counts), BANDS), dtype=np.uint64)
    rows = np.arange(len(counts))
    for band in range(BANDS):
        ranks = values * (mix(np.array([band + 1], dtype=np.uint64)) | np.uint64(1))
        chosen = np.zeros((len(counts), MINIMA), dtype=np.int64)
        for k in range(MINIMA):
            least = np.minimum.reduceat(ranks, first[:-1])
            at = np.flatnonzero(ranks == least[text])
            chosen[text[at], k] = at
            ranks[at] = np.iinfo(np.uint64).max
        key = np.full(len(counts), band, dtype=np.uint64)
        for places in np.sort(chosen, axis=1).T:
            key = mix(key + values[places])
        keys[rows, band] = key
    return keys


def sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, text)`` to ``(id, version, size, bands)``; texts with few shingles have no bands."""
    for batch in batches:
        for row, data, offsets in pieces(pc.utf8_lower(pc.fill_null(batch.column("text"), ""))):
            found, first, versions = shingles(data, offsets)
            enough = np.diff(first) >= MINIMA
            bands: list = [None] * len(enough)
            if enough.any():
                kept = np.repeat(enough, np.diff(first))
                starts = np.concatenate([[0], np.cumsum(np.diff(first)[enough])])
                for i, keys in zip(np.flatnonzero(enough), band_keys(found[kept], starts).view(np.int64), strict=True):
                    bands[i] = keys
            yield pa.record_batch(
                [batch.column("id").slice(row, len(enough)), pa.array(versions.view(np.int64)),
                 pa.array(np.diff(first)), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "version", "size", "bands"],
            )


def aligned(a: list[int], b: list[int]) -> int:
    """Shingles that a banded alignment matches, in order, one bit for each place in ``b``.

    A similarity of SIMILAR allows at most a ninth of all shingles to have no
    partner, so no match lies further from the diagonal than that.
    """
    band = int((len(a) + len(b)) * (1 - SIMILAR) / (1 + SIMILAR)) + 1
    places: dict[int, int] = defaultdict(int)
    for i, value in enumerate(b):
        places[value] |= 1 << i
    everywhere = (1 << len(b)) - 1
    near = (1 << (2 * band + 1)) - 1
    free = everywhere
    for i, value in enumerate(a):
        if value in places:
            reach = near << (i - band) if i >= band else near >> (band - i)
            hit = free & places[value] & reach
            free = ((free + hit) | (free - hit)) & everywhere
    return len(b) - free.bit_count()


def matched(a: list[int], b: list[int]) -> float:
    """Matched shingles over all, from 0 to 1."""
    short, long = sorted((len(a), len(b)))
    if short < SIMILAR * long or not short:
        return 0.0
    both = aligned(a, b)
    return both / (short + long - both)


def similarity(a: str, b: str) -> float:
    """Matched shingles of two texts over all, from 0 to 1."""
    found = []
    for text in (a, b):
        raw = text.lower().encode()
        found.append(shingles(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0].tolist())
    return matched(*found)


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, text)`` of the wanted ids, one row each."""
    texts = staged(docs.where("text is not null").join(if_small(ids), "id", "left_semi"), "candidate-texts")
    return texts.groupBy("id").agg(F.min("text").alias("text"))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar."""

    @F.pandas_udf("double")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = texts_of(wanted, docs)
    return staged(
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .where(similar("text_a", "text_b") >= SIMILAR).select("a", "b"),
        "links",
    )


def classes_of(links: DataFrame) -> DataFrame:
    """Connected classes ``(id, class_id)`` of the documents that have links."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node"))
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(nodes, edges, []).toDF("id", "class_id")


def neighbours(members: DataFrame, shift: int) -> DataFrame:
    """Pairs ``(a, b)`` that stand side by side when each group is sorted by another band's key.

    The sort is by range, so a large group spreads over many tasks.
    """

    def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            band, key, ids = (batch.column(c).to_numpy() for c in ("band", "key", "id"))
            if last is not None:
                band, key, ids = (np.insert(x, 0, y) for x, y in zip((band, key, ids), last, strict=True))
            same = (band[1:] == band[:-1]) & (key[1:] == key[:-1])
            if len(ids):
                last = band[-1], key[-1], ids[-1]
            left, right = ids[:-1][same], ids[1:][same]
            yield pa.record_batch([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], ["a", "b"])

    order = ["band", "key", f"next_{shift}", "id"]
    return (
        members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(adjacent, "a long, b long")
    )


def joined_classes(texts: pa.Array, classes: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of classes with similar texts, enough of them to connect all such classes.

    With two blocks only texts of different blocks are compared.
    """
    parts = [shingles(data, offsets)[:2] for _, data, offsets in pieces(pc.utf8_lower(texts))]
    found, size = np.concatenate([part for part, _ in parts]), np.concatenate([np.diff(first) for _, first in parts])
    first = np.concatenate([[0], np.cumsum(size)])
    text = np.repeat(np.arange(len(size)), size)
    _, value, times = np.unique(labelled(found, text), return_inverse=True, return_counts=True)
    shared = times[value] > 1
    text, value = text[shared], np.unique(value[shared], return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    text, value = text[order], value[order]
    common = np.zeros((len(size), len(size)), dtype="float32")
    for begin in range(0, int(value.max(initial=-1)) + 1, STEP):
        some = slice(*np.searchsorted(value, [begin, begin + STEP]))
        holds = np.zeros((len(size), STEP), dtype="float32")
        holds[text[some], value[some] - begin] = 1
        common += holds @ holds.T
    pairs, now, blocks = [], classes.copy(), block.min() != block.max()
    for i in range(len(size)):
        # An alignment matches no more than the common shingles.
        both = common[i, i + 1:].astype("float64")
        possible = both / np.maximum(size[i] + size[i + 1:] - both, 1) >= SIMILAR
        if blocks:
            possible &= block[i + 1:] != block[i]
        others = i + 1 + np.flatnonzero(possible)
        while len(others := others[now[others] != now[i]]):
            j, others = others[0], others[1:]
            if matched(found[first[i]:first[i + 1]].tolist(), found[first[j]:first[j + 1]].tolist()) >= SIMILAR:
                pairs.append((int(classes[i]), int(classes[j])))
                now[now == now[j]] = now[i]
    return pairs


def join_rest(members: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, class_id)`` for the classes that become part of another when all pairs of each group are compared."""
    placed = members.join(classes, "id", "left").select("band", "key", "id", "size", F.coalesce("class_id", "id").alias("own"))
    # Groups of two have been compared; groups with the same members, told by a digest, are compared once.
    mixed = placed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("digest"), F.min("id").alias("least"),
        F.sum("size").alias("sizes"), F.min("own").alias("low"), F.max("own").alias("high"),
    ).where("n > 2 and low != high").groupBy("n", "digest", "least", "sizes").agg(
        F.min(F.struct("band", "key")).alias("group")
    ).select("group.*", F.ceil(F.greatest(F.col("sizes") / BLOCK, F.col("n") / TEXTS)).cast("int").alias("blocks"))
    rest = staged(placed.join(mixed, ["band", "key"]), "rest")
    # Every block of a group meets every other, each pair of blocks in a place of its own.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = rest.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "key", "id", "own", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )

    def compare(table: pa.Table) -> pa.Table:
        pairs = joined_classes(
            table.column("text").combine_chunks(), table.column("own").to_numpy(), table.column("block").to_numpy()
        )
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    found = blocks.join(texts_of(rest.select("id").distinct(), docs), "id").groupBy("band", "key", "one", "two").applyInArrow(
        compare, "a long, b long"
    )
    return classes_of(staged(found, "joined"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every document that has one: the least id of its class of near-duplicates.

    Texts that differ only in case and punctuation are one version and need
    no comparison; so are all texts without a word.  Texts with fewer than
    seven words are duplicates only in that way.  Rows with equal ids are one
    document; rows without an id get no row here.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    sketches = staged(rows.mapInArrow(sketch_rows, "id long, version long, size long, bands array<long>"), "sketches")
    versions = staged(
        sketches.groupBy("version").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")),
        "versions",
    )
    others = [F.element_at("bands", (F.col("band") + shift) % BANDS + 1).alias(f"next_{shift}") for shift in NEIGHBOURS]
    members = versions.select("id", "size", "bands", F.posexplode("bands").alias("band", "key")).select(
        "id", "size", "band", "key", *others
    )
    groups = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(members.join(groups, ["band", "key"]), "members")

    # The member with most company leads its group.
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    leaders = members.join(company, "id").groupBy("band", "key").agg(
        F.max(F.struct("company", (-F.col("id")).alias("minus"))).alias("best")
    ).select("band", "key", (-F.col("best.minus")).alias("leader"))
    led = members.join(leaders, ["band", "key"]).where("id != leader")
    pairs = led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
    for shift in NEIGHBOURS:
        pairs = pairs.unionByName(neighbours(members, shift))
    classes = classes_of(confirmed(staged(pairs.distinct(), "pairs"), rows))
    joined = join_rest(members, classes, rows).toDF("own", "joined_id")
    heads = versions.join(classes, "id", "left").withColumn("own", F.coalesce("class_id", "id")).join(joined, "own", "left").select(
        "version", F.coalesce("joined_id", "own").alias("class_id")
    )
    return (
        sketches.join(heads, "version").groupBy(F.col("id").alias("doc_id")).agg(F.min("class_id").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class stays, the one with the least id; so do documents without an id."""
    found = staged(find_near_duplicates(docs), "classes")
    return docs.join(if_small(found.where("doc_id != class_id").select("doc_id")), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents it has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = staged(find_near_duplicates(docs), "classes")
    sizes = found.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
