"""Documents that hold benchmark items, verbatim or paraphrased, by latent semantic retrieval.

Terms are the words of the benchmark, weighted by how rare they are in the
corpus.  A randomised singular value decomposition of the items' TF-IDF matrix,
with its products summed by Spark, gives a latent space for every RANK items;
passages of the documents are folded into each and compared with its items by
cosine.  Where one is longer than the other, what it has besides doesn't count:
a verbatim item then always has a passage that lies inside it or holds at least
half of its weight.  A candidate counts when the item's words also occur there in order (longest
common subsequence), those of its answer, the item's end, included.  Items of up
to SHORT words must stand there word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.tables import if_small, staged
from segmint.llm.tokens import NO_LETTER, Hashes, pieces, words

# Items are searched for in groups of this many, which bounds the model ...
ITEMS = 5_000
# ... and share a latent space in groups of this many.  A space has a dimension for each of its
# items, so it holds them whole; with fewer, even verbatim passages would fall below COSINE.
RANK = 256
# Items are compared with passages of PASSAGE words, those of up to SHORT words with passages of that length.
# Passages start every quarter of their length.
PASSAGE = 32
SHORT = 8
COSINE = 0.45
# Least part of the item's words, and of its answer's words, that must occur in order.
COMMON = 0.7
ANSWER_COMMON = 0.5
ANSWER = 8
SEED = 7


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of lower-case texts, and the first word of each text."""
    starts, ends, first = words(data, offsets, NO_LETTER)
    return Hashes(data).of(starts, ends), first


def lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


class Terms:
    """Numbers of the benchmark's words, from 0; other words have none (-1)."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.hashes >> np.uint64(48)] = True

    def of(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, dtype=np.int64)
        if not len(self.hashes):
            return found
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        found[at] = np.where(self.hashes[place] == hashes[at], place, -1)
        return found


def document_counts(docs: DataFrame, terms: Terms) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms.hashes)
    n = len(terms.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, documents = Terms(shared.value), np.zeros(n + 1, dtype=np.int64), 0
        for batch in batches:
            for _, data, offsets in pieces(lower(batch.column("text"))):
                hashes, first = word_hashes(data, offsets)
                term = known.of(hashes)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                pairs = np.unique(text[term >= 0] * (n + 1) + term[term >= 0])
                total += np.bincount(pairs % (n + 1), minlength=n + 1)
                documents += len(offsets) - 1
        total[n] = documents
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["term", "n"])

    # One row per term, whatever the number of documents.
    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n + 1, dtype=np.int64)
    counts[sums["term"]] = sums["n"]
    return counts[:n], int(counts[n])


def latent_space(items: DataFrame, terms: Terms, rarity: np.ndarray, rank: int) -> np.ndarray:
    """``rank`` columns that span the items' TF-IDF rows best, by a randomised decomposition.

    Each task multiplies its items with the current columns and back; Spark
    adds the products up.  Two rounds sharpen the leading directions.
    """
    shared = items.sparkSession.sparkContext.broadcast((terms.hashes, rarity))
    columns = np.random.default_rng(SEED).normal(size=(len(terms.hashes), rank))
    for _ in range(2):
        columns = np.linalg.qr(columns)[0]
        now = items.sparkSession.sparkContext.broadcast(columns)

        def multiply(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            known, weight = Terms(shared.value[0]), shared.value[1]
            product = np.zeros_like(now.value)
            for batch in batches:
                for _, data, offsets in pieces(lower(batch.column("text"))):
                    hashes, first = word_hashes(data, offsets)
                    for term in np.split(known.of(hashes), first[1:-1]):
                        row = np.unique(term[term >= 0])
                        values = weight[row] / max(np.linalg.norm(weight[row]), 1e-9)
                        product[row] += np.outer(values, values @ now.value[row])
            used = np.flatnonzero(product.any(axis=1))
            yield pa.record_batch([pa.array(used), pa.array(list(product[used]), pa.list_(pa.float64()))], ["term", "row"])

        added = items.select("text").mapInArrow(multiply, "term long, row array<double>")
        columns = np.zeros_like(columns)
        for row in added.toLocalIterator():
            columns[row.term] += row.row
    return np.linalg.qr(columns)[0].astype("float32")


def folded_items(
    spark: SparkSession, texts: list[str], hashed: list[np.ndarray], terms: Terms, rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of some items, what each adds to a passage in their latent space, the items there, in columns, and their norms."""
    used = np.unique(terms.of(np.concatenate(hashed)))
    own, weight = Terms(terms.hashes[used]), rarity[used]
    space = latent_space(spark.createDataFrame([(t,) for t in texts], "text string"), own, weight, len(texts))
    latent, norms = np.zeros((space.shape[1], len(hashed)), dtype="float32"), np.zeros(len(hashed))
    for j, item in enumerate(hashed):
        term = np.unique(own.of(item))
        norms[j] = max(np.linalg.norm(weight[term]), 1e-9)
        latent[:, j] = weight[term] @ space[term] / norms[j]
    return used, (space * weight[:, None]).astype("float32"), latent, norms


def passages(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of each passage of ``size`` words; the last one of a text ends with it."""
    counts, step = np.diff(first), size // 4
    number = np.where(counts > 0, np.maximum(0, -(-(counts - size) // step)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    end = np.minimum(first[text] + nth * step + size, first[text + 1])
    return text, np.maximum(first[text], end - size), end


def common_in_order(item: list[int], text: list[int]) -> list[bool]:
    """Which words of ``item`` a longest common subsequence with ``text`` uses."""
    places: dict[int, int] = defaultdict(int)
    for i, value in enumerate(item):
        places[value] |= 1 << i
    everywhere = (1 << len(item)) - 1
    rows = [everywhere]
    for value in text:
        hit = rows[-1] & places.get(value, 0)
        rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & everywhere)
    used = [False] * len(item)
    # Walk back: a place is used in the row where its bit was cleared last.
    i, row = len(item) - 1, len(text)
    while i >= 0 and row > 0:
        if rows[row] >> i & 1:
            i -= 1
        elif rows[row - 1] >> i & 1:
            used[i] = True
            i, row = i - 1, row - 1
        else:
            row -= 1
    return used


def holds(text: np.ndarray, item: list[int]) -> bool:
    """Whether the words of ``item`` stand in ``text`` one after the other."""
    windows = len(text) - len(item) + 1
    return windows > 0 and bool(np.all([text[i:i + windows] == word for i, word in enumerate(item)], axis=0).any())


def search_passages(model: dict):
    """``(id, text)`` to ``(doc_id, item_id, cosine, common)`` for the documents that hold an item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rarity = Terms(model["terms"].value), model["rarity"].value
        item_ids, items = model["items"].value
        unknown = float(np.mean(rarity * rarity)) if len(rarity) else 1.0
        squares = np.append(rarity * rarity, unknown)
        spaces = []
        for size, numbers, (used, folded, latent, norms) in model["spaces"].value:
            # Words without a part in the space have the last row.
            row_of = np.full(len(squares), len(used))
            row_of[used] = np.arange(len(used))
            inside = np.append(squares[used], 0.0)
            long = np.array([len(items[j]) > size for j in numbers])
            # What a word adds to a passage's product with each item in the latent space.
            adds = np.vstack([folded @ latent, np.zeros((1, len(numbers)), dtype="float32")])
            spaces.append((size, numbers, row_of, inside, adds, norms, long))
        for batch in batches:
            ids, found = batch.column("id"), []
            for row, data, offsets in pieces(lower(batch.column("text"))):
                hashes, first = word_hashes(data, offsets)
                term = terms.of(hashes)
                mass = np.concatenate([[0], np.cumsum(squares[term])])
                cut = {size: passages(first, size) for size in {s[0] for s in spaces}}
                # Most promising passage first, so that most items are settled by one comparison.
                candidates = []
                for size, numbers, row_of, inside, adds, norms, long in spaces:
                    text, start, end = cut[size]
                    norm = np.maximum(mass[end] - mass[start], 1e-9)
                    place = row_of[term]
                    known = np.concatenate([[0], np.cumsum(inside[place])])
                    # The items' words in a passage bound both its cosine and its part of an item.
                    at = np.flatnonzero(known[end] - known[start] >= np.minimum(COSINE**2 * norm, COSINE * norms.min()**2))
                    # Only words with a part in the space count; a passage is a stretch of them.
                    words_in = np.flatnonzero(place < len(inside) - 1)
                    low, high = np.searchsorted(words_in, start[at]), np.searchsorted(words_in, end[at])
                    for block in np.array_split(np.arange(len(at)), len(at) // 1000 + 1):
                        if not len(block):
                            continue
                        some, begin = at[block], low[block[0]]
                        rows = adds[np.append(place[words_in[begin:high[block].max()]], len(inside) - 1)]
                        borders = np.column_stack([low[block], high[block]]).ravel() - begin
                        shared = np.add.reduceat(rows, borders)[::2]
                        length = np.sqrt(norm[some])[:, None]
                        less = np.minimum(length, norms)
                        i, j = np.nonzero(shared >= COSINE * np.where(long, less * less / norms, less))
                        candidates += zip(
                            (shared / length)[i, j].tolist(), text[some[i]].tolist(), numbers[j].tolist(),
                            start[some[i]].tolist(), end[some[i]].tolist(),
                        )
                settled = set()
                for cosine, i, j, begin, stop in sorted(candidates, reverse=True):
                    if (i, j) in settled:
                        continue
                    item = items[j]
                    around = hashes[max(first[i], begin - len(item)):min(first[i + 1], stop + len(item))]
                    # A few common words stand in order in many texts, so short items must be there word for word.
                    if len(item) <= SHORT and not holds(around, item):
                        continue
                    near = around.tolist()
                    # No more words can stand in order than stand there at all.
                    if sum(map(set(near).__contains__, item)) < COMMON * len(item):
                        continue
                    used = common_in_order(item, near)
                    if sum(used) >= COMMON * len(item) and sum(used[-ANSWER:]) >= ANSWER_COMMON * len(used[-ANSWER:]):
                        settled.add((i, j))
                        found.append((ids[row + i].as_py(), item_ids[j], cosine, sum(used) / len(item)))
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "cosine", "common"]
            )

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, common)``: which documents hold which benchmark items.

    ``common`` is the part of the item's words found in order.  Case and
    punctuation don't count.  NULL texts and items without a word match
    nothing, and rows without an id take no part.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null and text is not null")
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    groups = -(-items.count() // ITEMS)
    leaks = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    for group in range(groups):
        # Ids that are spread unevenly make a group somewhat larger or smaller.
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).distinct()
        rows = some.toPandas()
        hashed = []
        for _, data, offsets in pieces(lower(pa.array(rows["text"], pa.string()))):
            hashes, first = word_hashes(data, offsets)
            hashed += np.split(hashes, first[1:-1])
        terms = Terms(np.concatenate([*hashed, np.zeros(0, dtype=np.uint64)]))
        counts, documents = document_counts(docs, terms)
        rarity = np.log((documents + 1) / (counts + 1)) + 0.01
        texts = rows["text"].tolist()
        short, spaces = np.array([len(item) <= SHORT for item in hashed], dtype=bool), []
        for size, chosen in ((SHORT, np.flatnonzero(short)), (PASSAGE, np.flatnonzero(~short))):
            for numbers in (chosen[i:i + RANK] for i in range(0, len(chosen), RANK)):
                own = [texts[j] for j in numbers], [hashed[j] for j in numbers]
                spaces.append((size, numbers, folded_items(docs.sparkSession, *own, terms, rarity)))
        model = {
            "terms": sc.broadcast(terms.hashes), "rarity": sc.broadcast(rarity), "spaces": sc.broadcast(spaces),
            "items": sc.broadcast((rows["item_id"].tolist(), [item.tolist() for item in hashed])),
        }
        leaks = leaks.unionByName(
            docs.mapInArrow(search_passages(model), "doc_id long, item_id long, cosine double, common double")
        )
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = staged(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(if_small(leaks), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
