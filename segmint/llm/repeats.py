"""Text that an earlier document already holds, found exactly and without comparing documents in pairs.

A unit is a word or a byte, a window is WINDOW consecutive units of one text.
Equal windows hold equal short grams, so each window is known by the least
hash among its grams, its mark; neighbouring windows mostly share one.  Marks
that a single document holds are dropped first, which leaves the text around
repeats.  There a stretch of windows with one mark is compared as a whole, and
window by window only where it differs between documents.  The windows that a
document with a smaller id also has are taken out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.tables import Steps, if_small, staged
from segmint.llm.tokens import Hashes, mix, pieces, sliding_min, words

WINDOW = 50
# Units of a gram: long enough to be rare by chance, short enough for few marks.
GRAM = {"word": 8, "byte": 28}
# Windows are matched in so many parts, one after the other, which bounds the disk that their shuffles take.
PARTS = 2


def units(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit hashes, first unit of each text, and the byte range of each unit."""
    if unit == "byte":
        places = np.arange(len(data))
        return data, offsets, places, places + 1
    starts, ends, first = words(data, offsets)
    return Hashes(data).of(starts, ends), first, starts, ends


def stretches(values: np.ndarray, first: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Hashes]:
    """Neighbouring windows of one text that share a mark: first window, number of windows, text number and mark."""
    hashes = Hashes(values)
    marks = sliding_min(hashes.windows(gram), WINDOW - gram + 1)
    new = np.ones(len(marks), dtype=bool)
    new[1:] = marks[1:] != marks[:-1]
    # Windows that reach into the next text are set apart, then left out.
    borders = np.concatenate([first[:-1], np.maximum(first[:-1], first[1:] - WINDOW + 1)])
    new[borders[borders < len(marks)]] = True
    begin = np.flatnonzero(new)
    size = np.diff(begin, append=len(marks))
    text = np.searchsorted(first, begin, "right") - 1
    whole = begin + WINDOW <= first[text + 1]
    begin = begin[whole]
    return begin, size[whole], text[whole], marks[begin], hashes


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def mark_rows(unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(id, text)`` to ``(id, mark)``, every mark of a text once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                values, first, _, _ = units(data, offsets, unit)
                _, _, text, marks, _ = stretches(values, first, GRAM[unit])
                once = np.sort(np.unique(marks ^ mix(text.astype(np.uint64)), return_index=True)[1])
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(row + text[once])), signed(marks[once])], ["id", "mark"]
                )

    return run


def marked_stretches(batch: pa.RecordBatch, unit: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Hashes]]:
    """Of ``(id, version, text, marks)``, the stretches of windows with one of the marks listed for their text.

    Gives row, first window, its place in the text, number of windows and mark.
    """
    for row, data, offsets in pieces(batch.column("text")):
        values, first, _, _ = units(data, offsets, unit)
        begin, size, text, marks, hashes = stretches(values, first, GRAM[unit])
        known = batch.column("marks").slice(row, len(offsets) - 1)
        of_text = np.repeat(np.arange(len(known)), known.value_lengths().fill_null(0).to_numpy())
        wanted = known.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        # A mark counts only in the text that it was listed for.
        keep = np.isin(marks ^ mix(text.astype(np.uint64)), wanted ^ mix(of_text.astype(np.uint64)))
        begin, size, text, marks = begin[keep], size[keep], text[keep], marks[keep]
        yield row + text, begin, (begin - first[text]).astype(np.int32), size.astype(np.int32), marks, hashes


def stretch_rows(unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(id, version, text, marks)`` to ``(id, version, mark, stretch, start, n)``, one row per stretch of n windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, begin, start, size, marks, hashes in marked_stretches(batch, unit):
                at = pa.array(row)
                yield pa.record_batch(
                    [batch.column("id").take(at), batch.column("version").take(at), signed(marks),
                     signed(hashes.of(begin, begin + size - 1 + WINDOW)), pa.array(start), pa.array(size)],
                    ["id", "version", "mark", "stretch", "start", "n"],
                )

    return run


def window_rows(unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(id, version, text, marks)`` to ``(id, version, mark, hash, start)``, one row per window.

    These are the most rows of all, so of the mark only 32 bits go along; with the hash they tell windows apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, begin, start, size, marks, hashes in marked_stretches(batch, unit):
                at = pa.array(np.repeat(row, size))
                # Place of every window within its stretch.
                nth = np.arange(len(at), dtype=np.int32) - np.repeat(np.cumsum(size, dtype=np.int32) - size, size)
                window = np.repeat(begin, size) + nth
                yield pa.record_batch(
                    [batch.column("id").take(at), batch.column("version").take(at),
                     pa.array(np.repeat(marks.astype(np.uint32).view(np.int32), size)),
                     signed(hashes.of(window, window + WINDOW)), pa.array(np.repeat(start, size) + nth)],
                    ["id", "version", "mark", "hash", "start"],
                )

    return run


def kept_rows(unit: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(doc_id, text, copy, repeats)`` to what is left of each text, and counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copy").to_pylist()
            total, removed, spans, digests, left = [], [], [], [], []
            for row, data, offsets in pieces(batch.column("text")):
                _, first, begin, end = units(data, offsets, unit)
                repeats = batch.column("repeats").slice(row, len(offsets) - 1)
                for i in range(len(offsets) - 1):
                    n = int(first[i + 1] - first[i])
                    cover = np.zeros(n + 1, dtype=np.int32)
                    if copies[row + i] and n >= WINDOW:
                        cover[0] = 1
                    elif repeats[i].is_valid:
                        start, count = (repeats[i].values.field(k).to_numpy() for k in range(2))
                        np.add.at(cover, start, 1)
                        np.add.at(cover, start + count - 1 + WINDOW, -1)
                    gone = np.cumsum(cover)[:n] > 0
                    raw = data[offsets[i]:offsets[i + 1]]
                    if unit == "byte":
                        kept = raw[~gone].tobytes()
                    else:
                        text = raw.tobytes()
                        b, e = begin[first[i]:first[i + 1]][~gone], end[first[i]:first[i + 1]][~gone]
                        kept = b" ".join(text[s:t] for s, t in zip((b - offsets[i]).tolist(), (e - offsets[i]).tolist()))
                    total.append(n)
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                    digests.append(hashlib.sha256(kept).hexdigest())
                    left.append(kept)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(left, pa.binary())],
                ["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, unit: str) -> DataFrame:
    """Take out of every text what a document with a smaller id already holds.

    Gives ``doc_id, n_units, n_removed, n_spans, kept_sha256, kept``; ``kept``
    holds the remaining words, joined by one space, or the remaining bytes.
    Windows are judged on the input.  NULL texts are empty; a document without
    an id is never earlier than another, and keeps its text; rows with equal
    ids are one document.  Other columns are not read.
    """
    digest = F.xxhash64("text", F.length("text"))
    # The version tells apart texts with one id only, so 32 bits will do.
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.shiftright(digest, 32).cast("int").alias("version"))
    text_of = ["id", "version"]
    # Whole copies need no windows: all but the first lose everything that a window covers.
    versions = rows.select(*text_of, digest.alias("digest"), F.crc32(F.col("text").cast("binary")).alias("check"))
    firsts = versions.groupBy("digest", "check").agg(F.min("id").alias("first"))
    copies = staged(
        versions.join(firsts, ["digest", "check"]).where("id > first").select(*text_of).distinct(), "copies"
    )
    different = rows.where("id is not null").join(if_small(copies), text_of, "left_anti")

    steps = Steps(docs.sparkSession)

    def texts_with(listed: DataFrame, name: str, last_use_of: tuple[str, ...]) -> DataFrame:
        """The different texts of the ids in ``(id, mark)`` rows, each with its marks."""
        per_id = steps.keep(listed.groupBy("id").agg(F.collect_set("mark").alias("marks")), name, last_use_of)
        return (
            different.join(if_small(per_id.select("id")), "id", "left_semi").join(per_id, "id")
            .select(*text_of, "text", "marks")
        )

    # Each of the joins below has one side with unique keys; hashing that one saves sorting the many rows of the other.
    marks = different.select("id", "text").mapInArrow(mark_rows(unit), "id long, mark long")
    shared = steps.keep(marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"), "marks")
    found = steps.keep(
        texts_with(marks.join(shared.hint("shuffle_hash"), "mark"), "marks-of-texts", ("marks",))
        .mapInArrow(stretch_rows(unit), "id long, version int, mark long, stretch long, start int, n int"),
        "stretches", ("marks-of-texts",),
    )
    lows = steps.keep(found.groupBy("mark", "stretch").agg(F.min("id").alias("low")), "first-holders")
    whole = steps.keep(
        found.join(lows.hint("shuffle_hash"), ["mark", "stretch"]).where("id > low").select(*text_of, "start", "n"), "repeated-stretches",
        ("stretches",),
    )
    several = lows.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    # The first holders of all stretches are the first holders of all windows.
    single = steps.keep(
        texts_with(lows.join(several, "mark").select(F.col("low").alias("id"), "mark"), "marks-of-first-holders", ("first-holders",))
        .mapInArrow(window_rows(unit), "id long, version int, mark int, hash long, start int"),
        "windows", ("marks-of-first-holders",),
    )
    # Equal windows have equal hashes, so they are in the same part.
    repeated = [f"repeated-windows-{part}" for part in range(PARTS)]
    for part, name in enumerate(repeated):
        some = single.where(F.pmod("hash", F.lit(PARTS)) == part)
        earliest = steps.keep(
            some.groupBy("mark", "hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
            .where("low < high").drop("high"),
            "shared-windows",
        )
        parts = steps.keep(
            some.join(earliest.hint("shuffle_hash"), ["mark", "hash"]).where("id > low").select(*text_of, "start", F.lit(1).alias("n")),
            name, ("shared-windows", "windows") if name == repeated[-1] else ("shared-windows",),
        )
        whole = whole.unionByName(parts)
    repeats = "array<struct<start:int,n:int>>"
    later = steps.keep(
        whole.groupBy(*text_of)
        .agg(F.collect_list(F.struct("start", "n")).cast(repeats).alias("repeats"), F.lit(False).alias("copy"))
        .unionByName(copies.select(*text_of, F.lit(None).cast(repeats).alias("repeats"), F.lit(True).alias("copy"))),
        "repeats", ("repeated-stretches", *repeated),
    )
    changed = if_small(later.select(*text_of))
    untouched = rows.join(changed, text_of, "left_anti").select(
        "*", F.lit(None).cast(repeats).alias("repeats"), F.lit(False).alias("copy")
    )
    return (
        rows.join(changed, text_of, "left_semi").join(later, text_of).unionByName(untouched)
        .select(F.col("id").alias("doc_id"), "text", "repeats", "copy")
        .mapInArrow(
            kept_rows(unit),
            "doc_id long, n_units long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, "word").select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, "byte").select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256"
    )
