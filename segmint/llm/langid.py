"""Language identification by known words first, then by ever shorter character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word backs off: its longest n-grams that training knows score instead,
each step down costing a fixed penalty.  A text's language is the one with the
highest sum over all its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Training reads at most this many different labelled texts of each language ...
TEXTS_PER_LANGUAGE = 400
# ... keeps as many words and n-grams of each language ...
ENTRIES_PER_LANGUAGE = 50_000
# ... and backs off from LONGEST to single characters.
LONGEST = 5
BACKOFF = math.log(0.4)
UNKNOWN = "und"
# Tokens whose scores a task remembers before it starts afresh.
REMEMBERED = 500_000

WORD = re.compile(r"[^\W\d_]+")


def grams_of(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its borders marked."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def train(examples: DataFrame) -> dict:
    """Word and n-gram log frequencies per language from rows ``(text, lang)``.

    The model is bounded by the constants above, whatever the input's size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Entries of each language; a digit tells their length, 0 for whole words."""
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for word, times in Counter(WORD.findall(text.lower())).items():
                    found[lang][f"0{word}"] += times
                    for n in range(1, LONGEST + 1):
                        for gram in grams_of(word, n):
                            found[lang][f"{n}{gram}"] += times
            rows = [(lang, entry, n) for lang, counts in found.items() for entry, n in counts.items()]
            yield pd.DataFrame(rows, columns=["lang", "entry", "count"])

    # Copies of a text count once.  Digests choose the texts, so that only the chosen ones are moved.
    order = Window.partitionBy("lang").orderBy("digest")
    known = examples.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("digest"))
    first = (
        known.select("lang", "digest").distinct()
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= TEXTS_PER_LANGUAGE)
    )
    chosen = known.join(F.broadcast(first), ["lang", "digest"]).select("lang", "text").distinct().repartition("lang")
    counts = (
        chosen.select("lang", "text").mapInPandas(count, "lang string, entry string, count long")
        .groupBy("lang", "entry").agg(F.sum("count").alias("count"))
    )
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "entry")
    kept = (
        counts.withColumn("class", F.substring("entry", 1, 1))
        .withColumn("total", F.sum("count").over(Window.partitionBy("lang", "class")))
        .withColumn("nth", F.row_number().over(frequent))
        .where(F.col("nth") <= ENTRIES_PER_LANGUAGE)
        .select("lang", "entry", "count", "total")
        .toPandas()
    )
    languages = sorted(kept["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    table = kept.pivot(index="entry", columns="lang", values="count").reindex(columns=languages)
    totals = kept.assign(cls=kept["entry"].str[0]).groupby(["cls", "lang"])["total"].first()
    scale = np.array([[totals.get((e[0], lang), 1) for lang in column] for e in table.index], dtype=float)
    # Half a count where a language lacks the entry.
    logs = np.log((table.fillna(0).to_numpy() + 0.5) / (scale + 1)) if languages else np.zeros((0, 0))
    return {"languages": languages, "rows": {e: i for i, e in enumerate(table.index)}, "logs": logs.astype("float32")}


class TokenScores(dict):
    """Numbers of what stands between spaces; ``table`` has the scores per language of each number."""

    def __init__(self, model: dict):
        super().__init__()
        self.rows, self.logs = model["rows"], model["logs"]
        self.table = np.zeros((1024, self.logs.shape[1]), dtype="float32")

    def __missing__(self, token: str) -> int:
        number = self[token] = len(self)
        if number == len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        self.table[number] = sum(self.of_word(w) for w in WORD.findall(token))
        return number

    def of_word(self, word: str) -> np.ndarray:
        row = self.rows.get(f"0{word}")
        if row is not None:
            return self.logs[row]
        for n in range(LONGEST, 0, -1):
            known = [self.rows[g] for g in (f"{n}{g}" for g in grams_of(word, n)) if g in self.rows]
            if known:
                return self.logs[known].mean(axis=0) + np.float32((LONGEST + 1 - n) * BACKOFF)
        return np.zeros(self.logs.shape[1], dtype="float32")


def predict(text: str | None, languages: list[str], scores: TokenScores) -> tuple[str, float]:
    """Best language of a text and its probability; ``und`` without letters or without a trained language."""
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    if len(scores) > REMEMBERED:
        scores.clear()
    numbers = [scores[t] for t in text.lower().split()]
    total = scores.table[numbers].sum(axis=0, dtype="float64")
    best = int(total.argmax())
    return languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from ``text`` alone.

    Texts that are NULL or hold no letter get ``und`` and 0.  Input columns
    named like the two are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = TokenScores(shared.value)
        for texts in batches:
            found = [predict(t, shared.value["languages"], scores) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])

    plain = docs.drop("lang_pred", "score", "__guess").withColumn("__guess", guess("text"))
    return plain.select(
        *[F.col(f"`{c}`") for c in plain.columns if c != "__guess"],
        F.col("__guess.lang").alias("lang_pred"), F.col("__guess.score").alias("score"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents, told by their id's checksum, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
