"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other; each later model also sees
the probabilities of the earlier ones.  In training these are out-of-fold
predictions, so a later model learns how far the earlier ones can be trusted
on unseen texts.  Features are words and word beginnings, counted at most
MOST times, chosen by how much more often they occur with a category.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The models are fitted on at most this many labelled documents ...
EXAMPLES = 12_000
# ... and as many features for each category.
FEATURES = 400
LEAST_DOCUMENTS = 4
MOST = 4
BEGINNINGS = (4, 5, 6)
FOLDS = 4
THRESHOLD = 0.5
# Tokens whose features a task remembers before it starts afresh.
REMEMBERED = 500_000
# Texts scored at once.
STEP = 1_000

# Order of the chain: poor text is told first, then toxic text.
CHAIN = ("poor", "toxic")

WORD = re.compile(r"[^\W\d_]+")


def tokens_of(text: str | None) -> Counter:
    """What stands between spaces, in lower case."""
    return Counter(text.lower().split()) if text else Counter()


def features_of(token: str) -> list[str]:
    """Each word of a token itself and its first 4, 5 and 6 letters."""
    return [f for word in WORD.findall(token) for f in (f"={word}", *(word[:k] for k in BEGINNINGS if len(word) > k))]


class Columns(dict):
    """The model's columns that a token counts in, worked out on first use."""

    def __init__(self, column: dict[str, int]):
        super().__init__()
        self.column = column

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = tuple(self.column[f] for f in features_of(token) if f in self.column)
        self[token] = found
        return found

    def count(self, texts: pd.Series) -> np.ndarray:
        """Feature counts up to MOST in single bytes, one row per text."""
        x = np.zeros((len(texts), len(self.column)), dtype="float32")
        for i, text in enumerate(texts):
            for token, n in tokens_of(text).items():
                for k in self[token]:
                    x[i, k] += n
        if len(self) > REMEMBERED:
            self.clear()
        return np.minimum(x, MOST).astype(np.uint8)


def scaled(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts, dtype="float32")


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 10, ridge: float = 1.0) -> np.ndarray:
    """Weights (last one the constant) of a ridge logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    weights = np.zeros(x.shape[1], dtype=x.dtype)
    for _ in range(steps):
        p = probability(x[:, :-1], weights)
        bend = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(x.shape[1], dtype=x.dtype)
        weights = weights - np.linalg.solve(bend, x.T @ (p - y) + ridge * weights)
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def choose_features(examples: DataFrame, categories: tuple[str, ...]) -> list[str]:
    """The features that tell the categories best, by their signed chi-square against each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Documents per feature: all, and those of each category."""
        for batch in batches:
            found = {name: Counter() for name in ("n", *categories)}
            for text, *marks in batch.itertuples(index=False):
                features = {f for token in tokens_of(text) for f in features_of(token)}
                for name, mark in zip(found, (1, *marks), strict=True):
                    if mark:
                        found[name].update(features)
            yield pd.DataFrame({"feature": list(found["n"])} | {k: [v[f] for f in found["n"]] for k, v in found.items()})

    schema = ", ".join(["feature string", "n long", *(f"`{c}` long" for c in categories)])
    n, *positives = examples.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    counts = (
        examples.select("text", *categories).mapInPandas(count, schema).groupBy("feature")
        .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories])
        .where(F.col("n") >= LEAST_DOCUMENTS)
        .checkpoint()
    )
    chosen: dict[str, None] = {}
    for category, positive in zip(categories, positives, strict=True):
        expected = F.col("n") * ((positive or 0) / max(n, 1))
        gain = (F.col(category) - expected) * F.abs(F.col(category) - expected) / (expected + 0.5)
        best = counts.select("feature", gain.alias("gain")).orderBy(F.desc("gain"), "feature").limit(FEATURES)
        chosen |= dict.fromkeys(r.feature for r in best.collect())
    return sorted(chosen)


def train_chain(examples: DataFrame, categories: tuple[str, ...] = CHAIN) -> dict:
    """Fit the chain on rows ``(doc_id, text, *categories)`` with 0/1 categories.

    At most EXAMPLES rows are used, chosen by a hash of the id.  Rows with a
    NULL category are left out; without rows no text is in any category, and
    every probability is close to 0.
    """

    rows = (
        examples.dropna(subset=list(categories))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(EXAMPLES)
        .select("text", *[F.col(c).cast("int").alias(c) for c in categories])
        .checkpoint()
    )
    names = choose_features(rows, categories)
    column = {name: i for i, name in enumerate(names)}
    shared = examples.sparkSession.sparkContext.broadcast(column)

    @F.pandas_udf("binary")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        columns = Columns(shared.value)
        for texts in batches:
            yield pd.Series([row.tobytes() for row in columns.count(texts)], dtype=object)

    sample = rows.select(counts("text").alias("x"), *categories).toPandas()
    x = scaled(np.frombuffer(b"".join(sample["x"]), np.uint8).reshape(len(sample), len(names)))
    fold = np.arange(len(x)) % FOLDS
    models = []
    for category in categories:
        y = sample[category].to_numpy(dtype="float32")
        models.append(fit_logistic(x, y))
        if not len(y):
            models[-1][-1] = -30
        unseen = np.full(len(x), 0.5, dtype="float32")
        if category != categories[-1]:
            for k in range(FOLDS):
                unseen[fold == k] = probability(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
        x = np.hstack([x, unseen[:, None]])
    return {"categories": categories, "column": column, "models": models}


def chain_probabilities(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Probabilities of all categories, one row per text."""
    for weights in models:
        x = np.hstack([x, probability(x, weights)[:, None].astype("float32")])
    return x[:, x.shape[1] - len(models):]


def classify(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with one probability column ``p_<category>`` for each category of the chain.

    NULL and empty texts count as texts without features.  Input columns with
    the names of the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"p_{c}" for c in model["categories"]]

    @F.pandas_udf("array<float>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        columns = Columns(shared.value["column"])
        for texts in batches:
            found: list[np.ndarray] = []
            for i in range(0, len(texts), STEP):
                found += list(chain_probabilities(scaled(columns.count(texts[i:i + STEP])), shared.value["models"]))
            yield pd.Series(found, dtype=object)

    plain = docs.drop(*names, "__scores").withColumn("__scores", scores("text"))
    return plain.select(
        *[F.col(f"`{c}`") for c in plain.columns if c != "__scores"],
        *[F.col("__scores")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )


def train_on_labels(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit the chain on the labelled documents: ``quality`` 0 is poor, ``toxic`` 1 is toxic."""
    chosen = (
        labels.select(F.col("doc_id"), (1 - F.col("quality")).alias("poor"), F.col("toxic"))
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    )
    # At most EXAMPLES narrow rows.
    return train_chain(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain, fitted on the labels, doesn't call toxic."""
    scored = classify(docs, train_on_labels(docs, labels))
    return scored.where(F.col("p_toxic") < THRESHOLD).select(*[F.col(f"`{c}`") for c in docs.columns])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the chain calls toxic, with its probabilities."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify(docs, model).where(F.col("p_toxic") >= THRESHOLD).select("doc_id", "p_poor", "p_toxic")
