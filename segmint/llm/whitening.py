"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the spectrum of the scatter of the vectors it has seen, and
updates it by centred vectors, one rank at a time: the new eigenvalues solve a
secular equation, and directions that an update doesn't touch are left out.
Thousands of vectors are first reduced to as many as they have dimensions, with
the same scatter.  Spectra of tasks are combined by the same updates, in a tree.
A last pass over all vectors projects them on the directions found and solves
for the exact components there (Rayleigh-Ritz), which removes rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.tables import staged

COMPONENTS = 8
# Spectra combined by one task at a time.
FAN = 32
# Halvings of the interval of an eigenvalue.
HALVINGS = 60
EPS = np.finfo(float).eps


def secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors, in rows, of ``diag(poles) + z z'``; poles rise and no ``z`` is 0.

    One eigenvalue lies above each pole.  It is found as a distance from the
    pole next to it, which keeps the differences to all poles exact.
    """
    n, squares = len(poles), z * z
    gaps = np.append(np.diff(poles), squares.sum())
    half = 1 + (squares / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    upper = (half < 0) & (np.arange(n) < n - 1)
    near = np.arange(n) + upper
    distance = poles - poles[near][:, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, np.where(half < 0, gaps, gaps / 2))
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = 1 + (squares / (distance - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    middle = (low + high) / 2
    apart = distance - middle[:, None]
    # The vector z that has exactly these eigenvalues makes the eigenvectors orthogonal.
    between = poles[:, None] - poles + np.eye(n)
    exact = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=0))), z)
    vectors = exact / apart
    return poles[near] + middle, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Spectrum:
    """Number and sums of some vectors, and eigenvalues and eigenvectors (in columns) of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, sums: np.ndarray) -> Spectrum:
        return cls(0, np.zeros_like(sums), np.zeros(len(sums)), np.eye(len(sums)))

    def update(self, row: np.ndarray) -> None:
        """Add ``row row'`` to the scatter."""
        z = row @ self.vectors
        size = max(self.values[-1], z @ z) * EPS * 8
        # Of equal eigenvalues all but one can be turned away from the row.
        for i in np.flatnonzero(np.diff(self.values) <= size):
            length = np.hypot(z[i], z[i + 1])
            if length:
                c, s = z[i + 1] / length, z[i] / length
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        touched = np.abs(z) * np.linalg.norm(z) > size
        if touched.any():
            self.values[touched], turned = secular(self.values[touched], z[touched])
            self.vectors[:, touched] = self.vectors[:, touched] @ turned.T
            order = np.argsort(self.values)
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more vectors, given their sums and rows with the same scatter around their own mean."""
        if self.n:
            between = sums / n - self.sums / self.n
            self.update(between * np.sqrt(n * self.n / (n + self.n)))
        for row in rows:
            self.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def record(self, part: int) -> pa.RecordBatch:
        columns = [pa.array([x]) for x in (part, self.n, self.sums, self.values, self.vectors.ravel())]
        return pa.record_batch(columns, ["part", "n", "sums", "eigenvalues", "eigenvectors"])


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a column without NULLs, some thousands at a time."""
    width = len(column[0]) if len(column) else 1
    flat = column.flatten().to_numpy()
    step = max(1, (1 << 20) // width) * width
    for start in range(0, len(flat), step):
        yield flat[start:start + step].reshape(-1, width)


def task_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of all vectors of a task."""
    found = None
    for batch in batches:
        for rows in matrices(batch.column(0)):
            found = found or Spectrum.empty(rows[0])
            centred = rows - rows.mean(axis=0)
            found.add(len(rows), rows.sum(axis=0), np.linalg.qr(centred, "r") if len(rows) > rows.shape[1] else centred)
    if found:
        yield found.record(TaskContext.get().partitionId())


def combine(table: pa.Table) -> pa.Table:
    """One spectrum out of several."""
    found = None
    for row in table.sort_by("part").to_batches():
        for part, n, sums, values, vectors in zip(*(row.column(c) for c in ("part", "n", "sums", "eigenvalues", "eigenvectors"))):
            sums, values, vectors = (x.values.to_numpy() for x in (sums, values, vectors))
            vectors = vectors.reshape(len(values), -1)
            if found is None:
                found, number = Spectrum(n.as_py(), sums, values.copy(), vectors.copy()), part.as_py() // FAN
            else:
                found.add(n.as_py(), sums, (vectors * np.sqrt(np.maximum(values, 0))).T)
    return pa.Table.from_batches([found.record(number)])


@dataclass(frozen=True)
class Whitening:
    """What a fit found: components in columns by falling variance, and the variance of all dimensions together."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(column: str) -> Column:
    """Whether a vector is there, not empty, and free of NULLs and non-finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(column) > 0), F.lit(False))


def fit(rows: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all usable vectors, or ``None`` without any.

    Vectors of whole numbers have exact sums.  If lengths differ, only vectors
    of the most frequent length count.  Repeated rows count each time.
    Directions without variance are no components.
    """
    spark = rows.sparkSession
    vectors = rows.where(usable(column)).select(F.col(column).alias("vector"))
    # One row for each length.
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return None
    vectors = vectors.where(F.size("vector") == lengths["width"])
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    state = f"part bigint, n bigint, sums array<{kind}>, eigenvalues array<double>, eigenvectors array<double>"
    spectra = staged(vectors.mapInArrow(task_spectrum, state), "spectra")
    parts = spectra.agg(F.max("part")).first()[0]
    while parts:
        spectra, parts = spectra.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(combine, state), parts // FAN
    found = spectra.first()
    mean, basis = np.array(found.sums) / found.n, np.array(found.eigenvectors).reshape(len(found.sums), -1)
    shared = spark.sparkContext.broadcast((mean, basis))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, basis = shared.value
        total = np.zeros_like(basis)
        for batch in batches:
            for rows in matrices(batch.column(0)):
                projected = (rows - mean) @ basis
                total += projected.T @ projected
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    # As many rows as the square of the vectors' length.
    sums = vectors.mapInArrow(project, "place bigint, value double").groupBy("place").agg(F.sum("value")).orderBy("place").toPandas()
    scatter = sums.iloc[:, 1].to_numpy().reshape(basis.shape) / found.n
    variances, turned = np.linalg.eigh((scatter + scatter.T) / 2)
    best = np.argsort(-variances)[:components]
    best = best[variances[best] > len(mean) * EPS * max(variances.max(), 0)]
    return Whitening(found.n, np.array(found.sums), basis @ turned[:, best], variances[best], float(np.trace(scatter)))


def whiten(rows: DataFrame, fitted: Whitening | None, column: str = "vector") -> DataFrame:
    """``rows`` with ``whitened``: each vector less the mean, along the components, in standard deviations.

    NULL for vectors that took no part in the fit.  An input column of that
    name is replaced.
    """
    if fitted is None:
        return rows.withColumn("whitened", F.lit(None).cast("array<double>"))
    mean, scaled = fitted.sums / fitted.n, fitted.components / np.sqrt(fitted.variances)
    shared = rows.sparkSession.sparkContext.broadcast((mean, scaled))

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        mean, scaled = shared.value
        found = [(part - mean) @ scaled for part in matrices(vectors.drop_null())]
        flat = np.concatenate([np.zeros(0), *[f.ravel() for f in found]])
        borders = np.cumsum(np.append(0, np.where(vectors.is_valid().to_numpy(False), scaled.shape[1], 0)))
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), flat, mask=vectors.is_null())

    fits = usable(column) & (F.size(column) == len(mean))
    return rows.withColumn("whitened", projected(F.when(fits, F.col(column))))
