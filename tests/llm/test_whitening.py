"""Whitening against a decomposition of the whole covariance."""

import numpy as np
import pytest

from segmint.llm import whitening

RNG = np.random.default_rng(2)


def covariance(x):
    return np.cov(x.T, bias=True)


def test_one_rank_at_a_time_gives_the_spectrum_of_all():
    vectors = RNG.normal(size=(90, 12)) * np.linspace(1, 9, 12) + 1000
    vectors[:, 3] = vectors[:, 4]
    found = whitening.Spectrum.empty(vectors[0])
    for part in np.array_split(vectors, 7):
        found.add(len(part), part.sum(axis=0), part - part.mean(axis=0))
    scatter = found.vectors * found.values @ found.vectors.T / found.n
    assert scatter == pytest.approx(covariance(vectors), abs=1e-9)
    assert found.vectors.T @ found.vectors == pytest.approx(np.eye(12), abs=1e-12)


@pytest.mark.parametrize("kind", ["long", "double"])
def test_whitened_vectors_have_the_identity_as_covariance(spark, monkeypatch, kind):
    monkeypatch.setattr(whitening, "FAN", 2)
    vectors = np.floor(RNG.normal(size=(500, 10)) * np.linspace(5, 60, 10)) + 100_000
    vectors[7] = vectors[8]
    rows = [(i, v.astype(int if kind == "long" else float).tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 10, "x"), (902, [], "x"), (903, rows[0][1][:4], "x")]
    if kind == "double":
        odd += [(904, [float("nan")] * 10, "x"), (905, [float("inf")] * 10, "x")]
    table = spark.createDataFrame(rows + odd, f"vec_id long, vector array<{kind}>, whitened string").repartition(7)
    fitted = whitening.fit(table)
    found = {r.vec_id: r.whitened for r in whitening.whiten(table, fitted).collect()}
    assert all(found[i] is None for i, *_ in odd)
    values, axes = np.linalg.eigh(covariance(vectors))
    got, want = np.array([found[i] for i in range(500)]), ((vectors - vectors.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-8)
    assert covariance(got) == pytest.approx(np.eye(8), abs=1e-10)
    assert fitted.variances / fitted.total == pytest.approx(values[::-1][:8] / values.sum())
    assert fitted.sums.tolist() == vectors.sum(axis=0).tolist() and fitted.n == 500


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert whitening.whiten(one, whitening.fit(one)).first().whitened == []
    none = one.limit(0)
    assert whitening.fit(none) is None and whitening.whiten(one, None).first().whitened is None
