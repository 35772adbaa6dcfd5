"""Whitening against a library's eigenvalues, and on rows that can't be used."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 17, 90])
@pytest.mark.parametrize("kind", ["full", "few directions", "one variance", "two variances"])
def test_components_equal_the_library(size, kind):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = {
        "full": rng.random(size) + 0.1,
        "few directions": np.where(np.arange(size) < 4, 2.0 + np.arange(size), 0.0),
        "one variance": np.full(size, 3.0),
        "two variances": np.where(np.arange(size) < size // 2, 5.0, 1.0),
    }[kind]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, components = whitening.principal_components(matrix)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:8]
    want = want[want > 1e-11 * want[0]]
    np.testing.assert_allclose(found, want, rtol=1e-9)
    np.testing.assert_allclose(matrix @ components, components * found, atol=1e-12 * want[0])
    np.testing.assert_allclose(components.T @ components, np.eye(len(found)), atol=1e-12)


def test_whitened_values_equal_plain_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13)).astype(np.float32)
    bad = [None, [], [1.0] * 5, [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("inf"), *[1.0] * 11]]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1000 + k, v, 1) for k, v in enumerate(bad)]
    rows += [(0, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int").repartition(5)
    got = whitening.whiten(table).toPandas()
    x = np.floor(1024.0 * np.vstack([vectors, vectors[:1]])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component, part in got.groupby("component"):
        part = part.drop_duplicates("id").sort_values("id")
        want = ((x - total / n) @ turned[:, -component])[:-1] / np.sqrt(values[-component])
        found = part["whitened"].to_numpy()
        np.testing.assert_allclose(found * np.sign(found[0]), want * np.sign(want[0]), atol=1e-9)
        np.testing.assert_allclose(part["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert part["deviation"].tolist() == ((n * x - total) ** 2).sum(axis=1)[:-1].tolist()


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
