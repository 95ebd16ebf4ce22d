"""Whitened embeddings held against numpy and exact integers."""

import math

import numpy as np
import pytest

from fundlake.llm.whitening import exact_products, refined_eigen, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, n string, place int, deviation int"


def _table(spark, vectors):
    return spark.createDataFrame([(k, v, "clash", 1, 2) for k, v in vectors], SCHEMA)


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(3)
    good = [(k, v.tolist()) for k, v in enumerate((rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32))]
    good += [good[0], good[0], (None, good[1][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [math.nan] + [1.0] * 5), (904, [math.inf] * 6), (905, [1.0, 2.0])]
    rows = whitened_embeddings(_table(spark, good + odd), 4).collect()
    assert len(rows) == 4 * len(good) and {r.n for r in rows} == {len(good)} and {r.component for r in rows} == {1, 2, 3, 4}

    steps = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in good], object)
    n, sums = len(steps), steps.sum(axis=0)
    deviations = {k: int(((n * x - sums) ** 2).sum()) for (k, _), x in zip(good, steps, strict=True)}
    assert all(r.deviation == deviations[r.vec_id] for r in rows)

    centred = (steps - sums / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 5):
        want = dict(zip((k for k, _ in good), centred @ vectors[:, -component] / math.sqrt(values[-component]), strict=True))
        found = [r for r in rows if r.component == component]
        sign = np.sign(found[0].whitened * want[found[0].vec_id])
        assert np.allclose([r.whitened for r in found], [sign * want[r.vec_id] for r in found], atol=1e-9)
        assert np.isclose(found[0].explained, values[-component] / values.sum())
    assert all(r.identity_error < 1e-12 for r in rows)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])] * 3])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitened_embeddings(_table(spark, vectors)).count() == 0


def test_huge_entries_stay_exact(spark):
    rows = whitened_embeddings(_table(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [5.0, 2.0])])).collect()
    # The second direction is lost beside the first.
    assert len(rows) == 3 and all(r.identity_error < 1e-4 for r in rows) and any(r.deviation is None for r in rows)
    big = np.array([[1 << 50, 3], [-(1 << 50), 5]])
    assert exact_products(big).tolist() == [[1 << 101, -(1 << 51)], [-(1 << 51), 34]]


@pytest.mark.parametrize("values", [[1, 2, 3, 50], [1, 1 + 1e-9, 1 + 2e-9, 1 + 1e-13, 7, 7], [4, 4, 4], [0, 0, 3, 3 + 1e-12]])
def test_eigenvectors_of_clustered_values(values):
    rng = np.random.default_rng(1)
    size = len(values)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(size) - 0.5 * turn.T @ turn)
    matrix = turn * np.array(values, np.longdouble) @ turn.T
    found, vectors = refined_eigen((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16 * max(values)
