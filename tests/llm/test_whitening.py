"""Whitening against plain integer and floating-point arithmetic, on rows built here."""

import numpy as np
import pytest

from finlake.llm import whitening


@pytest.mark.parametrize("low, high", [(-5, 5), (99_000, 101_000), (-2 ** 50, 2 ** 50), (7, 8)])
def test_bit_planes_give_exact_products(low, high):
    x = np.random.default_rng(3).integers(low, high, (131, 5))
    sums, products = whitening.cross_products(x)
    wide = x.astype(object)
    assert (sums == wide.sum(0)).all() and (products == wide.T @ wide).all()


def whiten(spark, vectors, **more):
    rows = [(i, v, 1.5, 2) for i, v in enumerate(vectors)]  # columns named like the result's are ignored
    return whitening.whiten(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, whitened double, n int"), **more).toPandas()


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    found = whiten(spark, [*good.tolist(), good[0].tolist(), *odd], components=4)
    good = np.concatenate([good, good[:1]])
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(4):
        part = found[found["component"] == k + 1].set_index("vec_id").sort_index()
        want = (x - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(want[0] * part["whitened"][0])
        assert np.allclose(part["whitened"], sign * want, atol=1e-9)
        assert np.isclose(part["explained"].iloc[0], values[-1 - k] / values.sum())
        assert [int(d) for d in part["deviation"]] == ((n * x - sums) ** 2).sum(1).tolist()


def test_tables_without_variance_or_rows(spark):
    assert whiten(spark, [None, []]).empty
    assert whiten(spark, [[1.0, 2.0]] * 3).empty


def test_huge_entries_keep_exact_deviations(spark):
    found = whiten(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])
    x = np.array([[1024 * 2 ** 40, 0], [-1024 * 2 ** 40, 1024], [0, 2048]], object) + 100_000
    want = ((3 * x - x.sum(0)) ** 2).sum(1)
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == dict(enumerate(want))
