import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import whitening


def vectors(rng, count):
    """Correlated whole-number vectors, a third of them copies of one."""
    base = rng.normal(size=(count, 3)) @ rng.normal(size=(3, 5)) + rng.normal(size=(count, 5)) * 0.1
    rows = np.floor(base * 1024).astype(int) + 100_000
    rows[: count // 3] = rows[0]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, [int(v) for v in r], "kept", -1) for i, r in enumerate(rows)],
                                 "vec_id long, x array<long>, label string, deviation long")


@pytest.mark.parametrize("by_count", [True, False])
def test_equals_whitening_of_the_full_matrix(spark, by_count):
    rows = vectors(np.random.default_rng(1), 300)
    found, model, error = whitening.whiten(frame(spark, rows), components=3, by_count=by_count)
    fitted = rows if by_count else np.unique(rows, axis=0)
    spread = np.cov(fitted.T, bias=True)
    values, columns = np.linalg.eigh(spread)
    assert model.n == len(fitted) and error < 1e-8
    assert np.allclose(model.explained, values[::-1][:3] / np.trace(spread), rtol=1e-9)
    want = (rows - fitted.mean(axis=0)) @ columns[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(rows) and got[0].label == "kept"
    white = np.array([got[i].whitened for i in range(len(rows))])
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
    sums = fitted.sum(axis=0)
    for i, row in enumerate(rows):
        assert got[i].deviation == sum((len(fitted) * int(v) - int(s)) ** 2 for v, s in zip(row, sums))


def test_constant_vectors_have_no_component(spark):
    found, model, error = whitening.whiten(frame(spark, np.full((4, 3), 7)))
    assert [r.whitened for r in found.collect()] == [[]] * 4
    assert len(model.axes) == 0 and error == 0


def test_unusable_and_odd_vectors(spark):
    rows = [(1, [0.5, -0.25]), (1, [0.5, -0.25]), (2, None), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, [None, 1.0]),
            (6, [1e30, 1.0]), (None, [1.0, 2.0]), (7, []), (8, [1.0])]
    usable = whitening.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert usable.filter("vec_id = 1").first().x == [100_512, 99_744]
    found, _, _ = whitening.whiten(usable)
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 1, 1]


def test_empty_table(spark):
    found, model, error = whitening.whiten(frame(spark, np.zeros((0, 3))))
    assert found.count() == 0 and model.n == 0 and error == 0


def test_job_on_given_embeddings(spark, odd):
    found = whitening.whitening_job(spark, odd)
    whole = spark.read.parquet(f"{odd}/embeddings.parquet").filter("embedding IS NOT NULL")
    assert found.count() == 8 * whole.count()
    top = found.filter("component = 1").agg(F.avg("whitened"), F.var_pop("whitened"), F.max("identity_error")).first()
    assert abs(top[0]) < 1e-6 and abs(top[1] - 1) < 1e-6 and top[2] < 1e-6
