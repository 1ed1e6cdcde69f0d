"""Whitening against the covariance of all distinct vectors in one place."""

import numpy as np
import pytest

from panelspark.llm.reports import whitened_embeddings
from panelspark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, key string"


def expected(vectors, weigh_copies):
    levels = np.floor(64 * np.float32(vectors).astype(float)).astype(int) + 1_000_000
    fit = levels if weigh_copies else np.unique(levels, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = (levels - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    return n, ((n * levels - sums) ** 2).sum(axis=1), white, values[::-1] / values.sum()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_one_covariance(spark, weigh_copies):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 20)) @ rng.normal(size=(20, 20)) + 3
    vectors[200:500] = vectors[200]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [float("nan")] * 20, ""), (1003, [1.0, None] * 10, ""), (1004, [float("inf")] * 20, ""), (1005, [1.0], "")]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    found = sorted(whiten(table, weigh_copies=weigh_copies).collect(), key=lambda r: r.vec_id)
    n, deviation, white, explained = expected(vectors, weigh_copies)
    assert [r.vec_id for r in found] == list(range(900))
    assert {r.n for r in found} == {n} and [r.deviation for r in found] == deviation.tolist()
    ours = np.array([r.whitened for r in found])
    assert np.allclose(ours * np.sign((ours * white[:, :16]).sum(axis=0)), white[:, :16], atol=1e-9)
    assert np.allclose(found[0].explained, explained[:16], rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_flat_repeated_and_empty_tables(spark):
    rows = [(1, [1.0, 5.0], ""), (1, [1.0, 5.0], ""), (None, [3.0, 5.0], ""), (2, [3.0, 5.0], "")]
    found = sorted(((r.vec_id, r.deviation, [abs(x) for x in r.whitened], r.explained) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(1, 128**2, [1.0], [1.0])] * 2 + [(2, 128**2, [1.0], [1.0]), (None, 128**2, [1.0], [1.0])]
    same = whiten(spark.createDataFrame(rows[:2], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, [], [], 0.0)] * 2
    assert whiten(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0


def test_huge_entries(spark):
    found = whiten(spark.createDataFrame([(n, [x, 0.0], "") for n, x in enumerate([1e30, -1e30, 0.0])], SCHEMA))
    assert {r.vec_id: r.deviation for r in found.collect()}[2] == 0


def test_report(spark, tmp_path):
    rng = np.random.default_rng(7)
    spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(rng.normal(size=(50, 18)))], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.groupBy("component").count().count() == 16 and found.count() == 800
