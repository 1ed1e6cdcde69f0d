"""Nearest neighbours against all distances."""

import numpy as np

from panelspark.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>"


def all_distances(rows, asked, k):
    out = []
    for q, x in asked:
        near = sorted(
            (float(np.sqrt(((np.float32(x).astype(float) - np.float32(y).astype(float)) ** 2).sum())), i)
            for i, y in rows
            if i != q
        )
        out += [(q, n + 1, i, d) for n, (d, i) in enumerate(near[:k])]
    return sorted(out)


def test_equals_all_distances(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(12, size=3000)] + 0.05 * rng.normal(size=(3000, 24))
    vectors[500:900] = vectors[500]
    vectors[1000:1100] *= 1e4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [1.0, None] * 12), (3100, [float("inf")] * 24)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as score")
    found = sorted(map(tuple, nearest(table.where("vec_id % 100 = 0"), table).collect()))
    expected = all_distances(rows[:3000], rows[:3000:100], 10)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected], rtol=1e-12)


def test_few_rows_repeats_and_other_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest(table.where("vec_id = 0"), table).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 1.0), (0, 2, 1, 1.0)]
    assert nearest(table.limit(0), table).count() == 0
    assert nearest(table, table.limit(0)).count() == 0


def test_blocks_and_tiles_of_queries_change_nothing(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    whole = sorted(map(tuple, nearest(table, table, k=3).collect()))
    monkeypatch.setattr("panelspark.llm.nearest.BLOCK_COMPONENTS", 1600)
    monkeypatch.setattr("panelspark.llm.nearest.TILE_QUERIES", 7)
    assert sorted(map(tuple, nearest(table, table, k=3).collect())) == whole
    assert len(whole) == 900
