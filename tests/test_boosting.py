"""Boosted trees against a plain version that tries every split."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector

from panelspark.ml import boosting
from panelspark.ml.boosting import CELLS, Histograms, Settings, SymmetricTrees


def table(spark, rows, up):
    return spark.createDataFrame([(r.tolist(), float(y)) for r, y in zip(rows, up, strict=True)], "features array<double>, label double").select(
        array_to_vector("features").alias("features"), "label"
    )


def plain_chance(rows, up, settings):
    """Every leaf of a level tries every value of every feature; all leaves take the best common split."""
    margin = np.full(len(rows), np.log(up.mean() / (1 - up.mean())))
    for _ in range(settings.rounds):
        p = 1 / (1 + np.exp(-margin))
        slope, curve, leaf = up - p, p * (1 - p), np.zeros(len(rows), dtype=int)
        gain_of = lambda own: slope[own].sum() ** 2 / (curve[own].sum() + settings.penalty)
        for _ in range(settings.depth):
            best = (-1.0, None)
            for f in range(rows.shape[1]):
                for t in np.unique(rows[:, f])[:-1]:
                    above = rows[:, f] > t
                    gain = sum(gain_of((leaf == n) & (above == side)) for n in np.unique(leaf) for side in (0, 1))
                    if gain > best[0] + 1e-6:
                        best = (gain, above)
            leaf = 2 * leaf + best[1]
        for n in np.unique(leaf):
            own = leaf == n
            margin[own] += settings.rate * slope[own].sum() / (curve[own].sum() + settings.penalty)
    return 1 / (1 + np.exp(-margin))


def chances(model, data):
    return {tuple(r.features): r.probability[1] for r in model.transform(data).collect()}


def test_equals_a_search_of_all_splits(spark):
    rng = np.random.default_rng(1)
    rows = np.column_stack([rng.integers(n, size=300) for n in (7, 12, 2, 30)]).astype(float)
    up = (rng.random(300) < 0.2 + 0.6 * ((rows[:, 0] > 3) ^ (rows[:, 1] > 5))).astype(float)
    settings = Settings(rounds=6, depth=3, rate=0.3)
    data = table(spark, rows, up)
    found = chances(SymmetricTrees(settings).fit(data.repartition(7)), data)
    expected = plain_chance(rows, up, settings)
    assert np.allclose([found[tuple(r)] for r in rows], expected, atol=1e-6)


def test_spread_and_stops_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROUNDS", 4)
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, 5))
    data = table(spark, rows, rows[:, 0] > 0)
    settings = Settings(rounds=10, depth=4, row_share=0.7, feature_share=0.6)
    whole = chances(SymmetricTrees(settings).fit(data), data)
    with pytest.raises(ZeroDivisionError), monkeypatch.context() as stop:
        done = boosting.SymmetricTrees._block
        stop.setattr(boosting.SymmetricTrees, "_block", lambda self, r, t, s, first: done(self, r, t, s, first) if first < 8 else 1 / 0)
        SymmetricTrees(settings, str(tmp_path)).fit(data)
    again = SymmetricTrees(settings, str(tmp_path)).fit(data.repartition(9))
    assert chances(again, data) == whole


def test_many_shares_learn_and_are_saved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "SHARE_ROWS", 300)
    monkeypatch.setattr(boosting, "MEMBERS", 2)
    monkeypatch.setattr(boosting, "BLOCK_ROUNDS", 5)
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(2000, 4))
    up = rows[:, 1] * rows[:, 2] > 0
    data = table(spark, rows, up)
    model = Pipeline(stages=[SymmetricTrees(Settings(rounds=30, depth=4, rate=0.3))]).fit(data)
    model.save(f"{tmp_path}/model")
    found = chances(PipelineModel.load(f"{tmp_path}/model"), data)
    assert found == chances(model, data)
    assert np.mean([(found[tuple(r)] > 0.5) == y for r, y in zip(rows, up, strict=True)]) > 0.9


def test_equal_rows_and_no_rows(spark):
    data = table(spark, np.ones((4, 2)), np.array([1, 1, 1, 0]))
    model = SymmetricTrees(Settings(rounds=3, depth=2)).fit(data)
    assert abs(chances(model, data)[(1.0, 1.0)] - 0.75) < 1e-9
    with pytest.raises(ValueError, match="no rows"):
        SymmetricTrees().fit(data.limit(0))


@pytest.mark.parametrize("rounds", [3, 40])
def test_every_row_of_a_large_table_is_fitted(spark, monkeypatch, rounds):
    for name, value in {"SHARE_ROWS": 100, "MEMBERS": 2, "MEMBER_ROUNDS": 40}.items():
        monkeypatch.setattr(boosting, name, value)
    rows = np.random.default_rng(4).normal(size=(1500, 3))
    data, seen, of_block = table(spark, rows, rows[:, 0] > 0), [], boosting.SymmetricTrees._block

    def block(self, own, *rest):
        seen.extend(tuple(r["features"]) for r in own.select("features").collect())
        return of_block(self, own, *rest)

    monkeypatch.setattr(boosting.SymmetricTrees, "_block", block)
    model = SymmetricTrees(Settings(rounds=rounds, depth=2)).fit(data)
    assert set(seen) == {tuple(r) for r in rows}
    trees = model.trees.group_by("member").aggregate([("round", "count_distinct")])["round_count_distinct"].to_pylist()
    assert set(trees) == {rounds}


def test_features_counted_in_pairs_give_the_sums_of_each():
    draw = np.random.default_rng(5)
    rows, values, own = draw.random((500, 5)), draw.integers(-99, 99, 500).astype(float), np.arange(0, 500, 3)
    histograms = Histograms(rows)
    for leaves in (1, 8, 16):
        leaf = draw.integers(0, leaves, 500)
        expected = np.zeros((5, leaves, CELLS))
        for feature in range(5):
            np.add.at(expected[feature], (leaf[own], histograms.cells[feature][own]), values[own])
        assert np.array_equal(histograms.count(leaf, leaves, values, own), expected)
