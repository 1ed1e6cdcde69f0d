"""Pairwise correlations against pandas, and its rules for too few or constant values."""

import numpy as np
import pandas as pd

from panelspark.operators.correlation import PairStats, pairwise_correlation


def test_equals_pandas(spark):
    rng = np.random.default_rng(5)
    table = pd.DataFrame(rng.normal(size=(700, 7)) @ rng.normal(size=(7, 7)), columns=list("abcdefg"))
    table["b"] = table["b"] * 1e-3 + 1e6
    table = table.mask(rng.random(table.shape) < 0.3)
    table["e"] = np.where(table["a"].isna(), table["e"], 4.0)  # constant wherever a is there
    table["f"] = np.where(np.arange(700) == 9, 1.0, np.nan)
    rows = spark.createDataFrame([tuple(None if np.isnan(x) else float(x) for x in r) for r in table.to_numpy()], "a double, b double, c double, d double, e double, f double, g double")
    found = pairwise_correlation(rows.repartition(6), list("abcdefg")).collect()
    assert [(r.column_a, r.column_b) for r in found] == [(a, b) for n, a in enumerate("abcdefg") for b in "abcdefg"[n + 1 :]]
    for r in found:
        both = table[[r.column_a, r.column_b]].dropna()
        assert r.n_rows == len(both)
        if len(both) < 2 or (both.nunique() < 2).any():
            assert r.correlation is None
        else:
            assert abs(r.correlation - np.corrcoef(both.to_numpy().T)[0, 1]) < 1e-6


def test_parts_merge_to_the_whole():
    values = np.random.default_rng(6).normal(size=(90, 4)) + 1e3
    values[::7, 2] = np.nan
    whole, parts = PairStats.of(values), PairStats.of(values[:10]).merge(PairStats.of(values[10:11])).merge(PairStats.of(values[11:]))
    assert np.allclose(whole.correlation(), parts.correlation(), atol=1e-12)


def test_no_rows(spark):
    found = pairwise_correlation(spark.createDataFrame([], "a double, b boolean"), ["a", "b"]).collect()
    assert [tuple(r) for r in found] == [("a", "b", None, 0)]
