"""Features as of each row's own day, and the daily signals streamed from them."""

import math

import pytest
from pyspark.sql import functions as F

from panelspark.ml.boosting import SymmetricTrees
from panelspark.ml.learners import fit
from panelspark.operators.clean import column_medians
from panelspark.plans.features import clean_training_rows, dated_feature_build, feature_matrix
from panelspark.sources.panel import TEST, TRAIN, load_labels, load_panel


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    train, labels = load_panel(spark, base, TRAIN, None), load_labels(spark, base)
    medians = column_medians(clean_training_rows(train, labels)).persist()
    return train, labels, medians, load_panel(spark, base, TEST)


def same(a, b):
    return (a is None and b is None) or a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_later_rows_change_nothing(spark, tables):
    _, _, medians, test = tables
    days = sorted(r["DATE"] for r in test.select("DATE").distinct().collect())
    middle = days[len(days) // 2]
    whole, names = dated_feature_build(test, medians, 1.5)
    part, _ = dated_feature_build(test.where(F.col("DATE") <= middle), medians, 1.5)
    whole = {r["ID"]: r for r in whole.where(F.col("DATE") <= middle).select("ID", *names).collect()}
    part = {r["ID"]: r for r in part.select("ID", *names).collect()}
    assert whole.keys() == part.keys() and len(part) > 20
    for key, row in part.items():
        assert [n for n in names if not same(row[n], whole[key][n])] == []
