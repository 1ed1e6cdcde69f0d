"""Golden cross, report rounding, CSV input, repeatable fits and the search budget."""

import random
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelspark.functions.report import round_doubles
from panelspark.ml import learners
from panelspark.operators.windows import golden_cross
from panelspark.schema import PANEL_COLS, PANEL_SCHEMA, SchemaError
from panelspark.session import run_dir
from panelspark.sources.delivery_csv import read_panel_csv


def panel_rows(stocks, days, missing):
    """Made-up panel rows in which every lag differs."""
    rnd = random.Random(21)
    rows = []
    for day in range(days):
        for stock in range(stocks):
            lags = [None if rnd.random() < missing else rnd.gauss(0, 0.02) for _ in range(40)]
            rows.append((len(rows), stock, day, 1, 1, 1, 1, *lags))
    return rows


def plain_golden_cross(rows):
    """The flag of each id, computed one stock at a time."""
    out = {}
    for stock in {r[1] for r in rows}:
        averages, before = {5: None, 20: None}, None
        for row in sorted((r for r in rows if r[1] == stock), key=lambda r: (r[2], r[0])):
            for span in (5, 20):
                present = [x for x in row[7 : 7 + span] if x is not None]
                if present:
                    x, a, old = sum(present) / len(present), 2 / (span + 1), averages[span]
                    averages[span] = x if old is None else (1 - a) * old + a * x
            now = None if None in averages.values() else averages[5] > averages[20]
            out[row[0]] = before is False and now is True
            before = now
    return out


def test_golden_cross_with_differing_lags(spark):
    rows = panel_rows(6, 60, 0.2)
    df, _ = golden_cross(spark.createDataFrame(rows, PANEL_SCHEMA))
    found = {r.ID: r.GOLDEN_CROSS for r in df.select("ID", "GOLDEN_CROSS").collect()}
    expected = plain_golden_cross(rows)
    assert found == expected and sum(expected.values()) > 20


def test_reports_keep_large_values(spark):
    df = spark.createDataFrame([(1e15,), (-3e17,), (1.23456789,), (None,)], "x double")
    assert [r.x for r in round_doubles(df).collect()] == [1e15, -3e17, 1.234568, None]


def test_csv_round_trip_and_errors(spark):
    rows = panel_rows(3, 5, 0.3)
    rows[0] = (*rows[0][:7], float("nan"), *rows[0][8:])
    table, path = spark.createDataFrame(rows, PANEL_SCHEMA), run_dir(spark, "test-csv")
    table.select(*reversed(PANEL_COLS)).write.option("header", True).csv(path)
    expected = [tuple(None if x != x else x for x in r) for r in rows]
    assert sorted(map(tuple, read_panel_csv(spark, path).collect()), key=lambda r: r[0]) == expected
    table.drop("RET_3").write.option("header", True).csv(f"{path}-short")
    with pytest.raises(SchemaError):
        read_panel_csv(spark, f"{path}-short")
    table.withColumn("STOCK", F.lit("many")).write.option("header", True).csv(f"{path}-bad")
    with pytest.raises(PySparkException):
        read_panel_csv(spark, f"{path}-bad").collect()


def test_same_rows_give_the_same_model_however_partitioned(spark):
    rnd = random.Random(22)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(6)], float(rnd.random() < 0.5)) for i in range(600)]
    data = spark.createDataFrame(rows, "ID long, features array<double>, label double")
    found = []
    for copy in (data.repartition(7, "label"), data.orderBy(F.desc("ID"))):
        model = learners.fit(learners.subsampled_boosted_trees(6), copy)
        found.append(sorted(map(tuple, learners.predictions(model, data).collect())))
    assert found[0] == found[1]
