"""Distributed operators against brute-force versions on rows built here."""

import math
import random

import numpy as np
import pytest
from panelspark.operators.medians import exact_medians
from panelspark.operators.windows import ema, table_order_ema
from panelspark.plans.features import indicator_pipeline
from panelspark.schema import CORRECTIONS_SCHEMA, PANEL_SCHEMA
from panelspark.session import run_dir
from panelspark.sources.ingest import latest_versions, read_panel_table, upsert_panel, validate_panel
from tests.helpers import flat_row, panel_rows


def brute_ema(xs, span):
    a, e, out = 2.0 / (span + 1.0), None, []
    for x in xs:
        if x is not None:
            e = x if e is None else (1 - a) * e + a * x
        out.append(e)
    return out


def test_ema_long_history_with_gaps(spark):
    rnd = random.Random(1)
    rows, series = [], {}
    for stock in (1, 2):
        xs = [None if rnd.random() < 0.1 else rnd.gauss(0, 1) for _ in range(450)]
        series[stock] = xs
        rows += [(stock * 1000 + d, stock, d, x) for d, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "ID long, STOCK long, DATE long, x double")
    got = {r["ID"]: r["e"] for r in ema(df, "x", 20, "e").collect()}
    for stock, xs in series.items():
        for d, want in enumerate(brute_ema(xs, 20)):
            g = got[stock * 1000 + d]
            assert (g is None and want is None) or g == pytest.approx(want, abs=1e-12)


def sorts(df):
    return [line.split("Sort ")[1] for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if " Sort [" in line]


def test_moving_averages_share_one_sort(spark):
    df = spark.createDataFrame([(1, 1, 1, 0.5)], "ID long, STOCK long, DATE long, x double")
    assert len(sorts(ema(ema(df, "x", 5, "fast"), "x", 20, "slow"))) == 1


def test_indicators_sort_the_histories_once(spark):
    df, _ = indicator_pipeline(panel_rows(spark, [flat_row(1, 1, 0, 0.1, 0.2)]))
    assert len([s for s in sorts(df) if s.startswith("[STOCK")]) == 1


def test_table_order_ema_spans_chunks(spark):
    rnd = random.Random(2)
    xs = [None if rnd.random() < 0.05 else rnd.uniform(-1, 1) for _ in range(3000)]
    ids = list(range(0, 6000, 2))
    rnd.shuffle(rows := list(zip(ids, xs)))
    df = spark.createDataFrame(rows, "ID long, x double").repartition(7)
    got = {r["ID"]: r["e"] for r in table_order_ema(df, "x", 10, "e", chunk_rows=500).collect()}
    for i, want in zip(ids, brute_ema(xs, 10)):
        assert (got[i] is None and want is None) or got[i] == pytest.approx(want, abs=1e-12)


def test_exact_medians_with_ties_and_groups(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([0, 0, 0, 1, 2, rnd.random()]))) for g in range(3) for _ in range(5001 + g)]
    rows += [(3, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["v"], ["g"], accuracy=100).collect()}
    for g in range(3):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.median(vals)), abs=1e-15)
    assert 3 not in got


def test_validate_quarantines_conflicts(spark):
    a = flat_row(1, 1, 1, 0.01, 1.0)
    b = flat_row(1, 1, 1, 0.02, 1.0)        # same ID, other values
    c = flat_row(2, 2, 1, 0.01, 1.0)
    d = flat_row(3, 2, 1, 0.01, 1.0)        # same (STOCK, DATE) as c
    e = flat_row(4, 3, 1, float("nan"), 1.0)
    df = panel_rows(spark, [a, b, c, d, e, e])
    clean, quarantine = validate_panel(df)
    assert [r["ID"] for r in clean.collect()] == [4]
    assert clean.collect()[0]["RET_1"] is None
    assert sorted(r["ID"] for r in quarantine.collect()) == [1, 1, 2, 3]


def test_upsert_is_idempotent_and_order_free(spark):
    base = [flat_row(i, i, 1, 0.01, 1.0) for i in range(1, 6)]
    panel = panel_rows(spark, base)
    import datetime as dt
    def corr(id_, r, day):
        row = flat_row(id_, id_, 1, r, 1.0)
        return (*[row.get(f.name) for f in PANEL_SCHEMA.fields], dt.datetime(2026, 1, day))
    schema = CORRECTIONS_SCHEMA
    c1 = spark.createDataFrame([corr(2, 0.5, 3), corr(2, 0.7, 5), corr(9, 0.1, 2)], schema)
    c2 = spark.createDataFrame([corr(3, 0.9, 4), corr(2, 0.6, 4)], schema)
    results = []
    for batches in ([c1, c2], [c2, c1], [c1.unionByName(c2), c1]):
        path = f"{run_dir(spark, 'test-upsert')}/t"
        upsert_panel(spark, path, panel)
        for b in batches:
            upsert_panel(spark, path, b)
        results.append(sorted((r["ID"], r["RET_1"]) for r in read_panel_table(spark, path).collect()))
    assert results[0] == results[1] == results[2]
    assert dict(results[0])[2] == 0.7 and dict(results[0])[9] == 0.1 and len(results[0]) == 6
    assert latest_versions(c1).count() == 2
