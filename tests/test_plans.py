"""Physical plans: no Python in the hot path, no shuffle in row-local work."""

import os

from panelspark.operators import returns, volume, windows
from panelspark.plans.features import INDICATORS, indicator_pipeline
from panelspark.sources.panel import load_panel


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_local_indicators_do_not_shuffle(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "panel_train.parquet"))
    for op in (returns.rolling_sharpe, returns.rsi, returns.bollinger_bands, volume.vpt, volume.vwap,
               volume.volume_deviation, volume.relative_volume):
        df, _ = op(raw)
        plan = plan_text(df)
        assert "Exchange" not in plan, op.__name__
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_parquet_scan_is_pruned(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "panel_train.parquet"))
    df, _ = returns.momentum(raw)
    plan = df.select("ID", "MOMENTUM")._jdf.queryExecution().executedPlan().toString()
    assert "VOLUME_1" not in plan


def test_stock_windows_share_one_shuffle_and_no_python(spark, data_dir):
    panel = load_panel(spark, os.path.join(data_dir, "sf0.001"))
    df, _ = windows.macd(panel)
    df, _ = windows.mfi(df)
    df, _ = windows.adl(df)
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_indicator_pipeline_has_no_python_udf(spark, data_dir):
    panel = load_panel(spark, os.path.join(data_dir, "sf0.001"))
    df, names = indicator_pipeline(panel, list(INDICATORS))
    assert len(names) == 47
    assert "EvalPython" not in plan_text(df)
