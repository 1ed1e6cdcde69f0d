"""Indicators on small rows whose results can be checked by hand."""

import pytest

from panelspark.operators import groups, returns, volume, windows
from panelspark.plans.features import INDICATORS, UnknownNameError, indicator_pipeline
from tests.helpers import cycle_row, flat_row, panel_rows

ONE_ROW = {
    "ROLLING_SHARPE": 0.289346, "RSI": 212.499629, "ROC": 333.332611, "MOMENTUM": 0.005714,
    "SO": 79.999984, "UPPER_BAND": 0.044058, "LOWER_BAND": -0.032058, "DISTANCE_BAND": 0.076116,
    "CUMMULATIVE_RETURN": 0.029485, "VPT": -446.833393, "PVT": -446.833393, "OBV": -25.0,
    "VWAP_1": 2.246519, "VWAP_5": 2.203999, "VO": 71.428571, "VROC": 0.052632, "AVG_VOLUME": 18.0,
    "VT_1": 1.486301, "VT_5": 1.336306, "SPIKE_RATIO_1": 1.290323, "SPIKE_RATIO_5": 1.185185,
    "RELATIVE_VOLUME_1": 1.904762, "RELATIVE_VOLUME_5": 1.882353,
}


@pytest.fixture(scope="module")
def one_row(spark):
    return panel_rows(spark, [cycle_row()])


def test_one_row_indicators(one_row):
    df, names = indicator_pipeline(one_row, [n for n in INDICATORS if n not in ("macd", "golden_cross", "mfi", "adl", "atr", "autocorrelation", "macd_volume")])
    row = df.collect()[0].asDict()
    for name, expected in ONE_ROW.items():
        assert row[name] == pytest.approx(expected, abs=1e-6), name


def test_options(one_row):
    df, _ = returns.rsi(one_row, absolute_loss=True)
    assert df.collect()[0]["RSI"] == pytest.approx(65.384580, abs=1e-6)
    df, _ = volume.relative_volume(one_row, include_keys=True)
    r = df.collect()[0]
    assert r["RELATIVE_VOLUME_1"] == pytest.approx(1.222222, abs=1e-6)
    assert r["RELATIVE_VOLUME_5"] == pytest.approx(1.006993, abs=1e-6)
    df, _ = volume.volume_spike_detection(one_row, include_keys=True)
    r = df.collect()[0]
    assert r["SPIKE_RATIO_1"] == pytest.approx(0.786885, abs=1e-6)
    assert r["SPIKE_RATIO_5"] == pytest.approx(0.554113, abs=1e-6)


def test_two_stocks_one_sector(spark):
    rows = [flat_row(0, 1, 0, 0.01, 1.0), flat_row(1, 2, 0, -0.05, 1.0), flat_row(2, 1, 1, 0.03, 2.0),
            flat_row(3, 1, 2, 0.02, 1.0), flat_row(4, 1, 3, -0.01, 3.0)]
    df = panel_rows(spark, rows)
    out, _ = indicator_pipeline(df, ["macd", "golden_cross", "mfi", "adl", "atr", "autocorrelation"], strict=True)
    got = {r["ID"]: r for r in out.collect()}
    expected = {
        0: (0.0, False, 100.0, 0.0, 0.02, 1.0),
        1: (0.0, False, 0.0, 0.0, 0.02, 0.0),
        2: (0.001732, True, 100.0, 1.999999, 0.02, 1.0),
        3: (0.002118, False, 75.0, 1.999999, 0.02, 1.0),
        4: (-0.000231, False, 120.0, -1.0, 0.025, 1.0),
    }
    for i, (m, gc, mfi, adl, atr, ac) in expected.items():
        r = got[i]
        assert r["MACD"] == pytest.approx(m, abs=1e-6)
        assert r["GOLDEN_CROSS"] is gc
        assert r["MFI"] == pytest.approx(mfi, abs=1e-4)
        assert r["ADL"] == pytest.approx(adl, abs=1e-6)
        assert r["ATR"] == pytest.approx(atr, abs=1e-9)
        assert r["AUTO_CORR"] == pytest.approx(ac, abs=1e-9)


def test_edge_cases(spark):
    empty = {"ID": 9, "STOCK": 5, "DATE": 1, "SECTOR": None}
    df = panel_rows(spark, [empty])
    r = returns.momentum(df)[0].collect()[0]
    assert r["MOMENTUM"] is None
    assert returns.cumulative_return(df)[0].collect()[0]["CUMMULATIVE_RETURN"] == 0.0
    assert returns.rsi(df)[0].collect()[0]["RSI"] == pytest.approx(1e-6, rel=1e-3)
    zeros = flat_row(1, 1, 1, 0.01, 0.0)
    r = volume.volume_spike_detection(panel_rows(spark, [zeros]))[0].collect()[0]
    assert r["SPIKE_RATIO_1"] is None and r["SPIKE_DETECTED_1"] == 0
    const = volume.volume_deviation(panel_rows(spark, [flat_row(1, 1, 1, 0.01, 2.0)]))[0].collect()[0]
    assert const["VT_1"] == 0.0
    pole = flat_row(1, 1, 1, 0.01, 1.0)
    pole["RET_5"] = -1e-8
    assert volume.vpt(panel_rows(spark, [pole]))[0].collect()[0]["VPT"] is None


def test_argument_checks(one_row):
    with pytest.raises(ValueError):
        volume.vwap(one_row, n_days=5, window=5)
    with pytest.raises(ValueError):
        volume.volume_deviation(one_row, window=3, results=5)
    with pytest.raises(ValueError):
        returns.momentum(one_row, window=25)
    with pytest.raises(UnknownNameError):
        indicator_pipeline(one_row, ["momentum", "no_such"], strict=True)
    with pytest.warns(UserWarning):
        indicator_pipeline(one_row, ["momentum", "no_such"])


def test_constant_returns_give_zero_correlation(spark):
    rows = [flat_row(i, 7, i, 0.01, 1.0) for i in range(4)]
    out = groups.autocorrelation_table(panel_rows(spark, rows)).collect()
    assert out[0]["AUTO_CORR"] == 0.0


def test_table_order_macd_differs_from_per_stock(spark):
    rows = [flat_row(0, 1, 0, 0.01, 1.0), flat_row(1, 2, 0, -0.05, 1.0), flat_row(2, 1, 1, 0.03, 2.0)]
    df = panel_rows(spark, rows)
    per_stock = {r["ID"]: r["MACD"] for r in windows.macd(df)[0].collect()}
    table = {r["ID"]: r["MACD"] for r in windows.macd_table_order(df)[0].collect()}
    assert per_stock[1] == pytest.approx(0.0, abs=1e-15)
    assert abs(table[1]) > 1e-4
