"""Report jobs against pandas versions of what they return."""

import numpy as np
import pandas as pd
import pytest

from panelspark.plans import models, reports
from panelspark.plans.features import DEFAULT_NEW_FEATURES
from panelspark.schema import CLASS_COLS, LAG_COLS, RET_COLS, VOL_COLS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def delivered(base):
    return pd.read_parquet(f"{base}/panel_train.parquet")


@pytest.fixture(scope="module")
def panel(delivered):
    return delivered.drop_duplicates("ID").sort_values(["STOCK", "DATE", "ID"], ignore_index=True)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def close(found, expected):
    return (found is None and pd.isna(expected)) or found == pytest.approx(expected, rel=1e-5, abs=2e-6)


def test_missing_value_report(spark, base, panel):
    found = by_key(reports.missing_value_report(spark, base), "column")
    assert set(found) == {*CLASS_COLS, *LAG_COLS, "ALL_RETURNS"}
    for column in [*CLASS_COLS, *LAG_COLS]:
        row = found[column]
        assert row["n_null"] + row["n_nan"] == panel[column].isna().sum()
        assert row["share"] == pytest.approx(panel[column].isna().mean(), abs=1e-6)
    assert found["ALL_RETURNS"]["n_null"] == panel[RET_COLS].isna().all(axis=1).sum()


def test_panel_key_audit(spark, base, delivered):
    ids = delivered.groupby(["STOCK", "DATE"])["ID"].nunique()
    copies = delivered.groupby("ID").size()
    versions = delivered.drop_duplicates().groupby("ID").size()
    expected = set()
    for row in delivered[["ID", "STOCK", "DATE"]].drop_duplicates("ID").itertuples(index=False):
        shared = ids[(row.STOCK, row.DATE)]
        if copies[row.ID] > 1 or shared > 1:
            expected.add((row.ID, row.STOCK, row.DATE, copies[row.ID], versions[row.ID], shared))
    assert {tuple(r) for r in reports.panel_key_audit(spark, base).collect()} == expected


def test_volume_spike_events(spark, base, panel):
    mean = panel[VOL_COLS[:10]].mean(axis=1)
    ratio = (panel["VOLUME_1"] / mean.where(mean != 0)).astype(float)
    spikes = panel[ratio.abs() > ratio.mean() + ratio.std()].assign(ratio=ratio)
    found = by_key(reports.volume_spike_events(spark, base), "ID")
    assert set(found) == set(spikes["ID"])
    for row in spikes.itertuples():
        same = spikes[(spikes["SECTOR"] == row.SECTOR) & (spikes["DATE"] == row.DATE)]
        assert close(found[row.ID]["SPIKE_RATIO_1"], row.ratio)
        assert found[row.ID]["sector_spikes"] == max(1, len(same))


def test_golden_cross_events(spark, base, panel):
    expected = {}
    for _, rows in panel.groupby("STOCK"):
        # An average starts at its first value and is carried over rows without one.
        short, long = (
            rows[RET_COLS[:n]].mean(axis=1).dropna().ewm(span=n, adjust=False).mean().reindex(rows.index).ffill() for n in (5, 20)
        )
        gap = short - long
        crossed = (gap > 1e-13) & (gap.shift() <= 1e-13)
        expected |= {i: n for n, i in enumerate(rows["ID"][crossed])}
    assert {r["ID"]: r["n_before"] for r in reports.golden_cross_events(spark, base).collect()} == expected


def test_approx_lag_medians(spark, base, panel):
    for row in reports.approx_lag_medians(spark, base).collect():
        values = np.sort(panel[row["column"]].dropna())
        assert row["n_present"] == len(values)
        rank = np.searchsorted(values.round(6), [row["approx_median"] - 2e-6, row["approx_median"] + 2e-6])
        assert rank[0] - 0.001 * len(values) <= (len(values) + 1) / 2 <= rank[1] + 1 + 0.001 * len(values)


def test_column_profile_on_all_scales(spark, base, panel):
    rows = panel.sort_values("ID")
    found = {(r["column"], r["scale"]): r for r in reports.column_profile(spark, base).collect()}
    assert len(found) == 120
    for column in ("RET_1", "RET_20", "VOLUME_3"):
        x = rows[column].astype(float)
        log = np.log(x[x > 0])
        for scale, values in (("raw", x), ("log", log), ("log_squared", log**2)):
            row, present = found[column, scale], values.dropna()
            z = (present - present.mean()) / present.std(ddof=0)
            expected = {
                "mean": present.mean(), "std": present.std(ddof=0), "min": present.min(), "max": present.max(),
                "skewness": (z**3).mean(), "kurtosis": (z**4).mean() - 3, "std_std": values.rolling(20).std().std(ddof=0),
            }
            assert [k for k, v in expected.items() if not close(row[k], v)] == [], (column, scale)


def test_feature_matrix_holds_the_features_in_order(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    feats = by_key(models.train_features(spark, base), "ID")
    matrix = by_key(reports.feature_matrix(spark, base), "ID")
    assert feats.keys() == matrix.keys()
    for key, row in matrix.items():
        values = [feats[key][name] for name in [*DEFAULT_NEW_FEATURES, *LAG_COLS]]
        assert len(row["features"]) == 97 and row["label"] == float(feats[key]["RET"])
        assert all(np.isnan(x) if v is None else close(x, float(v)) for x, v in zip(row["features"], values, strict=True))


def test_feature_correlation(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    columns = [*DEFAULT_NEW_FEATURES, *LAG_COLS, "RET"]
    feats = models.train_features(spark, base).toPandas()[columns].astype(float)
    found = {(r["column_a"], r["column_b"]): r for r in reports.feature_correlation(spark, base).collect()}
    assert list(found) == [(a, b) for n, a in enumerate(columns) for b in columns[n + 1 :]] and len(found) == 4753
    for a, b in [("RET_1", "RET"), ("MOMENTUM", "RET_2"), ("AUTO_CORR", "VOLUME_9"), ("VPT", "PVT")]:
        assert found[a, b]["n_rows"] == len(feats[[a, b]].dropna())
        assert found[a, b]["correlation"] == pytest.approx(feats[a].corr(feats[b]), abs=1e-6)
