"""Report jobs against DuckDB statements of their expected results."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelspark.plans import deliveries, models, reports

SQL_DIR = os.path.join(os.path.dirname(reports.__file__), "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))
TABLES = ["panel_train", "panel_labels", "panel_test", "panel_corrections"]


def job(name):
    for module in (reports, models, deliveries):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(x):
    """One text form per value, so nullable and plain pandas dtypes compare alike."""
    if x is None or (not isinstance(x, str) and pd.isna(x)):
        return None
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (int, np.integer)):
        return str(int(x))
    if isinstance(x, (float, np.floating)) and float(x).is_integer():
        return str(int(x))
    return str(x)


def _is_float(s):
    return s.dtype.kind == "f" or str(s.dtype).startswith("Float")


def _frame(df, floats):
    df = df.copy()
    for c in df.columns:
        if c in floats:
            df[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
        else:
            df[c] = df[c].map(_norm)
    return df


def assert_same(spark_df, duck_df):
    assert list(spark_df.columns) == list(duck_df.columns)
    assert len(spark_df) == len(duck_df)
    floats = {c for c in spark_df.columns if _is_float(spark_df[c]) or _is_float(duck_df[c])}
    a, b = _frame(spark_df, floats), _frame(duck_df, floats)
    order = list(a.columns)
    a = a.sort_values(order, na_position="last").reset_index(drop=True)
    b = b.sort_values(order, na_position="last").reset_index(drop=True)
    for c in a.columns:
        if c in floats:
            x, y = a[c].to_numpy(), b[c].to_numpy()
            same = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= 2e-6 + 1e-9 * np.abs(y))
            assert same.all(), f"{c}: {x[~same][:3]} vs {y[~same][:3]}"
        else:
            assert (a[c].values == b[c].values).all(), c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    expected = con.execute(open(os.path.join(SQL_DIR, f"{name}.sql")).read()).df()
    assert_same(job(name)(spark, base).toPandas(), expected)
