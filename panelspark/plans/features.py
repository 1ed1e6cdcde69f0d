"""Feature pipelines: indicators by name, group features, and the model-ready tables.

The pipelines build one lazy plan per table. Row-local indicators are plain
projections, the per-stock indicators share one shuffle by STOCK, and the
(SECTOR, DATE) features are a small aggregate joined back by broadcast.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators import groups, returns, volume, windows
from panelspark.operators.clean import column_medians, drop_all_missing, impute_median
from panelspark.operators.joins import attach_labels, join_small
from panelspark.schema import DATE, ID, LABEL, LAG_COLS, NON_FEATURE_COLS, SECTOR
from panelspark.session import materialize

# Indicator registry in its default order. Each step maps a DataFrame to
# (DataFrame with new columns, names of the new columns).
INDICATORS: dict[str, Callable[[DataFrame], tuple[DataFrame, list[str]]]] = {
    "autocorrelation": groups.autocorrelation,
    "rolling_sharpe": returns.rolling_sharpe,
    "rsi": returns.rsi,
    "roc": returns.roc,
    "momentum": returns.momentum,
    "stochastic_oscillator": returns.stochastic_oscillator,
    "macd": windows.macd,
    "golden_cross": windows.golden_cross,
    "bollinger_bands": returns.bollinger_bands,
    "cumsum": returns.cumulative_return,
    "mfi": windows.mfi,
    "adl": windows.adl,
    "atr": windows.atr,
    "vpt": volume.vpt,
    "obv": volume.obv,
    "vwap": volume.vwap,
    "volume_oscillator": volume.volume_oscillator,
    "macd_volume": windows.macd_volume,
    "volume_change_ratio": volume.volume_change_ratio,
    "pvt": volume.pvt,
    "avg_volume": volume.avg_volume,
    "volume_deviation": volume.volume_deviation,
    "volume_spike_detection": volume.volume_spike_detection,
    "relative_volume": volume.relative_volume,
}

GROUP_FEATURES = ("conditional", "volatility")

# Names of the 57 engineered columns of the default build, in order: 47 from
# the indicators, 8 sector-day lag statistics, 2 sector-day volatilities.
DEFAULT_NEW_FEATURES = (
    ["AUTO_CORR", "ROLLING_SHARPE", "RSI", "ROC", "MOMENTUM", "SO", "MACD", "GOLDEN_CROSS",
     "UPPER_BAND", "LOWER_BAND", "DISTANCE_BAND", "CUMMULATIVE_RETURN", "MFI", "ADL", "ATR",
     "VPT", "OBV"]
    + [f"VWAP_{i}" for i in range(1, 6)]
    + ["VO", "MACD_VOLUME", "VROC", "PVT", "AVG_VOLUME"]
    + [f"VT_{i}" for i in range(1, 6)]
    + [f"SPIKE_RATIO_{i}" for i in range(1, 6)]
    + [f"SPIKE_DETECTED_{i}" for i in range(1, 6)]
    + [f"RELATIVE_VOLUME_{i}" for i in range(1, 6)]
    + [f"RET_{s}_SECTOR_DATE_{stat}" for s in range(1, 5) for stat in ("MEAN", "SUM")]
    + ["10_day_mean_RET_VOLATILITY", "10_day_mean_VOLUME_VOLATILITY"]
)


class UnknownNameError(ValueError):
    """A feature or learner name that no registry knows."""


def _resolve(selected, registry, what: str, strict: bool) -> list[str]:
    if selected == "all":
        return list(registry)
    names = [selected] if isinstance(selected, str) else list(selected)
    unknown = [n for n in names if n not in registry]
    if unknown:
        msg = f"unknown {what} {unknown}; known: {list(registry)}"
        if strict:
            raise UnknownNameError(msg)
        warnings.warn(msg, stacklevel=3)
    return [n for n in names if n in registry]


def indicator_pipeline(
    df: DataFrame, selected_features="all", strict: bool = False, options: dict[str, dict] | None = None
) -> tuple[DataFrame, list[str]]:
    """Apply indicators by name, in the order given, with default parameters but for those in ``options``.

    Unknown names are reported: a warning, or an error with ``strict``.
    Returns the widened table and the names of the new columns.
    """
    names: list[str] = []
    for name in _resolve(selected_features, INDICATORS, "indicators", strict):
        df, new = INDICATORS[name](df, **(options or {}).get(name, {}))
        names += new
    return df, names


def group_feature_pipeline(
    train: DataFrame, test: DataFrame | None = None, selected_features="all", strict: bool = False
) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """Sector-by-date lag statistics and volatility, each table from its own rows."""
    chosen = _resolve(selected_features, {n: None for n in GROUP_FEATURES}, "group features", strict)

    def build(df: DataFrame) -> tuple[DataFrame, list[str]]:
        tables, names = [], []
        if "conditional" in chosen:
            t, n = groups.conditional_table(df)
            tables.append(t)
            names += n
        if "volatility" in chosen:
            t, n = groups.volatility_table(df)
            tables.append(t)
            names += n
        if not tables:
            return df, []
        table = tables[0]
        for t in tables[1:]:
            table = table.join(t, [SECTOR, DATE], "full")
        return join_small(df, table, [SECTOR, DATE], "left"), names

    train, names = build(train)
    if test is not None:
        test, _ = build(test)
    return train, test, names


def feature_pipeline(
    train: DataFrame, test: DataFrame | None = None,
    return_volume_features="all", statistical_features="all",
) -> tuple[DataFrame, DataFrame | None, list[str]]:
    """Indicators on each table, then the group features; returns (train, test, names)."""
    train, names = indicator_pipeline(train, return_volume_features)
    if test is not None:
        test, _ = indicator_pipeline(test, return_volume_features)
    train, test, gnames = group_feature_pipeline(train, test, statistical_features)
    return train, test, names + gnames


def feature_names(new_features: list[str]) -> list[str]:
    """Model inputs: the new feature columns followed by the 40 raw lags."""
    return list(new_features) + [c for c in LAG_COLS if c not in NON_FEATURE_COLS]


def clean_training_rows(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Labeled training rows with at least one return present."""
    labeled = attach_labels(panel, labels, "inner")
    kept, _ = drop_all_missing(labeled)
    return kept


def train_feature_build(panel: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str], DataFrame]:
    """Training features: labels by ID, empty rows dropped, lags filled with their medians, all features.

    Returns the feature table (one row per labeled, non-empty ID), the feature
    names, and the one-row table of training medians (reused for streamed rows).
    """
    kept = clean_training_rows(panel, labels)
    medians = column_medians(kept)
    filled = materialize(impute_median(kept, LAG_COLS, medians), "filled")
    feats, names = indicator_pipeline(filled)
    # Written before the group features join on, which keeps the plan of 105 columns small.
    feats, _, more = group_feature_pipeline(materialize(feats, "indicators"))
    return feats, names + more, medians


def test_feature_build(panel: DataFrame, medians: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Test features: every row is kept (all-missing rows too) and filled with the test
    table's own medians unless ``medians`` is given, then all features."""
    filled = materialize(impute_median(panel, LAG_COLS, medians), "filled")
    feats, names = indicator_pipeline(filled)
    # Written before the group features join on, which keeps the plan of 105 columns small.
    feats, _, more = group_feature_pipeline(materialize(feats, "indicators"))
    return feats, names + more


def dated_feature_build(panel: DataFrame, medians: DataFrame, spike_threshold: float | None) -> tuple[DataFrame, list[str]]:
    """As ``test_feature_build``, but no feature of a row depends on rows of a later DATE.

    Missing lags are filled with the given ``medians`` and volume spikes are cut at the
    given threshold, both from the training rows. Adding later rows changes nothing.
    """
    filled = materialize(impute_median(panel, LAG_COLS, medians), "filled")
    options = {name: {"so_far": True} for name in ("autocorrelation", "mfi", "adl", "atr")}
    options["volume_spike_detection"] = {"threshold": float("inf") if spike_threshold is None else spike_threshold}
    feats, names = indicator_pipeline(filled, options=options)
    feats, _, more = group_feature_pipeline(materialize(feats, "indicators"))
    return feats, names + more


def feature_matrix(feats: DataFrame, names: list[str], vector: bool = False) -> DataFrame:
    """``ID``, a 97-double ``features`` array (NaN for missing) and a 0/1 ``label``.

    GOLDEN_CROSS becomes 1 or 0. With ``vector`` the features are an MLlib vector.
    """
    cols = [F.coalesce(F.col(f"`{n}`").cast("double"), F.lit(float("nan"))) for n in feature_names(names)]
    arr = F.array(*cols)
    out = [F.col(ID), (array_to_vector(arr) if vector else arr).alias("features")]
    if LABEL in feats.columns:
        out.append(F.when(F.col(LABEL), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))
    return feats.select(*out)


__all__ = [
    "DEFAULT_NEW_FEATURES",
    "INDICATORS",
    "UnknownNameError",
    "clean_training_rows",
    "dated_feature_build",
    "feature_matrix",
    "feature_names",
    "feature_pipeline",
    "group_feature_pipeline",
    "indicator_pipeline",
    "test_feature_build",
    "train_feature_build",
]
