"""Report jobs over a folder of panel tables.

Each job takes a SparkSession and the folder that holds ``panel_train``,
``panel_labels``, ``panel_test`` and ``panel_corrections`` (Parquet) and returns
a lazy DataFrame. Doubles in the reports are rounded to six decimals (MFI, whose
formula has a pole, to two) so that equivalent evaluation orders agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.report import round_doubles
from panelspark.operators import audits, groups, profile, returns, volume, windows
from panelspark.operators.clean import drop_all_missing, impute_group_median, impute_median, restore_lags
from panelspark.operators.correlation import pairwise_correlation
from panelspark.operators.joins import attach_features as attach_feature_table
from panelspark.operators.joins import attach_labels as attach_label_column
from panelspark.operators.medians import approx_medians
from panelspark.plans.features import (
    DEFAULT_NEW_FEATURES,
    INDICATORS,
    feature_matrix as build_feature_matrix,
    feature_names,
    indicator_pipeline,
)
from panelspark.plans.models import train_features
from panelspark.schema import DATE, ID, LABEL, LAG_COLS, RET_COLS, SECTOR, STOCK
from panelspark.sources.panel import (
    LABELS,
    TEST,
    TRAIN,
    load_labels,
    load_panel,
    read_table,
)


def _rows(spark: SparkSession, base: str, per_stock: bool = False, name: str = TRAIN) -> DataFrame:
    return load_panel(spark, base, name, STOCK if per_stock else None)


def _indicator(spark, base, op, per_stock=False, digits=None, **kw) -> DataFrame:
    df, names = op(_rows(spark, base, per_stock), **kw)
    return round_doubles(df.select(ID, *names), overrides=digits)


# Row-local return indicators.

def rolling_sharpe(spark: SparkSession, base: str) -> DataFrame:
    """Sharpe-like ratio of the five latest returns, per row."""
    return _indicator(spark, base, returns.rolling_sharpe)


def rsi(spark: SparkSession, base: str) -> DataFrame:
    """Relative-strength index with the signed average loss (unbounded)."""
    return _indicator(spark, base, returns.rsi)


def rsi_absolute_loss(spark: SparkSession, base: str) -> DataFrame:
    """Relative-strength index with the absolute average loss (0 to 100)."""
    return _indicator(spark, base, returns.rsi, absolute_loss=True)


def roc(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, returns.roc)


def momentum(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, returns.momentum)


def stochastic_oscillator(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, returns.stochastic_oscillator)


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, returns.bollinger_bands)


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, returns.cumulative_return)


# Row-local volume indicators.

def vpt(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.vpt)


def obv(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.obv)


def vwap(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.vwap)


def volume_oscillator(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.volume_oscillator)


def volume_change_ratio(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.volume_change_ratio)


def pvt(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.pvt)


def avg_volume(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.avg_volume)


def volume_deviation(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.volume_deviation)


def volume_spike_detection(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.volume_spike_detection)


def relative_volume(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, volume.relative_volume)


def relative_volume_with_keys(spark: SparkSession, base: str) -> DataFrame:
    """Relative volume whose baseline also averages the STOCK and DATE ids, as first published."""
    return _indicator(spark, base, volume.relative_volume, include_keys=True)


# Indicators down each stock's history.

def autocorrelation(spark: SparkSession, base: str) -> DataFrame:
    """One row per stock: lag-one autocorrelation of returns (RET_1 against RET_2)."""
    return round_doubles(groups.autocorrelation_table(_rows(spark, base, True)))


def stock_ema(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.stock_ema, per_stock=True)


def macd(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.macd, per_stock=True)


def macd_volume(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.macd_volume, per_stock=True)


def macd_table_order(spark: SparkSession, base: str) -> DataFrame:
    """MACD with averages run over the whole table in ID order, as first published."""
    return _indicator(spark, base, windows.macd_table_order)


def golden_cross(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.golden_cross, per_stock=True)


def mfi(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.mfi, per_stock=True, digits={"MFI": 2})


def adl(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.adl, per_stock=True)


def atr(spark: SparkSession, base: str) -> DataFrame:
    return _indicator(spark, base, windows.atr, per_stock=True)


def indicator_features(spark: SparkSession, base: str) -> DataFrame:
    """All 24 indicators with default parameters: 47 columns per panel row."""
    df, names = indicator_pipeline(_rows(spark, base, True), list(INDICATORS), strict=True)
    return round_doubles(df.select(ID, *names), overrides={"MFI": 2})


# Cleaning.

def drop_all_missing_returns(spark: SparkSession, base: str) -> DataFrame:
    """Rows with at least one return; ``drop_all_missing_rejects`` lists the others."""
    kept, _ = drop_all_missing(_rows(spark, base))
    return kept.select(ID, STOCK, DATE)


def drop_all_missing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The side output: rows whose 20 returns are all missing."""
    _, rejected = drop_all_missing(_rows(spark, base))
    return rejected.select(ID, STOCK, DATE)


def impute_lag_medians(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty rows with every missing lag filled by its column's exact median."""
    kept, _ = drop_all_missing(_rows(spark, base))
    return round_doubles(impute_median(kept).select(ID, *LAG_COLS))


def impute_stock_sector_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing lags filled by the stock's exact median, else the sector's."""
    filled = impute_group_median(_rows(spark, base, True))
    return round_doubles(filled.select(ID, *LAG_COLS))


def restore_lags_from_history(spark: SparkSession, base: str) -> DataFrame:
    """Missing lags filled with what the stock's other rows deliver for the same trading days."""
    return restore_lags(load_panel(spark, base, TRAIN), clustered=True).select(ID, *LAG_COLS, "n_restored")


# Cross-sectional features.

def sector_date_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    df, names = groups.conditional(_rows(spark, base))
    return round_doubles(df.select(ID, *names))


def sector_volatility(spark: SparkSession, base: str) -> DataFrame:
    df, names = groups.volatility(_rows(spark, base))
    return round_doubles(df.select(ID, *[F.col(f"`{n}`") for n in names]))


def group_features(spark: SparkSession, base: str) -> DataFrame:
    """Sector-day features of train and test, each table from its own rows."""
    out = []
    for split, name in (("train", TRAIN), ("test", TEST)):
        df = _rows(spark, base, name=name)
        table, names = groups.sector_day_table(df)
        joined = groups.attach_group_table(df, table)
        out.append(joined.select(ID, F.lit(split).alias("split"), *[F.col(f"`{n}`") for n in names]))
    return round_doubles(out[0].unionByName(out[1]))


# Joins.

def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each training row with its label by ID (NULL where none exists)."""
    df = attach_label_column(_rows(spark, base), load_labels(spark, base), "left")
    return df.select(ID, STOCK, DATE, LABEL)


def attach_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-stock autocorrelation and per-sector-day mean return joined onto each row."""
    df = _rows(spark, base, True)
    per_stock = groups.autocorrelation_table(df)
    per_day, _ = groups.conditional_table(df, shifts=1, statistics="mean")
    out = attach_feature_table(df, per_stock, [STOCK])
    out = attach_feature_table(out, per_day, [SECTOR, DATE])
    return round_doubles(out.select(ID, "AUTO_CORR", "RET_1_SECTOR_DATE_MEAN"))


# Audits.

def panel_key_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.panel_key_audit(read_table(spark, base, TRAIN))


def label_join_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.label_join_audit(
        read_table(spark, base, TRAIN).select(ID), read_table(spark, base, LABELS).select(ID)
    )


def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, TRAIN).dropDuplicates([ID])
    return round_doubles(profile.missing_value_report(raw))


def stock_history_coverage(spark: SparkSession, base: str) -> DataFrame:
    return audits.stock_history_coverage(_rows(spark, base, True))


# Profiles.

def class_balance(spark: SparkSession, base: str) -> DataFrame:
    labeled = attach_label_column(_rows(spark, base), load_labels(spark, base), "inner")
    kept, _ = drop_all_missing(labeled)
    return round_doubles(profile.class_balance(kept).select(LABEL, "n", "pct"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return round_doubles(profile.column_profile(_rows(spark, base), LAG_COLS))


def std_of_rolling_std(spark: SparkSession, base: str) -> DataFrame:
    return round_doubles(profile.std_of_rolling_std(_rows(spark, base)))


def feature_profile_after_build(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every RET- or VOLUME-named column of the finished training features."""
    feats = train_features(spark, base).withColumn(LABEL, F.col(LABEL).cast("int"))
    return round_doubles(profile.column_profile(feats))


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each pair among the model inputs and the label, over the training features."""
    return pairwise_correlation(train_features(spark, base), [*feature_names(DEFAULT_NEW_FEATURES), LABEL])


def approx_lag_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median (rank error at most 0.001 n) and exact count of each lag column."""
    med = approx_medians(_rows(spark, base), LAG_COLS, accuracy=10000)
    keys = spark.createDataFrame([(c,) for c in LAG_COLS], "column string")
    med = keys.join(med, "column", "left")
    return med.select("column", "approx_median", F.coalesce("n", F.lit(0)).alias("n_present"))


def approx_sector_date_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate cross-sectional median of RET_1 per (SECTOR, DATE), rank error under 0.01 n + 1."""
    df = _rows(spark, base).where(F.col(SECTOR).isNotNull())
    grp = df.groupBy(SECTOR, DATE).agg(
        F.percentile_approx(RET_COLS[0], 0.5, 1000).alias("approx_median"),
        F.count(RET_COLS[0]).alias("n"),
    )
    return grp


# Model inputs and event lists.

def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    """ID, the 97-double feature array and the 0/1 label of each training row.

    The training feature table is built once per input and saved in the shared
    folder; the model jobs read the same table.
    """
    return build_feature_matrix(train_features(spark, base), DEFAULT_NEW_FEATURES)


def momentum_above_sector_mean(spark: SparkSession, base: str) -> DataFrame:
    """Per day, stocks whose 14-day momentum beats their sector's mean latest return."""
    kept, _ = drop_all_missing(_rows(spark, base))
    filled = impute_median(kept, RET_COLS[:14])
    df, _ = returns.momentum(filled)
    df, _ = groups.conditional(df, shifts=1, statistics="mean")
    df = df.where(F.col("MOMENTUM") > F.col("RET_1_SECTOR_DATE_MEAN"))
    return round_doubles(df.select(ID, STOCK, DATE, SECTOR, "MOMENTUM", "RET_1_SECTOR_DATE_MEAN"))


def golden_cross_events(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a stock's short return average crossed above its long one."""
    df, _ = windows.golden_cross(_rows(spark, base, True))
    w = windows.Window.partitionBy(STOCK).orderBy(DATE, ID)
    before = F.sum(F.col("GOLDEN_CROSS").cast("long")).over(w.rowsBetween(windows.Window.unboundedPreceding, -1))
    df = df.withColumn("n_before", F.coalesce(before, F.lit(0)))
    return df.where("GOLDEN_CROSS").select(ID, STOCK, DATE, SECTOR, "n_before")


def volume_spike_events(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose latest volume is a spike, with the count of spikes in their sector that day."""
    df, _ = volume.volume_spike_detection(_rows(spark, base), results=1)
    spikes = df.where(F.col("SPIKE_DETECTED_1") == 1)
    per_day = spikes.where(F.col(SECTOR).isNotNull()).groupBy(SECTOR, DATE).agg(
        F.count(F.lit(1)).alias("sector_spikes")
    )
    out = groups.attach_group_table(spikes, per_day)
    out = out.withColumn("sector_spikes", F.coalesce("sector_spikes", F.lit(1)))
    return round_doubles(out.select(ID, STOCK, DATE, SECTOR, "SPIKE_RATIO_1", "sector_spikes"))
