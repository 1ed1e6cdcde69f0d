"""Return indicators computed across the 20 return lags of one row.

Each is a single projection: no shuffle, no Python. Formulas keep the panel's
conventions: lag 1 is the newest, missing lags are skipped by row means, and a
division by zero gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.rowwise import EPS, div, row_max, row_mean, row_min, row_sd
from panelspark.schema import N_LAGS, ret


def _check_window(window: int, lo: int = 1, hi: int = N_LAGS) -> None:
    if not lo <= window <= hi:
        raise ValueError(f"window {window} outside {lo}..{hi}")


def rolling_sharpe(df: DataFrame, window: int = 5) -> tuple[DataFrame, list[str]]:
    """ROLLING_SHARPE = mean(R_1..w) / (sd(R_1..w) + 1e-8); no risk-free rate."""
    _check_window(window)
    cols = [ret(i) for i in range(1, window + 1)]
    df = df.withColumn("_m", row_mean(cols))
    df = df.withColumn("ROLLING_SHARPE", div(F.col("_m"), row_sd(cols, "_m") + F.lit(EPS)))
    return df.drop("_m"), ["ROLLING_SHARPE"]


def rsi(df: DataFrame, window: int = 14, absolute_loss: bool = False) -> tuple[DataFrame, list[str]]:
    """Relative-strength index over R_1..w; missing lags count as 0.

    By default the average loss keeps its negative sign, so RSI is unbounded (the
    feature as originally defined); ``absolute_loss=True`` gives the bounded form.
    """
    _check_window(window)
    cols = [F.coalesce(F.col(ret(i)), F.lit(0.0)) for i in range(1, window + 1)]
    gain = sum_cols([F.greatest(c, F.lit(0.0)) for c in cols]) / F.lit(float(window))
    loss = sum_cols([F.least(c, F.lit(0.0)) for c in cols]) / F.lit(float(window))
    if absolute_loss:
        loss = F.abs(loss)
    rs = div(gain, loss + F.lit(EPS))
    value = F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + rs + F.lit(EPS))
    return df.withColumn("RSI", value), ["RSI"]


def sum_cols(cols):
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def roc(df: DataFrame, window: int = 14) -> tuple[DataFrame, list[str]]:
    """ROC = 100 (R_1 - m) / (m + 1e-8) with m = mean(R_2..w)."""
    _check_window(window, 2)
    m = row_mean([ret(i) for i in range(2, window + 1)])
    df = df.withColumn("_m", m)
    value = div(F.lit(100.0) * (F.col(ret(1)) - F.col("_m")), F.col("_m") + F.lit(EPS))
    return df.withColumn("ROC", value).drop("_m"), ["ROC"]


def momentum(df: DataFrame, window: int = 14) -> tuple[DataFrame, list[str]]:
    """MOMENTUM = mean(R_1..w)."""
    _check_window(window)
    return df.withColumn("MOMENTUM", row_mean([ret(i) for i in range(1, window + 1)])), ["MOMENTUM"]


def stochastic_oscillator(df: DataFrame, window: int = 14) -> tuple[DataFrame, list[str]]:
    """SO = 100 (R_1 - lo) / (hi - lo + 1e-8) over the range R_2..R_{w+1} (R_1 excluded)."""
    _check_window(window, 1, N_LAGS - 1)
    rng = [ret(i) for i in range(2, window + 2)]
    lo, hi = row_min(rng), row_max(rng)
    value = div(F.lit(100.0) * (F.col(ret(1)) - lo), hi - lo + F.lit(EPS))
    return df.withColumn("SO", value), ["SO"]


def bollinger_bands(df: DataFrame, n: int = 20, K: float = 2) -> tuple[DataFrame, list[str]]:
    """UPPER_BAND, LOWER_BAND = mean(R_1..n) +- K sd(R_1..n); DISTANCE_BAND = upper - lower."""
    _check_window(n)
    cols = [ret(i) for i in range(1, n + 1)]
    df = df.withColumn("_m", row_mean(cols))
    df = df.withColumn("_s", row_sd(cols, "_m"))
    k = F.lit(float(K))
    df = df.withColumns(
        {
            "UPPER_BAND": F.col("_m") + k * F.col("_s"),
            "LOWER_BAND": F.col("_m") - k * F.col("_s"),
        }
    )
    df = df.withColumn("DISTANCE_BAND", F.col("UPPER_BAND") - F.col("LOWER_BAND"))
    return df.drop("_m", "_s"), ["UPPER_BAND", "LOWER_BAND", "DISTANCE_BAND"]


def cumulative_return(df: DataFrame, n: int = 5) -> tuple[DataFrame, list[str]]:
    """CUMMULATIVE_RETURN (name as published) = prod(1 + R_i) - 1 over present R_1..R_n."""
    _check_window(n)
    prod = F.lit(1.0)
    for i in range(1, n + 1):
        prod = prod * (F.lit(1.0) + F.coalesce(F.col(ret(i)), F.lit(0.0)))
    return df.withColumn("CUMMULATIVE_RETURN", prod - F.lit(1.0)), ["CUMMULATIVE_RETURN"]
