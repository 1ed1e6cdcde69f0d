"""Volume indicators computed across the lags of one row.

All are single projections; the spike detector also needs one table-wide
aggregate (its threshold), which reaches the rows as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.rowwise import EPS, div, flag, row_mean, row_sd
from panelspark.operators.joins import scalar_row
from panelspark.schema import DATE, N_LAGS, STOCK, ret, vol


def _check(window: int) -> None:
    if not 2 <= window <= N_LAGS:
        raise ValueError(f"window {window} outside 2..{N_LAGS}")


def _rel_change(d: int) -> tuple[Column, Column]:
    """(R_d - R_{d+1}, R_{d+1} + 1e-8)."""
    return F.col(ret(d)) - F.col(ret(d + 1)), F.col(ret(d + 1)) + F.lit(EPS)


def vpt(df: DataFrame, window: int = 20) -> tuple[DataFrame, list[str]]:
    """VPT = sum over d = w-1 .. 1 of V_d (R_d - R_{d+1}) / (R_{d+1} + 1e-8); any missing input gives NULL."""
    _check(window)
    total = None
    for d in range(window - 1, 0, -1):
        diff, base = _rel_change(d)
        term = div(F.col(vol(d)) * diff, base)
        total = term if total is None else total + term
    return df.withColumn("VPT", total), ["VPT"]


def pvt(df: DataFrame, window: int = 20) -> tuple[DataFrame, list[str]]:
    """PVT = sum over d = w-1 .. 1 of ((R_d - R_{d+1}) / (R_{d+1} + 1e-8)) V_d; equals VPT up to rounding."""
    _check(window)
    total = None
    for d in range(window - 1, 0, -1):
        diff, base = _rel_change(d)
        term = div(diff, base) * F.col(vol(d))
        total = term if total is None else total + term
    return df.withColumn("PVT", total), ["PVT"]


def obv(df: DataFrame, window: int = 20) -> tuple[DataFrame, list[str]]:
    """OBV = sum over d = w-1 .. 1 of V_d sign(R_d - R_{d+1}); a tie or missing return adds 0."""
    _check(window)
    total = None
    for d in range(window - 1, 0, -1):
        sign = F.coalesce(F.signum(F.col(ret(d)) - F.col(ret(d + 1))), F.lit(0.0))
        term = F.col(vol(d)) * sign
        total = term if total is None else total + term
    return df.withColumn("OBV", total), ["OBV"]


def vwap(df: DataFrame, n_days: int = 5, window: int = 20) -> tuple[DataFrame, list[str]]:
    """VWAP_i = P_i V_i / (mean(V_{i+1}..V_w) + 1e-8), P_i = prod(1 + R_d) for d = w .. i.

    Not a volume-weighted average price: a compounded price level times volume
    over the mean of older volumes. A missing return in P_i gives NULL.
    """
    if window <= n_days:
        raise ValueError(f"window ({window}) must be greater than n_days ({n_days})")
    _check(window)
    price = None
    prices = {}
    for d in range(window, 0, -1):
        step = F.lit(1.0) + F.col(ret(d))
        price = step if price is None else price * step
        if d <= n_days:
            prices[d] = price
    names = [f"VWAP_{i}" for i in range(1, n_days + 1)]
    out = {
        f"VWAP_{i}": div(
            prices[i] * F.col(vol(i)),
            row_mean([vol(j) for j in range(i + 1, window + 1)]) + F.lit(EPS),
        )
        for i in range(1, n_days + 1)
    }
    return df.withColumns(out), names


def volume_oscillator(df: DataFrame, short_window: int = 5, long_window: int = 20) -> tuple[DataFrame, list[str]]:
    """VO = 100 (s - l) / (l + 1e-8), s and l the means of V_1..short and V_1..long."""
    _check(long_window)
    s = row_mean([vol(i) for i in range(1, short_window + 1)])
    df = df.withColumns({"_s": s, "_l": row_mean([vol(i) for i in range(1, long_window + 1)])})
    value = div(F.lit(100.0) * (F.col("_s") - F.col("_l")), F.col("_l") + F.lit(EPS))
    return df.withColumn("VO", value).drop("_s", "_l"), ["VO"]


def volume_change_ratio(df: DataFrame, lag_period: int = 1) -> tuple[DataFrame, list[str]]:
    """VROC = (V_1 - V_{1+lag}) / (V_{1+lag} + 1e-8), a fraction."""
    if not 1 <= lag_period < N_LAGS:
        raise ValueError(f"lag_period {lag_period} outside 1..{N_LAGS - 1}")
    base = F.col(vol(1 + lag_period))
    return df.withColumn("VROC", div(F.col(vol(1)) - base, base + F.lit(EPS))), ["VROC"]


def avg_volume(df: DataFrame, window: int = 5) -> tuple[DataFrame, list[str]]:
    """AVG_VOLUME = mean(V_1..w)."""
    if not 1 <= window <= N_LAGS:
        raise ValueError(f"window {window} outside 1..{N_LAGS}")
    return df.withColumn("AVG_VOLUME", row_mean([vol(i) for i in range(1, window + 1)])), ["AVG_VOLUME"]


def volume_deviation(df: DataFrame, window: int = 10, results: int = 5) -> tuple[DataFrame, list[str]]:
    """VT_i = (V_i - mean(V_i..V_w)) / s over a range that shrinks as i grows.

    s is 1 when two or more values are present and all are equal, otherwise the
    sample sd; NULL when V_i is missing or fewer than two values are present.
    """
    if window < results:
        raise ValueError(f"window ({window}) must be at least results ({results})")
    if window > N_LAGS:
        raise ValueError(f"window {window} beyond {N_LAGS} lags")
    names = []
    for i in range(1, results + 1):
        rng = [vol(j) for j in range(i, window + 1)]
        m, n = f"_m{i}", f"_n{i}"
        present = [F.col(c).isNotNull().cast("int") for c in rng]
        count = present[0]
        for p in present[1:]:
            count = count + p
        df = df.withColumns({m: row_mean(rng), n: count})
        if len(rng) == 1:
            constant = F.lit(True)
            sd = F.lit(None).cast("double")
        else:
            constant = F.least(*[F.col(c) for c in rng]) == F.greatest(*[F.col(c) for c in rng])
            sd = row_sd(rng, m)
        scale = F.when(F.col(n) >= 2, F.when(constant, F.lit(1.0)).otherwise(sd))
        name = f"VT_{i}"
        df = df.withColumn(name, div(F.col(vol(i)) - F.col(m), scale)).drop(m, n)
        names.append(name)
    return df, names


def _baseline(i: int, window: int, include_keys: bool) -> Column:
    keys = [STOCK, DATE] if include_keys else []
    return row_mean([*keys, *(vol(j) for j in range(i, window + 1))])


def spike_ratios(df: DataFrame, window: int = 10, results: int = 5, include_keys: bool = False) -> DataFrame:
    """SPIKE_RATIO_i = V_i / mean(V_i..V_w), no epsilon; a zero mean gives NULL."""
    if window < results or window > N_LAGS:
        raise ValueError(f"need results ({results}) <= window ({window}) <= {N_LAGS}")
    return df.withColumns(
        {
            f"SPIKE_RATIO_{i}": div(F.col(vol(i)), _baseline(i, window, include_keys))
            for i in range(1, results + 1)
        }
    )


def spike_threshold(df_with_ratios: DataFrame) -> float | None:
    """Table-wide threshold: mean plus sample sd of the non-NULL SPIKE_RATIO_1."""
    agg = df_with_ratios.agg(
        (F.avg("SPIKE_RATIO_1") + F.stddev_samp("SPIKE_RATIO_1")).alias("t")
    )
    return scalar_row(agg)["t"]


def volume_spike_detection(
    df: DataFrame, window: int = 10, threshold: float | None = None, results: int = 5,
    include_keys: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Spike ratios and 0/1 flags ``SPIKE_DETECTED_i = |ratio| > t``.

    Without a given ``threshold`` (``None``; 0 is a valid threshold) t is the
    table-wide mean plus sample sd of ``SPIKE_RATIO_1``, reused for every i.
    """
    df = spike_ratios(df, window, results, include_keys)
    t = spike_threshold(df) if threshold is None else float(threshold)
    t_col = F.lit(t).cast("double")
    df = df.withColumns(
        {f"SPIKE_DETECTED_{i}": flag(F.abs(F.col(f"SPIKE_RATIO_{i}")) > t_col) for i in range(1, results + 1)}
    )
    names = [f"SPIKE_RATIO_{i}" for i in range(1, results + 1)] + [
        f"SPIKE_DETECTED_{i}" for i in range(1, results + 1)
    ]
    return df, names


def relative_volume(
    df: DataFrame, window: int = 20, results: int = 5, include_keys: bool = False
) -> tuple[DataFrame, list[str]]:
    """RELATIVE_VOLUME_i = V_i / mean(V_i..V_w), no epsilon.

    ``include_keys=True`` reproduces the published baseline that averages the
    STOCK and DATE ids in with the volumes.
    """
    if window < results or window > N_LAGS:
        raise ValueError(f"need results ({results}) <= window ({window}) <= {N_LAGS}")
    names = [f"RELATIVE_VOLUME_{i}" for i in range(1, results + 1)]
    return df.withColumns(
        {n: div(F.col(vol(i)), _baseline(i, window, include_keys)) for i, n in enumerate(names, 1)}
    ), names
