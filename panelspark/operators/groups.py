"""Per-stock and cross-sectional (sector, day) aggregates.

Cross-sectional statistics are computed with ``groupBy`` (partial aggregation
before the shuffle) and joined back, rather than with a window over
(SECTOR, DATE): such a group holds every stock of a sector on a day and grows
with the panel, while the aggregate has one row per (sector, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.rowwise import row_mean, row_sd
from panelspark.operators.joins import join_small
from panelspark.operators.medians import exact_medians_wide
from panelspark.schema import DATE, ID, SECTOR, STOCK, ret


def autocorrelation_expr(x: str = "RET_1", y: str = "RET_2", over: Window | None = None) -> Column:
    """Pearson correlation of x and y over rows where both are present.

    0 when either column is constant over those rows (also for a single row),
    NULL when there is no such row. Built from ``regr_*`` sums, which stay
    defined on constant input.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()

    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    n = agg(F.regr_count(F.col(y), F.col(x)))
    constant = (agg(F.min(xs)) == agg(F.max(xs))) | (agg(F.min(ys)) == agg(F.max(ys)))
    sxy = agg(F.regr_sxy(F.col(y), F.col(x)))
    sxx = agg(F.regr_sxx(F.col(y), F.col(x)))
    syy = agg(F.regr_syy(F.col(y), F.col(x)))
    corr = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(n > 0, F.when(constant, F.lit(0.0)).otherwise(corr))


def autocorrelation_table(df: DataFrame) -> DataFrame:
    """One row per STOCK with AUTO_CORR, the lag-one autocorrelation of returns."""
    return df.groupBy(STOCK).agg(autocorrelation_expr().alias("AUTO_CORR"))


def autocorrelation(df: DataFrame, so_far: bool = False) -> tuple[DataFrame, list[str]]:
    """AUTO_CORR on every row of the stock (a window over the stock; no join), or over its rows up to the row's DATE."""
    # The whole stock, but in the order of the other indicators, so that they share one sort.
    w = Window.partitionBy(STOCK).orderBy(DATE, ID).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if so_far:
        w = Window.partitionBy(STOCK).orderBy(DATE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("AUTO_CORR", autocorrelation_expr(over=w)), ["AUTO_CORR"]


# Aggregations accepted by ``conditional`` and how each is computed.
_STATS = {
    "mean": lambda c: F.avg(c),
    "sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0)),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "std": lambda c: F.stddev_samp(c),
    "var": lambda c: F.var_samp(c),
    "count": lambda c: F.count(c).cast("double"),
    "size": lambda c: F.count(F.lit(1)).cast("double"),
    "prod": lambda c: F.coalesce(F.product(c), F.lit(1.0)),
    "nunique": lambda c: F.countDistinct(c).cast("double"),
}
SUPPORTED_STATISTICS = sorted([*_STATS, "median"])


def _aslist(x) -> list:
    return [x] if isinstance(x, (str, int)) else list(x)


def conditional_table(
    df: DataFrame, shifts=(1, 2, 3, 4), statistics=("mean", "sum"),
    keys=(SECTOR, DATE), target: str = "RET",
) -> tuple[DataFrame, list[str]]:
    """Group statistics of ``{target}_{shift}`` per group of ``keys``, one row per group.

    Rows with a NULL key form no group. Names follow ``{target}_{shift}_{keys}_{STAT}``.
    """
    shifts, statistics, keys = _aslist(shifts), _aslist(statistics), _aslist(keys)
    unknown = [s for s in statistics if s not in SUPPORTED_STATISTICS]
    if unknown:
        raise ValueError(f"unknown statistics {unknown}; supported: {SUPPORTED_STATISTICS}")
    src = df.where(_all_not_null(keys))
    suffix = "_".join(keys)
    names, aggs, medians = [], [], []
    for s in shifts:
        col = f"{target}_{s}"
        for stat in statistics:
            name = f"{col}_{suffix}_{stat.upper()}"
            names.append(name)
            if stat == "median":
                medians.append((col, name))
            else:
                aggs.append(_STATS[stat](F.col(col)).alias(name))
    table = src.groupBy(*keys).agg(*aggs) if aggs else src.select(*keys).distinct()
    if medians:
        med = exact_medians_wide(src, sorted({c for c, _ in medians}), keys)
        med = med.select(*keys, *[F.col(c).alias(n) for c, n in medians])
        table = table.join(med, keys, "left")
    return table.select(*keys, *names), names


def _all_not_null(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def volatility_table(df: DataFrame, periods=(2,), targets=("RET", "VOLUME"), keys=(SECTOR, DATE)) -> tuple[DataFrame, list[str]]:
    """Per group, the sample sd across lags 1..n (n = 5 x period) of the group's lag means."""
    periods, targets, keys = _aslist(periods), _aslist(targets), _aslist(keys)
    for p in periods:
        if not 1 <= 5 * p <= 20:
            raise ValueError(f"period {p} needs {5 * p} lags; at most 20 exist")
    n_max = 5 * max(periods)
    src = df.where(_all_not_null(keys))
    means = src.groupBy(*keys).agg(
        *[F.avg(f"{t}_{i}").alias(f"_m_{t}_{i}") for t in targets for i in range(1, n_max + 1)]
    )
    # Stage each row mean in its own column so the deviations reference it once
    # instead of inlining the whole mean into every squared term.
    staged_means = {
        f"_mean_{t}_{5 * p}": row_mean([f"_m_{t}_{i}" for i in range(1, 5 * p + 1)])
        for p in periods for t in targets
    }
    staged = means.select("*", *[v.alias(k) for k, v in staged_means.items()])
    names, out = [], {}
    for p in periods:
        n = 5 * p
        for t in targets:
            name = f"{n}_day_mean_{t}_VOLATILITY"
            names.append(name)
            out[name] = row_sd([f"_m_{t}_{i}" for i in range(1, n + 1)], f"_mean_{t}_{n}")
    return staged.select(*keys, *[v.alias(k) for k, v in out.items()]), names


def sector_day_table(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Default (SECTOR, DATE) features: lag 1-4 means and sums, and 10-lag volatility."""
    cond, cnames = conditional_table(df)
    vola, vnames = volatility_table(df)
    return cond.join(vola, [SECTOR, DATE], "full"), cnames + vnames


def attach_group_table(df: DataFrame, table: DataFrame, keys=(SECTOR, DATE)) -> DataFrame:
    """Left-join a per-group table; rows with a NULL key get NULL."""
    return join_small(df, table, list(keys), "left")


def conditional(df: DataFrame, **kw) -> tuple[DataFrame, list[str]]:
    table, names = conditional_table(df, **kw)
    return attach_group_table(df, table, kw.get("keys", (SECTOR, DATE))), names


def volatility(df: DataFrame, **kw) -> tuple[DataFrame, list[str]]:
    table, names = volatility_table(df, **kw)
    return attach_group_table(df, table, kw.get("keys", (SECTOR, DATE))), names
