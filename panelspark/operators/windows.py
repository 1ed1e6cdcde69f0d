"""Indicators that run down each stock's history, ordered by DATE then ID.

All of them use windows partitioned by ``STOCK``, so they share one shuffle.
A stock's history holds at most one row per trading day, so each window
partition is bounded by the date span whatever the size of the panel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.rowwise import EPS, div, row_mean
from panelspark.operators.joins import join_small
from panelspark.operators.medians import exact_medians_wide
from panelspark.operators.sequence import BUCKET_ROWS, with_chunks, with_positions
from panelspark.schema import DATE, ID, SECTOR, STOCK, ret, vol
from panelspark.session import materialize

STOCK_ORDER = [DATE, ID]


def ema_horizon(span: float, tol: float = 1e-17) -> int:
    """Number of earlier values whose weight in the EMA still exceeds ``tol``."""
    a = 2.0 / (span + 1.0)
    if a >= 1.0:
        return 0
    return int(math.ceil(math.log(tol) / math.log(1.0 - a)))


#: How many partial averages one step puts together.
JOINED = 8


def ema(
    df: DataFrame, x: Column | str, span: float, out: str,
    partition_by: list[str] = (STOCK,), order_by: list[str] = tuple(STOCK_ORDER),
) -> DataFrame:
    """Exponential moving average ``e = (1 - a) e_prev + a x`` with ``a = 2 / (span + 1)``; see ``emas``."""
    return emas(df, {out: (x, span)}, partition_by, order_by)


def emas(
    df: DataFrame, averages: dict[str, tuple[Column | str, float]],
    partition_by: list[str] = (STOCK,), order_by: list[str] = tuple(STOCK_ORDER),
) -> DataFrame:
    """Exponential moving averages ``{out: (x, span)}``, side by side.

    The first present value starts an average; a missing x does not enter and
    the row carries the latest earlier average (NULL before the first value).
    Older values decay geometrically, so an average needs the last ``ema_horizon(span)``
    values only. The first step weighs the last 8 present values of each row, the next
    puts 8 such sums together, and so on: a row costs a few look-backs, not a pass over
    its history, and all steps share one sort.
    """
    over = f"OVER (PARTITION BY {', '.join(f'`{c}`' for c in partition_by)} ORDER BY {', '.join(f'`{c}`' for c in order_by)})"

    def back(column: str, n: int) -> Column:
        """The n-th present value before this row's."""
        return F.expr(f"lag(`{column}`, {n}) IGNORE NULLS {over}") if n else F.col(column)

    df = df.withColumns({f"_x_{out}": F.col(x) if isinstance(x, str) else x for out, (x, _) in averages.items()})
    keep = {out: 1.0 - 2.0 / (span + 1.0) for out, (_, span) in averages.items()}

    def first_sum(out: str) -> Column:
        x = f"_x_{out}"
        weight = [F.when(back(x, n + 1).isNull(), F.lit(keep[out] ** n)).otherwise(F.lit((1.0 - keep[out]) * keep[out] ** n)) for n in range(JOINED)]
        return sum((F.coalesce(weight[n] * back(x, n), F.lit(0.0)) for n in range(1, JOINED)), weight[0] * F.col(x))

    def next_sum(out: str, covered: int) -> Column:
        parts = (F.coalesce(F.lit(keep[out] ** (n * covered)) * back(f"_e_{out}", n * covered), F.lit(0.0)) for n in range(1, JOINED))
        return sum(parts, F.col(f"_e_{out}"))

    df, covered = df.withColumns({f"_e_{out}": first_sum(out) for out in averages}), JOINED
    while covered <= max(ema_horizon(span) for _, span in averages.values()):
        df, covered = df.withColumns({f"_e_{out}": next_sum(out, covered) for out in averages}), covered * JOINED
    so_far = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({out: F.last(f"_e_{out}", ignorenulls=True).over(so_far) for out in averages})
    return df.drop(*[f"_{part}_{out}" for part in "xe" for out in averages])


def table_order_ema(
    df: DataFrame, x: Column | str, span: float, out: str, order_col: str = ID,
    chunk_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """EMA run down the whole table in ``order_col`` order, ignoring stocks.

    Reproduces averages computed in file order across all rows. Each row's
    position among present values is found from per-range counts, and the fold
    runs per chunk of positions with the previous K present values copied in,
    so no window holds the whole table.
    """
    a = 2.0 / (span + 1.0)
    k = ema_horizon(span)
    xcol = F.col(x) if isinstance(x, str) else x
    df = df.withColumn("_tx", xcol).withColumn("_present", F.col("_tx").isNotNull())
    df = with_positions(df, order_col, weight="_present", out="_tpos")
    df = with_chunks(df, "_tpos", halo=max(k, 1), chunk_rows=chunk_rows)
    wk = Window.partitionBy("_chunk").orderBy("_tpos").rangeBetween(-k, 0)
    fold = F.aggregate(
        F.collect_list("_tx").over(wk),
        F.lit(None).cast("double"),
        lambda e, v: F.when(e.isNull(), v).otherwise(F.lit(1.0 - a) * e + F.lit(a) * v),
    )
    df = df.withColumn(out, fold).where(~F.col("_halo"))
    return df.drop("_tx", "_present", "_tpos", "_chunk", "_halo")


def macd_table_order(df: DataFrame, window_1: int = 10, window_2: int = 20, order_col: str = ID) -> tuple[DataFrame, list[str]]:
    """MACD with both averages run over all rows in ``order_col`` order, mixing stocks."""
    df = df.withColumns(
        {
            "_f": row_mean([ret(i) for i in range(1, window_1 + 1)]),
            "_s": row_mean([ret(i) for i in range(1, window_2 + 1)]),
        }
    )
    df = table_order_ema(df, "_f", window_1, "_ef", order_col)
    df = table_order_ema(df, "_s", window_2, "_es", order_col)
    return df.withColumn("MACD", F.col("_ef") - F.col("_es")).drop("_f", "_s", "_ef", "_es"), ["MACD"]


def _macd(df: DataFrame, lag, w1: int, w2: int, out: str, partition_by, order_by) -> DataFrame:
    df = df.withColumns(
        {
            "_f": row_mean([lag(i) for i in range(1, w1 + 1)]),
            "_s": row_mean([lag(i) for i in range(1, w2 + 1)]),
        }
    )
    df = emas(df, {"_ef": ("_f", w1), "_es": ("_s", w2)}, partition_by, order_by)
    return df.withColumn(out, F.col("_ef") - F.col("_es")).drop("_f", "_s", "_ef", "_es")


def macd(df: DataFrame, window_1: int = 10, window_2: int = 20,
         partition_by=(STOCK,), order_by=tuple(STOCK_ORDER)) -> tuple[DataFrame, list[str]]:
    """MACD = EMA_w1(mean(R_1..w1)) - EMA_w2(mean(R_1..w2)): row means first, then EMAs down each stock."""
    return _macd(df, ret, window_1, window_2, "MACD", partition_by, order_by), ["MACD"]


def macd_volume(df: DataFrame, window_1: int = 10, window_2: int = 20,
                partition_by=(STOCK,), order_by=tuple(STOCK_ORDER)) -> tuple[DataFrame, list[str]]:
    """MACD_VOLUME: the MACD construction on volume lags."""
    return _macd(df, vol, window_1, window_2, "MACD_VOLUME", partition_by, order_by), ["MACD_VOLUME"]


def golden_cross(df: DataFrame, short_window: int = 5, long_window: int = 20,
                 partition_by=(STOCK,), order_by=tuple(STOCK_ORDER)) -> tuple[DataFrame, list[str]]:
    """GOLDEN_CROSS: the short EMA rises above the long one on this row after being at or below it."""
    # Spark column names ignore case, so the helper columns differ by more than that.
    df = df.withColumns(
        {
            "_short_mean": row_mean([ret(i) for i in range(1, short_window + 1)]),
            "_long_mean": row_mean([ret(i) for i in range(1, long_window + 1)]),
        }
    )
    df = emas(df, {"_short_ema": ("_short_mean", short_window), "_long_ema": ("_long_mean", long_window)}, partition_by, order_by)
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    cross = (F.col("_short_ema") > F.col("_long_ema")) & (F.lag("_short_ema").over(w) <= F.lag("_long_ema").over(w))
    df = df.withColumn("GOLDEN_CROSS", F.coalesce(cross, F.lit(False)))
    return df.drop("_short_mean", "_long_mean", "_short_ema", "_long_ema"), ["GOLDEN_CROSS"]


def _stock_median(c: str, so_far: bool = False) -> Column:
    """Exact median over the row's stock (a group bounded by the date span), or over its rows up to the row's DATE."""
    if so_far:
        until = Window.partitionBy(STOCK).orderBy(DATE).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.percentile(c, F.lit(0.5)).over(until)
    return F.median(c).over(Window.partitionBy(STOCK))


def mfi(df: DataFrame, window: int = 20, so_far: bool = False) -> tuple[DataFrame, list[str]]:
    """Money-flow index from the signed typical value tp = mean(R_1..20) mean(V_1..20).

    P and N sum tp over the stock's last ``window`` rows where it rose or fell
    against the previous row. N = 0 with P != 0 gives 100; an undefined ratio
    takes the stock's median MFI, else 0. tp is signed, so MFI is unbounded.
    With ``so_far`` the median covers the stock's rows up to the row's own DATE.
    """
    w = Window.partitionBy(STOCK).orderBy(*STOCK_ORDER)
    frame = w.rowsBetween(-(window - 1), 0)
    df = df.withColumn("_tp", row_mean([ret(i) for i in range(1, 21)]) * row_mean([vol(i) for i in range(1, 21)]))
    prev = F.lag("_tp").over(w)
    df = df.withColumns(
        {
            "_up": F.when(F.col("_tp") > prev, F.col("_tp")).otherwise(F.lit(0.0)),
            "_dn": F.when(F.col("_tp") < prev, F.col("_tp")).otherwise(F.lit(0.0)),
        }
    )
    df = df.withColumns({"_P": F.sum("_up").over(frame), "_N": F.sum("_dn").over(frame)})
    raw = F.when((F.col("_N") == 0) & (F.col("_P") != 0), F.lit(100.0)).otherwise(
        F.lit(100.0) - div(F.lit(100.0), F.lit(1.0) + div(F.col("_P"), F.col("_N")))
    )
    df = df.withColumn("_mfi", raw)
    df = df.withColumn("MFI", F.coalesce(F.col("_mfi"), _stock_median("_mfi", so_far), F.lit(0.0)))
    return df.drop("_tp", "_up", "_dn", "_P", "_N", "_mfi"), ["MFI"]


def adl(df: DataFrame, window: int = 20, so_far: bool = False) -> tuple[DataFrame, list[str]]:
    """Accumulation-distribution line: running sum of money-flow volume per stock.

    H, L = max, min of R_1 over the last ``window`` rows; MFV = ((R_1 - L) - (H - R_1))
    / (H - L + 1e-8) V_1, a missing MFV taking the stock's median MFV
    (with ``so_far``, that of its rows up to the row's own DATE).
    """
    w = Window.partitionBy(STOCK).orderBy(*STOCK_ORDER)
    frame = w.rowsBetween(-(window - 1), 0)
    r = F.col(ret(1))
    df = df.withColumns({"_H": F.max(r).over(frame), "_L": F.min(r).over(frame)})
    mfv = div((r - F.col("_L")) - (F.col("_H") - r), F.col("_H") - F.col("_L") + F.lit(EPS)) * F.col(vol(1))
    df = df.withColumn("_mfv", mfv)
    df = df.withColumn("_mfv", F.coalesce(F.col("_mfv"), _stock_median("_mfv", so_far)))
    df = df.withColumn("ADL", F.sum("_mfv").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return df.drop("_H", "_L", "_mfv"), ["ADL"]


def atr(df: DataFrame, window: int = 14, sector_fallback: bool = True, so_far: bool = False) -> tuple[DataFrame, list[str]]:
    """Average true range of R_1 per stock.

    H, L over the stock's last ``window`` rows, c = R_1 of the stock's previous
    row; TR = max(H - L, |H - c|), NULL if c or H is missing, filled with the
    stock's median TR. ATR = mean TR over the last ``window`` rows, then the
    stock's median ATR, then the median ATR of the row's SECTOR (an eager step,
    which writes the rows' sectors and ranges to the shared folder). With ``so_far``
    all three medians cover rows up to the row's own DATE only.
    """
    w = Window.partitionBy(STOCK).orderBy(*STOCK_ORDER)
    frame = w.rowsBetween(-(window - 1), 0)
    r = F.col(ret(1))
    df = df.withColumns(
        {"_H": F.max(r).over(frame), "_L": F.min(r).over(frame), "_c": F.lag(r).over(w)}
    )
    tr = F.when(
        F.col("_c").isNotNull() & F.col("_H").isNotNull(),
        F.greatest(F.col("_H") - F.col("_L"), F.abs(F.col("_H") - F.col("_c"))),
    )
    df = df.withColumn("_tr", tr)
    df = df.withColumn("_tr", F.coalesce(F.col("_tr"), _stock_median("_tr", so_far)))
    df = df.withColumn("_atr", F.avg("_tr").over(frame))
    df = df.withColumn("_atr", F.coalesce(F.col("_atr"), _stock_median("_atr", so_far)))
    if sector_fallback and SECTOR in df.columns:
        # The exact sector median reads its input several times, so the columns that
        # it needs are written once; without that, each read re-runs the windows.
        ranges = materialize(df.where(F.col(SECTOR).isNotNull()).select(SECTOR, DATE, "_atr"), "atr")
        keys = [SECTOR]
        if so_far:  # only the days on which a sector has a row without a range (mostly a stock's first)
            keys = [SECTOR, DATE]
            open_days = ranges.where(F.col("_atr").isNull()).select(SECTOR, F.col(DATE).alias("_day")).distinct()
            ranges = ranges.join(open_days, SECTOR).where(F.col(DATE) <= F.col("_day")).select(SECTOR, F.col("_day").alias(DATE), "_atr")
        sector = exact_medians_wide(ranges, ["_atr"], keys).withColumnRenamed("_atr", "_sector_atr")
        df = join_small(df, sector, keys, "left")
        df = df.withColumn("ATR", F.coalesce(F.col("_atr"), F.col("_sector_atr"))).drop("_sector_atr")
    else:
        df = df.withColumn("ATR", F.col("_atr"))
    return df.drop("_H", "_L", "_c", "_tr", "_atr"), ["ATR"]


def stock_ema(df: DataFrame, column: str = "RET_1", span: float = 10, out: str | None = None) -> tuple[DataFrame, list[str]]:
    """EMA of one column down each stock's history."""
    out = out or f"EMA_{column}"
    return ema(df, column, span, out), [out]
