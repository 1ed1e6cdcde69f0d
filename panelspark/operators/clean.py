"""Cleaning: empty rows and missing lag values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import join_small, with_scalars
from panelspark.operators.medians import exact_medians_wide
from panelspark.schema import CLASS_COLS, DATE, ID, LAG_COLS, N_LAGS, PANEL_COLS, RET_COLS, SECTOR, STOCK, ret, vol


def all_returns_missing(ret_cols: list[str] = RET_COLS):
    """True where every return lag is missing."""
    return F.coalesce(*[F.col(c) for c in ret_cols]).isNull()


def drop_all_missing(df: DataFrame, ret_cols: list[str] = RET_COLS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected): rejected rows have all returns missing.

    Volumes play no part: a row with volumes but no return is rejected.
    """
    empty = all_returns_missing(ret_cols)
    return df.where(~empty), df.where(empty)


def column_medians(df: DataFrame, cols: list[str] = LAG_COLS) -> DataFrame:
    """One row with the exact median of each column (NULL for an all-missing column)."""
    return exact_medians_wide(df, cols)


def impute_median(df: DataFrame, cols: list[str] = LAG_COLS, medians: DataFrame | None = None) -> DataFrame:
    """Fill each missing value with its column's exact median.

    ``medians`` (one row, one column per filled column) defaults to the medians
    of ``df`` itself; pass another table's medians to fill with those instead.
    """
    medians = column_medians(df, cols) if medians is None else medians
    renamed = medians.select(*[F.col(c).alias(f"_med_{c}") for c in cols])
    df = with_scalars(df, renamed)
    df = df.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
    return df.drop(*[f"_med_{c}" for c in cols])


def impute_group_median(
    df: DataFrame, cols: list[str] = LAG_COLS, stock_key: str = STOCK, sector_key: str | None = SECTOR,
    final_value: float | None = None,
) -> DataFrame:
    """Fill with the stock's exact median, then the sector's, then optionally a constant.

    The stock level uses a window median (a stock's history is bounded by the
    date span, so each group fits a task); the sector level, whose groups grow
    with the panel, uses the bounded-memory exact median and a small join.
    """
    ws = Window.partitionBy(stock_key)
    use_sector = sector_key is not None and sector_key in df.columns
    if use_sector:
        # Sector medians of the values as given, before any stock-level fill.
        sector = exact_medians_wide(df.where(F.col(sector_key).isNotNull()), cols, [sector_key])
        sector = sector.select(sector_key, *[F.col(c).alias(f"_sec_{c}") for c in cols])
    df = df.withColumns({c: F.coalesce(F.col(c), F.median(c).over(ws)) for c in cols})
    if use_sector:
        df = join_small(df, sector, [sector_key], "left")
        df = df.withColumns({c: F.coalesce(F.col(c), F.col(f"_sec_{c}")) for c in cols})
        df = df.drop(*[f"_sec_{c}" for c in cols])
    if final_value is not None:
        df = df.fillna(final_value, subset=cols)
    return df


def restore_lags(df: DataFrame, clustered: bool = False) -> DataFrame:
    """Fill missing lags with the values that the stock's other rows deliver for the same trading day.

    Lag i of a row describes day ``DATE - i``, so rows of one stock overlap. Of several
    delivered values the row with the highest ``DATE`` counts, then the highest ``ID``;
    restored values are never passed on. What no other row delivers stays NULL.
    ``n_restored`` counts the lags that were filled. Takes one row per ``ID`` with NULL
    for missing values and returns the panel columns.

    Every step groups by the stock first, so one shuffle by ``STOCK`` serves all; with
    ``clustered`` the rows come from one already.
    """
    lags = F.array(*[F.struct(F.lit(i).alias("lag"), F.col(ret(i)).alias("ret"), F.col(vol(i)).alias("vol")) for i in range(1, N_LAGS + 1)])
    rows = df if clustered else df.repartition(STOCK)
    days = rows.select(ID, STOCK, DATE, *CLASS_COLS, F.inline(lags))
    same_day = Window.partitionBy(STOCK, F.col(DATE) - F.col("lag")).orderBy(F.desc(DATE), F.desc(ID))
    same_day = same_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = {f"{kind}_latest": F.first(kind, ignorenulls=True).over(same_day) for kind in ("ret", "vol")}
    filled = {kind: F.coalesce(kind, f"{kind}_latest") for kind in ("ret", "vol")}
    restored = sum((F.col(kind).isNull() & F.col(f"{kind}_latest").isNotNull()).cast("int") for kind in ("ret", "vol"))
    days = days.withColumns(latest).withColumn("restored", restored).withColumns(filled)
    of_lag = lambda i, kind: F.max(F.when(F.col("lag") == i, F.col(kind)))
    columns = [of_lag(i, kind).alias(name(i)) for kind, name in (("ret", ret), ("vol", vol)) for i in range(1, N_LAGS + 1)]
    rows = days.groupBy(STOCK, DATE, ID, *CLASS_COLS).agg(*columns, F.sum("restored").cast("int").alias("n_restored"))
    return rows.select(*PANEL_COLS, "n_restored")
