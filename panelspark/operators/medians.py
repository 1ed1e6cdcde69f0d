"""Exact and approximate medians that never hold a whole large group in one buffer.

Spark's ``median`` keeps every value of a group in memory. That is fine for a
group of bounded size (one stock's history) but not for a column of the whole
panel or one sector. ``exact_medians`` brackets the middle with
``percentile_approx``, counts the values below the bracket and reads the exact
middle ranks from the few distinct values inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import join_small


def to_long(df: DataFrame, cols: list[str], keys: list[str] = ()) -> DataFrame:
    """One row per (keys, column, present value)."""
    kv = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
                for c in cols
            ]
        )
    ).alias("kv")
    return (
        df.select(*keys, kv)
        .select(*keys, "kv.column", "kv.value")
        .where(F.col("value").isNotNull())
    )


def exact_medians_long(
    long: DataFrame, keys: list[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Exact median of ``value`` per (keys, column) of a long table.

    Returns keys, ``column``, ``n`` (present values) and ``median`` (the middle
    value, or the mean of the two middle values). Memory per group is bounded by
    the sketch size and by the distinct values inside the bracket. Meant for a
    modest number of large groups; for many small groups (one stock's history)
    a window ``median`` is the better tool.
    """
    gk = [*keys, "column"]
    half = 3.0 / accuracy
    stats = long.groupBy(*gk).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [max(0.0, 0.5 - half), min(1.0, 0.5 + half)], accuracy).alias("br"),
    )
    stats = stats.select(
        *gk,
        "n",
        F.col("br")[0].alias("lo"),
        F.col("br")[1].alias("hi"),
        F.floor((F.col("n") + 1) / 2).alias("k1"),
        F.ceil((F.col("n") + 1) / 2).alias("k2"),
    )
    # One stats row per group: usually few (all rows, a sector, a day, a fold),
    # so the table is broadcast once its row count is checked.
    j = join_small(long, stats, gk)
    # Values below the bracket collapse into one NULL bucket; values inside it are
    # counted per distinct value, so ties at the median stay one row.
    bucketed = j.where(F.col("value") <= F.col("hi")).select(
        *gk, "k1", "k2", F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("v")
    )
    counts = bucketed.groupBy(*gk, "k1", "k2", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*gk).orderBy(F.asc_nulls_first("v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.withColumn("cum", F.sum("c").over(w))

    def pick(k: str) -> Column:
        hit = (
            F.col("v").isNotNull()
            & (F.col("cum") - F.col("c") < F.col(k))
            & (F.col(k) <= F.col("cum"))
        )
        return F.max(F.when(hit, F.col("v")))

    picked = counts.groupBy(*gk).agg(pick("k1").alias("v1"), pick("k2").alias("v2"))
    res = stats.select(*gk, "n").join(picked, gk, "left")
    # The sketch guarantees the bracket; should it ever miss, the affected groups
    # alone fall back to Spark's exact median.
    missed = res.where(F.col("v1").isNull() | F.col("v2").isNull()).select(*gk)
    fallback = (
        join_small(long, missed, gk, "left_semi")
        .groupBy(*gk)
        .agg(F.median("value").alias("fb"))
    )
    res = res.join(fallback, gk, "left")
    median = F.coalesce(
        F.when(F.col("v1") == F.col("v2"), F.col("v1")).otherwise((F.col("v1") + F.col("v2")) / 2),
        F.col("fb"),
    )
    return res.select(*gk, "n", median.alias("median"))


def exact_medians(
    df: DataFrame, cols: list[str], keys: list[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Exact median of each of ``cols`` per group of ``keys``, in long form."""
    return exact_medians_long(to_long(df, cols, list(keys)), list(keys), accuracy)


def exact_medians_wide(
    df: DataFrame, cols: list[str], keys: list[str] = (), accuracy: int = 10000
) -> DataFrame:
    """As ``exact_medians`` but one row per group with one median column per input column.

    A column with no present value in a group gives NULL.
    """
    long = exact_medians(df, cols, keys, accuracy)
    if keys:
        return long.groupBy(*keys).pivot("column", cols).agg(F.first("median"))
    return long.groupBy().pivot("column", cols).agg(F.first("median"))


def approx_medians(
    df: DataFrame, cols: list[str], keys: list[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate median of each column per group, with exact counts of present values.

    ``percentile_approx`` returns a present value whose rank is within
    ``n / accuracy`` of the median rank; memory per group is O(accuracy).
    """
    long = to_long(df, cols, list(keys))
    return long.groupBy(*keys, "column").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        F.count("value").alias("n"),
    )
