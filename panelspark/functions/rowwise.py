"""Expressions that reduce across the lag columns of one row.

All of them skip missing (NULL) values the way a pandas row reduction does, and
stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _total(cols: list[str], term: str) -> Column:
    """Sum over the columns of an SQL term in which ``{}`` stands for the column.

    One piece of SQL text is far quicker to build than a tree of Column objects,
    which is most of the time that planning a wide feature table takes.
    """
    return F.expr(" + ".join(term.format(f"`{c}`") for c in cols))


def row_count(cols: list[str]) -> Column:
    """Number of non-NULL values among the named columns."""
    return _total(cols, "cast({0} is not null as int)")


def row_sum(cols: list[str]) -> Column:
    """Sum of the non-NULL values; 0 when all are NULL."""
    return _total(cols, "coalesce({0}, 0D)")


def row_mean(cols: list[str]) -> Column:
    """Mean of the non-NULL values; NULL when all are NULL."""
    return F.try_divide(row_sum(cols), row_count(cols).cast("double"))


def row_sd(cols: list[str], mean: str) -> Column:
    """Sample standard deviation (divisor n - 1) of the non-NULL values around their staged ``mean`` column.

    Two passes, as pandas does: the squared deviations from the mean are summed.
    NULL below two values.
    """
    n = row_count(cols)
    ss = _total(cols, f"coalesce(({{0}} - `{mean}`) * ({{0}} - `{mean}`), 0D)")
    return F.when(n > 1, F.sqrt(ss / (n - 1).cast("double")))


def row_min(cols) -> Column:
    cs = _cols(cols)
    return cs[0] if len(cs) == 1 else F.least(*cs)


def row_max(cols) -> Column:
    cs = _cols(cols)
    return cs[0] if len(cs) == 1 else F.greatest(*cs)


def row_product(cols, skip_missing: bool = True) -> Column:
    """Product of ``cols``; missing values count as 1 when ``skip_missing``."""
    cs = _cols(cols)
    if skip_missing:
        cs = [F.coalesce(c, F.lit(1.0)) for c in cs]
    return reduce(lambda a, b: a * b, cs)


def div(a: Column, b: Column) -> Column:
    """``a / b`` that gives NULL instead of failing or returning inf on a zero divisor."""
    return F.try_divide(a, b)


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, else 0 (also 0 where it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: Column | str) -> Column:
    """Missing values arrive as NULL or as NaN (older feeds); keep NULL only."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
