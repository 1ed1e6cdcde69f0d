"""Presentation helpers for report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(c, digits: int):
    """floor(x * 10^d + 0.5) / 10^d, the rounding the reports use on every engine.

    Values too large to have that many decimals in a double stay as they are.
    """
    scale = float(10**digits)
    rounded = F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(c) < F.lit(2.0**52 / scale), rounded).otherwise(c)


def round_doubles(df: DataFrame, digits: int = 6, overrides: dict[str, int] | None = None) -> DataFrame:
    """Round every double column of a report to ``digits`` decimals.

    Operators never round; report jobs do, so that values computed in a
    different but equivalent order compare equal. ``overrides`` gives other
    precisions per column (a formula with a pole, for example).
    """
    overrides = overrides or {}
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            d = overrides.get(f.name, digits)
            out.append(round_half_up(F.col(f"`{f.name}`"), d).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)
