"""Joins of panel rows with labels and with keyed feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.schema import ID, LABEL


def join_small(df: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with a side table that is usually small (an aggregate).

    The side table is computed once and kept, so Spark knows its size in bytes and
    broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    small = small.persist()
    small.count()
    return df.join(small, keys, how)


def scalar_row(scalars: DataFrame) -> dict:
    """Values of a one-row aggregate (a table-wide statistic) as a dict."""
    rows = scalars.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one aggregate row, got {len(rows)}")
    return rows[0].asDict()


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Put the values of a one-row aggregate on every row as typed literals."""
    types = {f.name: f.dataType for f in scalars.schema.fields}
    values = scalar_row(scalars)
    return df.withColumns({k: F.lit(v).cast(types[k]) for k, v in values.items()})


class DuplicateKeyError(ValueError):
    """A feature table holds one key more than once."""


def assert_unique(df: DataFrame, keys: list[str], what: str = "feature table") -> None:
    """Fail if ``df`` has a key more than once (it would multiply the joined rows)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} holds key {dup[0].asDict()} more than once")


def attach_labels(panel: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Put each row's label beside its features by ``ID`` (never by position)."""
    return panel.join(labels.select(ID, LABEL), ID, how)


def attach_features(
    panel: DataFrame, features: DataFrame, keys: list[str], check_unique: bool = True
) -> DataFrame:
    """Left-join a keyed feature table; a duplicate key fails instead of multiplying rows."""
    if check_unique:
        assert_unique(features, keys)
    return join_small(panel, features, keys, "left")
