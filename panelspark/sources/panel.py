"""Reading panel tables and bringing them to one clean row per ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelspark.functions.rowwise import nan_to_null
from panelspark.schema import ID, STOCK

TRAIN = "panel_train"
LABELS = "panel_labels"
TEST = "panel_test"
CORRECTIONS = "panel_corrections"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column; other columns pass through."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(f.name).alias(f.name))
        else:
            cols.append(f.name)
    return df.select(*cols)


def distinct_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Keep one row per ``ID``; repeated rows of an ID are exact copies.

    With ``cluster_by`` (a column that ``ID`` determines, such as ``STOCK``) the
    rows are hash-partitioned by it first and de-duplicated within partitions, so
    a following per-stock window reuses the same shuffle instead of adding one.
    """
    if cluster_by is None:
        return df.dropDuplicates([ID])
    return df.repartition(cluster_by).dropDuplicates([cluster_by, ID])


def load_panel(
    spark: SparkSession, base_dir: str, name: str = TRAIN, cluster_by: str | None = STOCK
) -> DataFrame:
    """Read a panel table: NaN becomes NULL and each ID appears once."""
    return distinct_rows(normalise_missing(read_table(spark, base_dir, name)), cluster_by)


def load_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LABELS).select(ID, "RET")
