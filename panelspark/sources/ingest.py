"""Validating raw panel deliveries and merging restated rows into a stored panel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.schema import DATE, ID, PANEL_COLS, RESTATED_AT, STOCK, check_panel_schema
from panelspark.session import materialize, path_exists
from panelspark.sources.panel import normalise_missing


def validate_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into (clean rows, quarantined rows with a ``reason``).

    The schema is checked before any row is processed. NaN becomes NULL and exact
    repeats collapse to one row. An ID delivered with different values, or a
    (STOCK, DATE) carried by more than one ID, sends every row involved to
    quarantine. Rows with all returns missing are kept.
    """
    check_panel_schema(raw)
    rows = normalise_missing(raw.select(*PANEL_COLS)).dropDuplicates()
    per_id = rows.groupBy(ID).agg(F.count(F.lit(1)).alias("_versions"))
    per_key = rows.groupBy(STOCK, DATE).agg(F.countDistinct(ID).alias("_ids"))
    flagged = rows.join(per_id, ID).join(per_key, [STOCK, DATE])
    reason = (
        F.when(F.col("_versions") > 1, F.lit("id delivered with different values"))
        .when(F.col("_ids") > 1, F.lit("stock and date carried by several ids"))
    )
    flagged = flagged.withColumn("reason", reason).drop("_versions", "_ids")
    clean = flagged.where(F.col("reason").isNull()).select(*PANEL_COLS)
    quarantine = flagged.where(F.col("reason").isNotNull()).select(*PANEL_COLS, "reason")
    return clean, quarantine


def ingest_panel(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate a delivery and write the clean panel and the quarantined rows; returns the clean table."""
    clean, quarantine = validate_panel(raw)
    clean.write.parquet(clean_path)
    quarantine.write.parquet(quarantine_path)
    return raw.sparkSession.read.parquet(clean_path)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ID: the version with the latest RESTATED_AT (a row without one loses to any restatement).

    Exact copies collapse; a tie is broken by the row's content, so the choice
    does not depend on the order or grouping in which versions arrive.
    """
    content = F.xxhash64(*[F.col(c) for c in rows.columns])
    w = Window.partitionBy(ID).orderBy(F.desc_nulls_last(RESTATED_AT), content)
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def as_versions(panel: DataFrame) -> DataFrame:
    """Panel rows as versions: NaN to NULL, plus a RESTATED_AT column (NULL where absent)."""
    panel = normalise_missing(panel)
    if RESTATED_AT not in panel.columns:
        panel = panel.withColumn(RESTATED_AT, F.lit(None).cast(T.TimestampType()))
    return panel.select(*PANEL_COLS, RESTATED_AT)


BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col(ID)), F.lit(BUCKETS)).cast("int").alias("_bucket")


def upsert_panel(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge row versions into the stored panel table at ``table_path`` by ID.

    The table is partitioned by a hash bucket of ID. Only the buckets that the
    updates touch are read, merged (latest RESTATED_AT wins, stored rows
    included) and replaced with a dynamic partition overwrite. Merging is
    idempotent and order-free: rerunning after a stop, applying the same
    updates twice, or splitting them into batches gives the same table.
    """
    updates = latest_versions(as_versions(updates)).withColumn("_bucket", _bucket())
    if not path_exists(spark, table_path):
        updates.write.partitionBy("_bucket").parquet(table_path)
        return spark.read.parquet(table_path)
    touched = [r["_bucket"] for r in updates.select("_bucket").distinct().collect()]
    current = spark.read.parquet(table_path).where(F.col("_bucket").isin(touched))
    merged = latest_versions(current.unionByName(updates.select(*current.columns)))
    # Written first, so the overwrite never reads from the folder it replaces.
    staged = materialize(merged, "upsert")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(table_path))
    return spark.read.parquet(table_path)


def read_panel_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("_bucket")
