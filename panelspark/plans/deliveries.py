"""Jobs that validate deliveries and merge restated rows into the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.schema import PANEL_COLS, RESTATED_AT
from panelspark.session import run_dir
from panelspark.sources.ingest import ingest_panel, read_panel_table, upsert_panel
from panelspark.sources.panel import CORRECTIONS, TRAIN, read_table


def panel_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Validate the training delivery: clean panel table out, conflicting rows to quarantine."""
    root = run_dir(spark, "ingest")
    clean = ingest_panel(read_table(spark, base, TRAIN), f"{root}/panel", f"{root}/quarantine")
    return clean.select(*PANEL_COLS)


def panel_corrections_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Store the training panel, then merge the restated and late rows by ID (latest version wins)."""
    table = f"{run_dir(spark, 'panel')}/table"
    upsert_panel(spark, table, read_table(spark, base, TRAIN))
    upsert_panel(spark, table, read_table(spark, base, CORRECTIONS))
    return read_panel_table(spark, table).select(*PANEL_COLS, RESTATED_AT)
