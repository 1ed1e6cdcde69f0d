"""Audits of panel keys, label coverage and per-stock history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.clean import all_returns_missing
from panelspark.sources.panel import normalise_missing
from panelspark.schema import DATE, ID, SECTOR, STOCK


def panel_key_audit(raw: DataFrame) -> DataFrame:
    """IDs delivered more than once, or whose (STOCK, DATE) also belongs to another ID.

    ``copies`` counts rows with the ID, ``versions`` distinct row contents among
    them (NaN and NULL compare equal), ``key_ids`` distinct IDs on its (STOCK, DATE).
    """
    clean = normalise_missing(raw)
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in clean.columns]))
    per_id = clean.groupBy(ID).agg(
        F.min(STOCK).alias(STOCK),
        F.min(DATE).alias(DATE),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(content).alias("versions"),
    )
    per_key = clean.groupBy(STOCK, DATE).agg(F.countDistinct(ID).alias("key_ids"))
    out = per_id.join(per_key, [STOCK, DATE], "left")
    out = out.where((F.col("copies") > 1) | (F.col("key_ids") > 1))
    return out.select(ID, STOCK, DATE, "copies", "versions", "key_ids")


def label_join_audit(panel_ids: DataFrame, label_ids: DataFrame) -> DataFrame:
    """IDs found on one side only: 'unlabeled' (panel only) or 'orphan' (labels only)."""
    both = panel_ids.select(ID, F.lit(1).alias("_p"), F.lit(0).alias("_l")).unionByName(
        label_ids.select(ID, F.lit(0).alias("_p"), F.lit(1).alias("_l"))
    )
    sides = both.groupBy(ID).agg(F.max("_p").alias("_p"), F.max("_l").alias("_l"))
    kind = F.when(F.col("_p") == 1, F.lit("unlabeled")).otherwise(F.lit("orphan"))
    return sides.where(F.col("_p") + F.col("_l") == 1).select(ID, kind.alias("kind"))


def stock_history_coverage(panel: DataFrame) -> DataFrame:
    """Per stock: rows, first and last date, days missing in its span, empty rows, sectors."""
    agg = panel.groupBy(STOCK).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.countDistinct(DATE).alias("_days"),
        F.sum(all_returns_missing().cast("long")).alias("blank_rows"),
        F.countDistinct(SECTOR).alias("sectors"),
    )
    gaps = F.col("last_date") - F.col("first_date") + 1 - F.col("_days")
    return agg.select(STOCK, "n_rows", "first_date", "last_date", gaps.alias("gaps"), "blank_rows", "sectors")
