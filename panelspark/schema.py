"""Column names and types of the stock panel.

A panel row describes one stock (``STOCK``) on one trading day (``DATE``) and
carries the 20 previous daily returns ``RET_1..RET_20`` and volume rates
``VOLUME_1..VOLUME_20``; lag 1 is the newest, lag 20 the oldest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

N_LAGS = 20

ID = "ID"
STOCK = "STOCK"
DATE = "DATE"
SECTOR = "SECTOR"
LABEL = "RET"
RESTATED_AT = "RESTATED_AT"

CLASS_COLS = ["SECTOR", "INDUSTRY_GROUP", "INDUSTRY", "SUB_INDUSTRY"]
KEY_COLS = [ID, STOCK, DATE]
ID_COLS = KEY_COLS + CLASS_COLS


def ret(i: int) -> str:
    return f"RET_{i}"


def vol(i: int) -> str:
    return f"VOLUME_{i}"


RET_COLS = [ret(i) for i in range(1, N_LAGS + 1)]
VOL_COLS = [vol(i) for i in range(1, N_LAGS + 1)]
LAG_COLS = RET_COLS + VOL_COLS
PANEL_COLS = ID_COLS + LAG_COLS

# Columns never used as model inputs.
NON_FEATURE_COLS = [DATE, ID, STOCK, "INDUSTRY", "INDUSTRY_GROUP", SECTOR, "SUB_INDUSTRY"]

PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ID_COLS]
    + [T.StructField(c, T.DoubleType()) for c in LAG_COLS]
)

CORRECTIONS_SCHEMA = T.StructType(
    list(PANEL_SCHEMA.fields) + [T.StructField(RESTATED_AT, T.TimestampType())]
)

LABEL_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType()), T.StructField(LABEL, T.BooleanType())]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


class SchemaError(ValueError):
    """A panel does not have the columns or types the operators need."""


def require_columns(df: DataFrame, cols: list[str]) -> None:
    """Fail before any job runs if ``df`` lacks one of ``cols``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {missing}")


def check_panel_schema(df: DataFrame, extra: list[str] | None = None) -> None:
    """Check that ``df`` has the 47 panel columns with integral ids and numeric lags."""
    require_columns(df, PANEL_COLS + list(extra or []))
    types = {f.name: f.dataType for f in df.schema.fields}
    bad_ids = [c for c in ID_COLS if not isinstance(types[c], _INTEGRAL)]
    bad_lags = [c for c in LAG_COLS if not isinstance(types[c], _NUMERIC)]
    if bad_ids or bad_lags:
        raise SchemaError(
            f"non-integral id columns: {bad_ids}; non-numeric lag columns: {bad_lags}"
        )
