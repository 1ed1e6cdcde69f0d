"""Panel deliveries that arrive as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.schema import ID, LABEL, LABEL_SCHEMA, PANEL_SCHEMA, SchemaError


def _typed(field: T.StructField, path: str) -> Column:
    """The text column as its declared type; empty text and a lag's NaN are missing, other bad text is an error."""
    text = F.trim(F.col(f"`{field.name}`"))
    missing = text.isNull() | (text == "")
    if isinstance(field.dataType, T.DoubleType):
        missing |= F.lower(text) == "nan"
    value = text.try_cast(field.dataType)
    problem = F.concat(F.lit(f"{path}: {field.name} holds a value that is no {field.dataType.simpleString()}: "), text)
    checked = F.when(value.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(value)
    return F.when(~missing, checked).alias(field.name)


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType = PANEL_SCHEMA) -> DataFrame:
    """Read CSV files with a header line into the columns and types of ``schema``.

    Columns are found by name. A missing column raises ``SchemaError``, and an
    unreadable value stops the job; neither turns into NULL.
    """
    raw = spark.read.option("header", True).csv(path)
    if absent := [f.name for f in schema.fields if f.name not in raw.columns]:
        raise SchemaError(f"{path} lacks the columns {absent}")
    return raw.select(*(_typed(f, path) for f in schema.fields))


def load_csv_delivery(spark: SparkSession, train: str, labels: str, test: str) -> DataFrame:
    """All rows of the two feature files with their ``split`` and label (NULL where none exists)."""
    known = read_panel_csv(spark, labels, LABEL_SCHEMA)
    fitted = read_panel_csv(spark, train).join(known, ID, "left").withColumn("split", F.lit("train"))
    asked = read_panel_csv(spark, test).withColumns({LABEL: F.lit(None).cast("boolean"), "split": F.lit("test")})
    return fitted.unionByName(asked).select("split", *PANEL_SCHEMA.names, LABEL)
