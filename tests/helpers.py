"""Small panel rows built by the tests."""

from pyspark.sql import SparkSession

from panelspark.schema import PANEL_SCHEMA, ret, vol


def panel_rows(spark: SparkSession, rows: list[dict]):
    """A panel DataFrame from dicts; unspecified columns are NULL."""
    names = [f.name for f in PANEL_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, PANEL_SCHEMA)


def flat_row(id_, stock, date, r, v, sector=1):
    """A row whose 20 returns all equal r and 20 volumes all equal v."""
    row = {"ID": id_, "STOCK": stock, "DATE": date, "SECTOR": sector, "INDUSTRY_GROUP": 1,
           "INDUSTRY": 1, "SUB_INDUSTRY": 1}
    for i in range(1, 21):
        row[ret(i)] = r
        row[vol(i)] = v
    return row


def cycle_row():
    """STOCK 100, DATE 50; returns cycle 0.02, -0.01, 0.03, -0.02, 0.01; VOLUME_i = 21 - i."""
    cyc = [0.02, -0.01, 0.03, -0.02, 0.01]
    row = {"ID": 1, "STOCK": 100, "DATE": 50, "SECTOR": 1, "INDUSTRY_GROUP": 1, "INDUSTRY": 1,
           "SUB_INDUSTRY": 1}
    for i in range(1, 21):
        row[ret(i)] = cyc[(i - 1) % 5]
        row[vol(i)] = float(21 - i)
    return row
