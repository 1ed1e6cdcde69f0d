"""Lags restored from a stock's other rows, against a search of all rows."""

import random

from panelspark.operators.clean import restore_lags
from panelspark.schema import LAG_COLS
from tests.helpers import panel_rows


def restored(rows, row, column):
    kind, lag = column.split("_")
    best = None
    for other in rows:
        at = other["DATE"] - row["DATE"] + int(lag)
        if other["STOCK"] == row["STOCK"] and 1 <= at <= 20 and other.get(f"{kind}_{at}") is not None:
            best = max(best or (-1, -1, None), (other["DATE"], other["ID"], other[f"{kind}_{at}"]), key=lambda x: x[:2])
    return best[2] if best else None


def test_latest_delivered_value_counts(spark):
    draw = random.Random(8)
    rows = []
    for n in range(60):
        row = {"ID": n, "STOCK": n % 3, "DATE": draw.randrange(30), "SECTOR": draw.choice([None, 1])}
        row |= {c: draw.random() for c in LAG_COLS if draw.random() < (0.2 if n % 5 else 0.9)}
        rows.append(row)
    found = {r.ID: r.asDict() for r in restore_lags(panel_rows(spark, rows).repartition(4)).collect()}
    assert len(found) == 60
    for row in rows:
        missing = [c for c in LAG_COLS if row.get(c) is None]
        expected = {c: row[c] if c not in missing else restored(rows, row, c) for c in LAG_COLS}
        got = found[row["ID"]]
        assert {c: got[c] for c in LAG_COLS} == expected and got["SECTOR"] == row["SECTOR"]
        assert got["n_restored"] == sum(expected[c] is not None for c in missing)
    assert sum(r["n_restored"] for r in found.values()) > 500


def test_one_shuffle(spark):
    rows = panel_rows(spark, [{"ID": 1, "STOCK": 1, "DATE": 1}])
    plan = restore_lags(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
