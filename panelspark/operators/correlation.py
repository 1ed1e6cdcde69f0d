"""Correlations of all pairs of columns in one pass, each over the rows that have both values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps in which the tasks' statistics are merged before the driver gets the last few.
MERGE_DEPTH = 4


@dataclass
class PairStats:
    """Statistics of column a (first axis) over the rows that also have column b (second axis).

    Rows, mean, sum of squared deviations, smallest and largest value; and the sum of
    the products of both columns' deviations.
    """

    rows: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    least: np.ndarray
    most: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PairStats:
        """Of a table whose missing values are NaN."""
        present = ~np.isnan(values)
        near = np.where(present, values, 0).sum(axis=0) / np.maximum(present.sum(axis=0), 1)
        shifted, there = np.where(present, values - near, 0), present.astype(float)
        rows, sums = there.T @ there, shifted.T @ there
        mean = sums / np.maximum(rows, 1)
        least, most = (np.empty_like(rows) for _ in range(2))
        for b in range(values.shape[1]):
            own, kept = values[present[:, b]], present[present[:, b]]
            least[:, b] = np.min(own, axis=0, where=kept, initial=np.inf)
            most[:, b] = np.max(own, axis=0, where=kept, initial=-np.inf)
        spread = (shifted**2).T @ there - mean * sums
        return cls(rows, mean + near[:, None], spread, least, most, shifted.T @ shifted - mean * sums.T)

    def merge(self, other: PairStats) -> PairStats:
        rows = self.rows + other.rows
        share = other.rows / np.maximum(rows, 1)
        gap = np.where((self.rows > 0) & (other.rows > 0), other.mean - self.mean, 0)
        return PairStats(
            rows,
            np.where(self.rows > 0, self.mean + gap * share, other.mean),
            self.spread + other.spread + gap**2 * share * self.rows,
            np.minimum(self.least, other.least),
            np.maximum(self.most, other.most),
            self.product + other.product + gap * gap.T * share * self.rows,
        )

    def correlation(self) -> np.ndarray:
        """NaN below two rows or where a column is constant over the pair's rows."""
        varies = (self.rows > 1) & (self.most > self.least)
        deviation = np.sqrt(np.maximum(self.spread, 0))
        scale = deviation * deviation.T
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(varies & varies.T & (scale > 0), self.product / scale, np.nan)


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each unordered pair of ``cols``: ``column_a, column_b, correlation, n_rows``.

    ``column_a`` comes first in ``cols``. NULL and NaN are missing; booleans count as 1
    and 0. A pair's correlation is over its ``n_rows`` complete rows, and NULL if there
    are fewer than two or a column is constant over them. Tasks send matrices of pair
    statistics, whose size depends on the number of columns only.
    """

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[PairStats]:
        tables = (np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if len(b))
        return (PairStats.of(t.astype(float)) for t in tables)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(stats(batches))
        if found:
            total = reduce(PairStats.merge, found)
            yield pa.RecordBatch.from_arrays([pa.array([np.stack(list(vars(total).values())).tobytes()])], ["stats"])

    values = df.select(*[F.col(f"`{c}`").cast("double").alias(str(n)) for n, c in enumerate(cols)])
    size = (6, len(cols), len(cols))
    parts = values.mapInArrow(of_task, "stats binary").rdd.map(lambda r: PairStats(*np.frombuffer(r["stats"]).reshape(size)))
    none = PairStats.of(np.full((1, len(cols)), np.nan))
    total = parts.treeAggregate(none, PairStats.merge, PairStats.merge, MERGE_DEPTH)
    found = total.correlation()
    pairs = [(cols[a], cols[b], float(found[a, b]), int(total.rows[a, b])) for a in range(len(cols)) for b in range(a + 1, len(cols))]
    table = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string, correlation double, n_rows bigint")
    return table.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
