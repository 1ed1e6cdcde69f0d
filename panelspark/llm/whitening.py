"""Whitened embeddings: uncorrelated components of equal variance, from the covariance of the distinct vectors.

Vectors are rounded down to levels. Rows with equal levels form one group, which enters
the fit once (or once a row) and is projected once. Levels are whole numbers, so sums and
products of centred levels are exact and the fit does not depend on how rows are spread.
Tasks multiply their centred vectors as one matrix; the products are summed in a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch
from panelspark.session import materialize

#: Larger levels are cut to this one, so that they fit 32 bits.
TOP_LEVEL = (1 << 31) - 1
#: Components with a smaller share of the variance are rounding errors of a component without any.
LEAST_SHARE = 1e-13
#: Steps in which tasks' matrices are summed before the driver gets the last few.
SUM_DEPTH = 4
LONGEST = (1 << 63) - 1


@dataclass
class Whitening:
    """``total`` fit weight and its ``sums`` of levels; projections (one column each) to unit variance, and their variances."""

    total: int
    sums: np.ndarray
    projection: np.ndarray
    variance: np.ndarray
    trace: float

    def project(self, levels: np.ndarray) -> np.ndarray:
        centre = np.rint(self.sums / self.total)
        return (levels - centre - (self.sums - self.total * centre) / self.total) @ self.projection

    def deviation(self, levels: np.ndarray) -> list[int | None]:
        """Squared distance of ``total`` times the levels from the sums, exactly; None beyond 64 bits."""
        reach = self.total * (int(np.abs(levels).max(initial=0)) + 1) + int(np.abs(self.sums).max(initial=0))
        exact = levels.astype(np.int64 if reach**2 * levels.shape[1] <= LONGEST else object)
        far = ((exact * self.total - self.sums.astype(exact.dtype)) ** 2).sum(axis=1)
        return [x if x <= LONGEST else None for x in far.tolist()]


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the vectors with finite entries only and the most frequent length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & (F.size(vector) > 0)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _levels(rows: DataFrame, steps: float, with_levels: bool) -> DataFrame:
    """``id`` and ``key`` (a digest of the levels) of each vector, and the ``levels`` themselves if asked for."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            entries = np.asarray(batch.column(1).flatten()).reshape(len(batch), -1)
            levels = np.clip(np.floor(entries * steps), -TOP_LEVEL, TOP_LEVEL).astype("<i4")
            texts = [row.tobytes() for row in levels]
            keys = [hashlib.blake2b(x, digest_size=16).digest() for x in texts]
            columns = [batch.column(0), pa.array(keys, pa.binary())] + [pa.array(texts, pa.binary())] * with_levels
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "levels"][: len(columns)])

    return rows.mapInArrow(digests, "id long, key binary" + ", levels binary" * with_levels)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            data = b"".join(batch.column("levels").to_pylist())
            yield batch, np.frombuffer(data, dtype="<i4").reshape(len(batch), -1)


def _summed(df: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of a matrix of each batch of ``df``, all of one shape."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = of_batch(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([list(total.shape)])], ["data", "shape"])

    parts = df.mapInArrow(of_task, "data binary, shape array<long>").rdd
    return parts.map(lambda r: np.frombuffer(r["data"]).reshape(r["shape"])).treeReduce(np.add, SUM_DEPTH)


def _weighted(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(batch.column("weight"), dtype=float)[:, None], next(_matrices(iter([batch])))[1].astype(float)


def fit_whitening(groups: DataFrame, components: int = 16) -> Whitening:
    """Principal components of ``groups`` (``weight, levels``), which holds at least one row.

    The divisor is the total weight. Components come by falling variance; there are
    fewer where the vectors vary in fewer directions.
    """

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        weight, levels = _weighted(batch)
        return np.append(weight.sum(), (weight * levels).sum(axis=0))

    total, *each = _summed(groups, sums)
    each = np.array(each)
    centre = np.rint(each / total)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        weight, levels = _weighted(batch)
        levels -= centre
        return (weight * levels).T @ levels

    rest = each / total - centre
    covariance = _summed(groups, products) / total - np.outer(rest, rest)
    variance, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    best = np.argsort(-variance, kind="stable")[:components]
    best = best[variance[best] > LEAST_SHARE * trace]
    vectors = vectors[:, best] * np.sign(vectors[np.abs(vectors[:, best]).argmax(axis=0), best])
    return Whitening(int(total), each.astype(np.int64), vectors / np.sqrt(variance[best]), variance[best], trace)


def whiten(
    rows: DataFrame, components: int = 16, steps: float = 64, weigh_copies: bool = False, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's whitened components, by falling variance.

    Columns: the id, ``n`` (fit weight), ``deviation`` (squared distance of ``n`` times
    the vector's levels from the sums of all levels, null beyond 64 bits), ``whitened``
    and ``explained`` (a value and a share of the variance for each component) and
    ``identity_error`` (largest entry of the whitened covariance minus the identity).
    An entry ``c`` has level ``floor(steps * c)``; a constant added to all levels would
    change nothing. Groups of equal levels weigh one, or their rows with ``weigh_copies``.

    Vectors that are null or empty, hold null or non-finite entries, or differ in length
    from most others (of equally many, the longest) are left out. Rows with a null or
    repeated id give a row each. If all vectors are equal there are no components and the
    lists are empty. An empty table gives an empty result; other columns are ignored.
    """
    with Scratch(rows.sparkSession, "whitening") as scratch:
        rows = _usable(rows, id_col, vector_col)
        grouped = _levels(rows, steps, True).groupBy("key").agg(F.count("*").alias("copies"), F.first("levels").alias("levels"))
        weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
        groups = scratch.save(grouped.select("key", weight.alias("weight"), "levels"), "groups")
        columns = "n long, deviation long, whitened array<double>"
        if groups.isEmpty():
            none = f"{id_col} long, {columns}, explained array<double>, identity_error double"
            return rows.sparkSession.createDataFrame([], none)
        model = fit_whitening(groups, components)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, levels in _matrices(batches):
                white = model.project(levels)
                first = pa.array(np.arange(len(batch) + 1) * white.shape[1], pa.int32())
                values = pa.ListArray.from_arrays(first, pa.array(white.ravel()))
                counted = pa.array(np.full(len(batch), model.total))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("weight"), counted, pa.array(model.deviation(levels), pa.int64()), values],
                    ["key", "weight", "n", "deviation", "whitened"],
                )

        white = scratch.save(groups.mapInArrow(project, f"key binary, weight long, {columns}"), "white")
        error = _identity_error(white, model.total) if len(model.variance) else 0.0
        found = _levels(rows, steps, False).join(white, "key").select(F.col("id").alias(id_col), "n", "deviation", "whitened")
        explained = F.array(*map(F.lit, (model.variance / model.trace).tolist())).cast("array<double>")
        return materialize(found.withColumns({"explained": explained, "identity_error": F.lit(error)}), "whitening")


def _identity_error(white: DataFrame, total: int) -> float:
    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = np.asarray(batch.column("whitened").flatten()).reshape(len(batch), -1)
        values = np.column_stack([np.ones(len(batch)), values])
        return (np.asarray(batch.column("weight"))[:, None] * values).T @ values

    sums = _summed(white, products) / total
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
