"""A random forest whose trees grow together, level by level.

Each level of all trees is one pass over the rows. A task counts its rows by tree, node,
tried feature and cell, the counts are added up for each tree, and the best split of each
node comes back. Every tree draws from all rows. Counts are whole numbers, so the same
rows give the same forest however they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.ml.boosting import CELLS, cut_points
from panelspark.schema import ID

#: About how many rows the thresholds that splits can use are chosen from; the splits themselves count all rows.
THRESHOLD_ROWS = 10_000
#: The most bytes of counts that a task holds: more trees than fit take turns.
COUNT_BYTES = 1 << 28

SPLIT_COLUMNS = "tree int, features array<int>, cells array<int>, chances array<double>"
SPLIT_SCHEMA = pa.schema([("tree", pa.int32()), ("features", pa.list_(pa.int32())), ("cells", pa.list_(pa.int32())), ("chances", pa.list_(pa.float64()))])
TREE_COLUMNS = "tree int, features array<int>, thresholds array<double>, chances array<double>"

#: How often a tree draws a row, by 16 random bits: a Poisson distribution of mean 1, as in a bootstrap sample of many rows.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8]))
DRAWS = np.searchsorted(_POISSON, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


@dataclass(frozen=True)
class ForestSettings:
    """Number and depth of the trees, and how many features each split tries: ``sqrt`` or ``onethird`` of them."""

    trees: int = 500
    depth: int = 8
    features: str = "sqrt"
    seed: int = 0

    def tried(self, width: int) -> int:
        return int(np.ceil({"sqrt": np.sqrt(width), "onethird": width / 3}[self.features]))


def _node(flat: np.ndarray, base: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given splits, which are listed level by level."""
    node = np.zeros(len(base), dtype=np.int64)
    for level in range(len(features).bit_length()):
        at = node + ((1 << level) - 1)
        node += node
        node += flat[base + features[at]] > limits[at]
    return node


def _best_splits(counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cell of each node's purest split, and the share of ups on both sides; cell ``CELLS`` leaves a node whole.

    ``counts`` holds the rows by tried feature, node, cell and label.
    """
    left = np.cumsum(counts, axis=2, dtype=np.float64)
    whole = left[:, :, -1:]
    right = whole - left

    def purity(side: np.ndarray) -> np.ndarray:
        return (side**2).sum(axis=3) / np.maximum(side.sum(axis=3), 1)

    gain = purity(left) + purity(right) - purity(whole)
    gain = gain.transpose(1, 0, 2).reshape(counts.shape[1], -1)
    best, nodes = gain.argmax(axis=1), np.arange(counts.shape[1])
    which, cell = np.divmod(best, CELLS)
    split = gain[nodes, best] > 1e-9 * whole[0, :, 0].sum(axis=1)
    sides = np.stack([left[which, nodes, cell], right[which, nodes, cell]], axis=1)
    sides = np.where(split[:, None, None], sides, whole[0])
    chances = sides[..., 1] / np.maximum(sides.sum(axis=2), 1)
    return tried[nodes, which], np.where(split, cell, CELLS), chances.ravel()


class Forest(Estimator, HasFeaturesCol, HasLabelCol):
    """A forest with the given settings for a ``features`` vector of finite numbers and a 0/1 ``label``.

    The column ``key`` tells rows apart when trees draw them.
    """

    def __init__(self, settings: ForestSettings = ForestSettings(), key: str = ID) -> None:
        super().__init__()
        self.settings, self.key = settings, key

    def _fit(self, dataset: DataFrame) -> ForestModel:
        settings, context = self.settings, dataset.sparkSession.sparkContext
        values = vector_to_array(self.getFeaturesCol()).alias("features")
        rows = dataset.select(F.xxhash64(self.key).alias("key"), values, F.col(self.getLabelCol()).cast("long").alias("up"))
        n = rows.count()
        if not n:
            raise ValueError("no rows to fit")
        some = rows.where(F.pmod(F.hash("key"), F.lit(-(-n // THRESHOLD_ROWS))) == 0) if n > THRESHOLD_ROWS else rows
        edges = [cut_points(column) for column in _matrix(some.select("features").toArrow()["features"]).T]
        width, tried = len(edges), settings.tried(len(edges))
        binned = _binned(rows.coalesce(context.defaultParallelism), edges).persist()
        draw = np.random.default_rng(settings.seed)
        salts = draw.integers(1 << 63, size=(settings.trees, 2), dtype=np.uint64) | np.uint64(1)
        features, cells = (np.zeros((settings.trees, 0), np.int64) for _ in range(2))
        try:
            for level in range(settings.depth):
                choice = np.stack([draw.random((1 << level, width)).argsort(axis=1)[:, :tried] for _ in range(settings.trees)])
                at_once = max(1, COUNT_BYTES // (choice[0].size * CELLS * 8))
                found = []
                for first in range(0, settings.trees, at_once):
                    group = slice(first, first + at_once)
                    found += _level(binned, first, salts[group], features[group], cells[group], choice[group]).collect()
                found.sort(key=lambda r: r["tree"])
                features = np.hstack([features, [r["features"] for r in found]])
                cells = np.hstack([cells, [r["cells"] for r in found]])
        finally:
            binned.unpersist()
        limits = np.full((width, CELLS + 1), np.inf)
        for limit, edge in zip(limits, edges, strict=True):
            limit[: len(edge)] = edge
        return ForestModel(features, limits[features, cells], np.array([r["chances"] for r in found]))


def _matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _binned(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The rows in chunks: their keys, labels and the cell of each feature, a byte each."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            columns = _matrix(batch["features"]).T
            cells = np.array([np.searchsorted(edge, column) for edge, column in zip(edges, columns, strict=True)], dtype=np.uint8)
            parts = {"keys": batch["key"].to_numpy(), "ups": batch["up"].to_numpy(), "cells": np.ascontiguousarray(cells.T)}
            yield pa.RecordBatch.from_pydict({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})

    return rows.mapInArrow(chunks, "keys binary, ups binary, cells binary")


def _level(binned: DataFrame, first: int, salts: np.ndarray, features: np.ndarray, cells: np.ndarray, choice: np.ndarray) -> DataFrame:
    """The best splits of the next level of some trees, numbered from ``first`` on."""
    state = binned.sparkSession.sparkContext.broadcast((salts, features, cells, choice))
    trees, nodes, tried = choice.shape
    size = tried * nodes * CELLS * 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts, features, cells, choice = state.value
        sums = np.zeros((trees, size), dtype=np.int32)
        for keys, ups, packed in (row.values() for batch in batches for row in batch.to_pylist()):
            keys, ups, flat = np.frombuffer(keys, np.uint64), np.frombuffer(ups, np.int64), np.frombuffer(packed, np.uint8)
            base = np.arange(len(keys)) * (len(flat) // len(keys))
            for tree, (flip, spread) in enumerate(salts):
                draws = DRAWS[((keys ^ flip) * spread) >> np.uint64(48)]
                own = np.flatnonzero(draws)
                start = base[own]
                node = _node(flat, start, features[tree], cells[tree])
                cell = flat[choice[tree].T[:, node] + start].astype(np.int64)
                cell += node * CELLS + np.arange(tried)[:, None] * (nodes * CELLS)
                cell += cell
                cell += ups[own]
                sums[tree] += np.bincount(cell.ravel(), np.tile(draws[own], tried), size).astype(np.int32)
        for tree in range(trees):
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": pa.array([sums[tree].tobytes()], pa.binary())})

    def split(table: pa.Table) -> pa.Table:
        tree, counts = table["tree"][0].as_py(), np.zeros(size, dtype=np.int64)
        for part in table["counts"]:
            counts += np.frombuffer(part.as_buffer(), np.int32)
        found = _best_splits(counts.reshape(tried, nodes, CELLS, 2), state.value[3][tree])
        return pa.Table.from_pylist([dict(zip(SPLIT_SCHEMA.names, (first + tree, *found), strict=True))], SPLIT_SCHEMA)

    return binned.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(split, SPLIT_COLUMNS)


class ForestModel(Model, HasFeaturesCol, MLReadable, MLWritable):
    """Adds ``probability``, the trees' mean share of ups (a vector, as MLlib's classifiers do), and the more probable class as ``prediction``."""

    def __init__(self, features: np.ndarray = None, thresholds: np.ndarray = None, chances: np.ndarray = None) -> None:
        super().__init__()
        self.features, self.thresholds, self.chances = features, thresholds, chances

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = dataset.sparkSession.sparkContext.broadcast((self.features, self.thresholds, self.chances))

        @F.pandas_udf("double")
        def chance(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series(dtype="float64")
            rows = np.stack(features.to_numpy())
            flat, base, total = rows.ravel(), np.arange(len(rows)) * rows.shape[1], np.zeros(len(rows))
            for splits, thresholds, chances in zip(*trees.value, strict=True):
                total += chances[_node(flat, base, splits, thresholds)]
            return pd.Series(total / len(trees.value[0]))

        scored = dataset.withColumn("probability", chance(vector_to_array(self.getFeaturesCol())))
        decided = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
        return decided.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), "probability")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: ForestModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = SparkSession.active(), self.model
        DefaultParamsWriter.saveMetadata(model, path, spark)
        trees = zip(range(len(model.features)), model.features.tolist(), model.thresholds.tolist(), model.chances.tolist(), strict=True)
        spark.createDataFrame(list(trees), TREE_COLUMNS).coalesce(1).write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        trees = spark.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        model = ForestModel(_matrix(trees["features"]).astype(np.int64), _matrix(trees["thresholds"]), _matrix(trees["chances"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
