"""Gradient-boosted symmetric trees on log loss, fitted in blocks of rounds.

All nodes of one level of a symmetric tree split at the same feature and threshold, so a
tree of depth d is d comparisons and 2^d leaf values. Rounds depend on each other and a
Spark job for each would cost more than its work, so a task runs a whole block of them on
its share of the rows. Small tables are one share, which sees every round. Larger ones
are dealt into shares of bounded size. Several members grow side by side, each from
another share and from the next one in the next block, and their scores are averaged.
Blocks are short enough for every share to have its turn. The trees so far are saved
after each block, so a stopped fit resumes from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import path_exists, run_dir

#: Rows of one share, which one task holds with about 2 kB each; a round takes it about 0.1 s.
SHARE_ROWS = 1 << 15
#: Members of a large fit of 2,000 rounds, which add some 4 MB each to the model; a fit of fewer rounds has more.
MEMBERS, MEMBER_ROUNDS = 16, 2000
#: Most rounds of one block.
BLOCK_ROUNDS = 250
#: Histogram cells of a feature.
CELLS = 32
#: Up to this many leaves, features are counted in pairs: one count by both cells gives the sums of either.
PAIRED_LEAVES = 8
#: Gradients are rounded to whole multiples of 2^-GRADIENT_BITS: their sums are exact, whatever the order of rows.
GRADIENT_BITS = 26
#: Bits of a double that hold the sum of slopes, and of curvatures, while splits are sought.
SUM_BITS = 26

TREE_COLUMNS = "member int, round int, features array<int>, thresholds array<double>, leaves array<double>"
_LISTS = {"features": pa.int32(), "thresholds": pa.float64(), "leaves": pa.float64()}
TREE_SCHEMA = pa.schema([("member", pa.int32()), ("round", pa.int32()), *((k, pa.list_(v)) for k, v in _LISTS.items())])


@dataclass(frozen=True)
class Settings:
    """Rounds, depth and learning rate; ``penalty`` shrinks leaves of few rows; shares of rows and features that each tree sees."""

    rounds: int = 2000
    depth: int = 8
    rate: float = 0.05
    penalty: float = 3.0
    row_share: float = 1.0
    feature_share: float = 1.0


@dataclass
class Trees:
    """Consecutive trees: the feature and threshold of each level, and the leaf values (first level = highest bit)."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Trees:
        ordered = table.sort_by("round")
        lists = (ordered[name].combine_chunks().flatten().to_numpy() for name in ("features", "thresholds", "leaves"))
        return cls(*(x.reshape(len(ordered), -1) for x in lists))

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all trees' values for each row."""
        total, columns = np.zeros(len(rows)), np.ascontiguousarray(rows.T)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            leaf = np.zeros(len(rows), dtype=np.int32)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf += leaf
                leaf += columns[feature] > threshold
            total += leaves[leaf]
        return total


def cut_points(column: np.ndarray) -> np.ndarray:
    """The values after which the column can be cut: all but the largest, or ``CELLS - 1`` that make cells of about equal size."""
    values = np.unique(column)
    if len(values) > CELLS:
        return np.unique(np.quantile(column, np.arange(1, CELLS) / CELLS, method="lower"))
    return values[:-1]


class Histograms:
    """Sums of gradients and curvatures by feature, leaf and cell."""

    def __init__(self, rows: np.ndarray) -> None:
        self.edges = [cut_points(column) for column in rows.T]
        self.cells = np.array([np.searchsorted(edges, column) for edges, column in zip(self.edges, rows.T, strict=True)], dtype=np.uint8)
        second = np.vstack([self.cells[1::2], np.zeros((len(self.cells) % 2, len(rows)), dtype=np.uint8)])
        self.pairs = self.cells[::2].astype(np.uint16) * CELLS + second
        self.open = np.array([np.arange(CELLS) < len(edges) for edges in self.edges])

    def count(self, leaf: np.ndarray, leaves: int, values: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Sums of ``values`` over the rows ``own``."""
        if leaves <= PAIRED_LEAVES:
            first, values = leaf[own] * CELLS**2, values[own]
            sums = np.empty((2 * len(self.pairs), leaves, CELLS))
            for n, cells in enumerate(self.pairs):
                both = np.bincount(first + cells[own], values, leaves * CELLS**2).reshape(leaves, CELLS, CELLS)
                sums[2 * n], sums[2 * n + 1] = both.sum(axis=2), both.sum(axis=1)
            return sums[: len(self.cells)]
        first, values = leaf[own] * CELLS, values[own]
        sums = [np.bincount(first + cells[own], values, leaves * CELLS) for cells in self.cells]
        return np.array(sums).reshape(-1, leaves, CELLS)

    def best_split(self, sums: np.ndarray, penalty: float, features: np.ndarray) -> tuple[int, int]:
        """Which of ``features``, and after which cell, splits all leaves with the lowest loss; ties go to the first."""
        slope, curve = left = _apart(np.cumsum(sums, axis=2))
        whole = left[:, :1, :, -1:].copy()
        gain = slope * slope / (curve + np.float32(penalty))
        np.subtract(whole, left, out=left)
        slope *= slope
        curve += np.float32(penalty)
        slope /= curve
        gain += slope
        return divmod(int(np.where(self.open & features[:, None], gain.sum(axis=1), -1).argmax()), CELLS)


def _together(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and curvatures in one number each, so that one sum gives both; and the unit of the curvatures.

    Each is rounded to as many steps of its largest value as leave exact sums. Only the
    search for splits uses them.
    """
    steps = 2.0 ** (SUM_BITS - len(slope).bit_length())
    units = [steps / max(np.abs(x).max(), 1e-300) for x in (slope, curve)]
    return np.rint(slope * units[0]) * 2.0**SUM_BITS + np.rint(curve * units[1]), units[1]


def _apart(sums: np.ndarray) -> np.ndarray:
    slope = np.floor(sums * 2.0**-SUM_BITS)
    return np.array([slope, sums - slope * 2.0**SUM_BITS], dtype=np.float32)


def boost(rows: np.ndarray, up: np.ndarray, margin: np.ndarray, first: int, rounds: int, settings: Settings) -> Trees:
    """The trees of ``rounds`` more rounds from number ``first`` on, for rows whose score so far is ``margin``."""
    depth, penalty = settings.depth, settings.penalty * 2.0**GRADIENT_BITS
    histograms, margin, unit = Histograms(rows), margin.copy(), 2.0**GRADIENT_BITS
    found = Trees(np.zeros((rounds, depth), np.int32), np.full((rounds, depth), np.inf), np.zeros((rounds, 1 << depth)))
    if not histograms.open.any():
        histograms.open[0, 0], histograms.edges[0] = True, np.array([np.inf])  # all rows are equal: one leaf takes them
    everyone, width = np.arange(len(rows)), rows.shape[1]
    for n in range(rounds):
        draw = np.random.default_rng(first + n)
        features = draw.permutation(width) < max(1, round(settings.feature_share * width))
        chance = 1 / (1 + np.exp(-margin))
        values = np.rint(np.array([up - chance, chance * (1 - chance)]) * unit)
        if settings.row_share < 1:
            values *= draw.random(len(rows)) < settings.row_share
        both, scale = _together(*values)
        leaf = np.zeros(len(rows), dtype=np.int64)
        sums = histograms.count(leaf, 1, both, everyone)
        for level in range(depth):
            feature, cell = histograms.best_split(sums, penalty * scale, features)
            found.features[n, level], found.thresholds[n, level] = feature, histograms.edges[feature][cell]
            above = histograms.cells[feature] > cell
            if level + 1 < depth:
                fewer = int(above.sum() * 2 <= len(rows))
                counted = histograms.count(leaf, 1 << level, both, np.flatnonzero(above == fewer))
                split = np.empty((width, 2 << level, CELLS))
                split[:, fewer::2], split[:, 1 - fewer :: 2] = counted, sums - counted
                sums = split
            leaf = 2 * leaf + above
        slope, curve = (np.bincount(leaf, value, 1 << depth) for value in values)
        found.leaves[n] = settings.rate * slope / (curve + penalty)
        margin += found.leaves[n][leaf]
    return found


class SymmetricTrees(Estimator, HasFeaturesCol, HasLabelCol):
    """Boosting with the given ``Settings``.

    The columns are a ``features`` vector of finite numbers and a 0/1 ``label``. The same rows
    give the same model however they are spread; equal rows count as often as they occur.
    """

    def __init__(self, settings: Settings = Settings(), progress: str | None = None) -> None:
        super().__init__()
        self.settings, self.progress = settings, progress

    def keep_progress(self, path: str) -> SymmetricTrees:
        """This estimator, saving each block of rounds under ``path`` and resuming from the blocks found there."""
        return SymmetricTrees(self.settings, path)

    def _fit(self, dataset: DataFrame) -> SymmetricTreesModel:
        values = vector_to_array(self.getFeaturesCol())
        rows = dataset.select(values.alias("features"), F.col(self.getLabelCol()).cast("double").alias("label"))
        counts = rows.agg(F.count("*").alias("n"), F.avg("label").alias("up")).first()
        if not counts["n"]:
            raise ValueError("no rows to fit")
        shares = -(-counts["n"] // SHARE_ROWS)
        members = min(shares, MEMBERS * max(1, MEMBER_ROUNDS // self.settings.rounds))
        block_rounds = max(1, min(BLOCK_ROUNDS, self.settings.rounds * members // shares))
        rows = rows.withColumn("key", F.xxhash64("features", "label"))
        rows = rows.withColumn("share", F.pmod(F.hash("key"), F.lit(shares)))
        rows = _by_share(rows) if shares > 1 else rows.persist()
        odds = min(max(counts["up"], 1e-6), 1 - 1e-6)
        start = float(np.log(odds / (1 - odds)))
        trees = TREE_SCHEMA.empty_table()
        try:
            for block, first in enumerate(range(0, self.settings.rounds, block_rounds)):
                turn = {(member * shares // members + block) % shares: member for member in range(members)}
                member = F.element_at(F.create_map(*[F.lit(x) for pair in turn.items() for x in pair]), F.col("share"))
                rounds = F.lit(min(block_rounds, self.settings.rounds - first))
                own = rows.where(F.col("share").isin(*turn)).withColumns({"member": member, "rounds": rounds})
                own = own.repartitionById(members, "member")  # a task each: in hashed or merged partitions, members would wait for others
                trees = pa.concat_tables([trees, self._saved_block(own, trees, start, first)])
        finally:
            rows.unpersist()
        return SymmetricTreesModel(start, trees)

    def _saved_block(self, rows: DataFrame, trees: pa.Table, start: float, first: int) -> pa.Table:
        if self.progress is None:
            return self._block(rows, trees, start, first).toArrow().cast(TREE_SCHEMA)
        path = f"{self.progress}/from-{first}"
        if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
            self._block(rows, trees, start, first).write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.parquet(path).toArrow().cast(TREE_SCHEMA)

    def _block(self, rows: DataFrame, trees: pa.Table, start: float, first: int) -> DataFrame:
        """The next trees of each member, from its rows of this block, which are a partition."""
        settings = self.settings
        so_far = rows.sparkSession.sparkContext.broadcast(_by_member(trees))

        def more(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not (batches := [b for b in batches if len(b)]):
                return
            table = pa.Table.from_batches(batches).sort_by("key")  # in an order that only the rows decide
            member, rounds = table["member"][0].as_py(), table["rounds"][0].as_py()
            values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            before = so_far.value.get(member)
            margin = start + (before.margin(values) if before else np.zeros(len(values)))
            found = boost(values, table["label"].to_numpy(), margin, first, rounds, settings)
            yield from pa.table(
                {
                    "member": pa.array([member] * rounds, pa.int32()),
                    "round": pa.array(range(first, first + rounds), pa.int32()),
                    "features": found.features.tolist(),
                    "thresholds": found.thresholds.tolist(),
                    "leaves": found.leaves.tolist(),
                },
                schema=TREE_SCHEMA,
            ).to_batches()

        return rows.mapInArrow(more, TREE_COLUMNS)


def _by_share(rows: DataFrame) -> DataFrame:
    """The rows, written with a folder for each share, so that a block reads no others."""
    path = run_dir(rows.sparkSession, "boosting-shares")
    rows.repartition("share").write.partitionBy("share").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _by_member(trees: pa.Table) -> dict[int, Trees]:
    return {m: Trees.of(trees.filter(pc.field("member") == m)) for m in trees["member"].unique().to_pylist()}


class SymmetricTreesModel(Model, HasFeaturesCol, MLReadable, MLWritable):
    """Adds ``probability`` (a vector, as MLlib's classifiers do) and the more probable class as ``prediction``."""

    def __init__(self, start: float = 0.0, trees: pa.Table = TREE_SCHEMA.empty_table()) -> None:
        super().__init__()
        self.start, self.trees = start, trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start = self.start
        members = dataset.sparkSession.sparkContext.broadcast(list(_by_member(self.trees).values()))

        @F.pandas_udf("double")
        def chance(features: pd.Series) -> pd.Series:
            rows = np.stack(features.to_numpy()) if len(features) else np.zeros((0, 1))
            margin = start + np.mean([m.margin(rows) for m in members.value], axis=0) if len(rows) else np.zeros(0)
            return pd.Series(1 / (1 + np.exp(-margin)))

        scored = dataset.withColumn("probability", chance(vector_to_array(self.getFeaturesCol())))
        decided = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
        return decided.withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), "probability")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: SymmetricTreesModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = SparkSession.active()
        DefaultParamsWriter.saveMetadata(self.model, path, spark, {"start": self.model.start})
        spark.createDataFrame(self.model.trees).coalesce(1).write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> SymmetricTreesModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = SymmetricTreesModel(metadata["start"], spark.read.parquet(f"{path}/trees").toArrow().cast(TREE_SCHEMA))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
