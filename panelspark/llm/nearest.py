"""Exact nearest neighbours by a block matrix join on 8-bit vectors.

Queries go to the workers in blocks; each task multiplies its vectors with them in
tiles. Products of 8-bit codes give every distance up to a known quantisation error,
and only pairs that the error leaves in doubt are computed in double precision.
Each task keeps the best of each query, and these short lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch
from panelspark.session import materialize

#: Queries sent to the workers at a time, by components; more queries take more scans.
BLOCK_COMPONENTS = 1 << 22
#: Rows and queries of one tile of products, which bound a task's memory however many queries a block has.
TILE_ROWS, TILE_QUERIES = 2048, 1024
#: Pairs computed in double precision at a time.
EXACT_PAIRS = 1 << 16
#: Allowance for rounding in the bounds, relative to the vectors' lengths.
ROUNDING = 1e-6


class Coded:
    """Vectors with their 8-bit codes, scales, and distances between code and vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.error = np.sqrt(((vectors - codes * self.scale[:, None]) ** 2).sum(axis=1))
        self.codes = codes.astype(np.int8)
        self.square = (codes**2).sum(axis=1) * self.scale**2
        self.error += ROUNDING * np.sqrt(self.square)

    @cached_property
    def wide(self) -> np.ndarray:
        """Codes in the smallest float type that holds every product sum exactly."""
        return self.codes.astype(np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64)


class Best:
    """The ``k`` nearest rows so far of each query; ties go to the smaller id."""

    def __init__(self, queries: Coded, k: int) -> None:
        self.queries, self.codes, self.k = queries, queries.wide, k
        self.query, self.ids, self.score = (np.empty(0, t) for t in (np.int64, np.int64, np.float64))
        self.reach = np.full(len(queries.ids), np.inf)

    def see(self, rows: Coded) -> None:
        q = self.queries
        product = (self.codes @ rows.wide.T).astype(np.float64) * q.scale[:, None] * rows.scale
        about = np.sqrt(np.maximum(q.square[:, None] + rows.square - 2 * product, 0))
        slack = q.error[:, None] + rows.error
        own = q.ids[:, None] == rows.ids
        about[own] = np.inf
        reach = self.reach
        if len(rows.ids) >= self.k:
            reach = np.minimum(reach, np.partition(about + slack, self.k - 1, axis=1)[:, self.k - 1])
        query, row = np.nonzero((about - slack <= reach[:, None]) & ~own)
        for at in range(0, len(query), EXACT_PAIRS):
            a, b = query[at : at + EXACT_PAIRS], row[at : at + EXACT_PAIRS]
            self._keep(a, rows.ids[b], np.sqrt(((q.vectors[a] - rows.vectors[b]) ** 2).sum(axis=1)))

    def _keep(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.score, score)))
        order = np.lexsort((ids, score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[place < self.k], query[place < self.k]
        self.query, self.ids, self.score = query, ids[order], score[order]
        full = np.flatnonzero(place[place < self.k] == self.k - 1)
        self.reach[query[full]] = self.score[full]


def _valid(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    )


def _matrices(ids: np.ndarray, vectors: pa.Array) -> Iterator[Coded]:
    """The vectors of each length as one matrix."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.asarray(vectors.flatten())
    first = np.asarray(vectors.offsets)[:-1] - vectors.offsets[0].as_py()
    for size in np.unique(lengths):
        own = np.flatnonzero(lengths == size)
        for at in range(0, len(own), TILE_ROWS):
            part = own[at : at + TILE_ROWS]
            yield Coded(ids[part], values[first[part][:, None] + np.arange(size)])


def _query_tiles(queries: DataFrame) -> list[Coded]:
    """A block of queries, in tiles of vectors of one length."""
    by_length: dict[int, list] = {}
    for row in sorted(map(tuple, queries.collect())):
        by_length.setdefault(len(row[1]), []).append(row)
    tiles = [own[at : at + TILE_QUERIES] for own in by_length.values() for at in range(0, len(own), TILE_QUERIES)]
    return [Coded(np.array([i for i, _ in x], np.int64), np.array([v for _, v in x])) for x in tiles]


def _nearest_to_block(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``rows`` to each of a bounded block of queries."""
    shared = rows.sparkSession.sparkContext.broadcast(_query_tiles(queries))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [Best(q, k) for q in shared.value]
        for batch in batches:
            for tile in _matrices(np.asarray(batch.column(0)), batch.column(1)):
                for x in lists:
                    if x.codes.shape[1] == tile.codes.shape[1]:
                        x.see(tile)
        for x in lists:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.queries.ids[x.query]), pa.array(x.ids), pa.array(x.score)], ["query_id", "vec_id", "score"]
            )

    found = rows.mapInArrow(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest(
    queries: DataFrame, rows: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows nearest to each query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    Rows with the query's id are not its neighbours, and only vectors of one length
    are compared. Vectors that are null, all zero, or hold null or non-finite
    components take no part, nor do rows with a null id. Every row counts, repeated
    ones too; of queries with one id, the smallest vector asks. Ties go to the
    smaller id. Empty tables give an empty result; other columns are ignored.
    """
    with Scratch(rows.sparkSession, "nearest") as scratch:
        asked = _valid(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
        asked = scratch.save(asked, "queries")
        size = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
        blocks = 1 + 2 * size // BLOCK_COMPONENTS
        for block in range(blocks):
            own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            scratch.save(_nearest_to_block(own, _valid(rows, id_col, vector_col), k), f"found/block={block}")
        found = rows.sparkSession.read.parquet(f"{scratch.path}/found")
        return materialize(found.select("query_id", "rank", "vec_id", "score"), "nearest")
