"""Shards of bounded size by extendible hashing.

A row's address is a string of hash bits. A shard is a prefix of addresses; one whose
rows exceed the byte limit is split on the next bit, and no other is. The first half
of an address comes from the row's key, the second from its place in the table, so
rows of one overfull key are split too. All steps are joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch
from panelspark.session import materialize

ADDRESS_BITS = 62
#: Further bits that one pass over the open rows looks at.
BITS_A_PASS = 8


def _address(key: Column) -> Column:
    half = ADDRESS_BITS // 2
    of_key = F.shiftrightunsigned(F.xxhash64(key), 64 - half)
    of_place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - half)
    return F.shiftleft(of_key, half).bitwiseOR(of_place)


def _prefix(bits: str, drop: Column) -> Column:
    """``bits`` without the last ``drop``, which differ from row to row."""
    return F.call_function("shiftright", F.col(bits), drop)


def _shards(rows: DataFrame, limit: int, scratch: Scratch) -> DataFrame:
    """``rows`` (with ``address, n_bytes``) and the ``depth`` of each row's shard."""
    size = rows.agg(F.sum("n_bytes")).first()[0] or 0
    below, depth, done = 0, min(ADDRESS_BITS, BITS_A_PASS + (size // limit).bit_length()), []
    while True:
        cell = F.shiftright("address", ADDRESS_BITS - depth)
        cells = rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        cells = scratch.save(cells, f"cells-{depth}")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(below), F.lit(depth))))
        levels = levels.withColumn("prefix", _prefix("cell", F.lit(depth) - F.col("depth")))
        fits = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("held"), F.sum("n_rows").alias("rows"))
        fits = fits.where((F.col("held") <= limit) | (F.col("rows") == 1) | (F.col("depth") == ADDRESS_BITS))
        chosen = levels.join(fits.select("depth", "prefix"), ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        chosen = scratch.save(chosen, f"chosen-{depth}")
        placed = scratch.save(rows.withColumn("cell", cell).join(chosen, "cell", "left").drop("cell"), f"placed-{depth}")
        done.append(placed.where("depth is not null"))
        rows = placed.where("depth is null").drop("depth")
        if depth == ADDRESS_BITS or rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        below, depth = depth + 1, min(ADDRESS_BITS, depth + BITS_A_PASS)


def _shard_id() -> Column:
    prefix = _prefix("address", F.lit(ADDRESS_BITS) - F.col("depth"))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin(prefix), F.col("depth"), F.lit("0")))
    return F.concat(F.lit("b"), bits)


def shard_documents(docs: DataFrame, limit: int = 64 << 20, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key, n_bytes, shard_id`` (``b`` and the hash bits that the shard's rows share).

    The texts of a shard have at most ``limit`` bytes of UTF-8; only a single text
    above the limit has a larger shard, to itself. A null text has no bytes, and a
    null key counts as one key. Repeated rows stay repeated; an empty table gives an
    empty result; other columns are ignored.
    """
    with Scratch(docs.sparkSession, "shards") as scratch:
        size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        rows = scratch.save(docs.select(key, size.alias("n_bytes"), _address(F.col(key)).alias("address")), "rows")
        return materialize(_shards(rows, limit, scratch).select(key, "n_bytes", _shard_id().alias("shard_id")), "shards")


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, key: str = "doc_id") -> None:
    """Write ``docs`` to a new folder as Parquet, one subfolder ``shard_id=...`` for each shard."""
    with Scratch(docs.sparkSession, "shard-files") as scratch:
        rows = scratch.save(docs.withColumn("address", _address(F.col(key))), "rows")
        size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        placed = _shards(rows.select("address", size.alias("n_bytes")), limit, scratch)
        named = placed.select("address", _shard_id().alias("shard_id")).distinct()
        rows.join(named, "address").drop("address").repartition("shard_id").write.partitionBy("shard_id").parquet(path)
