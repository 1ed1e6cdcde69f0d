"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.scratch import Scratch


def _hang_on_smallest(links: DataFrame, larger_only: bool, scratch: Scratch, name: str) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or to the node itself if that is smaller).

    With ``larger_only`` the larger neighbours move; otherwise the smaller ones
    and the node do. Alternating the two turns every component into a star.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = scratch.save(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), f"{name}-low-{larger_only}")
    moved = links.join(low, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = low.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own)
    return moved.where("a <> b").distinct()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Columns ``node, component`` (the smallest node reached) for every node of ``links`` (columns ``a, b``).

    Links of a hub are never gathered: minima are aggregated, written and joined back, so that
    Spark can split a hub's rows over tasks. Each round is written to the scratch folder; the rounds grow with the logarithm of
    the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before, turn = scratch.save(links, f"{name}-0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        at = f"{name}-{turn}"
        links = scratch.save(_hang_on_smallest(links, True, scratch, at), f"{at}-wide")
        links = scratch.save(_hang_on_smallest(links, False, scratch, at), at)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
