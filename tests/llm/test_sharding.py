"""Shards hold every row once, fit the limit, and split no further than they must."""

from collections import defaultdict

from panelspark.llm.sharding import shard_documents, write_shards
from panelspark.session import run_dir


def check(found, rows, limit):
    assert sorted(r[0] for r in found) == sorted(i for i, _ in rows)
    held = defaultdict(list)
    for _, size, shard in found:
        held[shard].append(size)
    for shard, sizes in held.items():
        assert sum(sizes) <= limit or len(sizes) == 1
        if shard != "b":  # the bucket it was split from did not fit
            parent = [x for s, own in held.items() if s.startswith(shard[:-1]) for x in own]
            assert sum(parent) > limit
            assert not any(s != shard and s.startswith(shard) for s in held)
    return held


def test_shards_fit_and_split_only_when_overfull(spark):
    rows = [(i, "x" * (i % 97 * 10)) for i in range(3000)] + [(5000, "y" * 90_000)]
    rows += [(7, "z" * 500)] * 800  # one key with a third of the bytes
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as depth", "2 as address")
    found = [tuple(r) for r in shard_documents(docs, 30_000).collect()]
    assert len(check(found, rows, 30_000)) > 60


def test_one_shard_nulls_and_empty(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "é")], "doc_id long, text string")
    assert sorted(map(tuple, shard_documents(docs).collect())) == [(1, 0, "b"), (2, 0, "b"), (2, 2, "b")]
    assert shard_documents(docs.limit(0)).count() == 0


def test_written_shards_round_trip(spark):
    rows = [(i, f"text {i}" * 20) for i in range(500)]
    docs, path = spark.createDataFrame(rows, "doc_id long, text string"), run_dir(spark, "test-shards")
    write_shards(docs, path, 20_000)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select("doc_id", "text").collect())) == rows
    assert back.select("shard_id").distinct().count() >= 4
