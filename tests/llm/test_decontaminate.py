"""Benchmark overlaps on small made-up passages."""

import random

import numpy as np
import pyarrow as pa

from panelspark.llm.decontaminate import Seeds, benchmark_overlaps, longest_tiles
from panelspark.llm.words import text_chunks


def common_runs(docs, items, size):
    """The longest common runs ``(document word, item word, length)`` of each document and item."""
    seeds = Seeds([*enumerate(items)], size)
    found = {}
    for row, words in text_chunks(pa.array(docs, pa.string())):
        for text, item, *run in np.column_stack(seeds.runs(words.hashes, words.first)).tolist():
            found.setdefault((row + text, item), []).append(tuple(run))
    return found


def plain_tiles(doc, item, size):
    """Greedy string tiling by trying every pair of positions."""
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (
                    i + n < len(item) and d + n < len(doc) and free_item[i + n] and free_doc[d + n]
                    and item[i + n] == doc[d + n]
                ):
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < size:
            return tiles
        tiles.append((d, i, n))
        free_doc[d : d + n] = free_item[i : i + n] = [False] * n


def test_tiles_equal_plain_search():
    rnd = random.Random(5)
    docs = [rnd.choices("abc", k=rnd.randint(0, 40)) for _ in range(30)]
    items = [rnd.choices("abc", k=rnd.randint(0, 25)) for _ in range(12)] + [["a"] * 20]
    runs = common_runs([" ".join(d) for d in docs], [" ".join(i) for i in items], 3)
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            own = runs.get((d, i))
            found = longest_tiles(np.array(own, dtype=np.int64), 3) if own else []
            assert found == plain_tiles(doc, item, 3)


def test_a_word_repeated_very_often_is_listed_by_runs():
    runs = common_runs(["so " * 1_000_000], ["so " * 300], 5)[0, 0]
    assert len(runs) == 1_000_000 + 300 - 9 and max(n for _, _, n in runs) == 300


def test_exact_reordered_and_clean(spark):
    rnd = random.Random(6)
    words = [f"q{i}" for i in range(500)]
    item = rnd.sample(words, 40)
    noise = [" ".join(rnd.choices(words, k=60)) for _ in range(4)]
    moved = item[20:] + ["between"] + item[:20]
    docs = [
        (1, f"{noise[0]} {' '.join(item).upper()}! {noise[1]}"),
        (2, f"{noise[0]} {', '.join(moved)} {noise[2]}"),
        (3, noise[3]),
        (4, " ".join(item[:12])),
        (5, None),
        (6, ""),
        (1, f"{noise[0]} {' '.join(item).upper()}! {noise[1]}"),
        (None, " ".join(item)),
    ]
    benchmark = [(9, " ".join(item)), (10, "too short"), (11, None), (9, " ".join(item))]
    found = benchmark_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as coverage"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found) == [(1, 9, 1.0, 1), (2, 9, 1.0, 2)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
    assert benchmark_overlaps(docs, items).count() == 1
