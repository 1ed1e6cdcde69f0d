"""Periodic runs of words against a search of all periods."""

import numpy as np

from panelspark.llm.word_runs import _search, word_runs


def all_runs(words, times, least):
    """Every maximal stretch with each period, kept if no smaller period fits it."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_equals_a_search_of_all_periods():
    rng = np.random.default_rng(3)
    texts = []
    for n in range(600):
        words = [b"%d" % w for w in rng.integers(1 + n % 5, size=n % 90)]
        for _ in range(n % 4):
            at, period = rng.integers(len(words) + 1), rng.integers(1, 9)
            words[at:at] = [b"%d" % w for w in rng.integers(6, size=period)] * int(rng.integers(2, 7)) + words[at : at + 2]
        texts.append(words)
    for times, least in ((4, 6), (2, 2), (3, 10)):
        assert _search(texts, times, least) == [all_runs(words, times, least) for words in texts]


def test_long_run_of_one_word_and_long_period():
    rng = np.random.default_rng(4)
    page = [b"%d" % w for w in rng.integers(1 << 40, size=2000)]
    assert _search([[b"a"] * 50_000, page * 5 + page[:7]], 4, 6) == [[(0, 50_000, 1)], [(0, 10_007, 2000)]]


def test_rows_and_collapsed_text(spark):
    texts = ["so so\tso so so  so it is it is it is it is it", None, "", " one two  three ", "a b " * 4, "a b " * 3]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(4, "a b " * 4, 2), (None, "x", 3)], "doc_id long, text string, runs int")
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs(table).collect()), key=str)
    assert found == [
        (0, [(0, 6, 1), (6, 9, 2)], "so it is"),
        (1, [], ""),
        (2, [], ""),
        (3, [], "one two three"),
        (4, [(0, 8, 2)], "a b"),
        (4, [(0, 8, 2)], "a b"),
        (5, [], "a b a b a b"),
        (None, [], "x"),
    ]
    assert word_runs(table.limit(0)).count() == 0
