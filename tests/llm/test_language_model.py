"""Language-model scores against plain counting."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from panelspark.llm import language_model
from panelspark.llm.language_model import SMOOTHING, PairFilter, fit_language_model, split_pair


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def plain_base(train, texts):
    seen = Counter(w for t in train for w in tokens(t))
    total = sum(seen.values()) + len(seen) + 1
    return [(len(tokens(t)), sum(w in seen for w in tokens(t)), sum(log10((seen[w] + 1) / total) for w in tokens(t))) for t in texts]


def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as n", "2 as row")


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences in which some words like to follow others."""
    rnd = random.Random(13)
    words = [f"w{i}" for i in range(200)]
    out = []
    for _ in range(400):
        own = [rnd.choice(words)]
        for _ in range(rnd.randint(0, 60)):
            own.append(f"W{int(own[-1][1:]) * 7 % 200}" if rnd.random() < 0.7 else f"rare{rnd.randrange(9999)}" if rnd.random() < 0.1 else rnd.choice(words))
            if own[-1].startswith("rare"):
                own.append("w1")
        out.append(" ".join(own))
    return [*out, None, "", " \t", out[0]]


@pytest.mark.parametrize("common", [1 << 20, 100])
def test_base_scores_and_gain_of_pairs(spark, texts, common, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    train = texts[:300]
    model = fit_language_model(table(spark, train))
    assert model.tokens == sum(len(tokens(t)) for t in train)
    found = sorted(map(tuple, model.score(table(spark, texts)).collect()))
    for (doc_id, n_tokens, n_known, base, score), expected in zip(found, plain_base(train, texts), strict=True):
        assert (n_tokens, n_known) == expected[:2]
        assert abs(base - expected[2]) < 1e-9 * (1 + abs(base))
        assert score < 0
    held_out = [r for r in found if 300 <= r[0] < 400]
    if common > 1000:
        assert sum(r[4] for r in held_out) > sum(r[3] for r in held_out) + 500


@pytest.mark.parametrize("common", [1 << 20, 100])
def test_all_repeated_pairs_count_whatever_is_sent_at_a_time(spark, texts, common, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "SEGMENT_WORDS", 1000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1000)
    texts = [*texts, *["seldom pair"] * 2]
    model = fit_language_model(table(spark, texts))
    assert len(model.blocks) > 4
    words = Counter(w for t in texts for w in tokens(t))
    pairs = Counter(p for t in texts for p in zip([None, *tokens(t)], tokens(t), strict=False))
    total = sum(words.values()) + len(words) + 1

    def plain(text):
        out = 0
        for before, word in zip([None, *tokens(text)], tokens(text), strict=False):
            pair = 2 ** (pairs[before, word].bit_length() - 1) if pairs[before, word] > 1 else 0
            out += log10((pair + SMOOTHING * (words[word] + 1) / total) / (words[before] + SMOOTHING))
        return out

    rows = table(spark, texts)
    found = {r.doc_id: r.score for r in model.score(rows.union(rows.limit(5))).collect()}
    more = [found[i] - plain(t) for i, t in enumerate(texts)]
    # the filter may read a count too high, never too low
    assert min(more) > -1e-6 and sum(more) < 0.1 * len(texts)


def test_filter_returns_counts_rounded_down():
    rng = np.random.default_rng(14)
    pairs = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64)
    counts = rng.integers(2, 5000, 20_000)
    segment, rest = split_pair(pairs, 4)
    held = PairFilter([PairFilter.build(rest[:20_000][segment[:20_000] == s], counts[segment[:20_000] == s]) for s in range(4)])
    exact = 2.0 ** np.floor(np.log2(counts))
    found = held.counts(pairs)
    assert (found[:20_000] >= exact).all() and (found[:20_000] > exact).mean() < 0.01
    assert (found[20_000:] > 0).mean() < 0.01


def test_empty_tables(spark):
    model = fit_language_model(table(spark, ["a b"]).limit(0))
    assert [tuple(r) for r in model.score(table(spark, ["a b"])).collect()] == [(0, 3, 0, 0.0, 0.0)]
    assert model.score(table(spark, ["a"]).limit(0)).count() == 0
