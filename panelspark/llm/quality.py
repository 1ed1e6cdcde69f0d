"""A text-quality classifier made of a few readable rules over text statistics.

Shallow trees propose rules: every path from a root is a conjunction of limits on
statistics. A lasso logistic regression weighs them and drops most. What is left is
compiled into one Spark expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelspark.llm.training import TRAINING_ROWS, labelled_sample, prior
from panelspark.llm.words import Words, text_chunks, windows

STATISTICS = [
    "log_words", "upper_share", "digit_share", "symbol_share", "exclamation_share", "mark_share", "word_bytes",
    "distinct_words", "repeated_neighbours", "commonest_word", "distinct_triples", "words_per_line",
]
TREES, DEPTH, LASSO = 24, 3, 0.001

_KIND = np.zeros(256, dtype=np.uint8)
for _n, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#$%&*+/<=>@[\\]^_`{|}~", b"!", b".,;:'\"?-()", b"\n"), 1):
    _KIND[list(_chars)] = _n


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _largest_and_distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each text's commonest hash occurs, and how many distinct ones it has."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    owner = (keys[first] >> np.uint64(40)).astype(np.int64)
    largest = np.zeros(texts, dtype=np.int64)
    np.maximum.at(largest, owner, np.diff(np.append(first, len(keys))))
    return largest, np.bincount(owner, minlength=texts)


def statistics(words: Words) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; zeros for an empty one."""
    texts, text, count = len(words.first) - 1, words.text, np.diff(words.first)
    size = np.diff(words.offsets)
    kinds = np.zeros((8, texts))
    for kind in range(1, 8):
        total = np.concatenate([[0], np.cumsum(_KIND[words.data] == kind)])
        kinds[kind] = np.diff(total[words.offsets])
    largest, distinct = _largest_and_distinct(words.hashes, text, texts)
    triples = windows(words.hashes, 3)
    inside = text[: len(triples)] == text[len(text) - len(triples) :]
    _, distinct_triples = _largest_and_distinct(triples[inside], text[: len(triples)][inside], texts)
    again = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    return np.column_stack(
        [
            np.log1p(count),
            _share(kinds[1], kinds[1] + kinds[2]),
            *(_share(kinds[k], size) for k in (3, 4, 5, 6)),
            _share(np.bincount(text, words.end - words.start, minlength=texts), count),
            _share(distinct, count),
            _share(np.bincount(text[1:][again], minlength=texts), count),
            _share(largest, count),
            _share(distinct_triples, count - 2),
            _share(count, kinds[7] + 1),
        ]
    )


@F.arrow_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.empty((0, len(STATISTICS))), *(statistics(words) for _, words in text_chunks(texts))])
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], STATISTICS)


@dataclass(frozen=True)
class Rule:
    """Limits ``(statistic, is above, threshold)`` that must all hold, and the rule's weight."""

    limits: tuple[tuple[str, bool, float], ...]
    weight: float = 1.0

    def column(self, stats: Column) -> Column:
        return reduce(and_, (stats[s] > t if above else stats[s] <= t for s, above, t in self.limits))


def tree_rules(described: str) -> set[Rule]:
    """Every path from a root in the description that Spark prints of a forest."""
    rules, path = set(), []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", described, re.M):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (STATISTICS[int(feature)], sign == ">", float(threshold)))]
        rules.add(Rule(tuple(sorted(limit for _, limit in path))))
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    bias: float
    rules: list[Rule]

    def score(self, text: Column) -> Column:
        """The score of a text column."""
        return self.of_statistics(text_statistics(F.coalesce(text.cast("string"), F.lit(""))))

    def of_statistics(self, stats: Column) -> Column:
        # one pass over the statistics: the list holds them once, however many rules read them
        total = F.transform(
            F.array(stats), lambda s: sum((F.when(r.column(s), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.bias))
        )[0]
        return 1 / (1 + F.exp(-total))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Fit on a sample of about ``rows`` labelled documents at most.

    Labels that are null or disagree are left out. Without both labels there is
    nothing to tell apart, and every text gets the smoothed share of label 1.
    """
    stats = text_statistics(F.coalesce("text", F.lit("")))
    sample = labelled_sample(docs, labels, label, rows).select("label", stats.alias("stats")).cache()
    try:
        kinds, share = prior(sample)
        constant = RuleEnsemble(float(np.log(share / (1 - share))), [])
        if kinds < 2:
            return constant
        vector = array_to_vector(F.array(*(F.col("stats")[s] for s in STATISTICS)))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=1)
        rules = sorted(
            tree_rules(forest.fit(sample.select("label", vector.alias("features"))).toDebugString), key=lambda r: r.limits
        )
        if not rules:
            return constant
        held = array_to_vector(F.array(*(r.column(F.col("stats")).cast("double") for r in rules)))
        lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60)
        model = lasso.fit(sample.select("label", held.alias("features")))
    finally:
        sample.unpersist()
    kept = [Rule(r.limits, float(w)) for r, w in zip(rules, model.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(model.intercept), kept)
