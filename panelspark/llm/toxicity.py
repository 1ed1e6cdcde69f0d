"""Toxicity of texts by a weighted grammar over their clauses.

The insults are learned from labelled documents: words and word beginnings that
toxic texts use far more often, in varied company. A grammar of transducers weighs
them clause by clause with threats, targets, negations and reported speech, and a
logistic regression turns the weights of a text's clauses into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelspark.llm.grammar import INSULT, NEGATION, SPEECH, TARGET, THREAT, clause_weight
from panelspark.llm.training import TRAINING_ROWS, labelled_sample, prior
from panelspark.llm.words import PUNCTUATION, SPACES, Words, text_chunks

#: Everyday words of the closed classes, in English, German, French and Spanish.
CLOSED_CLASSES = {
    THREAT: "kill hurt destroy attack burn shoot stab töten umbringen schlagen tuer frapper brûler matar golpear quemar",
    TARGET: "you your yourself u he she they them him her du dich dir euch ihr sie tu te toi vous ils tú ti usted ustedes ellos",
    NEGATION: "not no never neither nor without nicht kein keine nie ne pas jamais sans nunca jamás sin",
    SPEECH: "said says say wrote called claimed quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
}
THREAT_WEIGHT = 3.0
#: Bytes of the word beginnings that are learned beside whole words.
BEGINNINGS = (4, 5, 6, 7)
#: A learned term occurs in so many toxic texts, after so many different words (of 64 kinds), ...
LEAST_TEXTS, LEAST_COMPANY = 6, 5
#: ... and its odds of being in a toxic text are so many times those of being in another (as a logarithm).
LEAST_LOG_ODDS = 2.5
FEATURES = ["total", "worst", "clauses", "density"]
_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?()\n\r"))
_APART = SPACES + PUNCTUATION


def _terms(words: Words) -> Iterator[np.ndarray]:
    yield words.hashes
    for size in BEGINNINGS:
        yield words.prefixes(size)


def _hashes(text: str) -> list[int]:
    return [int(h) for _, words in text_chunks(pa.array([text]), _APART) for h in words.hashes]


@dataclass
class Lexicon:
    """Weights of learned terms and classes of everyday words, by hash."""

    learned: dict[int, float]
    classes: dict[int, str] = field(
        default_factory=lambda: {h: kind for kind, text in CLOSED_CLASSES.items() for h in _hashes(text)}
    )

    def __post_init__(self) -> None:
        self.terms = np.array(sorted(self.learned), dtype=np.uint64)
        self.weights = np.array([self.learned[int(t)] for t in self.terms])
        self.everyday = np.array(sorted(self.classes), dtype=np.uint64)

    def insults(self, words: Words) -> np.ndarray:
        """The weight of each word: that of its heaviest term."""
        out = np.zeros(len(words.hashes))
        if len(self.terms):
            maybe = np.zeros(1 << 20, dtype=bool)
            maybe[self.terms >> np.uint64(44)] = True
            for hashes in _terms(words):
                at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
                hit = self.terms[place] == hashes[at]
                out[at[hit]] = np.maximum(out[at[hit]], self.weights[place[hit]])
        return out

    def clauses(self, words: Words) -> Iterator[tuple[int, float, int, int]]:
        """Text, weight, and first and last byte of each clause with a hostile word."""
        weight = self.insults(words)
        everyday = np.isin(words.hashes, self.everyday)
        ends = np.concatenate([[0], np.cumsum(_CLAUSE_END[words.data])])
        clause = ends[words.start] + words.text  # texts end clauses too
        threats = [h for h, kind in self.classes.items() if kind == THREAT]
        hostile = np.unique(clause[(weight > 0) | np.isin(words.hashes, np.array(threats, np.uint64))])
        seen = np.flatnonzero(np.isin(clause, hostile))
        text = words.text
        for _, own in groupby(seen.tolist(), key=clause.__getitem__):
            own = list(own)
            classes = []
            for i in own:
                if weight[i]:
                    classes.append((INSULT, weight[i]))
                elif everyday[i]:
                    classes.append((self.classes[int(words.hashes[i])], THREAT_WEIGHT))
            yield int(text[own[0]]), clause_weight(classes), int(words.start[own[0]]), int(words.end[own[-1]])

    def column(self, text: Column) -> Column:
        """``FEATURES`` of a text column, and ``clause``, the text's most toxic one (null if there is none)."""
        kinds = [StructField(f, DoubleType()) for f in FEATURES] + [StructField("clause", StringType())]

        @F.arrow_udf(StructType(kinds))
        def features(texts: pa.Array) -> pa.Array:
            rows, worst = np.zeros((len(texts), 4)), [None] * len(texts)
            for row, words in text_chunks(texts, _APART):
                for i, weight, start, end in self.clauses(words):
                    if weight > rows[row + i, 1]:
                        rows[row + i, 1] = weight
                        worst[row + i] = words.data[start:end].tobytes().decode()
                    rows[row + i, 0] += weight
                    rows[row + i, 2] += 1
                rows[row : row + len(words.first) - 1, 3] = 100 / np.maximum(np.diff(words.first), 20)
            rows[:, 3] *= rows[:, 0]
            rows = np.log1p(rows)
            return pa.StructArray.from_arrays(
                [*(pa.array(np.ascontiguousarray(c)) for c in rows.T), pa.array(worst, pa.string())], [*FEATURES, "clause"]
            )

        return features(F.coalesce(text.cast("string"), F.lit("")))


def _term_counts(texts: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """Of each term: the texts that hold it, and a bit for each of 64 kinds of word it follows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in text_chunks(batch.column(0), _APART):
                kinds = len(BEGINNINGS) + 1
                before = np.roll(words.hashes, 1) & np.uint64(63)
                terms = np.concatenate(list(_terms(words)))
                text, company = np.tile(words.text, kinds), np.tile(np.uint64(1) << before, kinds)
                if among is not None:
                    held = np.isin(terms, among)
                    terms, text, company = terms[held], text[held], company[held]
                order = np.lexsort((text, terms))
                terms, text, company = terms[order], text[order], company[order]
                first = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
                if len(first):
                    new = np.diff(text, prepend=-1) != 0
                    new[first] = True
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(terms[first].view(np.int64)),
                            pa.array(np.add.reduceat(new.astype(np.int64), first)),
                            pa.array(np.bitwise_or.reduceat(company, first).view(np.int64)),
                        ],
                        ["term", "texts", "company"],
                    )

    counts = texts.select("text").mapInArrow(rows, "term long, texts long, company long")
    return counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.bit_count(F.bit_or("company")).alias("company"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms that mark the texts labelled 1 in a bounded sample."""
    toxic, clean = sample.where("label = 1"), sample.where("label = 0")
    often = _term_counts(toxic).where((F.col("texts") >= LEAST_TEXTS) & (F.col("company") >= LEAST_COMPANY)).collect()
    terms = np.array([r.term for r in often], dtype=np.int64).view(np.uint64)
    others = {r.term: r.texts for r in _term_counts(clean, terms).collect()}
    n_toxic, n_clean = toxic.count(), clean.count()
    odds = lambda held, of: np.log((held + 0.5) / (of - held + 0.5))
    weights = {r.term & (1 << 64) - 1: odds(r.texts, n_toxic) - odds(others.get(r.term, 0), n_clean) for r in often}
    return Lexicon({t: float(w) for t, w in weights.items() if w >= LEAST_LOG_ODDS})


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    bias: float
    weights: list[float]

    def score(self, features: Column) -> Column:
        """Probability of label 1 from the lexicon's features."""
        total = sum((features[f] * w for f, w in zip(FEATURES, self.weights, strict=True)), F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on a sample of about ``rows`` labelled documents at most.

    Two thirds of it teach the lexicon and the rest the weights, so that terms seen
    by chance are not trusted. Labels that are null or disagree are left out. Without
    both labels every text gets the smoothed share of label 1.
    """
    sample = labelled_sample(docs, labels, label, rows).cache()
    try:
        kinds, share = prior(sample)
        third = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(3)) == 0
        lexicon = learn_lexicon(sample.where(~third)) if kinds == 2 else Lexicon({})
        found = sample.where(third).select("label", lexicon.column(F.col("text")).alias("f"))
        found = found.select("label", array_to_vector(F.array(*(F.col("f")[f] for f in FEATURES))).alias("features")).cache()
        if prior(found)[0] < 2:
            return ToxicityModel(lexicon, float(np.log(share / (1 - share))), [0.0] * len(FEATURES))
        model = LogisticRegression(regParam=1e-3, maxIter=60).fit(found)
        found.unpersist()
    finally:
        sample.unpersist()
    return ToxicityModel(lexicon, float(model.intercept), model.coefficients.toArray().tolist())
