"""The rule ensemble: statistics against plain Python, rules read from trees, and accuracy on texts it has not seen."""

import random
from collections import Counter

import pytest

from panelspark.llm.quality import Rule, fit_rules, text_statistics, tree_rules

WORDS = "river stone garden window letter morning quiet market bridge winter teacher bread song field paper light".split()
DOCS = "doc_id long, text string, label int, stats string"


def made_up_texts(n):
    """Made-up texts: label 1 is varied prose, label 0 shouted or repeated words."""
    rnd = random.Random(3)
    for i in range(n):
        words = rnd.choices(WORDS, k=rnd.randint(12, 60))
        good = i % 2
        if not good:
            words = [w.upper() + "!!" for w in words] if rnd.random() < 0.5 else [words[0]] * len(words)
        yield i, " ".join(words) + ".", good


def test_statistics_equal_plain_python(spark):
    texts = ["One two two, THREE 4!\nfive one two two,", "", "x", "same same same", "é " * 3]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", text_statistics("text").alias("s"))
    for row in rows.collect():
        text, s = texts[row.i], row.s
        words = text.lower().split()
        letters = [c for c in text if c.isascii() and c.isalpha()]
        triples = set(zip(words, words[1:], words[2:], strict=False))
        assert s.upper_share == pytest.approx(sum(c.isupper() for c in letters) / max(1, len(letters)))
        assert s.exclamation_share == pytest.approx(text.count("!") / max(1, len(text.encode())))
        assert s.distinct_words == pytest.approx(len(set(words)) / max(1, len(words)))
        assert s.commonest_word == pytest.approx(max(Counter(words).values(), default=0) / max(1, len(words)))
        assert s.distinct_triples == pytest.approx(len(triples) / max(1, len(words) - 2))
        assert s.words_per_line == pytest.approx(len(words) / (text.count("\n") + 1))


def test_rules_are_the_paths_of_a_tree():
    described = """
    If (feature 0 <= 1.5)
     If (feature 3 <= 0.25)
      Predict: 0.0
     Else (feature 3 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
    """
    low, high = ("log_words", False, 1.5), ("log_words", True, 1.5)
    few, many = ("symbol_share", False, 0.25), ("symbol_share", True, 0.25)
    assert tree_rules(described) == {Rule((low,)), Rule((low, few)), Rule((low, many)), Rule((high,))}


def test_accuracy_on_unseen_texts(spark):
    rows = [(i, text, label, "clash") for i, text, label in made_up_texts(600)]
    docs = spark.createDataFrame([*rows, (601, None, None, None), (602, "", None, None)], DOCS)
    model = fit_rules(docs, docs.selectExpr("doc_id", "label as quality").where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(docs["text"]).alias("score")).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label, _ in rows[400:])
    assert right >= 195


def test_nothing_to_tell_apart(spark):
    docs = spark.createDataFrame([(1, "a text", 1, None), (2, None, None, None), (1, "a text", 1, None)], DOCS)
    labels = docs.selectExpr("doc_id", "label as quality")
    for known in (labels, labels.limit(0)):
        model = fit_rules(docs, known)
        scores = {r.score for r in docs.select(model.score(docs["text"]).alias("score")).collect()}
        assert len(scores) == 1 and 0 < scores.pop() < 1
    assert docs.limit(0).select(model.score(docs["text"])).count() == 0
