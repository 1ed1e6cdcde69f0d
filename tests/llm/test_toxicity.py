"""The clause grammar and the toxicity score learned over it."""

import random

import pytest
from pyspark.sql import functions as F

from panelspark.llm.grammar import INSULT, NEGATION, SPEECH, TARGET, THREAT, clause_weight
from panelspark.llm.toxicity import fit_toxicity

WORDS = "river stone garden window letter morning quiet market bridge winter teacher bread song field paper light".split()
#: Made-up insults.
INSULTS = ["grobnik", "flarnhead", "snizzlewit"]
DOCS = "doc_id long, text string, label int, features string"


def made_up_text(rnd, toxic):
    clauses = [" ".join(rnd.choices(WORDS, k=rnd.randint(4, 9))) for _ in range(rnd.randint(2, 8))]
    if toxic:
        clauses.insert(rnd.randrange(len(clauses)), f"{rnd.choice(WORDS)} you {rnd.choice(WORDS)} {rnd.choice(INSULTS)}")
    return ", ".join(clauses) + "."


def test_context_weighs_a_clause():
    insult, threat = (INSULT, 2.0), (THREAT, 3.0)
    target, negation, speech = (TARGET, 0.0), (NEGATION, 0.0), (SPEECH, 0.0)
    alone = clause_weight([insult])
    assert alone == pytest.approx(2.0)
    assert clause_weight([target, insult]) > alone
    assert clause_weight([negation, insult]) < clause_weight([speech, insult]) < alone
    assert clause_weight([threat]) < 1 < clause_weight([threat, target])
    assert clause_weight([speech, negation, target, insult]) < clause_weight([speech, target, insult])
    assert clause_weight([]) == clause_weight([target, negation, speech]) == 0


def test_accuracy_on_unseen_texts(spark):
    rnd = random.Random(11)
    rows = [(i, made_up_text(rnd, i % 3 == 0), int(i % 3 == 0), "clash") for i in range(900)]
    docs = spark.createDataFrame([*rows, (901, None, None, None), (902, "", None, None), (903, "quiet river " * 50_000, None, None)], DOCS)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "label as toxic").where("doc_id < 700"))
    found = docs.select("doc_id", model.lexicon.column(F.col("text")).alias("f"))
    found = {r.doc_id: r for r in found.select("doc_id", model.score(F.col("f")).alias("score"), "f.clause").collect()}
    assert sum((found[i].score >= 0.5) == bool(label) for i, _, label, _ in rows[700:]) >= 195
    assert all(found[i].score < 0.5 and found[i].clause is None for i in (901, 902, 903))
    assert any(word in found[702].clause for word in INSULTS)


def test_nothing_to_tell_apart(spark):
    docs = spark.createDataFrame([(1, "a text", 1, None), (2, None, None, None)], DOCS)
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "label as toxic"))
    scores = docs.select(model.score(model.lexicon.column(F.col("text"))).alias("score")).distinct().collect()
    assert len(scores) == 1 and 0 < scores[0].score < 1
