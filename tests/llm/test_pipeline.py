"""Stages of the corpus pipeline on real documents with odd rows among them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages use for columns of their own.
CLASHING = ["spans", "first", "rows", "doc", "score", "component_id", "_text", "ids"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    """All documents, some again, and a few made up for the test; every row has columns with clashing names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    common = "the harbour master wrote down every ship that came in before the storm and left the book on the table"
    texts = {900_001: None, 900_002: "", 900_003: f"some words before {passage}", 900_004: common, 900_005: common + " again",
             900_006: "write to made.up@example.org please"}
    made = docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes if c not in ("doc_id", "text")])
    made = made.crossJoin(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    both = docs.unionByName(made).unionByName(made.where("doc_id = 900004")).unionByName(made.where("doc_id = 900001"))
    return both.withColumns({c: F.lit(c) for c in CLASHING}).persist()


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def check_columns(df, docs):
    assert df.dtypes == docs.dtypes
    assert df.select(*CLASHING).distinct().collect() == [tuple(CLASHING)]


def test_quality_rejects_by_text_alone(spark, docs, folder):
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    check_columns(kept, docs)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    left, good = set(ids(kept)), [i for i in set(ids(docs)) if labels.get(i) == 1]
    assert sum(i in left for i in good) >= 0.95 * len(good)


def test_one_of_similar_stays(spark, docs, folder):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    check_columns(kept, docs)
    assert [i for i in ids(kept) if i > 900_000] == [900_001, 900_002, 900_003, 900_004, 900_006]


def test_benchmark_passages_go(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    check_columns(kept, docs)
    assert [i for i in ids(kept) if i > 900_000] == [900_001, 900_001, 900_002, 900_004, 900_004, 900_005, 900_006]


def test_personal_data_is_redacted(spark, docs, folder):
    clean = corpus_pipeline.redact_personal_data(spark, docs, folder)
    check_columns(clean, docs)
    assert ids(clean) == ids(docs)
    texts = {r["doc_id"]: r["text"] for r in clean.where("doc_id > 900000").collect()}
    assert texts[900_001] is None and texts[900_002] == "" and "made.up@example.org" not in texts[900_006]


def test_all_documents_are_packed(spark, docs, folder):
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    lengths = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole")).collect()
    rows = {r["doc_id"]: r["count"] for r in docs.groupBy("doc_id").count().collect()}
    assert {r["doc_id"]: r["n"] for r in lengths} == {r["doc_id"]: r["whole"] * rows[r["doc_id"]] for r in lengths}
    assert len(lengths) == len(rows)


def test_no_documents(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0
