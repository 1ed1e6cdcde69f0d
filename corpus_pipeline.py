"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept. ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.decontaminate import benchmark_overlaps
from panelspark.llm.packing import pack_documents
from panelspark.llm.personal_data import personal_spans, redact
from panelspark.llm.quality import fit_rules
from panelspark.llm.shingle_join import similar_groups
from panelspark.session import materialize

#: Documents with a lower probability of good quality are rejected.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones does not reject.

    Each row is judged by its own text, so repeated rows share their fate; a null text
    counts as an empty one. Columns may have any names.
    """
    model = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles.

    Of repeated rows one stays. Documents without words or without an id stay. Columns
    may have any names.
    """
    groups = similar_groups(docs).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    marks = materialize(groups.where("first < doc_id or rows > 1"), "similar-marks")
    marked = docs.select("doc_id", F.struct("*").alias("doc")).join(marks, "doc_id", "left").where("first is null or first = doc_id")
    repeated = marked.where("rows > 1").select("doc.*").dropDuplicates(["doc_id", "text"])
    return marked.where("rows is null or rows = 1").select("doc.*").unionByName(repeated)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not hold half of a benchmark passage.

    Null and empty texts hold none, repeated rows go or stay together, and columns may have any names.
    """
    found = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with marks in place of personal data and of terms that reveal it.

    Null and empty texts and repeated rows stay as they are; columns may have any names.
    """
    found = personal_spans(docs.select("text", F.struct("*").alias("doc")))
    clean = found.select("doc", redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 4,096 token ids.

    A null or empty text has its end mark only; repeated rows are packed as often as they occur.
    """
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
