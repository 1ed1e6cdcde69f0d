"""Each operator applied to its whole table: functions of the session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.archives import convert_archives, read_warc
from panelspark.llm.decontaminate import benchmark_overlaps
from panelspark.llm.language_model import fit_language_model
from panelspark.llm.nearest import nearest
from panelspark.llm.packing import pack_documents
from panelspark.llm.personal_data import KINDS, PATTERNS, personal_spans
from panelspark.llm.quality import fit_rules
from panelspark.llm.scratch import Scratch
from panelspark.llm.sharding import shard_documents
from panelspark.llm.shingle_join import similar_groups
from panelspark.llm.token_counts import token_counts
from panelspark.llm.toxicity import fit_toxicity
from panelspark.llm.whitening import whiten
from panelspark.llm.word_runs import word_runs
from panelspark.session import materialize, run_dir


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_groups(docs, shingle_words=3, similarity=0.9)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary, through a new cache."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_counts(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", run_dir(spark, "token-counts"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 ids; ids are given by their checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark passage, with the passage."""
    return benchmark_overlaps(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data and revealing terms in all documents."""
    found = personal_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with at most 64 MB of text in a shard."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a language model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = _held_out(7, 2)
    model = fit_language_model(docs.where(~F.coalesce(held_out, F.lit(False))))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows.where("vec_id % 100 = 0"), rows)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from four fifths of the labels, and its most toxic clause."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = _held_out(5, 0)
    model = fit_toxicity(docs, labels.where(~held_out))
    found = docs.select("doc_id", model.lexicon.column(F.col("text")).alias("features"))
    found = found.select("doc_id", held_out.alias("held_out"), model.score(F.col("features")).alias("score"), "features.clause")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clause")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = _held_out(5, 0)
    model = fit_rules(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each vector, a row each."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )


def word_run_report(docs: DataFrame) -> DataFrame:
    """The number of word runs in each document, its longest run, and digests of all runs and of the text without repeats.

    Of equally long runs the one with the smallest start counts, then the smallest period; without runs there is none.
    """
    found = word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumns({"longest": longest, "listed": F.array_join(listed, "")})
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def converted_pages(spark: SparkSession, arc_folder: str) -> DataFrame:
    """Convert legacy archives of web pages to WARC and list the pages that the new archives hold.

    Each record's HTTP header has the page's number in ``X-Page-Id``. Of equal pages that
    with the largest number is kept in full; size and digest of the others are read from it.
    """
    number = F.regexp_extract(F.col("head").cast("string"), r"X-Page-Id: (-?\d+)", 1).cast("long")
    with Scratch(spark, "warc") as scratch:
        convert_archives(spark, arc_folder, f"{scratch.path}/warc", number)
        found = read_warc(spark, f"{scratch.path}/warc").select(
            number.alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            F.col("type").alias("record_type"),
            "record_id",
            F.col("refers_to").alias("original"),
        )
        found = scratch.save(found, "pages")
        whole = found.select(F.col("record_id").alias("original"), F.struct("page_id", "payload_bytes", "payload_digest").alias("whole"))
        referred = whole.join(found.select("original").distinct(), "original", "left_semi")
        seen_in = lambda c: F.coalesce(F.col(f"whole.{c}"), F.col(c)).alias(c)
        pages = found.join(referred, "original", "left").select(
            "page_id", seen_in("payload_bytes"), seen_in("payload_digest"), "record_type", F.col("whole.page_id").alias("refers_to")
        )
        return materialize(pages, "converted-pages")
