"""Token counts of documents through a lasting cache, so each distinct text is encoded once.

A count is stored under the digest of the text and the digest of the tokenizer
file; a changed tokenizer starts a new part of the cache. The tokenizers keep every
character, so the text itself is its only normal form.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tokens import count_memory
from panelspark.session import path_exists


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Columns ``digest, n_tokens`` of ``digest, text`` rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = count_memory(tokenizer)
        for batch in batches:
            counts = [sum(memory.values(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(rows, "digest binary, n_tokens long")


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a ``tokenizers`` JSON file that every worker can read, and
    ``cache`` a folder for the stored counts, written by one job at a time. Texts
    not yet in it are encoded and appended before the result is returned. A null
    text counts as empty. Repeated rows stay repeated; an empty table gives an empty
    result; other columns are ignored.
    """
    spark = docs.sparkSession
    version = sha256(Path(tokenizer).read_bytes()).hexdigest()[:32]
    stored = f"{cache}/{version}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    misses = keyed.select("digest", "text")
    if path_exists(spark, stored):
        misses = misses.join(spark.read.parquet(stored), "digest", "left_anti")
    _encode(misses.dropDuplicates(["digest"]), tokenizer).write.mode("append").parquet(stored)
    counts = spark.read.parquet(stored)
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
