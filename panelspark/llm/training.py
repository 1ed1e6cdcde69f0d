"""Bounded samples of labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on, about; more of them are sampled evenly by id.
TRAINING_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Columns ``doc_id, text, label`` (0.0 or 1.0) of about ``rows`` labelled documents at most.

    An id whose labels disagree is left out. The sampled labels are few enough to be
    sent to every worker, so the documents are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
    known = known.agg(F.min(label).cast("double").alias("label"), F.max(label).cast("double").alias("other"))
    known = known.where("label = other and label in (0, 1)").select("doc_id", "label")
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")


def prior(sample: DataFrame) -> tuple[int, float]:
    """How many of the two labels occur, and the smoothed share of label 1."""
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    return int(ones > 0) + int(ones < n), (ones + 1) / (n + 2)
