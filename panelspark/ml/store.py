"""Saved models and feature tables, keyed by a fingerprint of their input data.

A long fit or feature build is written once to the shared folder. A later job
(or a rerun after a stop) with the same input finds it there and skips the work;
changed input gives a new key, so a stale result is never reused.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.ml.learners import fit
from panelspark.session import path_exists, shared_dir

DONE = "_COMPLETE"
#: Raised when features or fits are computed in another way, so that older saved ones are not used.
VERSION = 5


def fingerprint(df: DataFrame) -> str:
    """Order-independent digest of a table's rows and schema (one aggregate pass)."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols) % (1 << 40)).alias("h")).collect()[0]
    text = f"{VERSION}|{df.schema.simpleString()}|{row['n']}|{row['h']}"
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def _mark_done(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/{DONE}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def store_path(spark: SparkSession, kind: str, key: str) -> str:
    return f"{shared_dir(spark)}/panelspark/{kind}/{key}"


def fit_or_load(pipeline: Pipeline, matrix: DataFrame, name: str, key: str | None = None) -> PipelineModel:
    """Fit ``pipeline`` on ``matrix`` unless a model for the same learner and data is saved.

    The model is saved to the shared folder, and marked complete only after the
    save has finished. A stop during a save leads to a refit; so does one during a fit,
    unless the learner can resume from rounds that it saved.
    """
    spark = matrix.sparkSession
    key = key or fingerprint(matrix)
    path = store_path(spark, "models", f"{name}-{key}")
    if path_exists(spark, f"{path}/{DONE}"):
        return PipelineModel.load(f"{path}/model")
    stages = [s.keep_progress(f"{path}/progress") if hasattr(s, "keep_progress") else s for s in pipeline.getStages()]
    model = fit(Pipeline(stages=stages), matrix)
    model.write().overwrite().save(f"{path}/model")
    _mark_done(spark, path)
    return model


def table_or_build(spark: SparkSession, kind: str, key: str, build) -> DataFrame:
    """Read the saved table ``kind/key`` or build it with ``build()`` and save it."""
    path = store_path(spark, kind, key)
    if path_exists(spark, f"{path}/{DONE}"):
        return spark.read.parquet(f"{path}/table")
    build().write.mode("overwrite").parquet(f"{path}/table")
    _mark_done(spark, path)
    return spark.read.parquet(f"{path}/table")
