"""Working tables of one job, kept in the cluster's shared folder and removed when the job's result is saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import run_dir


class Scratch:
    """Writes intermediate tables to a new folder of the shared folder; leaving the block deletes that folder.

    A written table cuts the lineage, so a lost executor costs a re-read and not a
    recomputation. What must outlive the block is saved with ``materialize``.
    """

    def __init__(self, spark: SparkSession, what: str) -> None:
        self.spark = spark
        self.path = run_dir(spark, what)

    def __enter__(self) -> Scratch:
        return self

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def __exit__(self, *_: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
