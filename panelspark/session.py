"""Session helpers: the shared folder for intermediate tables, and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables and streaming checkpoints go there, so that any executor
    can read them and they survive the loss of one. Only a local session without
    the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="panelspark-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_dir(spark: SparkSession, what: str) -> str:
    """A new folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/panelspark/{what}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    This cuts the lineage of a long plan: later actions start from the written
    table (with column pruning and predicate pushdown), a lost executor re-reads
    it instead of recomputing every stage, and the driver plans a small query.
    """
    path = run_dir(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(app: str = "panelspark", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and timing runs use it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
