"""Spark session settings for the jobs.

On a cluster the session comes from the platform; ``tune`` only sets what the
jobs rely on (adaptive execution, skew handling, UTC session zone) and never
overrides a value the cluster already set for the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {
    # Adaptive execution re-plans joins at run time (broadcast when a side turns
    # out small), coalesces small shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aggregates on a hot key are split as well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    # Conversions never depend on the session zone, but pin it for display.
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sirocco") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # Local runs write no checksum file beside each file: where Hadoop's native library is absent, every file costs two
    # processes that set its permissions, which is most of the time of a table with many small partitions.
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    hadoop.getLocal(spark.sparkContext._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (set by the cluster). Only a local session,
    as in a test run, may leave it unset: a fresh folder is then created and
    registered. Elsewhere executors could not see such a folder, so it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="sirocco-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the shared checkpoint folder for one run's intermediates."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts lineage like a checkpoint, survives lost executors, and gives later
    joins the table's real size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
