"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; on a cluster they are merged into the
# cluster's own configuration.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, memory: str = "16g", checkpoint: str | None = None
) -> SparkSession:
    """A local session for development and tests (``local[cores]``)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("runon")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context), if any."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stage outputs and stream state.

    It is the shared folder of ``spark.checkpoint.dir``. A local session
    without one gets a fresh folder; on a cluster a machine-local folder would
    lose data, so a missing setting is an error there.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="runon-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, label: str = "stage", **options: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    Later steps that use the table more than once read files instead of
    computing it again, and lost executors cost nothing but a re-read. The
    folder is removed when the session's JVM exits. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def reuse(df):
    """Keep a table that later steps read more than once.

    With a checkpoint folder the table is written there and its lineage cut
    (it survives lost executors and keeps plans small); without one it is
    returned as is and recomputed where reused, so no cache piles up in a
    long-lived session.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df
