"""Where jobs keep checkpoints, staged inputs and written tables.

Jobs never use machine-local temporary folders: every folder a job writes
lives under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so that a
lost executor or a restarted driver finds it again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session; raises when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "No shared checkpoint directory: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir with a folder every executor can reach.")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as parquet under a fresh folder of the shared checkpoint
    directory and read it back.

    This cuts lineage in one job (an RDD checkpoint would compute the frame
    a second time to write it) and leaves the rows on storage every
    executor reaches, so a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_run(path: str) -> str:
    """The folder under ``path`` for one more run of a job, named by the time in milliseconds."""
    return f"{path}/run={time.time_ns() // 1_000_000}"


def latest_run(spark: SparkSession, path: str) -> str:
    """The newest folder under ``path`` that a run finished writing."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    runs = sorted((f.getPath().getName() for f in found), key=lambda n: int(n.removeprefix("run=")))
    return next(f"{path}/{r}" for r in reversed(runs) if path_exists(spark, f"{path}/{r}/_SUCCESS"))
