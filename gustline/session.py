"""Session-level helpers: the shared working folder and lineage cuts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it in spark.checkpoint.dir.

    A local session without the setting (as in tests) gets a fresh private folder,
    registered as its checkpoint folder so later calls agree.  A cluster must name
    one: its executors don't share any folder of the driver's machine.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="gustline-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job's written tables."""
    path = f"{shared_dir(spark)}/gustline/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise df as a Parquet table in the shared folder and read it back.

    Later stages, and task retries after a lost executor, start from the stored
    rows instead of recomputing from the source.  Unlike RDD checkpointing, the
    write computes df once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
