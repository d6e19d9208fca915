"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.sinks.parquet import store

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_process(master: str) -> bool:
    """Return whether all tasks run in one JVM. `local-cluster[...]` starts separate executors."""
    return re.fullmatch(r"local(\[.*])?", master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only a single-process session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_single_process(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="larder-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a Parquet table.

    Unlike a checkpoint, the table supports column pruning and has size statistics,
    which Spark uses to choose between a broadcast join and a shuffle join.
    """
    return store(df, new_scratch_path(df.sparkSession, prefix))
