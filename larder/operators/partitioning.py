"""Partitioning helpers for steps that cost far more than reading their input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_WHOLE_GROUP_ROWS = 100_000
_ROWS_PER_TASK = 1_000_000
_MAX_SKEW_FACTOR = 2
_SMALL_GROUP_ROWS = 1000


def repartition_small_input(
    df: DataFrame, id_col: str, splits_per_core: float = 1
) -> DataFrame:
    """Repartition an input across all cores if it has too few splits.

    A Parquet row group or gzip file is read by one task, however expensive the next step is.
    Inputs with more than `splits_per_core` are returned unchanged, so large ones are not shuffled.
    Pass a scan with projections and filters only: counting splits triggers any upstream shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores * splits_per_core:
        return df
    return df.repartition(num_cores, id_col)


def target_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, raised if needed to keep all cores busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def group_task_count(spark: SparkSession, size_col: str) -> Column:
    """Aggregate group sizes into a task count for processing each group within a single task.

    The result is null if a group is too large for one task, or skewed enough to cause a straggler.
    """
    skew_threshold = F.greatest(
        _MAX_SKEW_FACTOR * F.avg(size_col), F.lit(_SMALL_GROUP_ROWS)
    )
    is_balanced = F.max(size_col) <= F.least(
        skew_threshold, F.lit(MAX_WHOLE_GROUP_ROWS)
    )
    # Use more tasks than cores, because hash partitioning assigns several groups to some tasks.
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    return F.when(
        is_balanced,
        F.greatest(F.ceil(F.sum(size_col) / _ROWS_PER_TASK), F.lit(min_tasks)),
    )
