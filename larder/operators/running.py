"""Running totals and row numbers over ordered data too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BucketFunction = Callable[[Column], Column]


def with_exclusive_running_total(
    df: DataFrame,
    weight: Column,
    order_col: str,
    bucket_funcs: Sequence[BucketFunction],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `total_before`: the sum of `weight` over the group's rows with a lower `order_col`.

    `order_col` must be unique within a group. The first of `bucket_funcs`, a non-decreasing
    function of it, assigns rows to buckets that are summed independently. The bucket totals are
    accumulated recursively with the remaining functions, so no window partition holds all rows.
    `df` is read more than once.
    """
    if not bucket_funcs:
        return df.withColumn(
            "total_before", _exclusive_running_sum(weight, order_col, within)
        )
    bucket_col = f"block_{len(bucket_funcs)}"
    partition_cols = [*within, bucket_col]
    bucketed = df.withColumn(bucket_col, bucket_funcs[0](F.col(order_col)))
    totals = bucketed.groupBy(*partition_cols).agg(F.sum(weight).alias("block_total"))
    offsets = with_exclusive_running_total(
        totals, F.col("block_total"), bucket_col, bucket_funcs[1:], within
    )
    return (
        bucketed.join(offsets.select(*partition_cols, "total_before"), partition_cols)
        .withColumn(
            "total_before",
            F.col("total_before")
            + _exclusive_running_sum(weight, order_col, partition_cols),
        )
        .drop(bucket_col)
    )


def with_row_index(
    df: DataFrame, order_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based `row_index` within each group, ordered by the unique 64-bit `order_col`.

    Gaps in `order_col` are allowed. A window partition holds at most 4,096 rows, or the totals
    of at most a million such buckets.
    """
    bucket_funcs = [
        lambda value: F.shiftright(value, 12),
        lambda value: F.shiftright(value, 20),
    ]
    indexed = with_exclusive_running_total(
        df, F.lit(1), order_col, bucket_funcs, within
    )
    return indexed.withColumnRenamed("total_before", "row_index")


def _exclusive_running_sum(
    weight: Column, order_col: str, within: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
