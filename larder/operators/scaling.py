"""Standard scaling with the population standard deviation.

Fitted statistics are a table with `<column>_count`, `<column>_mean` and `<column>_std` per group.
MLlib's scaler is not used: it divides by the sample standard deviation, cannot fit per group
and rejects nulls.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.joins import skew_safe_join
from larder.schemas import DOUBLE, LONG, record


def scaler_stats_schema(columns: Sequence[str]) -> StructType:
    stat_types = {"count": LONG, "mean": DOUBLE, "std": DOUBLE}
    return record(
        **{
            f"{name}_{stat}": dtype
            for name in columns
            for stat, dtype in stat_types.items()
        }
    )


def scaler_statistics(value: Column, name: str) -> list[Column]:
    """Return the count, mean and standard deviation aggregates for a column, ignoring nulls.

    A constant column gets its exact value as the mean and 0 as the standard deviation, which
    floating-point summation does not guarantee.
    """
    value = value.cast("double")
    is_constant = F.min(value) == F.max(value)
    return [
        F.count(value).alias(f"{name}_count"),
        F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias(f"{name}_mean"),
        F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)).alias(f"{name}_std"),
    ]


def fit_scaler(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute scaler statistics for `columns` per group, or globally if `by` is empty."""
    agg_exprs = [
        expr for name in columns for expr in scaler_statistics(F.col(name), name)
    ]
    return df.groupBy(*by).agg(*agg_exprs)


def combine_scaler_stats(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combine per-group statistics into global statistics, without needing the original rows."""
    pivots = stats.agg(*(F.min(f"{name}_mean") for name in columns)).first()
    pooled = {}
    for name, pivot in zip(columns, pivots):
        pooled |= _pooled_statistics(name, F.lit(pivot).cast("double"), F.sum)
    return stats.agg(*(expr.alias(stat_col) for stat_col, expr in pooled.items()))


def running_fits(
    stats: DataFrame, columns: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Replace each group's statistics with those pooled over its `window` frame."""
    pooled = {}
    for name in columns:
        first_mean = F.first(f"{name}_mean", ignorenulls=True).over(window)
        stats = stats.withColumn(f"{name}_pivot", first_mean)
        pooled |= _pooled_statistics(
            name, F.col(f"{name}_pivot"), lambda expr: F.sum(expr).over(window)
        )
    return stats.withColumns(pooled).drop(*(f"{name}_pivot" for name in columns))


def apply_scaler(
    df: DataFrame, stats: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the fitted statistics and `std_<column>`, dividing by 1 where the variance is zero."""
    schema = scaler_stats_schema(columns)
    if by:
        with_stats = skew_safe_join(df, stats.select(*by, *schema.names), by)
    else:
        global_stats = stats.first()
        with_stats = df.withColumns(
            {
                field.name: F.lit(global_stats[field.name]).cast(field.dataType)
                for field in schema
            }
        )
    return with_stats.withColumns(
        {f"std_{name}": _standardize(name) for name in columns}
    )


def _standardize(name: str) -> Column:
    stddev = F.col(f"{name}_std")
    return (F.col(name) - F.col(f"{name}_mean")) / F.when(stddev == 0, 1.0).otherwise(
        stddev
    )


def _pooled_statistics(
    name: str, pivot: Column, sum_func: Callable[[Column], Column]
) -> dict[str, Column]:
    """Pool statistics around `pivot`, one of the means, to avoid catastrophic cancellation."""
    count = F.col(f"{name}_count")
    offset = F.col(f"{name}_mean") - pivot
    mean_offset = F.try_divide(sum_func(count * offset), sum_func(count))
    second_moment = F.try_divide(
        sum_func(count * (F.col(f"{name}_std") ** 2 + offset**2)), sum_func(count)
    )
    return {
        f"{name}_count": sum_func(count),
        f"{name}_mean": pivot + mean_offset,
        f"{name}_std": F.sqrt(F.abs(second_moment - mean_offset**2)),
    }
