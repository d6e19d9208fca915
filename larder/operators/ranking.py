"""Top-k rows per group, limited before the shuffle so that no task receives an entire group.

Spark rewrites a filter on `row_number` as a window group limit that every input task applies
locally. Each task therefore shuffles at most `k` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

# Above this threshold, Spark no longer applies the group limit before the shuffle.
_MAX_GROUP_LIMIT = 1000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    into: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in the column `into`."""
    if k > _MAX_GROUP_LIMIT:
        raise ValueError(f"at most {_MAX_GROUP_LIMIT} rows can be kept per group")
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(into, row_number).filter(F.col(into) <= k)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order_by`. Null keys compare equal."""
    return top_per_group(df, key, order_by, 1, into="place_in_key").drop("place_in_key")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row by `order_by`. Null keys compare equal."""
    return first_per_key(df, key, [F.desc(name) for name in order_by])
