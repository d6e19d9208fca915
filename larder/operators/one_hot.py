"""One-hot encoding with a predefined or fitted vocabulary. Unknown values encode as all zeros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.vectors import one_hot_vector
from larder.operators.joins import skew_safe_join


def indicator_columns(
    value: Column, vocabulary: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Build one indicator column per vocabulary entry: 1.0 where `value` matches, else 0.0."""
    return {
        prefix + entry: value.eqNullSafe(entry).cast("double") for entry in vocabulary
    }


def fit_vocabulary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct values with `<column>_index` and the vocabulary size, `width`.

    Indices are assigned in code point order.
    """
    window = Window.partitionBy(*by)
    return (
        df.select(*by, column)
        .distinct()
        .withColumn(f"{column}_index", F.row_number().over(window.orderBy(column)) - 1)
        .withColumn("width", F.count("*").over(window).cast("int"))
    )


def apply_vocabulary(
    df: DataFrame, vocabulary: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `<column>_index` (null for unknown values) and the dense one-hot `<column>_vector`."""
    index_col = f"{column}_index"
    indexed = skew_safe_join(
        df, vocabulary.select(*by, column, index_col), [*by, column], "left"
    )
    if by:
        widths = vocabulary.filter(F.col(index_col) == 0).select(*by, "width")
        with_width = skew_safe_join(indexed, widths, by, "left")
    else:
        with_width = indexed.withColumn("width", F.lit(vocabulary.count()))
    vector = one_hot_vector(F.col(index_col), F.col("width"))
    return with_width.withColumn(f"{column}_vector", vector).drop("width")
