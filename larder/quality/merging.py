"""Audits of the review-product join: dropped rows, join fan-out and missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.cells import is_empty_cell, is_null_cell
from larder.functions.numbers import parse_price
from larder.operators.joins import skew_safe_join
from larder.plans.cleaning import has_required_review_fields
from larder.plans.extract import merge
from larder.sources.tables import SourceTables


def reconcile_shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shard's row counts across the source reviews, the merge and the transform.

    Products are pre-aggregated by join key, so the review-product pairs are never materialized.
    """
    tables = SourceTables(spark, data_dir)
    product_counts = tables.products.groupBy("parent_asin").agg(
        F.count("*").alias("listings"),
        F.count(parse_price(F.col("price"))).alias("priced"),
    )
    has_null_key = F.col("parent_asin").isNull()
    pair_count = F.coalesce("listings", F.lit(0))
    usable_count = F.coalesce(
        F.when(has_required_review_fields(), F.col("priced")), F.lit(0)
    )
    is_served = (usable_count > 0) & F.col("user_id").isNotNull()
    return (
        skew_safe_join(tables.reviews, product_counts, "parent_asin", "left")
        .groupBy("shard_no")
        .agg(
            F.count("*").alias("review_rows"),
            F.count_if(has_null_key).alias("null_key_rows"),
            F.count_if(~has_null_key & (pair_count == 0)).alias("unmatched_rows"),
            F.sum(F.greatest(pair_count - 1, F.lit(0))).alias("extra_rows"),
            F.sum(pair_count).alias("merged_rows"),
            F.sum(usable_count).alias("cleaned_rows"),
            F.count_distinct(F.when(is_served, F.struct("user_id", "asin"))).alias(
                "serving_keys"
            ),
        )
    )


def audit_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed product keys that are 'repeated', 'missing', or 'misspelt' with a likely repair."""
    tables = SourceTables(spark, data_dir)
    normalized_key = F.upper(F.trim("parent_asin")).alias("spelling")
    product_counts = _count_rows_per_key(tables.products, "product_rows")
    suggestions = product_counts.groupBy(normalized_key).agg(
        F.min("parent_asin").alias("repair")
    )
    invalid_keys = (
        _count_rows_per_key(tables.reviews, "review_rows")
        .join(product_counts, "parent_asin", "left")
        .fillna({"product_rows": 0})
        .filter(F.col("product_rows") != 1)
        .select("*", normalized_key)
    )
    is_duplicate = F.col("product_rows") > 1
    problem = (
        F.when(is_duplicate, "repeated")
        .when(F.isnotnull("repair"), "misspelt")
        .otherwise("missing")
    )
    return invalid_keys.join(suggestions, "spelling", "left").select(
        "parent_asin",
        problem.alias("problem"),
        "review_rows",
        "product_rows",
        F.when(~is_duplicate, F.col("repair")).alias("suggested_key"),
    )


def null_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty cells in merged records per shard and column; '*' is the shard total."""
    tables = SourceTables(spark, data_dir)
    columns = [
        name for name in schemas.MERGED.names if name not in schemas.ORIGIN.names
    ]
    profiles = [
        _column_profile(
            name,
            F.count("*"),
            F.count_if(f"{name}_is_null"),
            F.count_if(f"{name}_is_empty"),
        )
        for name in columns
    ]
    # Compute the flags before the join so that it carries only the flags, not the values.
    products = _with_null_and_empty_flags(tables.products, set(columns))
    reviews = _with_null_and_empty_flags(
        tables.reviews, set(columns) - set(products.columns)
    )
    column_stats = (
        merge(reviews, products)
        .groupBy("shard_no")
        .agg(F.array(*profiles).alias("profiles"))
        .select("shard_no", F.inline("profiles"))
    )
    counts = [
        F.sum(name).alias(name) for name in ("cells", "null_cells", "empty_cells")
    ]
    return (
        column_stats.withColumn(
            "column_name", F.explode(F.array("column_name", F.lit("*")))
        )
        .groupBy("shard_no", "column_name")
        .agg(*counts)
    )


def _with_null_and_empty_flags(df: DataFrame, columns: set[str]) -> DataFrame:
    fields = [field for field in df.schema if field.name in columns]
    null_flags = {f"{field.name}_is_null": is_null_cell(field) for field in fields}
    empty_flags = {f"{field.name}_is_empty": is_empty_cell(field) for field in fields}
    return df.withColumns(null_flags | empty_flags)


def _count_rows_per_key(df: DataFrame, count_column: str) -> DataFrame:
    non_null_df = df.filter(F.col("parent_asin").isNotNull())
    return non_null_df.groupBy("parent_asin").agg(F.count("*").alias(count_column))


def _column_profile(
    name: str, total: Column, null_count: Column, empty_count: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        total.alias("cells"),
        null_count.alias("null_cells"),
        empty_count.alias("empty_cells"),
    )
