"""Deduplicated product lookups for reports and models that must not double-count reviews.

The ETL jobs join a review to every listing of its product. These lookups use only the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import clean_or_default
from larder.operators.joins import skew_safe_join
from larder.operators.ranking import first_per_key


def deduplicate_products(products_df: DataFrame, *columns: str) -> DataFrame:
    """Return `parent_asin` and the raw `columns` from each product's first record."""
    valid_df = products_df.filter(F.col("parent_asin").isNotNull())
    projected_df = valid_df.select("parent_asin", "product_no", *columns)
    return first_per_key(projected_df, ["parent_asin"], ["product_no"]).drop(
        "product_no"
    )


def get_product_categories(products_df: DataFrame, *columns: str) -> DataFrame:
    """Return each product's cleaned `category` and any additional raw `columns`."""
    deduped_df = deduplicate_products(products_df, "main_category", *columns)
    return deduped_df.withColumn("category", clean_or_default("main_category")).drop(
        "main_category"
    )


def with_category(df: DataFrame, products_df: DataFrame, *columns: str) -> DataFrame:
    """Add the product's cleaned `category` and raw `columns`, dropping unmatched rows."""
    return skew_safe_join(
        df, get_product_categories(products_df, *columns), "parent_asin"
    )


def product_stores(products_df: DataFrame) -> DataFrame:
    """Return each product's cleaned `store`."""
    return deduplicate_products(products_df, "store").withColumn(
        "store", clean_or_default("store")
    )


def with_store(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add the product's cleaned `store`, dropping unmatched rows."""
    return skew_safe_join(df, product_stores(products_df), "parent_asin")
