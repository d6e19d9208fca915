"""Validation and cleaning rules that the transform job applies to merged records.

A *pair* is a review joined with one record of its product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.dates import utc_date
from larder.functions.numbers import as_flag, parse_price
from larder.functions.text import clean_or_default, to_snake_case
from larder.operators.one_hot import indicator_columns
from larder.operators.partitioning import repartition_small_input
from larder.plans.extract import merge
from larder.plans.parse import BULKY_PRODUCT_COLUMNS
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import materialize

_COLUMNS_TO_DROP = ("title", "features", "description", "categories", "bought_together")


def clean_product_columns(df: DataFrame) -> DataFrame:
    """Parse the price, keeping the original as `price_text`, and clean the product text columns."""
    return df.withColumns(
        {
            "price_text": F.col("price"),
            "price": parse_price(F.col("price")),
            "product_information": clean_or_default("title"),
            "store": clean_or_default("store"),
            "category": clean_or_default("main_category"),
        }
    )


def clean_review_columns(df: DataFrame) -> DataFrame:
    """Clean the text, derive `year` and `month`, and encode `verified_purchase` as 0 or 1."""
    review_date = utc_date("timestamp_ms")
    return df.withColumns(
        {
            "text": clean_or_default("text"),
            "year": F.year(review_date),
            "month": F.month(review_date),
            "verified_purchase": as_flag(F.col("verified_purchase")),
        }
    )


def clean_merged(merged: DataFrame) -> DataFrame:
    """Return cleaned pairs from the extract job's stored output."""
    return clean_review_columns(clean_product_columns(merged))


def materialize_cleaned_pairs(merged: DataFrame) -> DataFrame:
    """Clean and materialize pairs so the transform, which reads them twice, parses JSON once."""
    return materialize(clean_merged(merged).drop(*_COLUMNS_TO_DROP), "pairs")


def materialize_cleaned_catalog(products: DataFrame, output_dir: str) -> DataFrame:
    """Clean the product columns and store them once for reuse when merging multiple batches."""
    cleaned = clean_product_columns(products).drop(
        *BULKY_PRODUCT_COLUMNS, *_COLUMNS_TO_DROP
    )
    return store(cleaned, f"{output_dir}/parsed/cleaned_catalog")


def merge_and_clean(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join reviews and products into cleaned pairs, cleaning each product once before the join."""
    return clean_review_columns(merge(reviews, clean_product_columns(products)))


def has_required_review_fields() -> Column:
    return F.col("timestamp_ms").isNotNull() & F.col("asin").isNotNull()


def is_usable() -> Column:
    """Check whether the transform keeps a cleaned pair. Each predicate is pushed below the join."""
    return has_required_review_fields() & F.col("price").isNotNull()


def has_invalid_price() -> Column:
    """Check whether a cleaned pair has a raw price that could not be parsed as a number."""
    return F.col("price_text").isNotNull() & F.col("price").isNull()


def with_category_indicators(
    pairs: DataFrame, categories: Sequence[str] = schemas.SERVED_CATEGORIES
) -> DataFrame:
    category_name = F.col("category_name")
    indicators = indicator_columns(category_name, categories, schemas.CATEGORY_PREFIX)
    return pairs.withColumn("category_name", to_snake_case("category")).withColumns(
        indicators
    )


def read_cleaned_pairs(
    tables: SourceTables, uses_text: bool = False, **metrics: Column
) -> DataFrame:
    """Read cleaned pairs from the source tables. Set `uses_text` to parallelize text cleaning.

    `metrics` are computed on the raw reviews before the join, so a report that needs only
    these columns avoids shuffling the review text.
    """
    reviews = tables.reviews
    if uses_text:
        # Spark reads even gigabytes as just one split per core. Such inputs need no shuffle.
        reviews = repartition_small_input(reviews, "review_no", splits_per_core=0.5)
    return merge_and_clean(reviews.withColumns(metrics), tables.products)


def read_usable_pairs(
    tables: SourceTables, uses_text: bool = False, **metrics: Column
) -> DataFrame:
    """Return the pairs from `read_cleaned_pairs` that the transform keeps."""
    return read_cleaned_pairs(tables, uses_text, **metrics).filter(is_usable())
