"""Backfill job: merge unmatched reviews once their product arrives in a later crawl."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import schemas
from larder.operators.encoders import WordVectorEncoder
from larder.operators.joins import (
    broadcast_if_small,
    build_key_prefilter,
    skew_safe_join,
)
from larder.plans.cleaning import read_cleaned_pairs, materialize_cleaned_pairs
from larder.plans.extract import (
    merge,
    merged_shards_table,
    merged_counts_table,
    run_extract,
)
from larder.plans.load import ServingTable, run_load
from larder.plans.parse import latest_crawled_products
from larder.plans.transform import run_transform, transform_reports_table
from larder.session import run_concurrently
from larder.sinks.upsert import UpsertTable
from larder.sources.tables import SourceTables
from larder.workspace import materialize, new_scratch_path

_UNMATCHED_REVIEWS_SCHEMA = StructType(
    [field for field in schemas.REVIEWS if field.name not in ("title", "images")]
)
_SHARDS_SCHEMA = schemas.record(shard_no=schemas.LONG)
_MAX_LISTED_SHARDS = 10_000


def waiting_reviews(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{output_dir}/waiting_reviews", _UNMATCHED_REVIEWS_SCHEMA, ["review_no"]
    )


def write_unmatched_reviews(
    reviews: DataFrame, products: DataFrame, output_dir: str
) -> None:
    """Upsert reviews that reference a product missing from `products` into `waiting_reviews`."""
    keyed_reviews = reviews.filter(F.col("parent_asin").isNotNull())
    # Find missing products from the keys alone to avoid shuffling the text of matched reviews.
    review_keys = keyed_reviews.select("parent_asin").distinct()
    product_keys = products.select("parent_asin")
    missing_keys = materialize(
        review_keys.join(product_keys, "parent_asin", "left_anti"), "unknown_products"
    )
    candidates = build_key_prefilter(missing_keys, ["parent_asin"])(keyed_reviews)
    unmatched = skew_safe_join(candidates, missing_keys, "parent_asin", "left_semi")
    waiting_reviews(reviews.sparkSession, output_dir).upsert(unmatched)


def run_backfill(crawled_products: DataFrame, output_dir: str) -> DataFrame:
    """Append pending reviews that match `crawled_products` to their shards' merged output.

    Returns the backfilled records; `product_no` is the crawl's line number. The job is idempotent
    and can restart from any point: a review stays pending until merged and is never merged twice.
    """
    spark = crawled_products.sparkSession
    pending_table = waiting_reviews(spark, output_dir)
    merged_table = merged_shards_table(spark, output_dir)
    products = crawled_products.withColumnRenamed("line_no", "product_no")
    backfilled = materialize(merge(pending_table.read(), products), "recovered_reviews")
    join_keys = ["shard_no", "review_no"]
    if backfilled.isEmpty():
        return backfilled
    shards = materialize(backfilled.select("shard_no").distinct(), "backfilled_shards")
    existing = build_key_prefilter(backfilled, join_keys)(
        _filter_to_shards(merged_table.read(), shards)
    )
    merged_table.append(backfilled.join(existing, join_keys, "left_anti"))
    counts = _filter_to_shards(merged_table.read(), shards).groupBy("shard_no").count()
    merged_counts_table(merged_table, output_dir).upsert(
        counts.withColumnRenamed("count", "merged_rows")
    )
    pending_table.upsert(backfilled.withColumn("removed", F.lit(True)))
    return backfilled


def transform_changed_shards(
    spark: SparkSession,
    output_dir: str,
    categories: Sequence[str] = schemas.SERVED_CATEGORIES,
) -> None:
    """Transform the shards whose merged row count has changed since their last transform.

    The next load picks up their new cleaned files and inserts any keys not yet loaded.
    """
    merged_table = merged_shards_table(spark, output_dir)
    counts = merged_counts_table(merged_table, output_dir).read()
    reports = transform_reports_table(spark, output_dir).read()
    changed = counts.filter(F.col("merged_rows") > 0).join(
        reports, counts.columns, "left_anti"
    )
    # Shards stay pending until the transform finishes, as it writes its report before its tables.
    pending_table = UpsertTable(
        spark, f"{output_dir}/shards_to_transform", _SHARDS_SCHEMA, ["shard_no"]
    )
    if not changed.isEmpty():
        pending_table.upsert(changed)
    if not (shards := pending_table.read()).isEmpty():
        pairs = materialize_cleaned_pairs(
            _filter_to_shards(merged_table.read(), shards)
        )
        run_transform(pairs, output_dir, categories=categories)
        pending_table.upsert(shards.withColumn("removed", F.lit(True)))


def backfill_unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `reviews`, then backfill those whose product appears only in `product_lines`."""
    tables = SourceTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    crawled_products, _, _ = run_concurrently(
        spark,
        lambda: latest_crawled_products(tables.product_lines, output_dir),
        lambda: run_extract(tables.reviews, tables.products, output_dir),
        lambda: write_unmatched_reviews(tables.reviews, tables.products, output_dir),
    )
    return run_backfill(crawled_products, output_dir).select(
        "review_no",
        "shard_no",
        "parent_asin",
        "asin",
        "user_id",
        F.col("product_no").alias("line_no"),
        "title",
        "main_category",
        "price",
    )


def serve_backfilled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all shards, backfill from `product_lines`, then rerun the transform and load.

    Returns every key in the serving tables, flagged by whether it was backfilled.
    """
    tables = SourceTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    encoder, crawled_products, *_ = run_concurrently(
        spark,
        lambda: WordVectorEncoder(tables.word_vectors),
        lambda: latest_crawled_products(tables.product_lines, output_dir),
        lambda: run_extract(tables.reviews, tables.products, output_dir),
        lambda: write_unmatched_reviews(tables.reviews, tables.products, output_dir),
        lambda: run_transform(read_cleaned_pairs(tables, uses_text=True), output_dir),
    )
    run_load(spark, output_dir, encoder)

    backfilled = run_backfill(crawled_products, output_dir).select(
        "review_no", F.lit(True).alias("mark")
    )
    backfilled = broadcast_if_small(backfilled)
    transform_changed_shards(spark, output_dir)

    def list_keys(table: ServingTable) -> DataFrame:
        std_price = (
            F.lit(None).cast("double") if table.spec.embedding else F.col("std_price")
        )
        is_backfilled = F.isnotnull("mark").alias("backfilled")
        df = table.rows.read().join(backfilled, "review_no", "left")
        key_cols = table.spec.labelled_key()
        return df.select(
            *key_cols, "shard_no", is_backfilled, std_price.alias("std_price")
        )

    return functools.reduce(
        DataFrame.unionByName, map(list_keys, run_load(spark, output_dir, encoder))
    )


def _filter_to_shards(df: DataFrame, shards: DataFrame) -> DataFrame:
    """Filter `df` to the given distinct `shards`, using partition pruning if there are few."""
    shard_numbers = [
        shard_no for (shard_no,) in shards.limit(_MAX_LISTED_SHARDS + 1).collect()
    ]
    if len(shard_numbers) > _MAX_LISTED_SHARDS:
        return skew_safe_join(df, shards, "shard_no", "left_semi")
    return df.filter(F.col("shard_no").isin(shard_numbers))
