"""Upsert jobs: keep the latest reviews and the product catalog up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.catalog import deduplicate_products
from larder.functions.numbers import parse_price
from larder.operators.joins import build_key_prefilter
from larder.plans.parse import latest_crawled_products
from larder.schemas import DOUBLE, LONG, STRING, record
from larder.session import run_concurrently
from larder.shards import split_off_first_shard
from larder.sinks.parquet import store
from larder.sinks.partitioned import PartitionedTable
from larder.sinks.upsert import UpsertTable
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

LATEST_REVIEWS = record(
    user_id=STRING,
    asin=STRING,
    review_no=LONG,
    shard_no=LONG,
    first_shard_no=LONG,
    timestamp_ms=LONG,
    rating=DOUBLE,
    text=STRING,
    helpful_vote=LONG,
)
CATALOG_VALUES = record(
    title=STRING,
    store=STRING,
    main_category=STRING,
    price=DOUBLE,
    average_rating=DOUBLE,
    rating_number=LONG,
)


def latest_reviews(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/latest_reviews", LATEST_REVIEWS, ["user_id", "asin"]
    )


def product_catalog(spark: SparkSession, folder: str) -> UpsertTable:
    schema = record(record(parent_asin=STRING), CATALOG_VALUES)
    return UpsertTable(spark, f"{folder}/catalog", schema, ["parent_asin"])


def merge_latest_reviews(shards: DataFrame, folder: str) -> None:
    """Upsert whole shards into the latest reviews table. Idempotent and order-independent.

    Keeps the latest review per `(user_id, asin)`, breaking ties by highest `review_no`. Rows with
    a null key or timestamp are written to `folder/quarantine`.
    """
    spark = shards.sparkSession
    table = latest_reviews(spark, folder)
    quarantine = PartitionedTable(
        spark, f"{folder}/quarantine/unkeyed_reviews", shards.schema
    )
    is_valid = (
        F.isnotnull("user_id") & F.isnotnull("asin") & F.isnotnull("timestamp_ms")
    )
    run_concurrently(
        spark,
        lambda: quarantine.replace(shards.filter(~is_valid)),
        lambda: table.upsert(_get_changed_reviews(shards.filter(is_valid), table)),
    )


def start_catalog(products: DataFrame, folder: str) -> None:
    """Initialize the catalog with the first listing of each product."""
    deduplicated_df = deduplicate_products(products, *CATALOG_VALUES.names)
    parsed_df = deduplicated_df.withColumn("price", parse_price(F.col("price")))
    product_catalog(products.sparkSession, folder).upsert(parsed_df)


def apply_crawl(crawled_df: DataFrame, folder: str) -> DataFrame:
    """Upsert crawled products into the catalog, overwriting existing values even with nulls.

    Returns the crawl with each product's `change_kind`: 'inserted', 'updated' or 'unchanged'.
    """
    catalog = product_catalog(crawled_df.sparkSession, folder)
    values = F.struct(*CATALOG_VALUES.names)
    existing_df = catalog.read().select("parent_asin", values.alias("stored"))
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    diff_df = (
        crawled_df.withColumn("price", parse_price(F.col("price")))
        .join(existing_df, "parent_asin", "left")
        .select("parent_asin", change_kind.alias("change_kind"), *CATALOG_VALUES.names)
    )
    changes = store(diff_df, f"{folder}/reports/catalog_changes")
    catalog.upsert(changes.filter(F.col("change_kind") != "unchanged"))
    return changes


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the first shard, then the rest, and return the latest review per `(user_id, asin)`."""
    reviews = SourceTables(spark, data_dir).reviews
    folder = new_scratch_path(spark, "upsert")
    for batch_df in split_off_first_shard(reviews, among=reviews):
        merge_latest_reviews(batch_df, folder)
    return latest_reviews(spark, folder).read()


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from `products`, upsert the crawl in `product_lines` and return the result.

    Products absent from the crawl have the `change_kind` 'kept'.
    """
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "upsert")
    crawled_df, _ = run_concurrently(
        spark,
        lambda: latest_crawled_products(tables.product_lines, folder),
        lambda: start_catalog(tables.products, folder),
    )
    changes = apply_crawl(crawled_df, folder).select("parent_asin", "change_kind")
    catalog = product_catalog(spark, folder).read().join(changes, "parent_asin", "left")
    change_kind = F.coalesce("change_kind", F.lit("kept")).alias("change_kind")
    return catalog.select("parent_asin", change_kind, *CATALOG_VALUES.names)


def _get_changed_reviews(reviews: DataFrame, table: UpsertTable) -> DataFrame:
    """Return the new row for each key that `reviews` inserts or updates."""
    key = list(table.key)
    value_columns = [
        name for name in LATEST_REVIEWS.names if name not in (*key, "first_shard_no")
    ]
    state = F.struct("review_no", "first_shard_no")
    existing_df = table.read(build_key_prefilter(reviews, key)).withColumn(
        "stored_state", state
    )
    incoming_df = reviews.select(
        *key, *value_columns, F.col("shard_no").alias("first_shard_no")
    )
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.max_by(
                F.struct(*value_columns), F.struct("timestamp_ms", "review_no")
            ).alias("newest"),
            F.min("first_shard_no").alias("first_shard_no"),
            F.max("stored_state").alias("stored_state"),
        )
        .select(*key, "newest.*", "first_shard_no", "stored_state")
        .filter(~F.col("stored_state").eqNullSafe(state))
    )
