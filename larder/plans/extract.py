"""Extract job: join reviews with product metadata and write the result as gzip JSON lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import naming
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import group_task_count
from larder.plans.parse import (
    BULKY_PRODUCT_COLUMNS,
    parse_product_records,
    store_parsed,
)
from larder.session import run_concurrently
from larder.shards import ALL_SHARDS, Shards
from larder.sinks.parquet import store
from larder.sinks.partitioned import PartitionedTable
from larder.sinks.upsert import UpsertTable
from larder.sources.archives import decompress_lines
from larder.sources.records import is_record, parse_reviews
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

log = logging.getLogger(__name__)


def merged_shards_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{folder}/merged", schemas.MERGED, file_format="json"
    )


def merged_files_table(spark: SparkSession, folder: str) -> PartitionedTable:
    schema = schemas.record(schemas.MERGED, merged_name=schemas.STRING)
    return PartitionedTable(
        spark, f"{folder}/merged_files", schema, "merged_name", "json"
    )


def merged_counts_table(merged_table: PartitionedTable, folder: str) -> UpsertTable:
    """Return the table that tracks `merged_rows` for each partition as of its latest write."""
    partition_column = merged_table.by
    schema = schemas.record(
        **{partition_column: merged_table.schema[partition_column].dataType},
        merged_rows=schemas.LONG,
    )
    return UpsertTable(
        merged_table.spark,
        f"{folder}/reports/merged_rows/{partition_column}",
        schema,
        [partition_column],
    )


def merge(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join each review to every product record with an exact match on `parent_asin`.

    `title` comes from the product. Images, videos and details are dropped.
    """
    return skew_safe_join(
        reviews.drop("title", "images"),
        products.drop(*BULKY_PRODUCT_COLUMNS),
        "parent_asin",
    )


def count_merged_rows(
    reviews: DataFrame, products: DataFrame, group_column: str
) -> DataFrame:
    """Count the rows `merge` produces per `group_column` value, using only the keys."""
    product_counts = products.groupBy("parent_asin").agg(F.count("*").alias("listings"))
    return (
        skew_safe_join(reviews, product_counts, "parent_asin", "left")
        .groupBy(group_column)
        .agg(F.coalesce(F.sum("listings"), F.lit(0)).alias("merged_rows"))
    )


def run_extract(
    reviews: DataFrame, products: DataFrame, folder: str, shards: Shards = ALL_SHARDS
) -> PartitionedTable:
    """Join the given shards with products into `folder/merged`; update `merged_counts_table`."""
    output_table = merged_shards_table(reviews.sparkSession, folder)
    _write_merged(shards.of(reviews), products, output_table, folder)
    return output_table


def run_file_extract(
    files: DataFrame,
    product_lines: DataFrame,
    folder: str,
    pattern: str = naming.SHARD_PATTERN,
) -> PartitionedTable:
    """Join review files with products, writing one partition per file to `folder/merged_files`.

    Files whose names do not match the shard `pattern` are also joined, then quarantined.
    """
    spark = files.sparkSession
    reviews, products = run_concurrently(
        spark,
        lambda: read_review_file_lines(files, folder, pattern),
        lambda: parse_product_records(product_lines, folder),
    )
    output_table = merged_files_table(spark, folder)
    _write_merged(reviews, products, output_table, folder)
    quarantine_unnumbered_files(spark, folder, pattern)
    return output_table


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Parse gzip review files. An empty or unreadable file yields one row flagged in `status`."""
    status = (
        F.when(~F.col("readable"), "unreadable_file")
        .when(F.col("line_no").isNull(), "empty_file")
        .otherwise(F.col("status"))
    )
    return (
        parse_reviews(decompress_lines(files))
        .withColumn("status", status)
        .drop("readable")
    )


def read_review_file_lines(files: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Parse review files, taking `review_no` from the line number and `shard_no` from the filename.

    Unreadable files and lines without a record are listed in `folder/quarantine`. Each retains a
    row with a null `parent_asin`, which matches no product but keeps the file in the reports.
    """
    path = F.col("file_path")
    parsed = parse_file_lines(files.filter(naming.is_extract_input(path)))
    return store_parsed(parsed, folder, "review_files", is_record()).withColumns(
        {
            "review_no": F.col("line_no"),
            "shard_no": naming.shard_number(path, pattern),
            "merged_name": naming.output_name(path, naming.MERGED_SUFFIX),
        }
    )


def quarantine_unnumbered_files(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    """Record names and row counts of merged files with no shard number; transform skips them."""
    counts = merged_counts_table(merged_files_table(spark, folder), folder).read()
    path = f"{folder}/quarantine/unnumbered_files"
    missing_shard_no = F.isnull(
        naming.merged_shard_number(F.col("merged_name"), pattern)
    )
    unnumbered_files = store(counts.filter(missing_shard_no), path)
    if not unnumbered_files.isEmpty():
        log.warning(
            "some files do not match %s and will not be transformed; see %s",
            pattern,
            path,
        )
    return unnumbered_files


def read_merged_shard_files(
    spark: SparkSession, folder: str, pattern: str = naming.SHARD_PATTERN
) -> DataFrame:
    """Read the output of `run_file_extract`, excluding quarantined files with no shard number.

    `shard_no` is derived from the partition column, so shard filters allow partition pruning.
    """
    shard_no = naming.merged_shard_number(F.col("merged_name"), pattern)
    merged = merged_files_table(spark, folder).read().withColumn("shard_no", shard_no)
    return merged.filter(F.col("shard_no").isNotNull()).drop("merged_name")


def merge_reviews_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all shards of `reviews` and read the merged records back."""
    tables = SourceTables(spark, data_dir)
    return run_extract(
        tables.reviews, tables.products, new_scratch_path(spark, "extract")
    ).read()


def extract_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `landing_files`, join with `product_lines` and read the merged records back."""
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "extract")
    merged = run_file_extract(tables.landing_files, tables.product_lines, folder).read()
    return merged.select(
        "merged_name",
        "parent_asin",
        "asin",
        "user_id",
        "rating",
        "text",
        "timestamp_ms",
        "verified_purchase",
        "helpful_vote",
        "main_category",
        "title",
        "average_rating",
        "rating_number",
        "features",
        "description",
        "price",
        "store",
        "categories",
        "bought_together",
    )


def _write_merged(
    reviews: DataFrame, products: DataFrame, output_table: PartitionedTable, folder: str
) -> None:
    counts = merged_counts_table(output_table, folder).upsert(
        count_merged_rows(reviews, products, output_table.by)
    )
    num_tasks = counts.agg(group_task_count(output_table.spark, "merged_rows")).first()[
        0
    ]
    output_table.replace_with_nothing(counts.filter(F.col("merged_rows") == 0))
    output_table.replace(merge(reviews, products), num_tasks)
