"""Parse jobs: write raw JSON lines to typed tables and quarantine invalid lines.

Each line is parsed once. Raw text is retained only for invalid lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.partitioning import repartition_small_input
from larder.operators.ranking import last_per_key
from larder.sinks.parquet import store
from larder.sources.records import is_record, parse_products, parse_reviews
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

BULKY_PRODUCT_COLUMNS = ("images", "videos", "details")


def store_parsed(
    parsed: DataFrame, folder: str, table_name: str, accepted: Column
) -> DataFrame:
    """Write all parsed lines to `folder/parsed/<table_name>` and return them without raw text.

    Lines that fail the `accepted` predicate are also written, with their raw text, to
    `folder/quarantine/<table_name>`.
    """
    stored = store(
        parsed.withColumn("line", F.when(~accepted, F.col("line"))),
        f"{folder}/parsed/{table_name}",
    )
    location_columns = [
        column for column in ("file_path", "line_no") if column in parsed.columns
    ]
    store(
        stored.filter(~accepted).select(*location_columns, "status", "line"),
        f"{folder}/quarantine/{table_name}",
    )
    return stored.drop("line")


def store_review_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse and store review lines, returning every line with its status and typed fields."""
    parsed = parse_reviews(repartition_small_input(lines, "line_no"))
    return store_parsed(
        parsed, folder, "review_lines", accepted=F.col("status") == "ok"
    )


def store_product_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse and store metadata lines, returning only the records, with all 14 typed fields."""
    parsed = parse_products(repartition_small_input(lines, "line_no"))
    return store_parsed(parsed, folder, "product_lines", is_record()).filter(
        is_record()
    )


def parse_product_records(lines: DataFrame, folder: str) -> DataFrame:
    """Parse metadata lines into a product table, using the line number as `product_no`."""
    stored = store_product_lines(lines, folder)
    return stored.withColumnRenamed("line_no", "product_no").drop("status")


def latest_crawled_products(lines: DataFrame, folder: str) -> DataFrame:
    """Return the latest crawled record per product, quarantining lines with no `parent_asin`."""
    has_parent_asin = F.col("parent_asin").isNotNull()
    parsed = parse_products(repartition_small_input(lines, "line_no")).drop(
        *BULKY_PRODUCT_COLUMNS
    )
    valid_products = store_parsed(
        parsed, folder, "product_lines", has_parent_asin
    ).filter(has_parent_asin)
    return last_per_key(valid_products.drop("status"), ["parent_asin"], ["line_no"])


def read_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `review_lines`, marking each as 'ok', 'bad_field', 'not_object' or 'malformed'."""
    lines = SourceTables(spark, data_dir).review_lines
    return store_review_lines(lines, new_scratch_path(spark, "parse"))


def read_product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `product_lines` with the declared nested schema, dropping lines without a record."""
    lines = SourceTables(spark, data_dir).product_lines
    return store_product_lines(lines, new_scratch_path(spark, "parse")).drop("status")
