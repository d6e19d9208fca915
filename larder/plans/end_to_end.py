"""End-to-end ETL pipeline from raw JSON lines to the three serving tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.encoders import TextEncoder, WordVectorEncoder
from larder.operators.joins import skew_safe_join
from larder.plans.cleaning import materialize_cleaned_pairs
from larder.plans.extract import read_merged_shard_files, run_extract, run_file_extract
from larder.plans.ingest import raw_zone_path, run_ingest
from larder.plans.load import ServingTable, run_load
from larder.plans.parse import parse_product_records, store_review_lines
from larder.plans.split import SHARD_SIZE, assign_shards, run_split
from larder.plans.transform import run_transform
from larder.schemas import SERVED_CATEGORIES
from larder.session import run_concurrently
from larder.sources.files import read_folder
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path


def run_etl(
    review_lines: DataFrame,
    product_lines: DataFrame,
    encoder: TextEncoder,
    folder: str,
    shard_size: int = SHARD_SIZE,
    categories: Sequence[str] = SERVED_CATEGORIES,
) -> list[ServingTable]:
    """Shard, extract, transform and load into `folder`. Reruns are idempotent."""
    spark = review_lines.sparkSession
    parsed_reviews, products = run_concurrently(
        spark,
        lambda: store_review_lines(review_lines, folder),
        lambda: parse_product_records(product_lines, folder),
    )
    sharded = assign_shards(
        parsed_reviews.filter(F.col("status") != "malformed"), shard_size
    )
    reviews = sharded.withColumnRenamed("line_no", "review_no")
    merged = run_extract(reviews, products, folder)
    run_transform(
        materialize_cleaned_pairs(merged.read()), folder, categories=categories
    )
    return run_load(spark, folder, encoder, categories=categories)


def etl_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all jobs on `review_lines` and `product_lines`, and join the three serving tables."""
    tables = SourceTables(spark, data_dir)
    encoder = WordVectorEncoder(tables.word_vectors)
    folder = output_dir or new_scratch_path(spark, "etl")
    return _join_serving_tables(
        *run_etl(tables.review_lines, tables.product_lines, encoder, folder)
    )


def etl_through_shard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `etl_end_to_end`, with each job reading the previous job's files."""
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "etl")
    run_split(tables.review_lines, f"{folder}/landing")
    run_ingest(read_folder(spark, f"{folder}/landing"), folder)
    run_file_extract(
        read_folder(spark, raw_zone_path(folder)), tables.product_lines, folder
    )
    run_transform(
        materialize_cleaned_pairs(read_merged_shard_files(spark, folder)), folder
    )
    return _join_serving_tables(
        *run_load(spark, folder, WordVectorEncoder(tables.word_vectors))
    )


def _join_serving_tables(
    products: ServingTable, reviews: ServingTable, features: ServingTable
) -> DataFrame:
    review_texts = reviews.read().withColumnRenamed("reviewerid", "user_id")
    features_with_text = features.rows.read().join(review_texts, ["user_id", "asin"])
    return skew_safe_join(features_with_text, products.read(), "asin").select(
        "user_id",
        "asin",
        "shard_no",
        "rating",
        "std_price",
        "reviewtext",
        "product_information",
    )
