"""Feature engineering alternatives to the transform's per-shard scaling and fixed categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import (
    clean_or_default,
    clean_text,
    first_paragraph,
    to_snake_case,
)
from larder.operators.one_hot import apply_vocabulary, fit_vocabulary
from larder.operators.partitioning import repartition_small_input
from larder.operators.scaling import apply_scaler, fit_scaler
from larder.plans.cleaning import read_usable_pairs
from larder.plans.transform import SCALED_COLUMNS
from larder.schemas import CATEGORY_PREFIX
from larder.session import run_concurrently
from larder.shards import split_off_first_shard
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

_PAIR_ID_COLUMNS = ("review_no", "product_no", "shard_no")


def fit_and_save_preprocessors(pairs: DataFrame, folder: str) -> None:
    """Fit the scaler and the category vocabulary on usable pairs and save both."""
    run_concurrently(
        pairs.sparkSession,
        lambda: store(fit_scaler(pairs, SCALED_COLUMNS), f"{folder}/scaler"),
        lambda: store(fit_vocabulary(pairs, "category"), f"{folder}/vocabulary"),
    )


def apply_saved_preprocessors(pairs: DataFrame, folder: str) -> DataFrame:
    """Scale and encode usable pairs with the preprocessors saved in `folder`, without refitting."""
    reader = pairs.sparkSession.read
    scaled = apply_scaler(pairs, reader.parquet(f"{folder}/scaler"), SCALED_COLUMNS)
    return apply_vocabulary(scaled, reader.parquet(f"{folder}/vocabulary"), "category")


def features_global_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize price and rating count with one saved scaler so shards are comparable."""
    pairs = read_usable_pairs(SourceTables(spark, data_dir))
    scaler_stats = store(
        fit_scaler(pairs, SCALED_COLUMNS),
        f"{new_scratch_path(spark, 'features')}/scaler",
    )
    return apply_scaler(pairs, scaler_stats, SCALED_COLUMNS).select(
        *_PAIR_ID_COLUMNS,
        "user_id",
        "asin",
        "price",
        "rating_number",
        "std_price",
        "std_rating_number",
        "verified_purchase",
    )


def features_frozen_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessors on the first shard and apply them to later shards.

    This keeps features consistent for a model trained on the first shard.
    """
    pairs = read_usable_pairs(SourceTables(spark, data_dir))
    first_shard, later_shards = split_off_first_shard(pairs, among=pairs)
    folder = new_scratch_path(spark, "features")
    fit_and_save_preprocessors(first_shard, folder)
    return apply_saved_preprocessors(later_shards, folder).select(
        *_PAIR_ID_COLUMNS,
        "std_price",
        "std_rating_number",
        "category",
        "category_vector",
    )


def one_hot_fitted_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categories with a saved vocabulary per shard; vector lengths may differ."""
    pairs = read_usable_pairs(SourceTables(spark, data_dir))
    group_columns = ["shard_no"]
    path = f"{new_scratch_path(spark, 'features')}/vocabulary"
    vocabulary = store(fit_vocabulary(pairs, "category", group_columns), path)
    feature_name = F.concat(F.lit(CATEGORY_PREFIX), to_snake_case("category"))
    return apply_vocabulary(pairs, vocabulary, "category", group_columns).select(
        *_PAIR_ID_COLUMNS,
        "category",
        "category_index",
        feature_name.alias("feature_name"),
        "category_vector",
    )


def product_text_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each product record's text fields, falling back to the description for a null title."""
    products = repartition_small_input(
        SourceTables(spark, data_dir).products, "product_no"
    )
    with_description = products.withColumn(
        "description", clean_text(first_paragraph("description"))
    )
    return with_description.select(
        "product_no",
        "parent_asin",
        F.coalesce(clean_text("title"), "description").alias("product_information"),
        F.col("title").isNull().alias("used_description"),
        "description",
        clean_or_default("store").alias("store"),
        clean_or_default("main_category").alias("main_category"),
    )
