"""Pre-load audits: invalid rows, key conflicts, category mismatches and scaler drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.numbers import overflows_int, parse_price
from larder.functions.text import clean_or_default, text_digest, to_snake_case
from larder.operators.joins import skew_safe_join
from larder.operators.scaling import fit_scaler, combine_scaler_stats
from larder.plans.cleaning import read_usable_pairs
from larder.plans.extract import merge
from larder.plans.transform import SCALED_COLUMNS
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint, new_scratch_path


def quarantine_merged(merged_df: DataFrame, folder: str) -> DataFrame:
    """Quarantine merged records that the transform drops or that violate serving constraints.

    Each record lists all its failure `reasons` and the first `stage` that rejects it. Counts per
    reason are written to `folder/reports/quarantine_reasons`.
    """
    price = F.col("price")
    transform_checks = {
        "no_timestamp": F.isnull("timestamp_ms"),
        "no_asin": F.isnull("asin"),
        "no_price": price.isNull(),
        "bad_price": price.isNotNull() & parse_price(price).isNull(),
    }
    load_checks = {
        "no_user": F.isnull("user_id"),
        "long_asin": F.length("asin") > schemas.MAX_ASIN_LENGTH,
        "long_user": F.length("user_id") > schemas.MAX_USER_ID_LENGTH,
        "vote_overflow": overflows_int(F.col("helpful_vote")),
    }
    reasons = [
        F.when(failed, name)
        for name, failed in (transform_checks | load_checks).items()
    ]
    stage = F.when(F.get("reasons", 0).isin(*transform_checks), "transform").otherwise(
        "load"
    )
    invalid_df = (
        merged_df.filter(F.coalesce(*reasons).isNotNull())
        .withColumn("reasons", F.array_compact(F.array(*reasons)))
        .withColumn("stage", stage)
    )
    quarantined_df = store(invalid_df, f"{folder}/quarantine/merged_records")
    counts = (
        quarantined_df.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .count()
    )
    store(counts, f"{folder}/reports/quarantine_reasons")
    return quarantined_df


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable review-product pairs and return them with all their failure reasons."""
    tables = SourceTables(spark, data_dir)
    merged_df = merge(tables.reviews, tables.products)
    return quarantine_merged(merged_df, new_scratch_path(spark, "quarantine")).select(
        "review_no", "product_no", "shard_no", "stage", "reasons", "price"
    )


def serving_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding table keys with more than one candidate row in the cleaned shards."""
    tables = SourceTables(spark, data_dir)
    products = read_usable_pairs(tables).select(
        F.lit("product_embeddings").alias("table_name"),
        F.lit("").alias("user_id"),
        "asin",
        "shard_no",
        text_digest("product_information").alias("content"),
    )
    content_hash = text_digest(clean_or_default("text"))
    reviews = (
        read_usable_pairs(tables, uses_text=True, content=content_hash)
        .filter(F.col("user_id").isNotNull())
        .withColumn("table_name", F.lit("review_embeddings"))
    )
    key = ["table_name", "user_id", "asin"]
    candidates = checkpoint(
        products.unionByName(reviews.select(*products.columns)).distinct()
    )
    # Most keys are unique, so filter those out before the more expensive distinct counts.
    duplicate_keys = candidates.groupBy(*key).count().filter(F.col("count") > 1)
    return (
        skew_safe_join(candidates, duplicate_keys, key, "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("offered_rows"),
            F.count_distinct("shard_no").alias("shards"),
            F.count_distinct("content").alias("contents"),
            F.min("shard_no").alias("first_shard_no"),
        )
    )


def check_shard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shard's categories with those in the feature table's schema."""
    expected = sorted(schemas.SERVED_CATEGORIES)
    present = F.col("present")
    missing = F.array_except(F.lit(expected), present)
    unexpected = F.sort_array(F.array_except(present, F.lit(expected)))
    return (
        read_usable_pairs(SourceTables(spark, data_dir))
        .groupBy("shard_no", to_snake_case("category").alias("category"))
        .count()
        .groupBy("shard_no")
        .agg(
            F.collect_list("category").alias("present"),
            F.sum(
                F.when(F.col("category").isin(expected), 0).otherwise(F.col("count"))
            ).alias("unexpected_rows"),
        )
        .select(
            "shard_no",
            F.size(present).alias("category_count"),
            missing.alias("missing"),
            unexpected.alias("unexpected"),
            "unexpected_rows",
            (F.size(missing) + F.size(unexpected) == 0).alias("conforms"),
        )
    )


def scaler_drift_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-shard and global scaler statistics to measure feature drift across shards."""
    pairs = read_usable_pairs(SourceTables(spark, data_dir))
    shard_stats = checkpoint(fit_scaler(pairs, SCALED_COLUMNS, by=["shard_no"]))
    global_stats = combine_scaler_stats(shard_stats, SCALED_COLUMNS).first()
    feature_stats = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"{name}_count").alias("value_count"),
            F.col(f"{name}_mean").alias("shard_mean"),
            F.col(f"{name}_std").alias("shard_std"),
            F.lit(global_stats[f"{name}_mean"]).cast("double").alias("global_mean"),
            F.lit(global_stats[f"{name}_std"]).cast("double").alias("global_std"),
        )
        for name in SCALED_COLUMNS
    ]
    return shard_stats.select("shard_no", F.inline(F.array(*feature_stats))).withColumn(
        "std_ratio", F.try_divide("shard_std", "global_std")
    )
