"""Transform job: scale and encode usable review-product pairs and write the four cleaned tables."""

import functools
import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import group_task_count
from larder.operators.ranking import first_per_key
from larder.operators.scaling import (
    apply_scaler,
    scaler_stats_schema,
    combine_scaler_stats,
    scaler_statistics,
)
from larder.plans import cleaning
from larder.session import run_concurrently
from larder.shards import ALL_SHARDS, Shards
from larder.sinks.packed import PackableTable
from larder.sinks.upsert import UpsertTable
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

SCALED_COLUMNS = ("price", "rating_number")

# The three deduplicated projections of the full table. Each row keeps the origin columns of its
# first pair, which the load uses to resolve key conflicts.
PROJECTIONS = {
    "products": schemas.CLEANED_PRODUCTS,
    "reviews": schemas.CLEANED_REVIEWS,
    "features": schemas.CLEANED_FEATURES,
}
ALL_TABLES = ("full", *PROJECTIONS)

# Scaler statistics take only seven numbers per shard.
_MAX_BROADCAST_STATS_ROWS = 2_000_000
# Packing a run into shared files pays off given this minimum shard count and maximum mean size.
MIN_PACKED_SHARDS = 32
_MAX_PACKED_SHARD_ROWS = 10_000
# For up to this many oversized shards, one file per task and shard is cheaper than another shuffle.
_MAX_UNSHUFFLED_SHARDS = 32

Scope = Literal["shard", "global"]

log = logging.getLogger(__name__)


def cleaned_table(
    spark: SparkSession,
    folder: str,
    name: str,
    categories: Sequence[str] = schemas.SERVED_CATEGORIES,
) -> PackableTable:
    """Return the table `name`, one of `ALL_TABLES`, under `folder/cleaned`."""
    if name == "full":
        schema = schemas.full_schema(categories)
    elif name == "features":
        schema = schemas.record(
            schemas.ORIGIN, schemas.feature_schema(schemas.LONG, categories)
        )
    else:
        schema = schemas.record(schemas.ORIGIN, PROJECTIONS[name])
    return PackableTable(
        spark, f"{folder}/cleaned/{name}", schema, always_set="review_no"
    )


def cleaned_categories(spark: SparkSession, folder: str) -> Sequence[str]:
    """Return the categories in the cleaned feature schema, or the defaults if none exists yet."""
    features = cleaned_table(spark, folder, "features")
    prefix = schemas.CATEGORY_PREFIX
    path = next(iter(features.pack_folders()), features.path)
    try:
        columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return schemas.SERVED_CATEGORIES
    return [name.removeprefix(prefix) for name in columns if name.startswith(prefix)]


def transform_reports_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table that stores the `shard_report` of each shard's latest transform."""
    count_columns = ("shard_no", "merged_rows", "cleaned_rows", "bad_price_rows")
    schema = schemas.record(**dict.fromkeys(count_columns, schemas.LONG))
    schema = schemas.record(schema, scaler_stats_schema(SCALED_COLUMNS))
    return UpsertTable(spark, f"{folder}/reports/transform", schema, ["shard_no"])


def run_transform(
    pairs: DataFrame,
    folder: str,
    shards: Shards = ALL_SHARDS,
    scope: Scope = "shard",
    tables: Sequence[str] = ALL_TABLES,
    categories: Sequence[str] = schemas.SERVED_CATEGORIES,
    may_pack: bool = False,
) -> DataFrame:
    """Write cleaned `tables` for the selected shards of `pairs`, overwriting only those shards.

    `pairs` comes from `materialize_cleaned_pairs` or `merge_and_clean`. `scope` controls whether
    the scaler is fitted per shard or once for the whole run, and `categories` are one-hot encoded.
    If `may_pack` is set, many small shards are packed into shared files instead of a folder each.
    Returns these shards' rows of `transform_reports_table`.
    """
    spark = pairs.sparkSession
    outputs = {name: cleaned_table(spark, folder, name, categories) for name in tables}
    pairs = shards.of(pairs)
    reports_table = transform_reports_table(spark, folder)
    report = reports_table.upsert(shard_report(pairs))
    totals = _log_totals(report, shards)
    if shards.is_closed or totals.barren:
        _clear_stale_shards(list(outputs.values()), reports_table, report, shards)
    if totals.first is None:
        return report
    shard_range = Shards(totals.first, totals.last)
    num_tasks = totals.tasks
    has_small_shards = totals.kept <= totals.shards * _MAX_PACKED_SHARD_ROWS
    should_pack = may_pack and totals.shards >= MIN_PACKED_SHARDS and has_small_shards
    should_shuffle = bool(num_tasks) or totals.shards > _MAX_UNSHUFFLED_SHARDS

    def write_table(name: str, df: DataFrame) -> None:
        if should_pack:
            outputs[name].pack(df, report.filter(F.col("cleaned_rows") > 0))
        else:
            outputs[name].replace(df, num_tasks, should_shuffle)
            outputs[name].release(report)

    df = pairs.filter(cleaning.is_usable())
    if {"full", "features"} & set(tables):
        df = cleaning.with_category_indicators(
            _scale(df, report, shard_range, scope), categories
        )
    if "full" in tables:
        write_table("full", df)
        # Build the projections from the written table to avoid cleaning the text twice.
        df = outputs["full"].read(shard_range)
        if not shard_range.at_most(totals.shards):
            df = skew_safe_join(df, report.select("shard_no"), "shard_no", "left_semi")

    def write_projection(name: str) -> None:
        projected_df = df.select(*outputs[name].schema.names)
        if num_tasks:
            # No shard is oversized, so deduplication and the write can share one shuffle.
            projected_df = projected_df.repartition(num_tasks, "shard_no")
        write_table(name, _deduplicate_rows(projected_df))

    projections = [name for name in tables if name in PROJECTIONS]
    run_concurrently(
        spark, *(functools.partial(write_projection, name) for name in projections)
    )
    return report


def shard_report(pairs: DataFrame) -> DataFrame:
    """Compute row counts and scaler statistics for each shard.

    `bad_price_rows` counts the pairs dropped solely because of a non-numeric price.
    """
    is_usable = cleaning.is_usable()
    is_dropped_for_price = (
        cleaning.has_required_review_fields() & cleaning.has_invalid_price()
    )
    scaler_stats = [
        statistic
        for name in SCALED_COLUMNS
        for statistic in scaler_statistics(F.when(is_usable, F.col(name)), name)
    ]
    return pairs.groupBy("shard_no").agg(
        F.count("*").alias("merged_rows"),
        F.count_if(is_usable).alias("cleaned_rows"),
        F.count_if(is_dropped_for_price).alias("bad_price_rows"),
        *scaler_stats,
    )


def transform_tables(
    tables: SourceTables, names: Sequence[str] = ALL_TABLES, shards: Shards = ALL_SHARDS
) -> str:
    """Build a subset of `ALL_TABLES` directly from the source tables and return the new folder."""
    folder = new_scratch_path(tables.spark, "transform")
    pairs = cleaning.read_cleaned_pairs(
        tables, uses_text="full" in names or "reviews" in names
    )
    run_transform(pairs, folder, shards, tables=names)
    return folder


def transform_shards(
    spark: SparkSession, data_dir: str, shards: Shards = ALL_SHARDS
) -> DataFrame:
    """Write all four cleaned tables and return the full table, with one row per usable pair."""
    folder = transform_tables(SourceTables(spark, data_dir), shards=shards)
    return cleaned_table(spark, folder, "full").read()


def transform_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transform and return each shard's row counts and scaler statistics."""
    return shard_report(cleaning.read_cleaned_pairs(SourceTables(spark, data_dir)))


def cleaned_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's distinct combinations of `asin` and cleaned product title."""
    return _materialize_projection(spark, data_dir, "products")


def cleaned_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's distinct combinations of `user_id`, `asin` and cleaned review text."""
    return _materialize_projection(spark, data_dir, "reviews")


def cleaned_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's distinct rows of the 29 key and feature columns."""
    return _materialize_projection(spark, data_dir, "features")


def _materialize_projection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = transform_tables(SourceTables(spark, data_dir), [name])
    return cleaned_table(spark, folder, name).read().drop("review_no", "product_no")


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    order_by = ["review_no", "product_no"]
    return first_per_key(
        df, [name for name in df.columns if name not in order_by], order_by
    )


def _clear_stale_shards(
    tables: list[PackableTable],
    reports_table: UpsertTable,
    report: DataFrame,
    shards: Shards,
) -> None:
    """Delete previously written rows for the shards in this run that are now empty.

    A shard with no pairs is absent from `report`. It counts as part of the run only if it was
    requested in a closed range, in which case its previous report row is deleted too.
    """
    tables = [table for table in tables if table.may_hold(shards)]
    empty_shards = report.filter(F.col("cleaned_rows") == 0)
    if tables and shards.is_closed:
        missing_shards = reports_table.read(shards.of).join(
            report, "shard_no", "left_anti"
        )
        empty_shards = empty_shards.unionByName(missing_shards)
    if not tables or empty_shards.isEmpty():
        return
    for table in tables:
        table.replace_with_nothing(empty_shards)
    if shards.is_closed:
        reports_table.upsert(missing_shards.withColumn("removed", F.lit(True)))


def _scale(
    df: DataFrame, report: DataFrame, shard_range: Shards, scope: Scope
) -> DataFrame:
    if scope == "global":
        return apply_scaler(
            df, combine_scaler_stats(report, SCALED_COLUMNS), SCALED_COLUMNS
        )
    stats_df = (
        F.broadcast(report)
        if shard_range.at_most(_MAX_BROADCAST_STATS_ROWS)
        else report
    )
    return apply_scaler(df, stats_df, SCALED_COLUMNS, by=["shard_no"])


def _log_totals(report: DataFrame, shards: Shards) -> Row:
    """Log and return the run's totals, including its `first` and `last` shard.

    `tasks` is the task count for writing whole shards, where that is possible.
    """
    totals = (
        (report.coalesce(1) if shards.at_most(_MAX_BROADCAST_STATS_ROWS) else report)
        .agg(
            F.count("*").alias("shards"),
            F.count_if(F.col("cleaned_rows") == 0).alias("barren"),
            F.min("shard_no").alias("first"),
            F.max("shard_no").alias("last"),
            group_task_count(report.sparkSession, "cleaned_rows").alias("tasks"),
            F.sum("cleaned_rows").alias("kept"),
            F.sum("bad_price_rows").alias("lost_to_price"),
        )
        .first()
    )
    log.info("transforming shards: %s", totals.asDict())
    return totals
