"""Refresh job: update the serving table's product texts and embeddings from a newer crawl."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import clean_or_default
from larder.operators.encoders import TextEncoder
from larder.operators.joins import broadcast_if_small, skew_safe_join
from larder.plans.load import ServingTable, prepare_load
from larder.plans.parse import latest_crawled_products
from larder.plans.serving import PRODUCT_EMBEDDINGS
from larder.plans.transform import cleaned_table
from larder.schemas import ORIGIN
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import materialize

log = logging.getLogger(__name__)


def run_refresh(crawl_lines: DataFrame, folder: str, encoder: TextEncoder) -> DataFrame:
    """Update each `asin` with its parent product's crawled title and return the changed `asin`s.

    Only changed texts are re-embedded, and only the loads containing them are rewritten. Each
    text is written together with its embedding. No rows are inserted. Counts are written to
    `reports/refresh`.
    """
    spark = crawl_lines.sparkSession
    table = ServingTable(spark, folder, PRODUCT_EMBEDDINGS)
    existing_df = table.rows.read_numbered()
    titles = latest_crawled_products(crawl_lines, folder).select(
        "parent_asin", clean_or_default("title").alias("title")
    )
    parent_asins = (
        cleaned_table(spark, folder, "full").read().select(*ORIGIN.names, "parent_asin")
    )
    changed_df = materialize(
        skew_safe_join(
            existing_df.join(parent_asins, ORIGIN.names), titles, "parent_asin"
        )
        .filter(F.col("title") != F.col("product_information"))
        .select(
            "asin",
            F.col("title").alias("product_information"),
            *ORIGIN.names,
            "load_no",
        ),
        "changed_products",
    )
    if refreshed_count := changed_df.count():
        affected_loads = broadcast_if_small(changed_df.select("load_no").distinct())
        unchanged_df = existing_df.join(affected_loads, "load_no", "left_semi").join(
            broadcast_if_small(changed_df.select("asin")), "asin", "left_anti"
        )
        table.rows.rewrite(
            unchanged_df.unionByName(table.embedded(changed_df, encoder))
        )

    quarantined_df = spark.read.parquet(f"{folder}/quarantine/product_lines")
    counts = quarantined_df.agg(
        F.lit(refreshed_count).cast("bigint").alias("refreshed_rows"),
        F.count("*").alias("unusable_lines"),
    )
    log.info(
        "refreshed products: %s",
        store(counts, f"{folder}/reports/refresh").first().asDict(),
    )
    return changed_df.select("asin")


def refresh_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product table, apply the crawl in `product_lines` and flag the refreshed rows."""
    tables = SourceTables(spark, data_dir)
    folder, encoder = prepare_load(tables, ("full", PRODUCT_EMBEDDINGS.source))
    table = ServingTable(spark, folder, PRODUCT_EMBEDDINGS)
    table.load(encoder)
    changed_df = run_refresh(tables.product_lines, folder, encoder).withColumn(
        "mark", F.lit(True)
    )
    flagged_df = table.read().join(broadcast_if_small(changed_df), "asin", "left")
    is_refreshed = F.isnotnull("mark").alias("refreshed")
    return flagged_df.select(
        "asin", "product_information", is_refreshed, "product_embedding"
    )
