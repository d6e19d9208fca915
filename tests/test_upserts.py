"""Upserts are idempotent and order-independent."""

from larder.plans import expected_sql
from larder.plans.parse import latest_crawled_products
from larder.plans.upserts import (
    apply_crawl,
    latest_reviews,
    merge_latest_reviews,
    product_catalog,
    start_catalog,
)
from larder.shards import Shards
from larder.sources.tables import SourceTables
from tests.builders import lines, product, make_product_line, products
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of


def test_merge_handles_out_of_order_and_repeated_shards(spark, odd_dir, folder):
    reviews_df = SourceTables(spark, odd_dir).reviews
    for shards in (Shards(first=7), Shards(last=3), Shards(3, 7)):
        merge_latest_reviews(shards.of(reviews_df), folder)
    latest_df = latest_reviews(spark, folder).read()
    assert_matches_sql(latest_df, expected_sql.UPSERT_LATEST_REVIEWS, odd_dir)

    null_key_df = reviews_df.filter(
        "user_id IS NULL OR asin IS NULL OR timestamp_ms IS NULL"
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/unkeyed_reviews")
    assert rows_of(quarantined_df.select("review_no")) == rows_of(
        null_key_df.select("review_no")
    )


def test_apply_crawl_overwrites_values_even_with_nulls_and_is_idempotent(spark, folder):
    start_catalog(products(spark, product(1), product(2), product(3)), folder)
    crawl_lines = [
        make_product_line("P1", price=2.5),
        make_product_line("P2", price=None),
        make_product_line("P4"),
    ]
    crawled_df = latest_crawled_products(
        lines(spark, *crawl_lines, make_product_line(None)), folder
    )

    changes_df = apply_crawl(crawled_df, folder).select("parent_asin", "change_kind")
    assert_same_rows(
        changes_df, [("P1", "unchanged"), ("P2", "updated"), ("P4", "inserted")]
    )
    assert_same_rows(
        apply_crawl(crawled_df, folder).select("change_kind"), [("unchanged",)] * 3
    )
    assert_same_rows(
        product_catalog(spark, folder).read().select("parent_asin", "price"),
        [("P1", 2.5), ("P2", None), ("P3", 2.5), ("P4", 2.5)],
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/product_lines")
    assert_same_rows(quarantined_df.select("line_no"), [(4,)])
