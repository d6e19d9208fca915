"""Tests for the outputs and rerun behavior of the transform, load and publish jobs."""

from pathlib import Path

import numpy as np
import pytest

from larder.operators.encoders import SentenceEncoder
from larder.plans.cleaning import merge_and_clean
from larder.plans.expected_sql import CLEANED_FEATURE_TABLE
from larder.plans.transform import (
    ALL_TABLES,
    cleaned_categories,
    cleaned_feature_table,
    cleaned_table,
    run_transform,
    transform_reports_table,
)
from larder.schemas import SchemaMismatch
from larder.shards import Shards
from tests.builders import (
    list_data_files,
    product,
    products,
    review,
    reviews,
)
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture
def transform(spark, folder):
    """Return a transform runner for reviews of P1 (price 1), P2 (price 3) and P3 (non-numeric)."""
    prices = ["1", "3", "$5"]
    products_df = products(
        spark, *(product(i, price=price) for i, price in enumerate(prices, 1))
    )

    def run(*rows: dict, **options):
        return run_transform(
            merge_and_clean(reviews(spark, *rows), products_df), folder, **options
        )

    return run


def test_rerun_overwrites_shards_in_all_tables(spark, folder, transform):
    transform(review(1, 1), review(2, 2), review(3, 3))
    corrected_rows = (
        review(4, 1, asin="B"),
        review(5, 2, asin="B"),
        review(6, 3, parent_asin="P3"),
    )
    report_df = transform(*corrected_rows, shards=Shards(first=2))
    counts_df = report_df.select("shard_no", "cleaned_rows", "bad_price_rows")
    assert_same_rows(counts_df, [(2, 1, 0), (3, 0, 1)])
    stats_df = (
        transform_reports_table(spark, folder)
        .read()
        .select("shard_no", "cleaned_rows", "price_mean")
    )
    assert_same_rows(stats_df, [(1, 1, 1.0), (2, 1, 1.0), (3, 0, None)])
    for name in ALL_TABLES:
        stored_df = cleaned_table(spark, folder, name).read_verified()
        assert_same_rows(stored_df.select("shard_no", "asin"), [(1, "A1"), (2, "B")])
    assert all(
        name.endswith(".snappy.parquet")
        for name in list_data_files(f"{folder}/cleaned")
    )


def test_rerun_clears_selected_shard_with_no_matching_products(
    spark, folder, transform
):
    transform(review(1, 1), review(2, 2))
    transform(review(2, 2, parent_asin="unknown"), shards=Shards.only(2))
    for name in ALL_TABLES:
        assert_same_rows(
            cleaned_table(spark, folder, name).read().select("shard_no"), [(1,)]
        )


def test_shard_is_read_from_latest_pack_or_partition_directory(
    spark, folder, transform, monkeypatch
):
    monkeypatch.setattr("larder.plans.transform.MIN_PACKED_SHARDS", 2)
    options = {"tables": ["features"], "categories": ["tea"], "may_pack": True}
    transform(review(1, 1), **options)
    transform(*(review(10 + shard_no, shard_no) for shard_no in range(1, 7)), **options)
    transform(review(22, 2), review(23, 3, parent_asin="P3"), **options)
    transform(review(34, 4), **options)
    transform(review(45, 5, parent_asin="unknown"), shards=Shards.only(5), **options)
    table = cleaned_table(spark, folder, "features", ["tea"])
    assert_same_rows(
        table.read_verified().select("review_no"), [(11,), (22,), (34,), (16,)]
    )
    assert_same_rows(table.read(Shards(2, 4)).select("review_no"), [(22,), (34,)])
    assert cleaned_categories(spark, folder) == ["tea"]
    with pytest.raises(SchemaMismatch):
        cleaned_table(spark, folder, "features").read_verified(Shards.only(6))


def test_oversized_shards_produce_same_distinct_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("larder.operators.partitioning.MAX_WHOLE_GROUP_ROWS", 10)
    assert_matches_sql(
        cleaned_feature_table(spark, odd_dir), CLEANED_FEATURE_TABLE, odd_dir
    )


@pytest.mark.parametrize(
    ("scope", "scaled"), [("shard", [0.0, 0.0]), ("global", [-1.0, 1.0])]
)
def test_scaler_is_fitted_per_shard_or_globally(
    spark, folder, transform, scope, scaled
):
    invalid_row = review(3, 3, parent_asin="P3")
    transform(
        review(1, 1),
        review(2, 2, parent_asin="P2"),
        invalid_row,
        scope=scope,
        tables=["full"],
    )
    stored_df = cleaned_table(spark, folder, "full").read()
    assert_same_rows(
        stored_df.select("shard_no", "std_price"), list(enumerate(scaled, start=1))
    )
