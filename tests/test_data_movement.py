"""Tests for the shuffle volume and storage size of jobs. All data is synthetic."""

import random
import string
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame

from larder.ml.recommender import recommend, recommend_popular, train_recommender
from larder.operators.encoders import PlaceholderEncoder
from larder.operators.neighbors import nearest_neighbors
from larder.plans.backfill import write_unmatched_reviews, waiting_reviews
from larder.plans.cleaning import read_cleaned_pairs, merge_and_clean
from larder.plans.transform import cleaned_table, run_transform
from larder.schemas import EMBEDDING_SIZE
from larder.sources.tables import SourceTables
from larder.workspace import materialize
from tests.builders import (
    list_data_files,
    make_df,
    product,
    products,
    review,
    reviews,
    measure_shuffle_bytes,
)
from tests.comparison import assert_same_rows

REVIEW_COUNT = 1200
TEXT_BYTES = REVIEW_COUNT * 2000


@pytest.fixture(autouse=True)
def no_table_counts_as_small(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="module")
def long_reviews(spark) -> DataFrame:
    """Two shards of reviews for products P0 to P99. Random text defeats shuffle compression."""
    rng = random.Random(1)

    def make_long_review(review_no: int) -> dict:
        text = "".join(
            rng.choices(string.ascii_lowercase, k=TEXT_BYTES // REVIEW_COUNT)
        )
        return review(
            review_no, review_no % 2 + 1, parent_asin=f"P{review_no % 100}", text=text
        )

    df = reviews(spark, *map(make_long_review, range(REVIEW_COUNT)))
    return materialize(
        df.repartition(spark.sparkContext.defaultParallelism), "long_reviews"
    )


@pytest.fixture(scope="module")
def long_pairs(spark, long_reviews) -> DataFrame:
    catalog_df = products(spark, *map(product, range(100)))
    return materialize(merge_and_clean(long_reviews, catalog_df), "long_pairs")


def measure_stored_bytes(directory: str) -> int:
    return sum(Path(file).stat().st_size for file in list_data_files(directory))


def test_write_unmatched_reviews_does_not_shuffle_matched_text(
    spark, folder, long_reviews
):
    catalog_df = products(spark, *map(product, range(1, 100)))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_unmatched_reviews(long_reviews, catalog_df, folder)
    )
    assert 0 < shuffle_bytes < TEXT_BYTES / 10
    unmatched_df = waiting_reviews(spark, folder).read().select("review_no")
    assert_same_rows(
        unmatched_df, [(review_no,) for review_no in range(0, REVIEW_COUNT, 100)]
    )


def test_nearest_neighbors_shuffle_volume_is_bounded(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 256)).repeat(8, axis=0) + rng.normal(
        0, 0.1, (4000, 256)
    )
    points_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    neighbors = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: neighbors.extend(
            nearest_neighbors(points_df, 3, leaf_rows=32).collect()
        ),
    )
    assert 0 < shuffle_bytes < 7 * vectors.nbytes
    assert len(neighbors) == 3 * len(vectors)
    assert np.mean([row.id // 8 == row.other_id // 8 for row in neighbors]) >= 0.95


@pytest.mark.parametrize("leaves_per_task", [0, 1])
def test_oversized_cells_and_leaves_are_split_across_tasks(
    spark, monkeypatch, leaves_per_task
):
    monkeypatch.setattr("larder.operators.neighbors._LEAVES_PER_TASK", leaves_per_task)
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    points_df = make_df(
        spark, "id bigint, vector array<double>", enumerate(circle.tolist())
    )
    neighbors = nearest_neighbors(points_df, 2, leaf_rows=48).toPandas()
    assert len(neighbors) == 2 * len(circle)
    assert (neighbors.id - neighbors.other_id).abs().isin([1, 1999]).mean() >= 0.95


def test_transform_shuffles_text_once_for_few_oversized_shards(
    spark, folder, long_pairs, monkeypatch
):
    monkeypatch.setattr("larder.operators.partitioning.MAX_WHOLE_GROUP_ROWS", 10)
    table_names = ["full", "reviews"]
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_transform(long_pairs, folder, tables=table_names)
    )
    assert 0 < shuffle_bytes < 1.5 * TEXT_BYTES
    assert [
        cleaned_table(spark, folder, name).read().count() for name in table_names
    ] == [REVIEW_COUNT] * 2


def test_history_lists_reduce_shuffle_without_changing_recommendations(
    spark, folder, monkeypatch
):
    rng = random.Random(1)
    edges = [
        (f"U{n}", f"P{p}")
        for n in range(2000)
        for p in rng.sample(range(300), n % 5 + 1)
    ]
    history_df = make_df(spark, "owner string, item string", edges)
    train_recommender(history_df, folder)
    results = []

    def collect_recommendations() -> None:
        methods = recommend, recommend_popular
        results.append(
            [sorted(method(history_df, folder).collect()) for method in methods]
        )

    list_shuffle_bytes = measure_shuffle_bytes(spark, collect_recommendations)
    monkeypatch.setattr("larder.ml.recommender.MAX_LISTED_EDGES", 1)
    assert (
        0
        < list_shuffle_bytes
        < measure_shuffle_bytes(spark, collect_recommendations) / 3
    )
    assert results[0] == results[1]
    assert [len(rows) for rows in results[0]] == [20_000, 20_000]


def test_reviews_with_one_file_per_core_are_shuffled_only_for_join(
    spark, folder, long_reviews
):
    long_reviews.write.parquet(f"{folder}/reviews.parquet")
    products(spark, *map(product, range(100))).write.parquet(
        f"{folder}/products.parquet"
    )
    texts_df = read_cleaned_pairs(SourceTables(spark, folder), uses_text=True).select(
        "text"
    )
    assert 0 < measure_shuffle_bytes(spark, texts_df.collect) < 1.5 * TEXT_BYTES
