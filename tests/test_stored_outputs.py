"""Tests for the fitted models, quarantined records and reports that jobs write as side outputs."""

import numpy as np
import pytest

from larder.ml.product_space import cluster_vectors, reduce_dimensions
from larder.ml.training import evaluate_classifier, report_metrics
from larder.plans.embeddings import embedding_request_chunks, store_replies
from larder.plans.extract import merge
from larder.plans.features import apply_saved_preprocessors, fit_and_save_preprocessors
from larder.quality.loading import quarantine_merged
from larder.schemas import EMBEDDING_SIZE, ENCODER_REPLIES, PRODUCTS, REVIEWS
from tests import brute_force
from tests.builders import make_df, product, products, review, reviews, write_table
from tests.comparison import assert_same_rows


def test_saved_preprocessors_center_constant_features_and_ignore_unseen_categories(
    spark, folder
):
    schema = "price double, rating_number bigint, category string"
    fit_and_save_preprocessors(
        make_df(spark, schema, [(2.0, None, "tea"), (2.0, None, "coffee")]), folder
    )
    features_df = apply_saved_preprocessors(
        make_df(spark, schema, [(5.0, 1, "tea"), (2.0, 1, "toys")]), folder
    )
    assert_same_rows(
        features_df.select(
            "category", "std_price", "std_rating_number", "category_vector"
        ),
        [("tea", 3.0, None, [0.0, 1.0]), ("toys", 0.0, None, [0.0, 0.0])],
    )


def test_failed_replies_preserve_valid_vectors_and_list_missing_ones_for_retry(
    spark, folder
):
    vector = [1.0] * EMBEDDING_SIZE
    replies = [
        (1, "A", 200, vector),
        (2, "A", 503, vector),
        (3, "B", 200, []),
        (3, "B", 200, []),
    ]
    store_replies(make_df(spark, ENCODER_REPLIES, replies), folder)
    assert_same_rows(
        spark.read.parquet(f"{folder}/article_vectors"), [("A", 1, vector)]
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/articles_to_retry"), [("B", 1, "wrong_size")]
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/replies")
    assert_same_rows(
        quarantined_df.select("reply_no", "fault"), [(2, "failed"), (3, "wrong_size")]
    )


def test_request_chunks_are_nonempty_and_only_last_in_shard_is_partial(spark, tmp_path):
    rows = [review(11 * i, shard_no=1 if i < 400 else 2) for i in range(801)]
    write_table(tmp_path, "reviews", REVIEWS, rows)
    write_table(tmp_path, "products", PRODUCTS, [product(1)])
    assert_same_rows(
        embedding_request_chunks(spark, str(tmp_path)).select(
            "shard_no", "chunk_no", "row_count"
        ),
        [(1, 0, 200), (1, 1, 200), (2, 0, 200), (2, 1, 200), (2, 2, 1)],
    )


def test_invalid_records_are_quarantined_intact_and_counted_by_reason(spark, folder):
    reviews_df = reviews(
        spark, review(1), review(2, user_id=None), review(3, user_id=None, asin=None)
    )
    quarantined_df = quarantine_merged(
        merge(reviews_df, products(spark, product(1))), folder
    )
    assert_same_rows(
        quarantined_df.select("review_no", "stage", "reasons", "text"),
        [
            (2, "load", ["no_user"], "Good coffee!"),
            (3, "transform", ["no_asin", "no_user"], "Good coffee!"),
        ],
    )
    reason_counts_df = spark.read.parquet(f"{folder}/reports/quarantine_reasons")
    assert_same_rows(reason_counts_df, [("no_asin", 1), ("no_user", 2)])


def test_reported_roc_auc_gives_ties_half_weight(spark, folder):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 11, 300) / 10
    labels = (rng.random(300) < scores).astype(int)
    predictions_df = make_df(
        spark, "label int, probability double", zip(labels, scores)
    )
    report_metrics(evaluate_classifier(predictions_df), folder)
    expected = (
        300,
        brute_force.area_under_roc(labels, scores),
        labels.mean(),
        scores.mean(),
    )
    assert tuple(spark.read.parquet(f"{folder}/quality").first()) == pytest.approx(
        expected
    )


@pytest.fixture
def points() -> np.ndarray:
    return np.random.default_rng(1).normal(size=(30, EMBEDDING_SIZE)).astype(np.float32)


def test_saved_projection_reproduces_coordinates(spark, folder, points):
    vectors_df = make_df(spark, "asin int, embedding array<float>", enumerate(points))
    projected_pdf = (
        reduce_dimensions(vectors_df, folder, dimensions=3).orderBy("asin").toPandas()
    )
    projection = spark.read.parquet(f"{folder}/projection").first()
    expected = (points - projection.mean) @ np.transpose(projection.directions)
    np.testing.assert_allclose(np.stack(projected_pdf.coordinates), expected)


def test_saved_cluster_centers_reproduce_distances(spark, folder, points):
    vectors_df = make_df(spark, "asin int, embedding array<float>", enumerate(points))
    clustered_pdf = (
        cluster_vectors(vectors_df, folder, clusters=3).orderBy("asin").toPandas()
    )
    centers = {
        row.cluster: row.center
        for row in spark.read.parquet(f"{folder}/centers").collect()
    }
    offsets = points - np.stack(clustered_pdf.cluster.map(centers))
    np.testing.assert_allclose(clustered_pdf.distance, np.linalg.norm(offsets, axis=1))
