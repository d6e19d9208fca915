"""Test ML models for accuracy against baselines, edge-case handling and persistence."""

import datetime
import itertools
import shutil
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from larder.ml.forecast import forecast_category_demand, forecast_volumes
from larder.ml.history import review_history_features
from larder.ml.imputation import (
    impute_main_category,
    impute_missing_price,
    train_price_model,
)
from larder.ml.product_space import cluster_product_vectors, reduce_vector_dimensions
from larder.ml.recommender import recommend_products
from larder.ml.review_models import (
    predict_helpful_reviews,
    predict_rating_from_features,
)
from larder.ml.sentiment import classify_review_sentiment
from larder.ml.topics import tokenize_reviews, discover_review_topics, train_topic_model
from larder.schemas import ENCODER_REPLIES, PRODUCTS, REVIEWS
from tests import brute_force
from tests.builders import (
    DAY_MS,
    make_df,
    product,
    products,
    read_table,
    review,
    write_table,
)
from tests.comparison import assert_same_rows, rows_of

LOW_OR_HIGH_RATING_FILTER = "1 <= rating <= 2 or 4 <= rating <= 5"


def read_reviews(data_dir: str) -> pd.DataFrame:
    reviews = pd.read_parquet(f"{data_dir}/reviews.parquet")
    return reviews.assign(held_out=reviews.review_no % 5 == 0)


def products_by_customer(reviews: pd.DataFrame) -> dict[str, set[str]]:
    return (
        reviews.dropna(subset="parent_asin")
        .groupby("user_id")
        .parent_asin.agg(set)
        .to_dict()
    )


def test_rating_model_beats_mean_baseline(spark, large_sample_dir):
    result = predict_rating_from_features(spark, large_sample_dir).toPandas()
    rmse = np.sqrt(((result.rating - result.predicted_rating) ** 2).mean())
    assert rmse <= 0.97 * result.rating.std(ddof=0)


@pytest.mark.parametrize(
    ("classify", "least_area"),
    [(classify_review_sentiment, 0.85), (predict_helpful_reviews, 0.62)],
)
def test_classifiers_meet_min_auc_and_are_calibrated(
    spark, sample_dir, classify, least_area
):
    result = classify(spark, sample_dir).toPandas()
    assert (
        brute_force.area_under_roc(result.label.values, result.probability.values)
        >= least_area
    )
    assert result.probability.mean() == pytest.approx(result.label.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("predict", "uses", "bounds"),
    [
        (predict_rating_from_features, "1 <= rating <= 5 and has_product", (1, 5)),
        (predict_helpful_reviews, "helpful_vote >= 0", (0, 1)),
        (
            classify_review_sentiment,
            f"text.notna() and ({LOW_OR_HIGH_RATING_FILTER})",
            (0, 1),
        ),
    ],
)
def test_holdout_reviews_with_edge_case_features_are_scored(
    spark, odd_dir, predict, uses, bounds
):
    reviews = read_reviews(odd_dir)
    product_keys = pd.read_parquet(f"{odd_dir}/products.parquet").parent_asin.dropna()
    eligible = reviews.assign(has_product=reviews.parent_asin.isin(product_keys)).query(
        uses
    )
    result = predict(spark, odd_dir).toPandas()
    assert sorted(result.review_no) == sorted(eligible.review_no[eligible.held_out])
    assert result.iloc[:, -1].between(*bounds).all()


@pytest.mark.parametrize(
    ("predict", "label", "alter"),
    [
        (predict_rating_from_features, "rating", lambda rating: 6 - rating),
        (classify_review_sentiment, "rating", lambda rating: 6 - rating),
        (predict_helpful_reviews, "helpful_vote", lambda votes: min(votes, 0)),
    ],
)
def test_holdout_labels_do_not_leak(spark, odd_dir, tmp_path, predict, label, alter):
    copy_dir = shutil.copytree(odd_dir, tmp_path / "altered")
    rows = read_table(odd_dir, "reviews")
    for row in rows:
        if row["review_no"] % 5 == 0 and row[label] is not None:
            row[label] = alter(row[label])
    write_table(copy_dir, "reviews", REVIEWS, rows)
    before, after = (
        predict(spark, str(path)).drop(label, "label") for path in (odd_dir, copy_dir)
    )
    assert_same_rows(after, rows_of(before))


def test_category_imputation_halves_majority_baseline_errors(spark, large_sample_dir):
    result = (
        impute_main_category(spark, large_sample_dir)
        .toPandas()
        .dropna(subset="known_category")
    )
    labels = result.known_category
    assert (labels != result.predicted_category).sum() <= (
        labels != labels.mode()[0]
    ).sum() / 2


def test_price_imputation_beats_median_baseline(spark, large_sample_dir):
    result = (
        impute_missing_price(spark, large_sample_dir)
        .toPandas()
        .dropna(subset="known_price")
    )
    log_prices = np.log(result.known_price)
    mae = (log_prices - np.log(result.predicted_price)).abs().mean()
    assert mae <= 0.8 * (log_prices - log_prices.median()).abs().mean()


def test_imputes_category_and_price_for_edge_case_products(spark, odd_dir):
    catalog = pd.read_parquet(f"{odd_dir}/products.parquet").set_index("product_no")
    categories = impute_main_category(spark, odd_dir).toPandas()
    assert set(catalog.index[catalog.main_category.isna()]) <= set(
        categories.product_no
    )
    assert set(categories.predicted_category) <= {
        "grocery",
        "toys games",
        "home",
        "garden",
    }
    prices = impute_missing_price(spark, odd_dir).toPandas()
    assert set(catalog.index[catalog.price.isna()]) <= set(prices.product_no)
    assert prices.predicted_price.between(0.1, 100).all()


def test_saved_pipeline_includes_preprocessing(spark, folder):
    catalog = products(
        spark, product(1), product(2, title="Saffron", price="90", store=None)
    )
    train_price_model(
        catalog.withColumn("known_price", F.expr("double(price)")), folder
    )
    predictions = PipelineModel.load(f"{folder}/model").transform(catalog.drop("price"))
    prices = dict(rows_of(predictions.select("title", "predicted_price")))
    assert prices == pytest.approx({"Bitter Coffee": 2.5, "Saffron": 90}, rel=0.1)


def test_models_run_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert not predict_helpful_reviews(session, odd_dir).isEmpty()


def test_recommender_beats_popularity_baseline(spark, large_sample_dir):
    reviews = read_reviews(large_sample_dir)
    train = products_by_customer(reviews[~reviews.held_out])
    holdout = products_by_customer(reviews[reviews.held_out])
    user_counts = pd.Series(
        [item for items in train.values() for item in items]
    ).value_counts()
    popular_items = list(user_counts.index)
    baseline = {
        user: set(
            [item for item in popular_items[: len(items) + 10] if item not in items][
                :10
            ]
        )
        for user, items in train.items()
    }

    def count_hits(recommendations: dict[str, set[str]]) -> int:
        return sum(
            len(items & holdout.get(user, set()))
            for user, items in recommendations.items()
        )

    result = recommend_products(spark, large_sample_dir).toPandas()
    assert count_hits(products_by_customer(result)) > count_hits(baseline)


def test_recommends_up_to_ten_unseen_products_per_customer(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("larder.ml.recommender.MAX_EDGES_PER_FACTOR", 5)
    reviews = read_reviews(odd_dir)
    train = products_by_customer(reviews[~reviews.held_out])
    all_items = set.union(*train.values())
    result = recommend_products(spark, odd_dir).toPandas()
    recs_by_user = result.sort_values("position").groupby("user_id")
    assert set(recs_by_user.groups) == {
        user for user in train if train[user] != all_items
    }
    for user, recs in recs_by_user:
        unseen_items = all_items - train[user]
        assert list(recs.position) == list(range(1, min(10, len(unseen_items)) + 1))
        assert recs.parent_asin.is_unique and set(recs.parent_asin) <= unseen_items
        assert recs.score.is_monotonic_decreasing


def test_products_are_assigned_to_nearest_centroid(spark, data_dir):
    vectors = brute_force.article_vectors(data_dir)
    result = cluster_product_vectors(spark, data_dir).toPandas()
    assert sorted(result.asin) == sorted(vectors)
    points = np.stack(result.asin.map(vectors))
    clusters, labels, sizes = np.unique(
        result.cluster, return_inverse=True, return_counts=True
    )
    centroids = np.stack(
        [points[result.cluster == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(clusters) >= 14
    assert (result.cluster_size == sizes[labels]).all()
    np.testing.assert_allclose(
        result.distance, distances[result.index, labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_clusters_meet_min_explained_variance(spark, large_sample_dir):
    points = np.stack(list(brute_force.article_vectors(large_sample_dir).values()))
    result = cluster_product_vectors(spark, large_sample_dir).toPandas()
    assert (result.distance**2).mean() <= 0.55 * points.var(axis=0).sum()


def test_pca_projection_matches_numpy_svd(spark, data_dir):
    vectors = brute_force.article_vectors(data_dir)
    result = reduce_vector_dimensions(spark, data_dir).toPandas()
    assert sorted(result.asin) == sorted(vectors)
    points = np.stack(result.asin.map(vectors))
    coordinates = np.stack(result.coordinates)
    centered = points - points.mean(axis=0)
    singular_values = np.linalg.svd(centered, compute_uv=False)
    np.testing.assert_allclose(
        np.linalg.norm(coordinates, axis=0), singular_values[:16]
    )
    explained = (coordinates**2).sum(axis=1)
    np.testing.assert_allclose(
        explained + result.residual**2, (centered**2).sum(axis=1)
    )


def test_recovers_synthetic_topics_and_mean_ratings(spark, tmp_path):
    rng = np.random.default_rng(1)
    topics = {
        5.0: ["coffee", "roast", "bean", "aroma"],
        1.0: ["box", "crushed", "late", "leaky"],
    }
    rows = []
    for review_no, rating in enumerate([5.0, 5.0, 5.0, 1.0] * 400):
        text = "The " + "<br />".join(rng.choice(topics[rating], 4))
        rows.append(
            review(
                review_no, parent_asin=f"P{review_no % 101}", rating=rating, text=text
            )
        )
    edge_cases = [
        review(-1, text=None),
        review(-2, text="!"),
        review(-3, timestamp_ms=0, rating=None),
    ]
    write_table(tmp_path, "reviews", REVIEWS, rows + edge_cases)

    result = discover_review_topics(spark, str(tmp_path), topics=2).toPandas()
    assert list(result.review_count[result.year.isna()]) == [1]
    assert list(result.share[result.topic.isna()]) == [1 / 1601]
    neg, pos = (
        result[result.year == 2020].dropna().sort_values("mean_rating").itertuples()
    )
    assert (set(neg.top_words[:4]), set(pos.top_words[:4])) == (
        set(topics[1.0]),
        set(topics[5.0]),
    )
    assert (neg.mean_rating, pos.mean_rating) == (1, 5)
    assert (neg.share, pos.share) == (400 / 1601, 1200 / 1601)


def make_synthetic_words(count: int) -> list[str]:
    suffixes = itertools.product(string.ascii_lowercase, repeat=4)
    return ["zq" + "".join(letters) for letters in itertools.islice(suffixes, count)]


def test_assigns_topic_to_every_review_with_large_vocabulary(spark, tmp_path):
    rows = [review(i, text=word) for i, word in enumerate(make_synthetic_words(25_000))]
    write_table(tmp_path, "reviews", REVIEWS, rows)
    result = discover_review_topics(spark, str(tmp_path), topics=2).toPandas()
    assert result.topic.notna().all() and result.review_count.sum() == len(rows)


def test_topic_model_trains_on_all_tokens(spark, folder):
    indexed_words = enumerate(make_synthetic_words(300))
    rows = [
        review(i, parent_asin=f"P{i}", text=f"{word} tea") for i, word in indexed_words
    ]
    model = train_topic_model(
        tokenize_reviews(make_df(spark, REVIEWS, rows)), folder, topics=3
    )
    assert model.sum() == pytest.approx(2 * len(rows))


def test_rare_token_affects_imputed_price_with_large_vocabulary(spark, folder):
    common_words = " ".join(make_synthetic_words(70_000))
    titles = {
        common_words: "2",
        f"{common_words} tea": "2",
        "coffee": "2",
        "coffee saffron": "90",
    }
    train_df = products(
        spark, *(product(1, title=title, price=p) for title, p in titles.items())
    )
    model = train_price_model(
        train_df.withColumn("known_price", F.expr("double(price)")), folder
    )
    test_df = products(spark, product(1, title="saffron"), product(2, title="unheard"))
    prices = dict(rows_of(model.transform(test_df).select("title", "predicted_price")))
    assert prices["saffron"] > 2 * prices["unheard"]


def test_history_features_use_only_strictly_earlier_event_times(spark, tmp_path):
    def make_row(
        review_no: int, user: str, day: int, rating: float, **overrides
    ) -> dict:
        return review(
            review_no,
            user_id=user,
            timestamp_ms=day * DAY_MS,
            rating=rating,
            **overrides,
        )

    rows = [
        make_row(1, "A", 2, 4),
        make_row(2, "A", 2, 2),
        make_row(3, "A", 900, 5, parent_asin="P2"),
    ]
    rows += [
        make_row(4, "B", 1, 1),
        make_row(5, "A", 1, 0),
        make_row(6, "A", 0, 5),
        make_row(7, None, 1, 5),
    ]
    write_table(tmp_path, "reviews", REVIEWS, rows)
    assert_same_rows(
        review_history_features(spark, str(tmp_path)),
        [
            (1, 0, None, None, 1, 1.0),
            (2, 0, None, None, 1, 1.0),
            (3, 2, 3.0, 898 * DAY_MS, 0, None),
            (4, 0, None, None, 0, None),
        ],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    result = forecast_category_demand(spark, large_sample_dir).toPandas()
    assert (result.groupby("category").month_start.nunique() == 12).all()
    assert result.month_start.min() == datetime.date(2022, 10, 1)
    errors = (
        result[["forecast", "year_ago_count"]]
        .sub(result.review_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast <= 0.5 * errors.year_ago_count


@pytest.mark.parametrize("past", [range(-60, 0), [-1], [-600, -1], [-600], []])
def test_forecast_is_finite_and_does_not_leak_future_data(spark, past):
    def run_forecast(*future_rows: tuple) -> pd.DataFrame:
        rows = [("tea", month, 1 + int(9000 * 1.02**month)) for month in past] + list(
            future_rows
        )
        monthly_df = make_df(spark, "category string, month int, reviews bigint", rows)
        return forecast_volumes(monthly_df).orderBy("month").toPandas()

    history_only = run_forecast()
    with_future = run_forecast(("tea", 0, 7), ("new", 3, 1))
    assert list(history_only.forecast) == list(with_future.forecast)
    assert list(with_future.review_count) == [7, *[0] * 11] * bool(past)
    assert history_only.forecast.between(0, 1e6).all()
    if len(past) > 12:
        np.testing.assert_allclose(
            history_only.forecast, 9000 * 1.02 ** np.arange(12), rtol=0.01
        )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (predict_rating_from_features, [(5, 5.0, 3.0)]),
        (predict_helpful_reviews, [(5, 0, 0.5)]),
        (impute_main_category, [(5, "grocery", "unspecified")]),
        (impute_missing_price, [(5, 2.5, 1.0)]),
        (recommend_products, []),
        (cluster_product_vectors, [("A1", 0, 1, 0.0)]),
        (discover_review_topics, [(None, None, 2020, 1, 1.0, 5.0)]),
    ],
)
def test_jobs_handle_insufficient_training_data(spark, tmp_path, query, expected):
    response = {
        "reply_no": 1,
        "asin": "A1",
        "status_code": 200,
        "embedding": [1.0] * 384,
    }
    write_table(tmp_path, "reviews", REVIEWS, [review(5, parent_asin="P5", text="!")])
    write_table(tmp_path, "products", PRODUCTS, [product(5)])
    write_table(tmp_path, "encoder_replies", ENCODER_REPLIES, [response])
    assert_same_rows(query(spark, str(tmp_path)), expected)
