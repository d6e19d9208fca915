"""Binary sentiment classification of reviews from their text embeddings.

Uses linear discriminant analysis, which needs only the means and covariance of the embeddings,
so training is a single pass and the embeddings are never stored or shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import as_flag
from larder.functions.ratings import is_high_rating, is_low_rating
from larder.functions.text import clean_text
from larder.ml import training
from larder.ml.training import is_held_out
from larder.operators.encoders import WordVectorEncoder
from larder.operators.partitioning import repartition_small_input
from larder.operators.vector_math import Moments, dot, compute_moments
from larder.schemas import EMBEDDING_SIZE
from larder.session import run_concurrently
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

_SHRINKAGE = 0.01


def train_sentiment_model(
    reviews: DataFrame, word_vectors: DataFrame, folder: str
) -> None:
    """Fit on reviews with `text` and `label`, and save the weights with the word vectors."""
    spark = reviews.sparkSession
    embedded = _embed_reviews(reviews, word_vectors)
    embedding_with_label = F.array_append("embedding", F.col("label").cast("float"))
    joint_moments, _ = run_concurrently(
        spark,
        lambda: compute_moments(embedded, embedding_with_label, EMBEDDING_SIZE + 1),
        lambda: store(word_vectors, f"{folder}/model/word_vectors"),
    )
    weights, intercept = _fit_linear_discriminant(joint_moments)
    model = pa.table({"weights": [weights], "intercept": [intercept]})
    store(spark.createDataFrame(model), f"{folder}/model/discriminant")


def score_sentiment(reviews: DataFrame, folder: str) -> DataFrame:
    """Add the `probability` of positive sentiment to reviews with a `text` column."""
    reader = reviews.sparkSession.read
    model = reader.parquet(f"{folder}/model/discriminant").first()
    embedded = _embed_reviews(reviews, reader.parquet(f"{folder}/model/word_vectors"))
    log_odds = dot("embedding", np.array(model.weights)) + model.intercept
    return embedded.select(
        *reviews.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def classify_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out review's label (1 positive, 0 negative) and predicted probability."""
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "sentiment_model")
    non_neutral = tables.reviews.filter(
        (is_low_rating() | is_high_rating()) & F.isnotnull("text")
    )
    labelled = non_neutral.select(
        "review_no", as_flag(is_high_rating()).alias("label"), "text"
    )
    examples = repartition_small_input(labelled, "review_no")
    train_sentiment_model(
        examples.filter(~is_held_out("review_no")), tables.word_vectors, folder
    )
    scored = score_sentiment(examples.filter(is_held_out("review_no")), folder)
    held_out = store(scored.drop("text"), f"{folder}/held_out")
    training.report_metrics(training.evaluate_classifier(held_out), folder)
    return held_out


def _embed_reviews(reviews: DataFrame, word_vectors: DataFrame) -> DataFrame:
    cleaned = reviews.withColumn("cleaned_text", clean_text("text"))
    return WordVectorEncoder(word_vectors).embed(cleaned, "cleaned_text", "embedding")


def _fit_linear_discriminant(moments: Moments) -> tuple[np.ndarray, float]:
    """Compute weights and intercept from the moments of embeddings with their label appended."""
    mean = moments.mean[:-1]
    positive_rate = moments.mean[-1]
    prior_log_odds = math.log(
        (moments.count * positive_rate + 1) / (moments.count * (1 - positive_rate) + 1)
    )
    label_variance = positive_rate * (1 - positive_rate)
    total_cov = moments.covariance[:-1, :-1]
    if label_variance == 0 or np.trace(total_cov) < 1e-12:
        return np.zeros(len(mean)), prior_log_odds
    class_mean_diff = moments.covariance[-1, :-1] / label_variance
    within_class_cov = total_cov - label_variance * np.outer(
        class_mean_diff, class_mean_diff
    )
    ridge = _SHRINKAGE * np.trace(total_cov) / len(mean) * np.eye(len(mean))
    weights = np.linalg.solve(within_class_cov + ridge, class_mean_diff)
    midpoint = mean + (0.5 - positive_rate) * class_mean_diff
    return weights, float(prior_log_odds - weights @ midpoint)
