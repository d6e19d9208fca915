"""Models that predict a review's star rating and whether readers will find it helpful."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.functions.numbers import as_flag, parse_price_sql
from larder.functions.ratings import is_rated
from larder.functions.text import clean_text_sql
from larder.ml import training
from larder.ml.training import make_sql_transformer, is_held_out, impute_with_indicator
from larder.operators.joins import skew_safe_join
from larder.schemas import DOUBLE, INT, LONG, record
from larder.sources.tables import SourceTables
from larder.workspace import materialize, new_scratch_path

PREDICTED_RATINGS = record(review_no=LONG, rating=DOUBLE, predicted_rating=DOUBLE)
PREDICTED_HELPFULNESS = record(review_no=LONG, label=INT, probabilities=VectorUDT())

_YEARS_SINCE_2020_SQL = (
    "if(timestamp_ms > 0, least(timestamp_ms / 31557600000D - 50, 50), NULL)"
)
_IS_VERIFIED_SQL = "double(verified_purchase IS TRUE)"


def train_rating_model(reviews: DataFrame, folder: str) -> PipelineModel:
    """Fit a single-pass ridge regression on rated reviews joined with their product columns."""
    numeric_features = {
        **impute_with_indicator(
            "page_rating", "if(average_rating BETWEEN 1 AND 5, average_rating, NULL)"
        ),
        **impute_with_indicator("log_rating_number", "log1p(rating_number)"),
        **impute_with_indicator("log_price", f"log1p({parse_price_sql('price')})"),
        **impute_with_indicator("years", _YEARS_SINCE_2020_SQL),
        "verified": _IS_VERIFIED_SQL,
    }
    stages = [
        make_sql_transformer(
            **numeric_features,
            category=f"concat('category:', {clean_text_sql('main_category')})",
        ),
        StringIndexer(
            inputCol="category", outputCol="category_no", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="category_no", outputCol="categories", dropLast=False),
        VectorAssembler(
            inputCols=[*numeric_features, "categories"], outputCol="features"
        ),
        LinearRegression(labelCol="rating", regParam=0.01),
        make_sql_transformer(predicted_rating="least(greatest(prediction, 1D), 5D)"),
    ]
    return training.fit_and_save_pipeline(stages, reviews, folder)


def predict_rating_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted rating of each held-out review."""
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "rating_model")
    products = catalog.deduplicate_products(
        tables.products, "price", "rating_number", "average_rating", "main_category"
    )
    rated_reviews = tables.reviews.filter(is_rated()).select(
        "review_no", "parent_asin", "rating", "timestamp_ms", "verified_purchase"
    )
    # Materialize so that training and prediction do not each recompute the join.
    examples = materialize(
        skew_safe_join(rated_reviews, products, "parent_asin"), "examples"
    )
    is_train = ~is_held_out("review_no")
    fallback = {"predicted_rating": F.lit(3.0)}
    held_out = training.predict(
        train_rating_model, examples, is_train, folder, PREDICTED_RATINGS, fallback
    )
    metrics = held_out.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2)).alias("rmse"),
        F.stddev_pop("rating").alias("best_constant_rmse"),
    )
    training.report_metrics(metrics, folder)
    return held_out


def train_helpfulness_model(reviews: DataFrame, folder: str) -> PipelineModel:
    """Fit a logistic regression where `label` indicates that a review received a helpful vote."""
    numeric_features = {
        **impute_with_indicator("log_text_length", "log1p(length(text))"),
        **impute_with_indicator("stars", "if(rating BETWEEN 1 AND 5, rating, NULL)"),
        **impute_with_indicator("years", _YEARS_SINCE_2020_SQL),
        "log_title_length": "coalesce(log1p(length(title)), 0D)",
        "is_critical": "double((rating BETWEEN 1 AND 2) IS TRUE)",
        "has_pictures": "double((size(images) > 0) IS TRUE)",
        "verified": _IS_VERIFIED_SQL,
    }
    stages = [
        make_sql_transformer(**numeric_features),
        VectorAssembler(inputCols=list(numeric_features), outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4, probabilityCol="probabilities"),
    ]
    return training.fit_and_save_pipeline(stages, reviews, folder)


def predict_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out review's label and predicted probability of a helpful vote."""
    folder = new_scratch_path(spark, "helpfulness_model")
    votes = F.col("helpful_vote")
    reviews = SourceTables(spark, data_dir).reviews
    examples = reviews.filter(votes >= 0).withColumn("label", as_flag(votes > 0))
    is_train = ~is_held_out("review_no")
    fallback = training.uniform_prior()
    scored = training.predict(
        train_helpfulness_model,
        examples,
        is_train,
        folder,
        PREDICTED_HELPFULNESS,
        fallback,
    )
    probability = vector_to_array("probabilities")[1]
    held_out = scored.select("review_no", "label", probability.alias("probability"))
    training.report_metrics(training.evaluate_classifier(held_out), folder)
    return held_out
