"""Models that impute missing categories and prices in the product catalog."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import parse_price
from larder.functions.text import clean_text, clean_text_sql
from larder.ml import training
from larder.ml.training import make_sql_transformer, is_held_out
from larder.operators.partitioning import repartition_small_input
from larder.schemas import DOUBLE, LONG, STRING, record
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

IMPUTED_CATEGORIES_SCHEMA = record(
    product_no=LONG, known_category=STRING, predicted_category=STRING
)
IMPUTED_PRICES_SCHEMA = record(
    product_no=LONG, known_price=DOUBLE, predicted_price=DOUBLE
)

# Feature hashing keeps every token, regardless of vocabulary size or token frequency.
TOKEN_BUCKETS = 1 << 17
# Most buckets are empty, so add-one smoothing would outweigh the observed counts.
_SMOOTHING = 0.01


def train_category_model(
    products: DataFrame, folder: str, buckets: int = TOKEN_BUCKETS
) -> PipelineModel:
    """Train a `known_category` classifier on tokens from title, store, description and features.

    Complement naive Bayes trains in a single pass and is robust to the class imbalance caused by
    the dominant category.
    """
    label_indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(
        products
    )
    text_sql = clean_text_sql("concat_ws(' ', title, store, description, features)")
    stages = [
        make_sql_transformer(tokens=f"split({text_sql}, ' ')"),
        _token_vectorizer(buckets),
        NaiveBayes(
            featuresCol="token_vector", modelType="complement", smoothing=_SMOOTHING
        ),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return training.fit_and_save_pipeline(
        stages, label_indexer.transform(products), folder
    )


def impute_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product record that lacks one or is in the holdout set."""
    folder = new_scratch_path(spark, "category_model")
    category = clean_text("main_category")
    products = repartition_small_input(
        SourceTables(spark, data_dir).products, "product_no"
    ).withColumn("known_category", F.when(~category.isin("", "unspecified"), category))
    is_train = F.isnotnull("known_category") & ~is_held_out("product_no")
    fallback = {"predicted_category": F.lit("unspecified")}
    imputed = training.predict(
        train_category_model,
        products,
        is_train,
        folder,
        IMPUTED_CATEGORIES_SCHEMA,
        fallback,
    )
    known_category = F.col("known_category")
    category_counts = products.filter(is_train).groupBy(known_category).count()
    majority_category = category_counts.agg(F.max_by(known_category, "count")).first()[
        0
    ]
    metrics = imputed.agg(
        F.count(known_category).alias("rows"),
        F.count_if(known_category != F.col("predicted_category")).alias("wrong"),
        F.count_if(known_category != majority_category).alias(
            "wrong_by_commonest_category"
        ),
    )
    training.report_metrics(metrics, folder)
    return imputed


def train_price_model(
    products: DataFrame, folder: str, buckets: int = TOKEN_BUCKETS
) -> PipelineModel:
    """Train a ridge regression to predict log `known_price` from title, categories and store."""
    # Keep digits in titles because sizes and pack counts are strong predictors of price.
    tokens_sql = f"""concat(
        regexp_extract_all(lower(coalesce(title, '')), '[a-z0-9]+', 0),
        transform(array_compact(coalesce(categories, array())), name -> 'tree:' || name),
        array(
            concat_ws(':', 'store', {clean_text_sql("store")}),
            concat_ws(':', 'category', {clean_text_sql("main_category")})))"""
    stages = [
        make_sql_transformer(tokens=tokens_sql),
        _token_vectorizer(buckets),
        LinearRegression(
            featuresCol="token_vector",
            solver="l-bfgs",
            regParam=0.1,
            maxIter=30,
            tol=1e-3,
        ),
        make_sql_transformer(
            predicted_price="exp(least(greatest(prediction, -700), 700))"
        ),
    ]
    return training.fit_and_save_pipeline(
        stages, products.withColumn("label", F.log("known_price")), folder
    )


def impute_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each product record that lacks a positive one or is in the holdout set."""
    folder = new_scratch_path(spark, "price_model")
    price = parse_price(F.col("price"))
    products = repartition_small_input(
        SourceTables(spark, data_dir).products, "product_no"
    ).withColumn("known_price", F.when(price > 0, price))
    is_train = F.isnotnull("known_price") & ~is_held_out("product_no")
    fallback = {"predicted_price": F.lit(1.0)}
    imputed = training.predict(
        train_price_model, products, is_train, folder, IMPUTED_PRICES_SCHEMA, fallback
    )
    median_price = (
        products.filter(is_train)
        .agg(F.percentile_approx("known_price", 0.5))
        .first()[0]
    )
    log_price = F.log("known_price")
    metrics = imputed.agg(
        F.count(log_price).alias("rows"),
        F.avg(F.abs(F.log("predicted_price") - log_price)).alias("log_error"),
        F.avg(F.abs(F.log(F.lit(median_price)) - log_price)).alias(
            "log_error_of_median_price"
        ),
    )
    training.report_metrics(metrics, folder)
    return imputed


def _token_vectorizer(buckets: int) -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="token_vector", numFeatures=buckets, binary=True
    )
