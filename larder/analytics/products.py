"""Product reports: rating summaries, top products, most helpful reviews and debiased ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.analytics.market import aggregate_ratings
from larder.functions.ratings import is_high_rating, is_rated
from larder.operators.joins import skew_safe_join
from larder.operators.ranking import first_per_key, last_per_key, top_per_group
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint

TOP_PRODUCTS_LIMIT = 10
HELPFUL_REVIEWS_LIMIT = 3

# Pseudo-counts of average ratings that regularize product scores and customer biases.
PRODUCT_DAMPING = 10
CUSTOMER_DAMPING = 5
DEBIAS_ITERATIONS = 10
_ITERATIONS_PER_CHECKPOINT = 3


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers' latest ratings per product, alongside the product's listed rating."""
    tables = SourceTables(spark, data_dir)
    key_cols = ["user_id", "asin"]
    order_by = ["timestamp_ms", "review_no"]
    has_required_fields = (
        F.isnotnull("user_id") & F.isnotnull("asin") & F.isnotnull("timestamp_ms")
    )
    rated_reviews = tables.reviews.filter(has_required_fields & is_rated())
    star_counts = F.array(
        *(F.count_if(F.floor("rating") == star) for star in range(1, 6))
    )
    rating_stats = (
        last_per_key(rated_reviews, key_cols, order_by)
        .groupBy("parent_asin")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("asin").alias("variants"),
            star_counts.alias("star_counts"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    products = catalog.deduplicate_products(
        tables.products, "average_rating", "rating_number"
    )
    listed_count = F.col("rating_number")
    return (
        products.join(rating_stats, "parent_asin", "left")
        .fillna(0, ["review_count", "variants"])
        .select(
            "parent_asin",
            "review_count",
            "variants",
            F.coalesce("star_counts", F.lit([0] * 5).cast("array<bigint>")).alias(
                "star_counts"
            ),
            "mean_rating",
            "average_rating",
            listed_count,
            F.when(listed_count > 0, F.col("review_count") / listed_count).alias(
                "coverage"
            ),
        )
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top products by Bayesian average rating.

    Scores shrink toward the category mean so that products with few reviews do not dominate.
    """
    tables = SourceTables(spark, data_dir)
    totals = aggregate_ratings(tables.reviews, "parent_asin")
    products = checkpoint(catalog.with_category(totals, tables.products, "title"))
    category_means = products.groupBy("category").agg(
        (F.sum("rating_sum") / F.sum("review_count")).alias("category_mean")
    )
    damped_sum = F.col("rating_sum") + PRODUCT_DAMPING * F.col("category_mean")
    scored = skew_safe_join(products, category_means, "category").withColumn(
        "score", damped_sum / (F.col("review_count") + PRODUCT_DAMPING)
    )
    order_by = [F.round("score", 9).desc(), "parent_asin"]
    return top_per_group(scored, ["category"], order_by, TOP_PRODUCTS_LIMIT).select(
        "category", "position", "parent_asin", "title", "review_count", "score"
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful favorable and critical reviews.

    A customer contributes at most one review per product and `side`.
    """
    reviews = SourceTables(spark, data_dir).reviews
    output_cols = ["review_no", "user_id", "rating", "helpful_vote", "text"]
    has_votes = F.col("helpful_vote").between(1, 2**31 - 1)
    sentiment = (
        F.when(is_high_rating(), "favorable").otherwise("critical").alias("side")
    )
    voted_reviews = reviews.filter(
        F.isnotnull("parent_asin") & F.isnotnull("user_id") & is_rated() & has_votes
    ).select("parent_asin", sentiment, *output_cols)
    order_by = [-F.col("helpful_vote"), "review_no"]
    candidates = first_per_key(
        voted_reviews, ["user_id", "parent_asin", "side"], order_by
    )
    top_reviews = top_per_group(
        candidates, ["parent_asin", "side"], order_by, HELPFUL_REVIEWS_LIMIT
    )
    return top_reviews.select("parent_asin", "side", "position", *output_cols)


def debiased_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for each customer's tendency to rate high or low.

    A rating is modeled as global mean + product bias + customer bias. The two bias terms are
    estimated alternately, each from the residuals left by the other.
    """
    key_cols = ["user_id", "parent_asin"]
    reviews = SourceTables(spark, data_dir).reviews
    rated_reviews = reviews.filter(
        F.isnotnull("user_id") & F.isnotnull("parent_asin") & is_rated()
    )
    latest_ratings = last_per_key(
        rated_reviews.select(*key_cols, "review_no", "rating"), key_cols, ["review_no"]
    )
    ratings = checkpoint(latest_ratings.drop("review_no"))
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def estimate_biases(df: DataFrame, key_col: str, damping: int) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - global_mean - F.col("effect"))
        return df.groupBy(key_col).agg(
            F.count("*").alias("rating_count"),
            F.avg("rating").alias("mean_rating"),
            (residual_sum / (F.count("*") + damping)).alias("effect"),
        )

    def join_biases(biases: DataFrame, join_key: str) -> DataFrame:
        return skew_safe_join(ratings, biases.select(join_key, "effect"), join_key)

    product_biases = estimate_biases(
        ratings.withColumn("effect", F.lit(0.0)), "parent_asin", PRODUCT_DAMPING
    )
    for iteration in range(1, DEBIAS_ITERATIONS):
        customer_biases = estimate_biases(
            join_biases(product_biases, "parent_asin"), "user_id", CUSTOMER_DAMPING
        )
        product_biases = estimate_biases(
            join_biases(customer_biases, "user_id"), "parent_asin", PRODUCT_DAMPING
        )
        # Iterations between checkpoints reuse the same two shuffles of the ratings.
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            product_biases = checkpoint(product_biases)
    return product_biases.withColumn(
        "adjusted_rating", global_mean + F.col("effect")
    ).drop("effect")
