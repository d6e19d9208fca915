"""Single-pass summary statistics that shuffle only small partial aggregates."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.analytics.market import cube_dimension_label
from larder.functions.dates import utc_date
from larder.functions.numbers import finite_or_null
from larder.plans.cleaning import read_usable_pairs
from larder.sources.tables import SourceTables

PERCENTILES = (1, 25, 50, 75, 99)
CORRELATED_FEATURES = (
    "average_rating",
    "helpful_vote",
    "price",
    "rating",
    "rating_number",
    "verified_purchase",
)

# Quantile rank error is at most 0.1%. Distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers and ASINs per category and year, with '*' marking subtotals.

    Subtotals union the per-group theta sketches, so each review is read once. A union keeps the
    lowest hashes regardless of input order, so duplicate reviews do not affect the estimates.
    """
    tables = SourceTables(spark, data_dir)
    distinct_cols = {"reviewers": "user_id", "articles": "asin"}
    sketches = (
        catalog.with_category(
            tables.reviews.filter(F.col("timestamp_ms") > 0), tables.products
        )
        .groupBy("category", F.year(utc_date("timestamp_ms")).alias("year"))
        .agg(
            F.count("*").alias("review_count"),
            *(
                _distinct_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    totals = sketches.cube("category", "year").agg(
        F.struct(
            *(cube_dimension_label(name).alias(name) for name in ("category", "year"))
        ).alias("labels"),
        F.sum("review_count").alias("review_count"),
        *(_estimate_sketch_union(name).alias(name) for name in distinct_cols),
    )
    return totals.select("labels.*", "review_count", *distinct_cols)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of price, rating count, helpful votes and review length."""
    features = ["price", "rating_number", "helpful_vote", "text_length"]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        read_usable_pairs(SourceTables(spark, data_dir), text_length=F.length("text"))
        .select("year", *(F.col(name).cast("double") for name in features))
        .unpivot("year", features, "feature", "value")
        .filter(F.isnotnull("value"))
        .groupBy("year", "feature")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent", F.get(F.lit(list(PERCENTILES)), "place"))
        .select("year", "feature", "percent", "value_count", "estimate")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, over rows where both are finite."""
    feature_values = (
        read_usable_pairs(SourceTables(spark, data_dir))
        .withColumn("helpful_vote", F.col("helpful_vote").try_cast("int"))
        .select(
            *(
                finite_or_null(F.col(name).cast("double")).alias(name)
                for name in CORRELATED_FEATURES
            )
        )
    )
    feature_pairs = [
        list(pair) for pair in itertools.combinations(CORRELATED_FEATURES, 2)
    ]
    value_pairs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in feature_pairs)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # Spark's built-in corr fails the job when a feature is constant.
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    has_both_values = F.isnotnull("seen.a") & F.isnotnull("seen.b")
    feature_names = F.get(F.lit(feature_pairs), "couple")
    return (
        feature_values.select(F.posexplode(value_pairs).alias("couple", "seen"))
        .filter(has_both_values)
        .select("couple", "seen.*")
        .unionByName(
            _placeholder_feature_pairs(spark, len(feature_pairs)),
            allowMissingColumns=True,
        )
        .groupBy("couple")
        .agg(
            F.count("a").alias("row_count"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .withColumns({"feature_a": feature_names[0], "feature_b": feature_names[1]})
        .select("feature_a", "feature_b", "row_count", "correlation")
    )


def _placeholder_feature_pairs(spark: SparkSession, num_pairs: int) -> DataFrame:
    """Return a placeholder row per feature pair, so pairs with no data are still reported."""
    return spark.range(num_pairs, numPartitions=1).select(
        F.col("id").cast("int").alias("couple")
    )


def _distinct_sketch(column: str) -> Column:
    # Values are hashed first because the sketch would ignore the empty string.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )


def _estimate_sketch_union(sketch_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))
