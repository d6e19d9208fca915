"""Time-series reports.

Each report first aggregates reviews by day, month or quarter. Window partition sizes are therefore
bounded by the number of periods, regardless of how many reviews a product or customer has.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.dates import month_index, month_start, utc_date
from larder.functions.ratings import is_rated, stars
from larder.operators.ranking import first_per_key, top_per_group
from larder.sources.tables import SourceTables

TRENDING_PRODUCTS_LIMIT = 20
RECENT_DAYS = 90

# A burst is a day with at least BURST_MINIMUM reviews and more than BURST_FACTOR times
# the daily mean over the preceding BURST_BASELINE_DAYS.
BURST_MINIMUM = 5
BURST_FACTOR = 5
BURST_BASELINE_DAYS = 28


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top products by quarter-over-quarter gain in distinct reviewers."""
    quarter = F.trunc("review_date", "quarter").alias("quarter_start")
    quarterly_df = (
        _load_dated_reviews(spark, data_dir, "parent_asin", "user_id")
        .groupBy("parent_asin", quarter)
        .agg(F.count_distinct("user_id").alias("reviewers"))
    )
    month_window = Window.partitionBy("parent_asin").orderBy(
        month_index("quarter_start")
    )
    prev_count = F.coalesce(
        F.sum("reviewers").over(month_window.rangeBetween(-3, -3)), F.lit(0)
    )
    growth_df = (
        quarterly_df.withColumn("previous_reviewers", prev_count)
        .withColumn("gain", F.col("reviewers") - F.col("previous_reviewers"))
        .filter(F.col("gain") > 0)
    )
    order_by = [F.desc("gain"), "parent_asin"]
    return top_per_group(
        growth_df, ["quarter_start"], order_by, TRENDING_PRODUCTS_LIMIT
    ).select(
        "quarter_start",
        "position",
        "parent_asin",
        "reviewers",
        "previous_reviewers",
        "gain",
    )


def rolling_product_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 90-day and lifetime average ratings per product and review date."""
    daily_df = (
        _load_dated_reviews(spark, data_dir, "parent_asin")
        .filter(is_rated())
        .groupBy("parent_asin", "review_date")
        .agg(F.count("*").alias("day_count"), F.sum("rating").alias("day_sum"))
    )
    windows = {
        "recent": _product_date_window().rangeBetween(1 - RECENT_DAYS, 0),
        "lifetime": _product_date_window().rangeBetween(Window.unboundedPreceding, 0),
    }
    metrics = {}
    for name, window in windows.items():
        count = F.sum("day_count").over(window)
        metrics |= {
            f"{name}_count": count,
            f"{name}_rating": F.sum("day_sum").over(window) / count,
        }
    return daily_df.withColumns(metrics).drop("day_sum")


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a product's daily reviewer count, which may indicate a review campaign."""
    dedup_keys = ["user_id", "parent_asin", "review_date"]
    reviews_df = _load_dated_reviews(spark, data_dir, "parent_asin", "user_id").select(
        *dedup_keys, "review_no", "rating", "verified_purchase"
    )
    daily_df = (
        first_per_key(reviews_df, dedup_keys, ["review_no"])
        .groupBy("parent_asin", "review_date")
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(~F.col("verified_purchase").eqNullSafe(True)).alias(
                "unverified_count"
            ),
            F.avg(stars()).alias("mean_rating"),
        )
    )
    count = F.col("day_count")
    baseline_window = _product_date_window().rangeBetween(-BURST_BASELINE_DAYS, -1)
    return (
        daily_df.withColumn(
            "prior_count", F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
        )
        .filter(count >= BURST_MINIMUM)
        .filter(BURST_BASELINE_DAYS * count > BURST_FACTOR * F.col("prior_count"))
        .select(
            "parent_asin",
            "review_date",
            count,
            "prior_count",
            "unverified_count",
            "mean_rating",
        )
    )


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first review month."""
    month = month_start("timestamp_ms").alias("month")
    active_df = (
        _load_dated_reviews(spark, data_dir, "user_id")
        .select("user_id", month)
        .distinct()
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_df = (
        active_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_reviewers"))
    )
    # All members are active in the cohort's first month, so the maximum count is the cohort size.
    size = F.max("active_reviewers").over(Window.partitionBy("cohort_month"))
    return cohort_df.withColumns(
        {"cohort_size": size, "retention": F.col("active_reviewers") / size}
    )


def _load_dated_reviews(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Load reviews with a positive timestamp and non-null `required_cols`, adding `review_date`."""
    reviews_df = SourceTables(spark, data_dir).reviews.filter(F.col("timestamp_ms") > 0)
    for column in required_cols:
        reviews_df = reviews_df.filter(F.isnotnull(column))
    return reviews_df.withColumn("review_date", utc_date("timestamp_ms"))


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("parent_asin").orderBy(F.unix_date("review_date"))
