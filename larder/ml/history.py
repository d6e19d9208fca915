"""Point-in-time customer and product features, computed from the history before each review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.ratings import is_rated
from larder.operators.joins import skew_safe_join
from larder.sources.tables import SourceTables

# Bucket time into blocks of about 4.7 hours so that no window partition holds an entire hot key.
_BLOCK_BITS = 24
_HISTORY_AGGREGATES = {"reviews": F.sum, "stars": F.sum, "latest_ms": F.max}


def aggregate_prior_reviews(reviews: DataFrame, key: str) -> DataFrame:
    """Aggregate strictly earlier reviews for each `key` and `timestamp_ms`.

    The aggregates `reviews`, `stars` and `latest_ms` are null if there are no earlier reviews.
    Later reviews are never added and then subtracted, so they cannot leak into a total even
    through floating-point rounding.
    """
    timestamp_totals = reviews.groupBy(key, "timestamp_ms").agg(
        F.count("*").alias("reviews"),
        F.sum("rating").alias("stars"),
        F.max("timestamp_ms").alias("latest_ms"),
        F.shiftright("timestamp_ms", _BLOCK_BITS).alias("block"),
    )
    agg_exprs = (
        agg_fn(name).alias(name) for name, agg_fn in _HISTORY_AGGREGATES.items()
    )
    block_totals = timestamp_totals.groupBy(key, "block").agg(*agg_exprs)
    in_block_expr = _aggregate_preceding_rows([key, "block"], "timestamp_ms").alias(
        "near"
    )
    prior_block_totals = block_totals.select(
        key, "block", _aggregate_preceding_rows([key], "block").alias("far")
    )
    joined = timestamp_totals.select(key, "block", "timestamp_ms", in_block_expr).join(
        prior_block_totals, [key, "block"]
    )
    in_block = F.col("near")
    prior_blocks = F.col("far")
    sums = (
        F.coalesce(in_block[c] + prior_blocks[c], in_block[c], prior_blocks[c]).alias(c)
        for c in ("reviews", "stars")
    )
    latest = F.coalesce(in_block.latest_ms, prior_blocks.latest_ms).alias("latest_ms")
    return joined.select(key, "timestamp_ms", *sums, latest)


def review_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer and product rating history features for each rated review.

    Reviews with the same timestamp are excluded from each other's history. Late-arriving reviews
    are ordered by event time.
    """
    is_valid = (
        F.isnotnull("user_id")
        & F.isnotnull("parent_asin")
        & (F.col("timestamp_ms") > 0)
    )
    reviews = SourceTables(spark, data_dir).reviews.filter(is_valid & is_rated())
    features = reviews.select("review_no", "user_id", "parent_asin", "timestamp_ms")
    for entity, key in (("user", "user_id"), ("product", "parent_asin")):
        aggregates = F.struct(*_HISTORY_AGGREGATES).alias(f"{entity}_history")
        history = aggregate_prior_reviews(reviews, key).select(
            key, "timestamp_ms", aggregates
        )
        features = skew_safe_join(features, history, [key, "timestamp_ms"])
    user = F.col("user_history")
    product = F.col("product_history")
    return features.select(
        "review_no",
        F.coalesce(user.reviews, F.lit(0)).alias("user_reviews"),
        (user.stars / user.reviews).alias("user_mean_rating"),
        (F.col("timestamp_ms") - user.latest_ms).alias("user_gap_ms"),
        F.coalesce(product.reviews, F.lit(0)).alias("product_reviews"),
        (product.stars / product.reviews).alias("product_mean_rating"),
    )


def _aggregate_preceding_rows(partition_cols: list[str], order_col: str) -> Column:
    """Return a struct of `_HISTORY_AGGREGATES` over the preceding rows in the window partition."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.struct(
        *(
            agg_fn(name).over(window).alias(name)
            for name, agg_fn in _HISTORY_AGGREGATES.items()
        )
    )
