"""Sessionize by time slot, so no single task has to sort all reviews of a high-volume user.

The slot length equals the session inactivity gap, so a user's reviews within one slot always
belong to the same session.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.numbers import integer_divide
from larder.operators.joins import skew_safe_join

SLOTS_PER_BLOCK = 1024


def aggregate_slot_activity(reviews_df: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate reviews by user, time slot and product."""
    slot = integer_divide("timestamp_ms", gap_ms).alias("slot")
    return reviews_df.groupBy("user_id", slot, "parent_asin").agg(
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
        F.count("*").alias("reviews"),
    )


def sessionize(activity_df: DataFrame, gap_ms: int) -> DataFrame:
    """Build sessions from `aggregate_slot_activity` rows, which may span several batches."""
    return (
        skew_safe_join(
            activity_df,
            _compute_session_starts(activity_df, gap_ms),
            ["user_id", "slot"],
        )
        .groupBy("user_id", "start_ms")
        .agg(
            F.max("last_ms").alias("end_ms"),
            F.sum("reviews").alias("review_count"),
            F.count_distinct("parent_asin").alias("product_count"),
        )
    )


def _compute_session_starts(activity_df: DataFrame, gap_ms: int) -> DataFrame:
    """Return (user_id, slot, start_ms), mapping each slot to the start time of its session.

    Partial sessions are first computed within blocks of slots. Merging them across blocks
    then requires only the first and last slot of each block.
    """

    def is_within_gap(window: WindowSpec) -> Column:
        return F.col("first_ms") - F.lag("last_ms").over(window) <= gap_ms

    def forward_fill_start(
        start_col: str, is_continuation: Column, window: WindowSpec
    ) -> Column:
        return F.max(F.when(~is_continuation.eqNullSafe(True), F.col(start_col))).over(
            window
        )

    block_window = Window.partitionBy("user_id", "block").orderBy("slot")
    partial_sessions_df = (
        activity_df.groupBy("user_id", "slot")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .withColumn("block", integer_divide("slot", SLOTS_PER_BLOCK))
        .withColumn(
            "piece_ms",
            forward_fill_start("first_ms", is_within_gap(block_window), block_window),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_partial_session = F.col("piece_ms") == F.lag("piece_ms").over(user_window)
    is_same_session = is_same_partial_session | is_within_gap(user_window)
    merged_starts_df = (
        partial_sessions_df.filter(
            (F.col("slot") % SLOTS_PER_BLOCK).isin(0, SLOTS_PER_BLOCK - 1)
        )
        .withColumn(
            "start_ms", forward_fill_start("piece_ms", is_same_session, user_window)
        )
        .select("user_id", "piece_ms", "start_ms")
        .distinct()
    )
    return skew_safe_join(
        partial_sessions_df, merged_starts_df, ["user_id", "piece_ms"], "left"
    ).select("user_id", "slot", F.coalesce("start_ms", "piece_ms").alias("start_ms"))
