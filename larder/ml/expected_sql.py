"""DuckDB reference SQL that computes expected test results for the exact feature queries."""

REVIEW_HISTORY_FEATURES = """
SELECT review_no,
    count(*) OVER by_user AS user_reviews,
    avg(rating) OVER by_user AS user_mean_rating,
    timestamp_ms - max(timestamp_ms) OVER by_user AS user_gap_ms,
    count(*) OVER by_product AS product_reviews,
    avg(rating) OVER by_product AS product_mean_rating
FROM reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND timestamp_ms > 0
    AND rating BETWEEN 1 AND 5
WINDOW
    by_user AS (PARTITION BY user_id ORDER BY timestamp_ms
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    by_product AS (PARTITION BY parent_asin ORDER BY timestamp_ms
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
