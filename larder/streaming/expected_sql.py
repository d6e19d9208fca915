"""DuckDB batch queries that define the expected final output of the streaming jobs for tests."""

from larder.plans.expected_sql import RESUME_FAILED_LOAD
from larder.sql_fragments import (
    CATALOG_CTE,
    DATED_REVIEWS_CTE,
    USABLE_PAIRS_CTE,
    json_field,
    json_lines,
    scaled,
)

SCHEDULED_TRANSFORM_LOAD = f"""
WITH {USABLE_PAIRS_CTE},
counted AS (
    SELECT shard_no, 'reviews' AS table_name FROM reviews
    UNION ALL SELECT shard_no, 'kept' FROM kept
    UNION ALL SELECT shard_no, table_name FROM ({RESUME_FAILED_LOAD}))
SELECT shard_no,
    count(*) FILTER (table_name = 'reviews') AS review_rows,
    count(*) FILTER (table_name = 'kept') AS cleaned_rows,
    count(*) FILTER (table_name = 'product_embeddings') AS new_products,
    count(*) FILTER (table_name = 'review_embeddings') AS new_reviews,
    count(*) FILTER (table_name = 'review_product_metadata') AS new_features
FROM counted GROUP BY shard_no"""

STREAM_INGEST_REVIEW_LINES = f"""
WITH typed AS (
    SELECT line_no,
        {json_field("user_id", "VARCHAR")} AS user_id,
        {json_field("asin", "VARCHAR")} AS asin,
        {json_field("timestamp", "BIGINT")} AS timestamp_ms,
        {json_field("parent_asin", "VARCHAR")} AS parent_asin,
        {json_field("rating", "DOUBLE")} AS rating,
        {json_field("text", "VARCHAR")} AS text
    FROM {json_lines("review_lines")})
SELECT user_id, asin, timestamp_ms, line_no,
    date_trunc('month', epoch_ms(timestamp_ms))::DATE AS month_start, parent_asin, rating, text
FROM typed WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp_ms > 0
QUALIFY row_number() OVER (PARTITION BY user_id, asin, timestamp_ms ORDER BY line_no) = 1"""

STREAM_MONTHLY_STORE_RATINGS = f"""
WITH {CATALOG_CTE}, {DATED_REVIEWS_CTE}
SELECT store, month_start, count(*) AS review_count, avg(rating) AS mean_rating,
    count(*) FILTER (rating <= 2) AS negative_count
FROM dated JOIN catalog USING (parent_asin) WHERE rating BETWEEN 1 AND 5 GROUP BY ALL"""

STREAM_RUNNING_SCALER = f"""
WITH {USABLE_PAIRS_CTE}
SELECT review_no, product_no, shard_no, count(*) OVER so_far AS pairs_seen,
    {scaled("price", "so_far")} AS std_price,
    {scaled("rating_number", "so_far")} AS std_rating_number
FROM kept WINDOW so_far AS (ORDER BY shard_no)"""

STREAM_DAILY_COUNTS_WITH_LATE_ROWS = f"""
WITH {DATED_REVIEWS_CTE},
judged AS (
    SELECT review_date, rating, (review_date + 30 < (
        SELECT max(earlier.review_date) FROM dated earlier WHERE earlier.shard_no < own.shard_no
    )) IS TRUE AS late
    FROM dated own)
SELECT review_date, count(*) FILTER (NOT late) AS on_time_count,
    count(*) FILTER (late) AS late_count,
    avg(rating) FILTER (NOT late AND rating BETWEEN 1 AND 5) AS on_time_rating
FROM judged GROUP BY ALL"""

STREAM_REVIEWER_SESSIONS = f"""
WITH {DATED_REVIEWS_CTE},
gaps AS (
    SELECT user_id, timestamp_ms, parent_asin,
        timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS gap
    FROM dated WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS sitting
    FROM gaps)
SELECT user_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
    count(*) AS review_count,
    count(DISTINCT parent_asin) AS product_count
FROM numbered GROUP BY user_id, sitting"""
