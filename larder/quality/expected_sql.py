"""DuckDB reference queries that give the expected audit results for the tests."""

from larder.schemas import SERVED_CATEGORIES
from larder.sql_fragments import USABLE_PAIRS_CTE, PAIRS_CTE, json_lines, price

INFER_JSON_SCHEMA = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total
    FROM (SELECT 'review_lines' AS source, doc FROM {json_lines("review_lines")}
          UNION ALL SELECT 'product_lines', doc FROM {json_lines("product_lines")})
    WHERE json_type(doc) = 'OBJECT'),
members AS (
    SELECT source, total, field_name,
        json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS json_kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects)),
kinds AS (
    SELECT *, CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_kind = 'VARCHAR' THEN 'string' ELSE nullif(lower(json_kind), 'null') END AS kind
    FROM members)
SELECT source, field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS inferred_type,
    min(total) - count(*) AS missing_lines,
    count(*) FILTER (kind IS NULL) AS null_lines,
    count(*) FILTER (kind = 'boolean') AS boolean_lines,
    count(*) FILTER (kind = 'number') AS number_lines,
    count(*) FILTER (kind = 'string') AS string_lines,
    count(*) FILTER (kind = 'array') AS array_lines,
    count(*) FILTER (kind = 'object') AS object_lines
FROM kinds GROUP BY source, field_name"""

RECONCILE_SHARD_COUNTS = f"""
WITH {USABLE_PAIRS_CTE},
raw AS (
    SELECT shard_no, count(*) AS review_rows, count(*) - count(parent_asin) AS null_key_rows
    FROM reviews GROUP BY ALL),
merged AS (
    SELECT shard_no, count(*) AS paired, count(DISTINCT review_no) AS found
    FROM pairs GROUP BY ALL),
cleaned AS (
    SELECT shard_no, count(*) AS usable,
        count(DISTINCT (user_id, asin)) FILTER (user_id IS NOT NULL) AS served
    FROM kept GROUP BY ALL)
SELECT shard_no, review_rows, null_key_rows,
    review_rows - null_key_rows - coalesce(found, 0) AS unmatched_rows,
    coalesce(paired - found, 0) AS extra_rows, coalesce(paired, 0) AS merged_rows,
    coalesce(usable, 0) AS cleaned_rows, coalesce(served, 0) AS serving_keys
FROM raw LEFT JOIN merged USING (shard_no) LEFT JOIN cleaned USING (shard_no)"""

AUDIT_PRODUCT_KEYS = """
WITH counted AS (
    SELECT parent_asin, count(*) AS review_rows,
        (SELECT count(*) FROM products p WHERE p.parent_asin = r.parent_asin) AS product_rows,
        (SELECT min(p.parent_asin) FROM products p
         WHERE upper(trim(p.parent_asin, ' ')) = upper(trim(r.parent_asin, ' '))) AS repair
    FROM reviews r WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT parent_asin,
    CASE WHEN product_rows > 1 THEN 'repeated' WHEN repair IS NULL THEN 'missing'
        ELSE 'misspelt' END AS problem,
    review_rows, product_rows, CASE WHEN product_rows = 0 THEN repair END AS suggested_key
FROM counted WHERE product_rows <> 1"""

QUARANTINE_UNUSABLE_ROWS = f"""
WITH {PAIRS_CTE},
judged AS (
    SELECT *, list_filter([
        CASE WHEN timestamp_ms IS NULL THEN 'no_timestamp' END,
        CASE WHEN asin IS NULL THEN 'no_asin' END,
        CASE WHEN price IS NULL THEN 'no_price' WHEN {price("price")} IS NULL THEN 'bad_price' END,
        CASE WHEN user_id IS NULL THEN 'no_user' END,
        CASE WHEN length(asin) > 15 THEN 'long_asin' END,
        CASE WHEN length(user_id) > 30 THEN 'long_user' END,
        CASE WHEN helpful_vote NOT BETWEEN -2147483648 AND 2147483647 THEN 'vote_overflow' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM pairs)
SELECT review_no, product_no, shard_no,
    CASE WHEN timestamp_ms IS NULL OR asin IS NULL OR {price("price")} IS NULL
        THEN 'transform' ELSE 'load' END AS stage,
    reasons, price
FROM judged WHERE len(reasons) > 0"""

_DOUBLE_COLUMNS = ("rating", "average_rating")
_STRING_COLUMNS = (
    "parent_asin",
    "asin",
    "text",
    "user_id",
    "main_category",
    "title",
    "price",
    "store",
)
_ARRAY_COLUMNS = ("features", "description", "categories", "bought_together")
_OTHER_COLUMNS = ("helpful_vote", "timestamp_ms", "verified_purchase", "rating_number")


def _cell_flags_sql(column: str) -> str:
    is_nan = f"isnan({column})" if column in _DOUBLE_COLUMNS else "false"
    is_empty = (
        f"len({column}) = 0" if column in _STRING_COLUMNS + _ARRAY_COLUMNS else "false"
    )
    return f"""SELECT shard_no, '{column}' AS name, {column} IS NULL OR {is_nan} AS is_null,
        {is_empty} AS is_empty FROM pairs"""


NULL_CELL_PROFILE = f"""
WITH {PAIRS_CTE},
each_cell AS ({" UNION ALL ".join(map(_cell_flags_sql, _DOUBLE_COLUMNS + _STRING_COLUMNS + _ARRAY_COLUMNS + _OTHER_COLUMNS))})
SELECT shard_no, coalesce(name, '*') AS column_name, count(*) AS cells,
    count(*) FILTER (is_null) AS null_cells, count(*) FILTER (is_empty) AS empty_cells
FROM each_cell GROUP BY GROUPING SETS ((shard_no, name), (shard_no))"""

SERVING_KEY_CONFLICTS = f"""
WITH {USABLE_PAIRS_CTE},
offers AS (
    SELECT 'product_embeddings' AS table_name, '' AS user_id, asin, shard_no,
        product_information AS content
    FROM kept
    UNION SELECT 'review_embeddings', user_id, asin, shard_no, text
    FROM kept WHERE user_id IS NOT NULL)
SELECT table_name, user_id, asin, count(*) AS offered_rows, count(DISTINCT shard_no) AS shards,
    count(DISTINCT content) AS contents, min(shard_no) AS first_shard_no
FROM offers GROUP BY ALL HAVING count(*) > 1"""

CHECK_SHARD_CATEGORIES = f"""
WITH {USABLE_PAIRS_CTE},
found AS (
    SELECT shard_no, list(replace(category, ' ', '_')) AS seen,
        {list(SERVED_CATEGORIES)} AS declared
    FROM kept GROUP BY shard_no),
compared AS (
    SELECT *, list_filter(declared, lambda name: NOT list_contains(seen, name)) AS lacking,
        list_filter(seen, lambda name: NOT list_contains(declared, name)) AS strays
    FROM found)
SELECT shard_no, list_unique(seen)::INTEGER AS category_count, list_sort(lacking) AS missing,
    list_sort(list_distinct(strays)) AS unexpected, len(strays) AS unexpected_rows,
    len(lacking) + len(strays) = 0 AS conforms
FROM compared"""

SCALER_DRIFT_BY_SHARD = f"""
WITH {USABLE_PAIRS_CTE},
observed AS (
    SELECT shard_no, 'price' AS feature, price AS amount FROM kept
    UNION ALL SELECT shard_no, 'rating_number', rating_number FROM kept),
fits AS (
    SELECT shard_no, feature, count(amount) AS seen, avg(amount) AS mean,
        CASE WHEN min(amount) = max(amount) THEN 0 ELSE stddev_pop(amount) END AS deviation
    FROM observed GROUP BY GROUPING SETS ((shard_no, feature), (feature)))
SELECT own.shard_no, feature, own.seen AS value_count, own.mean AS shard_mean,
    own.deviation AS shard_std, whole.mean AS global_mean, whole.deviation AS global_std,
    own.deviation / nullif(whole.deviation, 0) AS std_ratio
FROM fits own JOIN fits whole USING (feature)
WHERE own.shard_no IS NOT NULL AND whole.shard_no IS NULL"""
