"""DuckDB reference queries that define the expected batch job results for tests."""

from larder.schemas import (
    CLEANED_FEATURES,
    DETAIL_KEYS,
    PRODUCT_IMAGE,
    SERVED_CATEGORIES,
)
from larder.sql_fragments import (
    PAIR_ORDER_BY,
    USABLE_PAIRS_CTE,
    PAIRS_CTE,
    TEXT_VECTORS_CTE,
    VECTORS_CTE,
    clean,
    clean_or_default,
    json_field,
    json_lines,
    price,
    scaled,
)


def _json_list(key: str, element_types: str, element_expr: str) -> str:
    items = f"json_extract(doc, '$.{key}[*]')"
    invalid_items = f"list_filter({items}, lambda item: json_type(item) NOT IN ('NULL', {element_types}))"
    return f"""CASE WHEN json_type(doc, '$.{key}') = 'ARRAY' AND len({invalid_items}) = 0
        THEN list_transform({items},
            lambda item: CASE WHEN json_type(item) <> 'NULL' THEN {element_expr} END)
    END"""


def _json_strings(key: str) -> str:
    return _json_list(key, "'VARCHAR'", "json_extract_string(item, '$')")


def _json_struct(doc: str, keys: dict[str, str]) -> str:
    fields = ", ".join(
        f"'{name}': {json_field(key, 'VARCHAR', doc)}" for name, key in keys.items()
    )
    return f"CASE WHEN json_type({doc}) = 'OBJECT' THEN {{{fields}}} END"


_IMAGE = _json_struct("item", {name: name for name in PRODUCT_IMAGE.names})
_ANY_TYPE = "'OBJECT', 'ARRAY', 'VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE'"

_CRAWL_CTE = rf"""crawl AS (
    SELECT line_no,
        {json_field("main_category", "VARCHAR")} AS main_category,
        {json_field("title", "VARCHAR")} AS title,
        {json_field("average_rating", "DOUBLE")} AS average_rating,
        {json_field("rating_number", "BIGINT")} AS rating_number,
        {_json_strings("features")} AS features,
        {_json_strings("description")} AS description,
        CASE WHEN {json_field("price", "DOUBLE")} IS NULL THEN {json_field("price", "VARCHAR")}
            ELSE regexp_extract(line, '"price"\s*:\s*([-+.0-9eE]+)', 1) END AS price,
        {_json_list("images", "'OBJECT'", _IMAGE)} AS images,
        {_json_list("videos", _ANY_TYPE, "item::VARCHAR")} AS videos,
        {json_field("store", "VARCHAR")} AS store,
        {_json_strings("categories")} AS categories,
        {_json_struct("json_extract(doc, '$.details')", DETAIL_KEYS)} AS details,
        {json_field("parent_asin", "VARCHAR")} AS parent_asin,
        {_json_strings("bought_together")} AS bought_together
    FROM {json_lines("product_lines")} WHERE json_type(doc) = 'OBJECT')"""

_LATEST_CRAWL_CTE = f"""{_CRAWL_CTE},
latest AS (
    SELECT * FROM crawl WHERE parent_asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY line_no DESC) = 1)"""

_TYPED_LINES_CTE = f"""typed AS (
    SELECT line_no, doc,
        {json_field("rating", "DOUBLE")} AS rating,
        {json_field("text", "VARCHAR")} AS text,
        {json_field("asin", "VARCHAR")} AS asin,
        {json_field("parent_asin", "VARCHAR")} AS parent_asin,
        {json_field("user_id", "VARCHAR")} AS user_id,
        {json_field("timestamp", "BIGINT")} AS timestamp_ms,
        CASE lower(json_extract_string(doc, '$.verified_purchase'))
            WHEN 'true' THEN true WHEN 'false' THEN false END AS verified_purchase,
        {json_field("helpful_vote", "BIGINT")} AS helpful_vote
    FROM {json_lines("review_lines")})"""

_CATEGORY_INDICATORS = ", ".join(
    f"(replace(category, ' ', '_') = '{name}')::DOUBLE AS main_category_{name}"
    for name in SERVED_CATEGORIES
)

_CLEANED_CTE = f"""{USABLE_PAIRS_CTE},
cleaned AS (
    SELECT review_no, product_no, shard_no, asin, average_rating, helpful_vote, parent_asin, rating,
        store, user_id, year, month,
        {scaled("price", "shard")} AS std_price,
        {scaled("rating_number", "shard")} AS std_rating_number,
        {_CATEGORY_INDICATORS}, verified_purchase, text, product_information
    FROM kept WINDOW shard AS (PARTITION BY shard_no))"""

_VECTOR_OR_ZEROS = (
    "coalesce(vector, list_transform(range(384), lambda x: 0.0))::FLOAT[]"
)

SPLIT_REVIEW_DUMP = f"""
WITH counted AS (
    SELECT line_no, doc IS NOT NULL AS is_valid,
        CASE WHEN doc IS NOT NULL THEN count(doc) OVER (ORDER BY line_no) - 1 END AS earlier
    FROM {json_lines("review_lines")})
SELECT line_no, is_valid, earlier // 65000 + 1 AS shard_no,
    (earlier % 65000 + 1)::INTEGER AS position,
    printf('reviews_shard_%06d.jsonl.gz', earlier // 65000 + 1) AS file_name
FROM counted"""

INGEST_LANDING_FOLDER = """
SELECT 'raw/' || file_path AS object_key, octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256
FROM landing_files WHERE file_path LIKE 'reviews/%.jsonl.gz'"""

PLAN_PENDING_SHARDS = r"""
WITH mark AS (
    SELECT coalesce(max(try_cast(
        regexp_extract(decode(file_bytes), '(?:^|\s)(\d{1,9})\s*$', 1) AS BIGINT)), 1) AS shard_no
    FROM landing_files WHERE file_path = 'check_num/check.txt'),
shards AS (
    SELECT file_path, try_cast(regexp_extract(
        file_path, '^reviews/reviews_shard_(\d{6})\.jsonl\.gz$', 1) AS BIGINT) AS shard_no
    FROM landing_files)
SELECT shard_no, row_number() OVER (ORDER BY shard_no) AS run_order, file_path,
    printf('reviews_shard_%06d_merge.jsonl.gz', shard_no) AS merged_name,
    printf('reviews_shard_%06d_cleaned', shard_no) AS cleaned_name,
    shard_no - coalesce(lag(shard_no) OVER (ORDER BY shard_no) + 1, (FROM mark)) AS missing_before
FROM shards WHERE shard_no >= (FROM mark)"""

READ_PRODUCT_JSON = f"WITH {_CRAWL_CTE} SELECT * FROM crawl"

READ_REVIEW_JSON = f"""
WITH {_TYPED_LINES_CTE}
SELECT line_no, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN (rating IS NULL AND json_type(doc, '$.rating') <> 'NULL')
        OR (text IS NULL AND json_type(doc, '$.text') <> 'NULL')
        OR (asin IS NULL AND json_type(doc, '$.asin') <> 'NULL')
        OR (parent_asin IS NULL AND json_type(doc, '$.parent_asin') <> 'NULL')
        OR (user_id IS NULL AND json_type(doc, '$.user_id') <> 'NULL')
        OR (timestamp_ms IS NULL AND json_type(doc, '$.timestamp') <> 'NULL')
        OR (verified_purchase IS NULL AND json_type(doc, '$.verified_purchase') <> 'NULL')
        OR (helpful_vote IS NULL AND json_type(doc, '$.helpful_vote') <> 'NULL') THEN 'bad_field'
    ELSE 'ok' END AS status, * EXCLUDE (line_no, doc)
FROM typed"""

MERGE_REVIEWS_WITH_PRODUCTS = f"""
WITH {PAIRS_CTE}
SELECT review_no, product_no, shard_no, parent_asin, asin, helpful_vote, rating, text, timestamp_ms,
    user_id, verified_purchase, main_category, title, average_rating, rating_number, features,
    description, price, store, categories, bought_together
FROM pairs"""

TRANSFORM_SHARDS = f"WITH {_CLEANED_CTE} SELECT * FROM cleaned"

CLEANED_PRODUCT_TABLE = f"WITH {USABLE_PAIRS_CTE} SELECT DISTINCT shard_no, asin, product_information FROM kept"

CLEANED_REVIEW_TABLE = (
    f"WITH {USABLE_PAIRS_CTE} SELECT DISTINCT shard_no, user_id, asin, text FROM kept"
)

CLEANED_FEATURE_TABLE = f"""
WITH {_CLEANED_CTE}
SELECT DISTINCT * EXCLUDE (review_no, product_no, text, product_information) FROM cleaned"""

LOAD_PRODUCT_EMBEDDINGS = f"""
WITH {USABLE_PAIRS_CTE},
served AS (
    SELECT asin, product_information AS text FROM kept WHERE length(asin) <= 15
    QUALIFY row_number() OVER (PARTITION BY asin {PAIR_ORDER_BY}) = 1),
texts AS (SELECT DISTINCT text FROM served),
{TEXT_VECTORS_CTE}
SELECT asin, text AS product_information, {_VECTOR_OR_ZEROS} AS product_embedding
FROM served LEFT JOIN text_vectors USING (text)"""

LOAD_REVIEW_EMBEDDINGS = f"""
WITH {USABLE_PAIRS_CTE},
served AS (
    SELECT user_id, asin, text FROM kept WHERE length(user_id) <= 30 AND length(asin) <= 15
    QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1),
texts AS (SELECT DISTINCT text FROM served),
{TEXT_VECTORS_CTE}
SELECT user_id AS reviewerid, asin, text AS reviewtext, {_VECTOR_OR_ZEROS} AS review_embedding
FROM served LEFT JOIN text_vectors USING (text)"""

LOAD_REVIEW_FEATURES = f"""
WITH {_CLEANED_CTE}
SELECT * EXCLUDE (review_no, product_no, shard_no, text, product_information)
    REPLACE (try_cast(helpful_vote AS INTEGER) AS helpful_vote)
FROM cleaned WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1"""

LOAD_DATABASE_TABLE = f"""
SELECT user_id, asin, parent_asin, rating, average_rating, helpful_vote,
    year, month, verified_purchase
FROM ({LOAD_REVIEW_FEATURES})"""

RESUME_FAILED_LOAD = f"""
WITH {USABLE_PAIRS_CTE}
SELECT 'product_embeddings' AS table_name, '' AS user_id, asin, min(shard_no) AS shard_no
FROM kept WHERE length(asin) <= 15 GROUP BY asin
UNION ALL
SELECT 'review_embeddings', user_id, asin, min(shard_no)
FROM kept WHERE length(user_id) <= 30 AND length(asin) <= 15 GROUP BY user_id, asin
UNION ALL
SELECT 'review_product_metadata', user_id, asin, min(shard_no)
FROM kept WHERE user_id IS NOT NULL GROUP BY user_id, asin"""

PREVIEW_SERVING_TABLES = f"""
WITH {USABLE_PAIRS_CTE},
served AS (
    SELECT 'product_embeddings' AS table_name, NULL AS user_id, asin, product_information AS detail
    FROM kept WHERE length(asin) <= 15
    QUALIFY row_number() OVER (PARTITION BY asin {PAIR_ORDER_BY}) = 1
    UNION ALL
    SELECT 'review_embeddings', user_id, asin, text
    FROM kept WHERE length(user_id) <= 30 AND length(asin) <= 15
    QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1
    UNION ALL
    SELECT 'review_product_metadata', user_id, asin, parent_asin
    FROM kept WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1)
SELECT table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY user_id, asin))::INTEGER AS position,
    user_id, asin, detail
FROM served QUALIFY position <= 5"""

ETL_END_TO_END = f"""
WITH {_TYPED_LINES_CTE}, {_CRAWL_CTE},
sharded AS (
    SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 65000 + 1 AS shard_no
    FROM typed WHERE doc IS NOT NULL),
kept AS (
    SELECT shard_no, r.line_no AS review_no, p.line_no AS product_no, user_id, asin, rating, text,
        title, {price("p.price")} AS price
    FROM sharded r JOIN crawl p USING (parent_asin)
    WHERE timestamp_ms IS NOT NULL AND asin IS NOT NULL AND {price("p.price")} IS NOT NULL)
SELECT user_id, asin, shard_no, rating, {scaled("price", "shard")} AS std_price,
    {clean_or_default("text", "no comment")} AS reviewtext,
    first({clean_or_default("title", "no title")}) OVER (PARTITION BY asin {PAIR_ORDER_BY})
        AS product_information
FROM kept WINDOW shard AS (PARTITION BY shard_no)
QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1
    AND length(user_id) <= 30 AND length(asin) <= 15"""

BACKFILL_UNMATCHED_REVIEWS = f"""
WITH {_LATEST_CRAWL_CTE}
SELECT review_no, shard_no, r.parent_asin, asin, user_id, line_no,
    latest.title, main_category, price
FROM reviews r JOIN latest ON r.parent_asin = latest.parent_asin
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = r.parent_asin)"""

UPSERT_LATEST_REVIEWS = """
SELECT user_id, asin, review_no, shard_no,
    min(shard_no) OVER (PARTITION BY user_id, asin) AS first_shard_no,
    timestamp_ms, rating, text, helpful_vote
FROM reviews WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, asin
    ORDER BY timestamp_ms DESC, review_no DESC) = 1"""

_CATALOG_VALUES = f"""struct_pack(
    title, store, main_category, price := {price("price")}, average_rating, rating_number)"""

UPSERT_PRODUCT_CATALOG = f"""
WITH {_LATEST_CRAWL_CTE},
stored AS (
    SELECT parent_asin, {_CATALOG_VALUES} AS earlier FROM products WHERE parent_asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY product_no) = 1),
updates AS (SELECT parent_asin, {_CATALOG_VALUES} AS later FROM latest)
SELECT parent_asin, CASE
    WHEN earlier IS NULL THEN 'inserted'
    WHEN later IS NULL THEN 'kept'
    WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged'
    ELSE 'updated' END AS change_kind, unnest(coalesce(later, earlier))
FROM stored FULL JOIN updates USING (parent_asin)"""

PRODUCT_TEXT_WITH_FALLBACK = f"""
WITH described AS (
    SELECT *, CASE WHEN len(description) > 0 THEN {clean("description[1]")}
        ELSE 'no description' END AS paragraph
    FROM products)
SELECT product_no, parent_asin,
    CASE WHEN title IS NULL THEN paragraph ELSE {clean("title")} END AS product_information,
    title IS NULL AS used_description, paragraph AS description,
    {clean_or_default("store", "unknown store")} AS store,
    {clean_or_default("main_category", "unspecified")} AS main_category
FROM described"""

FEATURES_GLOBAL_SCALE = f"""
WITH {USABLE_PAIRS_CTE}
SELECT review_no, product_no, shard_no, user_id, asin, price, rating_number,
    {scaled("price", "everything")} AS std_price,
    {scaled("rating_number", "everything")} AS std_rating_number, verified_purchase
FROM kept WINDOW everything AS ()"""

FEATURES_FROZEN_FIT = f"""
WITH {USABLE_PAIRS_CTE},
fit AS (
    SELECT min(shard_no) AS fitted_shard,
        avg(price) AS price_mean, avg(rating_number) AS number_mean,
        CASE WHEN min(price) = max(price) THEN 1 ELSE stddev_pop(price) END AS price_std,
        CASE WHEN min(rating_number) = max(rating_number) THEN 1
            ELSE stddev_pop(rating_number) END AS number_std,
        list(DISTINCT category ORDER BY category) AS vocabulary
    FROM kept WHERE shard_no = (SELECT min(shard_no) FROM kept))
SELECT review_no, product_no, shard_no, (price - price_mean) / price_std AS std_price,
    (rating_number - number_mean) / number_std AS std_rating_number, category,
    list_transform(vocabulary, lambda entry: (entry = category)::DOUBLE) AS category_vector
FROM kept JOIN fit ON shard_no > fitted_shard"""

ONE_HOT_FITTED_PER_SHARD = f"""
WITH {USABLE_PAIRS_CTE},
fit AS (
    SELECT shard_no, list(DISTINCT category ORDER BY category) AS vocabulary FROM kept GROUP BY ALL)
SELECT review_no, product_no, shard_no, category,
    (list_position(vocabulary, category) - 1)::INTEGER AS category_index,
    'main_category_' || replace(category, ' ', '_') AS feature_name,
    list_transform(vocabulary, lambda entry: (entry = category)::DOUBLE) AS category_vector
FROM kept JOIN fit USING (shard_no)"""

EMBEDDING_REQUEST_CHUNKS = f"""
WITH {USABLE_PAIRS_CTE},
texts AS (
    SELECT shard_no, text, min(review_no) AS review_no
    FROM kept GROUP BY shard_no, user_id, asin, text),
chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY shard_no ORDER BY review_no) - 1) // 200 AS chunk
    FROM texts)
SELECT shard_no, chunk::INTEGER AS chunk_no, count(*)::INTEGER AS row_count,
    list(review_no ORDER BY review_no) AS review_nos, sum(length(text))::BIGINT AS text_chars
FROM chunked GROUP BY ALL"""

LOAD_ENCODER_REPLIES = f"""
WITH {VECTORS_CTE},
history AS (
    SELECT asin, count(*) AS attempts, last(fault ORDER BY reply_no) AS last_fault
    FROM replies GROUP BY asin)
SELECT asin, attempts, reply_no, embedding, reply_no IS NULL AS needs_retry, last_fault
FROM history LEFT JOIN vectors USING (asin)"""

_NULLABLE_FEATURES = (
    "average_rating, try_cast(helpful_vote AS INTEGER), rating, std_rating_number"
)
_DISTINCT_CONTENT = (
    f"QUALIFY row_number() OVER (PARTITION BY shard_no, {{}} {PAIR_ORDER_BY}) = 1"
)

SERVING_LOAD_REPORT = f"""
WITH {_CLEANED_CTE},
offered AS (
    SELECT 'product_embeddings' AS table_name, shard_no, review_no, product_no, '' AS user_id, asin,
        length(asin) <= 15 AS fits, false AS overflows, 0 AS gaps
    FROM cleaned {_DISTINCT_CONTENT.format("asin, product_information")}
    UNION ALL
    SELECT 'review_embeddings', shard_no, review_no, product_no, user_id, asin,
        (length(user_id) <= 30 AND length(asin) <= 15) IS TRUE, false, 0
    FROM cleaned {_DISTINCT_CONTENT.format("user_id, asin, text")}
    UNION ALL
    SELECT 'review_product_metadata', shard_no, review_no, product_no, user_id, asin,
        user_id IS NOT NULL, helpful_vote NOT BETWEEN -2147483648 AND 2147483647,
        len(list_filter([{_NULLABLE_FEATURES}], lambda cell: cell IS NULL OR isnan(cell)))
    FROM cleaned {_DISTINCT_CONTENT.format(", ".join(CLEANED_FEATURES.names))}),
judged AS (
    SELECT *, fits AND row_number() OVER claims = 1 AS added
    FROM offered WINDOW claims AS (PARTITION BY table_name, user_id, asin {PAIR_ORDER_BY}))
SELECT table_name, shard_no, count(*) AS offered_rows, count(*) FILTER (added) AS added_rows,
    count(*) FILTER (NOT fits) AS rejected_rows,
    count(*) FILTER (fits AND NOT added) AS conflicting_rows,
    count(*) FILTER (added AND overflows) AS vote_overflows,
    sum(gaps * added::INTEGER)::BIGINT AS null_cells
FROM judged GROUP BY ALL"""

TRANSFORM_SHARD_REPORT = f"""
WITH {PAIRS_CTE},
judged AS (
    SELECT shard_no,
        timestamp_ms IS NOT NULL AND asin IS NOT NULL AND price IS NOT NULL AS complete,
        CASE WHEN complete THEN {price("price")} END AS dollars,
        CASE WHEN dollars IS NOT NULL THEN rating_number END AS ratings
    FROM pairs)
SELECT shard_no, count(*) AS merged_rows, count(dollars) AS cleaned_rows,
    count(*) FILTER (complete AND dollars IS NULL) AS bad_price_rows,
    count(dollars) AS price_count, avg(dollars) AS price_mean, stddev_pop(dollars) AS price_std,
    count(ratings) AS rating_number_count, avg(ratings) AS rating_number_mean,
    stddev_pop(ratings) AS rating_number_std
FROM judged GROUP BY shard_no"""

_SERVED_KEYS_CTE = """served AS (
    SELECT 'product_embeddings' AS table_name, '' AS key_user, product_information AS content, *
    FROM offered WHERE length(asin) <= 15
    UNION ALL
    SELECT 'review_embeddings', user_id, text, *
    FROM offered WHERE length(user_id) <= 30 AND length(asin) <= 15
    UNION ALL
    SELECT 'review_product_metadata', user_id, category, * FROM offered WHERE user_id IS NOT NULL),
firsts AS (
    SELECT * FROM served QUALIFY row_number() OVER (
        PARTITION BY table_name, key_user, asin
        ORDER BY backfilled, shard_no, review_no, product_no) = 1)"""

REBUILD_SERVING_TABLES = f"""
WITH {USABLE_PAIRS_CTE},
offered AS (SELECT *, false AS backfilled FROM kept),
{_SERVED_KEYS_CTE},
names AS (SELECT list(DISTINCT category ORDER BY category) AS names FROM kept WHERE category <> ''),
texts AS (SELECT DISTINCT content AS text FROM firsts),
{TEXT_VECTORS_CTE}
SELECT table_name, key_user AS user_id, asin, content,
    CASE WHEN table_name = 'review_product_metadata'
        THEN list_transform(names.names, lambda name: (name = content)::FLOAT)
        ELSE {_VECTOR_OR_ZEROS}
    END AS vector
FROM names, firsts LEFT JOIN text_vectors ON content = text_vectors.text"""

SERVE_BACKFILLED_REVIEWS = f"""
WITH {USABLE_PAIRS_CTE},
both_loads AS (
    SELECT shard_no, review_no, product_no, user_id, asin, price, false AS backfilled FROM kept
    UNION ALL
    SELECT b.shard_no, review_no, line_no, b.user_id, b.asin, {price("b.price")}, true
    FROM ({BACKFILL_UNMATCHED_REVIEWS}) b JOIN reviews USING (review_no)
    WHERE timestamp_ms IS NOT NULL AND b.asin IS NOT NULL AND {price("b.price")} IS NOT NULL),
offered AS (
    SELECT *, '' AS product_information, '' AS text, '' AS category,
        if(backfilled, {scaled("price", "whole_shard")}, {scaled("price", "own_load")}) AS std_price
    FROM both_loads
    WINDOW whole_shard AS (PARTITION BY shard_no), own_load AS (PARTITION BY shard_no, backfilled)),
{_SERVED_KEYS_CTE}
SELECT table_name, key_user AS user_id, asin, shard_no, backfilled,
    CASE WHEN table_name = 'review_product_metadata' THEN std_price END AS std_price
FROM firsts"""

REFRESH_PRODUCT_EMBEDDINGS = f"""
WITH {USABLE_PAIRS_CTE}, {_LATEST_CRAWL_CTE},
loaded AS (
    SELECT asin, parent_asin, product_information FROM kept WHERE length(asin) <= 15
    QUALIFY row_number() OVER (PARTITION BY asin {PAIR_ORDER_BY}) = 1),
served AS (
    SELECT asin, product_information AS first_text,
        if(line_no IS NULL, product_information, {clean_or_default("title", "no title")}) AS text
    FROM loaded LEFT JOIN latest USING (parent_asin)),
texts AS (SELECT DISTINCT text FROM served),
{TEXT_VECTORS_CTE}
SELECT asin, text AS product_information, text <> first_text AS refreshed,
    {_VECTOR_OR_ZEROS} AS product_embedding
FROM served LEFT JOIN text_vectors USING (text)"""
