"""Shared SQL fragments for the DuckDB reference queries that tests compare Spark results against.

Each package's `expected_sql` module defines its expected results independently of the Spark code,
favouring simple SQL over scalability.
"""

_WHITE_SPACE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"


def clean(expr: str) -> str:
    letters_and_space = (
        f"regexp_replace(lower({expr}), '[^a-z{_WHITE_SPACE}]', '', 'g')"
    )
    return f"trim(regexp_replace({letters_and_space}, '[{_WHITE_SPACE}]+', ' ', 'g'))"


def clean_or_default(column: str, default: str) -> str:
    return f"coalesce({clean(column)}, '{default}')"


def price(expr: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    number = f"try_cast({expr} AS DOUBLE)"
    is_decimal = f"regexp_full_match({expr}, '{decimal_pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def scaled(column: str, window: str) -> str:
    """Return SQL that standardises a column (z-score) over a named window."""
    return f"""CASE
        WHEN min({column}) OVER {window} = max({column}) OVER {window} THEN 0 * {column}
        ELSE ({column} - avg({column}) OVER {window}) / stddev_pop({column}) OVER {window}
    END::DOUBLE"""


def json_lines(table: str) -> str:
    """Return a subquery that adds `doc`: the parsed `line` if it is strict JSON, otherwise null.

    DuckDB also accepts trailing commas, NaN and infinity, so these are explicitly rejected when
    they appear outside string literals.
    """
    outside_strings = r"""regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, ',\s*[\]}}]|(?i:nan|inf)')"
    return f"""(
        SELECT *, (CASE WHEN json_valid(line) AND NOT {is_nonstandard} THEN line END)::JSON AS doc
        FROM {table})"""


def json_field(key: str, sql_type: str, doc: str = "doc") -> str:
    """Return SQL that extracts a JSON field, or null if its type does not match `sql_type`."""
    compatible_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    path = f"""'$."{key}"'"""
    value = f"try_cast(json_extract_string({doc}, {path}) AS {sql_type})"
    return (
        f"CASE WHEN json_type({doc}, {path}) IN ({compatible_types}) THEN {value} END"
    )


# Common table expressions (CTEs) shared by the reference queries.

PAIRS_CTE = """pairs AS (
    SELECT r.* EXCLUDE (title, images), p.* EXCLUDE (parent_asin, images, videos, details)
    FROM reviews r JOIN products p ON r.parent_asin = p.parent_asin)"""

USABLE_PAIRS_CTE = f"""{PAIRS_CTE},
kept AS (
    SELECT * EXCLUDE (price, store, text, verified_purchase),
        {price("price")} AS price,
        {clean_or_default("store", "unknown store")} AS store,
        {clean_or_default("text", "no comment")} AS text,
        {clean_or_default("title", "no title")} AS product_information,
        {clean_or_default("main_category", "unspecified")} AS category,
        year(epoch_ms(timestamp_ms // 1000 * 1000))::INTEGER AS year,
        month(epoch_ms(timestamp_ms // 1000 * 1000))::INTEGER AS month,
        (verified_purchase IS TRUE)::INTEGER AS verified_purchase
    FROM pairs
    WHERE timestamp_ms IS NOT NULL AND asin IS NOT NULL AND {price("pairs.price")} IS NOT NULL)"""

PAIR_ORDER_BY = "ORDER BY shard_no, review_no, product_no"

CATALOG_CTE = f"""catalog AS (
    SELECT * EXCLUDE (store),
        {clean_or_default("store", "unknown store")} AS store,
        {clean_or_default("main_category", "unspecified")} AS category
    FROM products
    WHERE parent_asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY product_no) = 1)"""

DATED_REVIEWS_CTE = """dated AS (
    SELECT *, epoch_ms(timestamp_ms)::DATE AS review_date,
        date_trunc('month', epoch_ms(timestamp_ms))::DATE AS month_start
    FROM reviews WHERE timestamp_ms > 0)"""

REPLIES_CTE = """replies AS (
    SELECT *, CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
        WHEN len(embedding) IS DISTINCT FROM 384 THEN 'wrong_size'
        WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 384 THEN 'not_finite'
        WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'all_zero'
    END AS fault
    FROM encoder_replies
    QUALIFY row_number() OVER (PARTITION BY reply_no) = 1)"""

VECTORS_CTE = f"""{REPLIES_CTE},
vectors AS (
    SELECT asin, reply_no, embedding FROM replies WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY reply_no DESC) = 1)"""

# Requires a preceding `texts` CTE with distinct cleaned values in its `text` column.
TEXT_VECTORS_CTE = """numbered AS MATERIALIZED (
    SELECT text, row_number() OVER () AS text_no FROM texts),
components AS MATERIALIZED (
    SELECT word, unnest(embedding)::DOUBLE AS component, unnest(range(384)) AS place
    FROM word_vectors),
word_sums AS (
    SELECT text_no, place, sum(component) AS total
    FROM (SELECT text_no, unnest(string_split(text, ' ')) AS word FROM numbered)
    JOIN components USING (word)
    GROUP BY ALL),
text_sums AS (
    SELECT text_no, list(total ORDER BY place) AS totals, sqrt(sum(total * total)) AS magnitude
    FROM word_sums GROUP BY text_no),
text_vectors AS MATERIALIZED (
    SELECT text, list_transform(totals, lambda x: x / magnitude) AS vector
    FROM text_sums JOIN numbered USING (text_no) WHERE magnitude > 0)"""
