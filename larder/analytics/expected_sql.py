"""DuckDB reference queries that give tests the expected results of the non-approximate reports."""

from larder.sql_fragments import (
    CATALOG_CTE,
    DATED_REVIEWS_CTE,
    PAIR_ORDER_BY,
    USABLE_PAIRS_CTE,
    TEXT_VECTORS_CTE,
    VECTORS_CTE,
    clean,
    price,
)

_RATED = "rated AS (SELECT * EXCLUDE (title, images) FROM reviews WHERE rating BETWEEN 1 AND 5)"


def _row_number_sql(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INTEGER AS position"


MONTHLY_CATEGORY_TRENDS = f"""
WITH {CATALOG_CTE}, {DATED_REVIEWS_CTE},
monthly AS (
    SELECT category, month_start, count(*) AS review_count, avg(rating) AS mean_rating
    FROM dated JOIN catalog USING (parent_asin) WHERE rating BETWEEN 1 AND 5 GROUP BY ALL)
SELECT own.*,
    own.review_count / sum(own.review_count) OVER (PARTITION BY own.month_start) AS month_share,
    coalesce(ago.review_count, 0) AS year_ago_count, own.review_count / ago.review_count AS growth
FROM monthly own LEFT JOIN monthly ago
    ON own.category = ago.category AND own.month_start = ago.month_start + INTERVAL 1 YEAR"""

RATING_DASHBOARD_TOTALS = f"""
WITH {USABLE_PAIRS_CTE},
served AS (
    SELECT category AS c, year::VARCHAR AS y, verified_purchase::VARCHAR AS v, user_id, rating
    FROM kept WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, asin {PAIR_ORDER_BY}) = 1)
SELECT coalesce(c, '*') AS category, coalesce(y, '*') AS year, coalesce(v, '*') AS verified,
    count(*) AS review_count, count(DISTINCT user_id) AS reviewers,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM served GROUP BY CUBE (c, y, v) HAVING count(*) > 0"""

STORE_SCORECARD = f"""
WITH {CATALOG_CTE}, {_RATED},
visits AS (
    SELECT *, count(DISTINCT parent_asin) OVER (PARTITION BY store, user_id) AS own_products
    FROM rated JOIN catalog USING (parent_asin))
SELECT store, count(*) AS review_count, count(DISTINCT parent_asin) AS product_count,
    count(DISTINCT user_id) AS reviewers,
    count(DISTINCT user_id) FILTER (own_products > 1) AS returning_reviewers,
    avg(rating) AS mean_rating, avg((rating <= 2)::DOUBLE) AS negative_share,
    avg((verified_purchase IS TRUE)::DOUBLE) AS verified_share
FROM visits GROUP BY store"""

PRICE_BAND_RATINGS = f"""
WITH {CATALOG_CTE}, {_RATED},
priced AS (SELECT parent_asin, category, {price("price")} AS amount FROM catalog),
banded AS (
    SELECT *, 1 + 5 * (rank() OVER (PARTITION BY category ORDER BY amount) - 1)
        // count(*) OVER (PARTITION BY category) AS fifth
    FROM priced WHERE amount IS NOT NULL)
SELECT category, fifth::INTEGER AS band, count(DISTINCT parent_asin) AS product_count,
    min(amount) AS min_price, max(amount) AS max_price, count(rating) AS review_count,
    avg(rating) AS mean_rating
FROM banded LEFT JOIN rated USING (parent_asin) GROUP BY ALL"""

CATEGORY_TREE_TOTALS = f"""
WITH {CATALOG_CTE}, {_RATED},
trails AS (
    SELECT parent_asin,
        list_filter(categories, lambda name, i: list_count(categories[:i]) = i) AS trail
    FROM catalog),
paths AS (SELECT parent_asin, if(len(trail) > 0, trail, ['unspecified']) AS trail FROM trails),
nodes AS (SELECT *, unnest(generate_series(1, len(trail))) AS steps FROM paths)
SELECT steps::INTEGER AS depth, array_to_string(trail[:steps], ' > ') AS path,
    count(DISTINCT parent_asin) AS product_count, count(rating) AS review_count,
    count(DISTINCT user_id) AS reviewers, avg(rating) AS mean_rating
FROM nodes LEFT JOIN rated USING (parent_asin) GROUP BY ALL"""

PRODUCT_RATING_SUMMARY = f"""
WITH {CATALOG_CTE}, {_RATED},
latest AS (
    SELECT * FROM rated WHERE user_id IS NOT NULL AND asin IS NOT NULL AND timestamp_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, asin
        ORDER BY timestamp_ms DESC, review_no DESC) = 1)
SELECT parent_asin, count(rating) AS review_count, count(DISTINCT asin) AS variants,
    [{", ".join(f"count(*) FILTER (floor(rating) = {star})" for star in range(1, 6))}]
        AS star_counts,
    avg(rating) AS mean_rating, average_rating, rating_number,
    CASE WHEN rating_number > 0 THEN count(rating) / rating_number END AS coverage
FROM catalog LEFT JOIN latest USING (parent_asin)
GROUP BY parent_asin, average_rating, rating_number"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {CATALOG_CTE}, {_RATED},
placed AS (
    SELECT *, avg(rating) OVER (PARTITION BY category) AS usual
    FROM rated JOIN catalog USING (parent_asin)),
scored AS (
    SELECT category, parent_asin, title, count(*) AS review_count,
        (sum(rating) + 10 * min(usual)) / (count(*) + 10) AS score
    FROM placed GROUP BY ALL)
SELECT category, {_row_number_sql("category", "round(score, 9) DESC, parent_asin")},
    parent_asin, title, review_count, score
FROM scored QUALIFY position <= 10"""

MOST_HELPFUL_REVIEWS = f"""
WITH {_RATED},
competing AS (
    SELECT *, if(rating >= 4, 'favorable', 'critical') AS side FROM rated
    WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL AND helpful_vote BETWEEN 1 AND 2147483647
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin, side, user_id ORDER BY helpful_vote DESC, review_no) = 1)
SELECT parent_asin, side, {_row_number_sql("parent_asin, side", "helpful_vote DESC, review_no")},
    review_no, user_id, rating, helpful_vote, text
FROM competing QUALIFY position <= 3"""

_DEBIAS_ITERATION_CTES = ",".join(
    f"""
product_effects_{step} AS MATERIALIZED (
    SELECT parent_asin, sum(rating - mean - effect) / (count(*) + 10) AS effect
    FROM counted JOIN user_effects_{step - 1} USING (user_id) GROUP BY parent_asin),
user_effects_{step} AS MATERIALIZED (
    SELECT user_id, sum(rating - mean - effect) / (count(*) + 5) AS effect
    FROM counted JOIN product_effects_{step} USING (parent_asin) GROUP BY user_id)"""
    for step in range(1, 11)
)

DEBIASED_PRODUCT_RATINGS = f"""
WITH {_RATED},
counted AS (
    SELECT *, avg(rating) OVER () AS mean
    FROM (SELECT user_id, parent_asin, arg_max(rating, review_no) AS rating FROM rated
          WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL GROUP BY ALL)),
user_effects_0 AS (SELECT DISTINCT user_id, 0 AS effect FROM counted),{_DEBIAS_ITERATION_CTES}
SELECT parent_asin, count(*) AS rating_count, avg(rating) AS mean_rating,
    min(mean + effect) AS adjusted_rating
FROM counted JOIN product_effects_10 USING (parent_asin) GROUP BY parent_asin"""

TRENDING_PRODUCTS = f"""
WITH {DATED_REVIEWS_CTE},
quarterly AS (
    SELECT parent_asin, date_trunc('quarter', review_date)::DATE AS quarter_start,
        count(DISTINCT user_id) AS reviewers
    FROM dated WHERE parent_asin IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT own.*, coalesce(ago.reviewers, 0) AS previous_reviewers,
        own.reviewers - coalesce(ago.reviewers, 0) AS gain
    FROM quarterly own LEFT JOIN quarterly ago ON own.parent_asin = ago.parent_asin
        AND own.quarter_start = ago.quarter_start + INTERVAL 3 MONTH)
SELECT quarter_start, {_row_number_sql("quarter_start", "gain DESC, parent_asin")},
    parent_asin, reviewers, previous_reviewers, gain
FROM compared WHERE gain > 0 QUALIFY position <= 20"""

ROLLING_PRODUCT_RATING = f"""
WITH {DATED_REVIEWS_CTE}
SELECT parent_asin, review_date, count(*) OVER (PARTITION BY parent_asin, review_date) AS day_count,
    count(*) OVER recent AS recent_count, avg(rating) OVER recent AS recent_rating,
    count(*) OVER lifetime AS lifetime_count, avg(rating) OVER lifetime AS lifetime_rating
FROM dated WHERE parent_asin IS NOT NULL AND rating BETWEEN 1 AND 5
WINDOW lifetime AS (PARTITION BY parent_asin ORDER BY review_date),
    recent AS (PARTITION BY parent_asin ORDER BY review_date RANGE INTERVAL 89 DAY PRECEDING)
QUALIFY row_number() OVER (PARTITION BY parent_asin, review_date) = 1"""

REVIEW_BURSTS = f"""
WITH {DATED_REVIEWS_CTE},
counted AS (
    SELECT * FROM dated WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_asin, review_date, user_id
        ORDER BY review_no) = 1),
daily AS (
    SELECT parent_asin, review_date, count(*) AS day_count,
        (SELECT count(*) FROM counted earlier WHERE earlier.parent_asin = own.parent_asin
            AND earlier.review_date BETWEEN own.review_date - 28 AND own.review_date - 1)
                AS prior_count,
        count(*) FILTER (verified_purchase IS NOT TRUE) AS unverified_count,
        avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
    FROM counted own GROUP BY parent_asin, review_date HAVING count(*) >= 5)
SELECT * FROM daily WHERE 28 * day_count > 5 * prior_count"""

REVIEWER_COHORT_RETENTION = f"""
WITH {DATED_REVIEWS_CTE},
members AS (
    SELECT user_id, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_reviewers, cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention
FROM dated JOIN members USING (user_id) GROUP BY cohort_month, months_since, cohort_size"""

COMPLAINT_TERMS = f"""
WITH {CATALOG_CTE},
used AS (
    SELECT DISTINCT review_no, category, rating, unnest(string_split({clean("text")}, ' ')) AS word
    FROM reviews JOIN catalog USING (parent_asin)),
scored AS (
    SELECT category, word, count(*) FILTER (rating BETWEEN 1 AND 2) AS low_reviews,
        count(*) FILTER (rating BETWEEN 4 AND 5) AS high_reviews,
        (low_reviews + 1) / (high_reviews + 1) AS score
    FROM used WHERE word <> '' GROUP BY category, word)
SELECT category, {_row_number_sql("category", "score DESC, word")}, word, low_reviews, high_reviews, score
FROM scored WHERE low_reviews >= 5 QUALIFY position <= 20"""

FEATURE_CORRELATIONS = f"""
WITH {USABLE_PAIRS_CTE},
features AS (
    SELECT unnest(['average_rating', 'helpful_vote', 'price', 'rating', 'rating_number',
        'verified_purchase']) AS feature, unnest(generate_series(1, 6)) AS place),
observed AS (
    SELECT [average_rating, try_cast(helpful_vote AS INTEGER), price, rating, rating_number,
        verified_purchase]::DOUBLE[] AS amounts
    FROM kept),
couples AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        amounts[a.place] AS x, amounts[b.place] AS y
    FROM features a JOIN features b ON a.feature < b.feature
    LEFT JOIN observed ON isfinite(amounts[a.place]) AND isfinite(amounts[b.place]))
SELECT feature_a, feature_b, count(x) AS row_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM couples GROUP BY ALL"""

PRODUCT_FAMILIES = """
WITH RECURSIVE used AS (
    SELECT asin, parent_asin, count(*) AS seen FROM reviews
    WHERE asin <> '' AND parent_asin <> '' GROUP BY ALL),
links AS (
    SELECT DISTINCT a.parent_asin AS one, b.parent_asin AS other
    FROM used a JOIN used b USING (asin)),
reach AS (
    SELECT one, other FROM links
    UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one),
members AS (SELECT one AS parent_asin, min(other) AS family_id FROM reach GROUP BY one)
SELECT parent_asin, family_id, count(*) OVER kin AS family_size,
    (sum(sum(seen)) OVER kin)::BIGINT AS family_reviews
FROM members JOIN used USING (parent_asin) GROUP BY parent_asin, family_id
WINDOW kin AS (PARTITION BY family_id)"""

_RANK_ITERATION_CTES = ",".join(f"""
scores_{step} AS MATERIALIZED (
    SELECT parent_asin, in_degree, out_degree,
        0.15 / count(*) OVER () + 0.85 * (coalesce(inflow, 0)
            + sum(if(out_degree = 0, score, 0)) OVER () / count(*) OVER ()) AS score
    FROM scores_{step - 1} LEFT JOIN (
        SELECT partner AS parent_asin, sum(score / out_degree) AS inflow
        FROM edges JOIN scores_{step - 1} USING (parent_asin) GROUP BY partner)
            USING (parent_asin))""" for step in range(1, 21))

BUNDLE_RANK = f"""
WITH nodes AS (SELECT DISTINCT parent_asin FROM products WHERE parent_asin IS NOT NULL),
edges AS (
    SELECT DISTINCT * FROM (SELECT parent_asin, unnest(bought_together) AS partner FROM products)
    WHERE partner <> parent_asin AND partner IN (FROM nodes)),
scores_0 AS MATERIALIZED (
    SELECT parent_asin,
        (SELECT count(*) FROM edges WHERE edges.partner = nodes.parent_asin) AS in_degree,
        (SELECT count(*) FROM edges WHERE edges.parent_asin = nodes.parent_asin) AS out_degree,
        1 / count(*) OVER () AS score
    FROM nodes),{_RANK_ITERATION_CTES}
SELECT * FROM scores_20"""

CO_REVIEWED_PRODUCTS = f"""
WITH seen AS (
    SELECT user_id, parent_asin, count(*) OVER (PARTITION BY parent_asin) AS audience
    FROM reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
    GROUP BY user_id, parent_asin),
together AS (
    SELECT a.parent_asin, b.parent_asin AS other_parent_asin, count(*) AS shared_reviewers,
        count(*) / (min(a.audience + b.audience) - count(*)) AS jaccard
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.parent_asin <> b.parent_asin
    GROUP BY ALL HAVING count(*) >= 2)
SELECT parent_asin, {_row_number_sql("parent_asin", "shared_reviewers DESC, other_parent_asin")},
    other_parent_asin, shared_reviewers, jaccard,
    EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = together.parent_asin
        AND list_contains(bought_together, other_parent_asin)) AS already_bundled
FROM together QUALIFY position <= 10"""

SEMANTIC_REVIEW_SEARCH = f"""
WITH phrases AS (
    SELECT unnest(['stale bitter coffee', 'leaky crushed box', 'delicious chocolate gift'])
        AS text),
written AS (SELECT review_no, asin, {clean("text")} AS text FROM reviews),
texts AS (SELECT text FROM phrases UNION SELECT text FROM written),
{TEXT_VECTORS_CTE},
compared AS (
    SELECT asked.text AS phrase, review_no, asin,
        list_dot_product(asked.vector, own.vector) AS similarity
    FROM (FROM phrases JOIN text_vectors USING (text)) asked,
        (FROM written JOIN text_vectors USING (text)) own)
SELECT phrase, {_row_number_sql("phrase", "round(similarity, 6) DESC, review_no")},
    review_no, asin, similarity
FROM compared QUALIFY position <= 20"""

SUBSTITUTES_FOR_BESTSELLERS = f"""
WITH {VECTORS_CTE},
bestsellers AS (
    SELECT * FROM vectors
    JOIN (SELECT asin, count(*) AS demand FROM reviews GROUP BY asin) USING (asin)
    ORDER BY demand DESC, asin LIMIT 20),
compared AS (
    SELECT own.asin, other.asin AS other_asin,
        list_cosine_similarity(own.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS similarity
    FROM bestsellers own JOIN vectors other ON own.asin <> other.asin)
SELECT asin, {_row_number_sql("asin", "round(similarity, 6) DESC, other_asin")}, other_asin, similarity
FROM compared QUALIFY position <= 10"""

REVIEWER_TASTE_VECTORS = f"""
WITH {VECTORS_CTE},
likes AS (
    SELECT user_id, asin, count(*) OVER (PARTITION BY user_id) AS liked_articles FROM reviews
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND rating BETWEEN 4 AND 5
    GROUP BY user_id, asin),
means AS (
    SELECT user_id, liked_articles, place, count(*) AS embedded_articles, avg(component) AS mean
    FROM likes JOIN (SELECT asin, unnest(embedding)::DOUBLE AS component,
        unnest(range(384)) AS place
                     FROM vectors) USING (asin)
    GROUP BY ALL)
SELECT user_id, liked_articles, embedded_articles, list(mean ORDER BY place) AS taste
FROM means GROUP BY ALL"""
