"""Test tie-breaking and boundary conditions in the exact reports against hand-computed results."""

import datetime

import pytest

from larder import schemas
from larder.analytics import (
    market,
    products,
    relations,
    similarity,
    statistics,
    timelines,
    wording,
)
from larder.quality import loading, merging, raw_inputs
from tests.builders import DAY_MS, product, review, write_table
from tests.comparison import assert_same_rows

EPOCH = datetime.date(1970, 1, 1)


def day(epoch_day: int) -> datetime.date:
    return EPOCH + datetime.timedelta(epoch_day)


def to_epoch_ms(year: int, month: int) -> int:
    return (datetime.date(year, month, 1) - EPOCH).days * DAY_MS


def make_padded_vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (schemas.EMBEDDING_SIZE - len(values))]


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on default reviews and products, numbered from 1, with per-row overrides."""

    def run_query(query, reviews=(), listings=({},), **extra_tables: list[dict]):
        tables = {
            "reviews": [
                review(i, **overrides) for i, overrides in enumerate(reviews, start=1)
            ],
            "products": [
                product(i, **overrides) for i, overrides in enumerate(listings, start=1)
            ],
            **extra_tables,
        }
        for name, rows in tables.items():
            write_table(
                tmp_path, name, getattr(schemas, name.upper(), schemas.LINES), rows
            )
        return query(spark, str(tmp_path))

    return run_query


def test_rolling_window_includes_day_89_and_excludes_day_90(report):
    ratings_by_time = {101 * DAY_MS - 1: 1.0, 189 * DAY_MS: 3.0, 190 * DAY_MS: 5.0}
    reviews = [
        {"timestamp_ms": ms, "rating": rating} for ms, rating in ratings_by_time.items()
    ]
    assert_same_rows(
        report(timelines.rolling_product_rating, reviews),
        [
            ("P1", day(100), 1, 1, 1.0, 1, 1.0),
            ("P1", day(189), 1, 2, 2.0, 2, 2.0),
            ("P1", day(190), 1, 2, 4.0, 3, 3.0),
        ],
    )


def test_burst_requires_five_customers_and_over_five_times_baseline(report):
    counts = {
        "at the bar": {100: 28, 128: 5},
        "above": {100: 27, 128: 5},
        "forgotten": {100: 28, 129: 5},
        "too few": {128: 4},
    }
    reviews = [
        {"parent_asin": name, "timestamp_ms": epoch_day * DAY_MS, "user_id": f"U{user}"}
        for name, daily_counts in counts.items()
        for epoch_day, user_count in daily_counts.items()
        for user in [*range(user_count), 0]
    ]
    assert_same_rows(
        report(timelines.review_bursts, reviews).filter("day_count < 27"),
        [("above", day(128), 5, 27, 0, 5.0), ("forgotten", day(129), 5, 0, 0, 5.0)],
    )


def test_tied_prices_share_a_band_at_the_boundary(report):
    listings = [{"price": price} for price in ("1", "2", "2.0", "2", "9", "from 3")]
    reviews = [
        {"parent_asin": "P2", "rating": 2.0},
        {"parent_asin": "P4"},
        {"rating": 0.0},
    ]
    assert_same_rows(
        report(market.price_band_ratings, reviews, listings),
        [
            ("grocery", 1, 1, 1.0, 1.0, 0, None),
            ("grocery", 2, 3, 2.0, 2.0, 2, 3.5),
            ("grocery", 5, 1, 9.0, 9.0, 0, None),
        ],
    )


def test_trend_compares_only_with_previous_quarter(report):
    events = [
        ("B", to_epoch_ms(2020, 4) - 1),
        ("A", to_epoch_ms(2020, 1)),
        ("A", to_epoch_ms(2020, 4)),
    ]
    events.append(("B", to_epoch_ms(2020, 7)))
    reviews = [{"parent_asin": key, "timestamp_ms": ms} for key, ms in events]
    q1 = datetime.date(2020, 1, 1)
    q3 = datetime.date(2020, 7, 1)
    assert_same_rows(
        report(timelines.trending_products, reviews),
        [(q1, 1, "A", 1, 0, 1), (q1, 2, "B", 1, 0, 1), (q3, 1, "B", 1, 0, 1)],
    )


def test_late_arriving_review_moves_customer_to_earlier_cohort(report):
    january = to_epoch_ms(2021, 1)
    events = [("A", january), ("A", january), ("B", january - 1), ("A", january - 1)]
    reviews = [{"user_id": user, "timestamp_ms": ms} for user, ms in events]
    december = datetime.date(2020, 12, 1)
    expected = [(december, 0, 2, 2, 1.0), (december, 1, 1, 2, 0.5)]
    assert_same_rows(report(timelines.reviewer_cohort_retention, reviews), expected)


def test_year_over_year_growth_uses_twelve_month_lag(report):
    months = [
        (2020, 1, "P1"),
        (2020, 12, "P1"),
        *[(2021, 1, "P1")] * 3,
        (2021, 1, "P2"),
    ]
    reviews = [
        {"timestamp_ms": to_epoch_ms(y, m), "parent_asin": key} for y, m, key in months
    ]
    assert_same_rows(
        report(market.monthly_category_trends, reviews, [{}, {"main_category": None}]),
        [
            ("grocery", datetime.date(2020, 1, 1), 1, 5.0, 1.0, 0, None),
            ("grocery", datetime.date(2020, 12, 1), 1, 5.0, 1.0, 0, None),
            ("grocery", datetime.date(2021, 1, 1), 3, 5.0, 0.75, 1, 3.0),
            ("unspecified", datetime.date(2021, 1, 1), 1, 5.0, 0.25, 0, None),
        ],
    )


def test_repeat_store_customer_requires_two_distinct_products(report):
    reviews = [
        {"user_id": "A", "rating": 2.0},
        {"user_id": "A", "rating": 3.0, "verified_purchase": None},
        {"user_id": "B"},
        {"user_id": "B", "parent_asin": "P2"},
    ]
    result = report(market.store_scorecard, reviews, [{}, {"store": "CORNER  shop!"}])
    assert_same_rows(result, [("corner shop", 4, 2, 2, 1, 3.75, 0.25, 0.75)])


def test_category_path_is_truncated_at_first_null(report):
    listings = [
        {"categories": path} for path in (["Food", "Tea"], ["Food", None, "X"], [None])
    ]
    reviews = [{"user_id": "A"}, {"user_id": "A", "parent_asin": "P2", "rating": 2.0}]
    assert_same_rows(
        report(market.category_tree_totals, reviews, listings),
        [
            (1, "Food", 2, 2, 1, 3.5),
            (2, "Food > Tea", 1, 1, 1, 5.0),
            (1, "unspecified", 1, 0, 0, None),
        ],
    )


def test_dashboard_totals_count_distinct_customers_and_only_served_rows(report):
    unverified = {
        "user_id": "A",
        "asin": "A2",
        "verified_purchase": None,
        "rating": 0.0,
    }
    reviews = [
        {"user_id": "A", "rating": 4.0},
        {"user_id": "A", "rating": 1.0},
        unverified,
    ]
    result = report(market.rating_dashboard_totals, reviews)
    cells = [("1", 1, 1, 4.0), ("0", 1, 1, None), ("*", 2, 1, 4.0)]
    expected = [
        (c, y, *cell) for c in ("grocery", "*") for y in ("2020", "*") for cell in cells
    ]
    assert_same_rows(result, expected)


def test_helpful_reviews_deduplicate_customers_and_break_ties_by_earlier_review(report):
    votes = [("A", 9), ("A", 8), ("B", 3), ("C", 3), ("D", 3), ("E", 2**31)]
    reviews = [{"user_id": user, "helpful_vote": n, "rating": 4.0} for user, n in votes]
    result = report(
        products.most_helpful_reviews, [*reviews, {"helpful_vote": 1, "rating": 3.9}]
    )
    expected = [
        ("favorable", 1, 1),
        ("favorable", 2, 3),
        ("favorable", 3, 4),
        ("critical", 1, 7),
    ]
    assert_same_rows(result.select("side", "position", "review_no"), expected)


def test_top_products_use_bayesian_average_with_prior_weight_ten(report):
    reviews = [{"parent_asin": "P2"}, {}, {"parent_asin": "P3", "rating": 2.0}]
    result = report(products.top_products_per_category, reviews, [{}] * 4)
    expected = [(1, "P1", 45 / 11), (2, "P2", 45 / 11), (3, "P3", 42 / 11)]
    assert_same_rows(result.select("position", "parent_asin", "score"), expected)


def test_rating_summary_keeps_later_row_on_timestamp_tie(report):
    reviews = [{"user_id": "A", "parent_asin": "P2"}, {"user_id": "A", "rating": 2.9}]
    assert_same_rows(
        report(products.product_rating_summary, reviews, [{}, {"rating_number": 0}]),
        [
            ("P1", 1, 1, [0, 1, 0, 0, 0], 2.9, 4.5, 10, 0.1),
            ("P2", 0, 0, [0] * 5, None, 4.5, 0, None),
        ],
    )


def test_unbiased_customer_needs_no_bias_correction(report):
    reviews = [{"user_id": "A"}, {"user_id": "A", "parent_asin": "P2", "rating": 1.0}]
    expected = [("P1", 1, 5.0, 3 + 2 / 11), ("P2", 1, 1.0, 3 - 2 / 11)]
    assert_same_rows(report(products.debiased_product_ratings, reviews), expected)


def test_complaint_term_requires_five_low_rated_reviews(report):
    reviews = [{"text": "Stale stale box rare", "rating": 2.0}] * 4
    reviews += [{"text": "STALE box", "rating": 1.0}, {"text": "rare", "rating": 3.0}]
    reviews += [{"text": "box", "rating": 4.0}]
    expected = [("grocery", 1, "stale", 5, 0, 6.0), ("grocery", 2, "box", 5, 1, 3.0)]
    assert_same_rows(report(wording.complaint_terms, reviews), expected)


def test_product_families_link_transitively_through_shared_asins_only(report):
    edges = [("P3", "a"), ("P2", "a"), ("P2", "b"), ("P4", "b"), ("P1", "P2")]
    edges += [("P1", ""), ("P2", "")]
    result = report(
        relations.product_families, [{"parent_asin": p, "asin": a} for p, a in edges]
    )
    assert_same_rows(
        result, [("P1", "P1", 1, 1), *((f"P{i}", "P2", 3, 4) for i in (2, 3, 4))]
    )


def test_co_reviewed_products_require_two_distinct_customers(report):
    edges = [("A", 1), ("A", 2), ("B", 1), ("B", 2), ("C", 1), ("C", 3), ("C", 3)]
    reviews = [
        {"user_id": user, "parent_asin": f"P{product_no}"} for user, product_no in edges
    ]
    assert_same_rows(
        report(relations.co_reviewed_products, reviews, [{"bought_together": ["P2"]}]),
        [("P1", 1, "P2", 2, 2 / 3, True), ("P2", 1, "P1", 2, 2 / 3, False)],
    )


def test_mutually_linked_products_have_equal_bundle_rank(report):
    listings = [
        {"bought_together": ["P2", "P2", "P1", "unknown"]},
        {"bought_together": ["P1"]},
    ]
    expected = [("P1", 1, 1, 0.5), ("P2", 1, 1, 0.5)]
    assert_same_rows(report(relations.bundle_rank, [], listings), expected)


def test_constant_feature_has_null_correlation(report):
    reviews = [
        {"rating": float(rating), "helpful_vote": 10 - 2 * rating}
        for rating in (1, 2, 4)
    ]
    result = report(statistics.feature_correlations, [*reviews, {"helpful_vote": None}])
    assert_same_rows(
        result.filter("feature_b = 'rating'").drop("feature_b"),
        [("average_rating", 4, None), ("helpful_vote", 3, -1.0), ("price", 4, None)],
    )


@pytest.fixture
def replies() -> list[dict]:
    vectors = {"A1": (1, 0), "C": (3, 4), "B": (6, 8)}
    return [
        {
            "reply_no": i,
            "asin": asin,
            "status_code": 200,
            "embedding": make_padded_vector(*vector),
        }
        for i, (asin, vector) in enumerate(vectors.items())
    ]


def test_substitutes_break_similarity_ties_by_asin(report, replies):
    result = report(
        similarity.substitutes_for_bestsellers, [{}], encoder_replies=replies
    )
    assert_same_rows(result, [("A1", 1, "B", 0.6), ("A1", 2, "C", 0.6)])


def test_semantic_search_breaks_ties_by_review_no_and_ignores_unknown_words(report):
    vectors = {"coffee": make_padded_vector(1, 0), "tea": make_padded_vector(3, 4)}
    word_vectors = [
        {"word": word, "embedding": vector} for word, vector in vectors.items()
    ]
    reviews = [
        {"text": text} for text in ("Tea", "unheard", "tea TEA", "Coffee!", None)
    ]
    result = report(
        similarity.semantic_review_search, reviews, word_vectors=word_vectors
    )
    ranking = [(1, 4, "A1", 1.0), (2, 1, "A1", 0.6), (3, 3, "A1", 0.6)]
    assert_same_rows(result, [("stale bitter coffee", *row) for row in ranking])


def test_taste_vector_is_mean_embedding_of_distinct_liked_asins(report, replies):
    ratings = [("A1", 5.0), ("A1", 5.0), ("C", 4.0), ("B", 3.9), ("no vector", 5.0)]
    reviews = [
        {"user_id": "A", "asin": asin, "rating": rating} for asin, rating in ratings
    ]
    result = report(similarity.reviewer_taste_vectors, reviews, encoder_replies=replies)
    assert_same_rows(result, [("A", 3, 2, make_padded_vector(2.0, 2.0))])


def test_key_audit_flags_duplicate_misspelled_and_missing_product_keys(report):
    reviews = [{"parent_asin": key} for key in ("P1", "P3", " p3", " p3", "", None)]
    listings = [{}, {"parent_asin": "P1"}, {}, {"parent_asin": "p3"}]
    assert_same_rows(
        report(merging.audit_product_keys, reviews, listings),
        [
            ("P1", "repeated", 1, 2, None),
            (" p3", "misspelt", 2, 0, "P3"),
            ("", "missing", 1, 0, None),
        ],
    )


def test_shard_row_counts_reconcile(report):
    reviews = [
        {},
        {"user_id": "U1"},
        {"parent_asin": None},
        {"shard_no": 2, "parent_asin": "?"},
    ]
    listings = [{}, {"parent_asin": "P1", "price": ""}]
    result = report(merging.reconcile_shard_counts, reviews, listings)
    assert_same_rows(result, [(1, 3, 1, 0, 2, 4, 2, 1), (2, 1, 0, 1, 0, 0, 0, 0)])


def test_null_profile_treats_nan_as_null_and_whitespace_as_non_empty(report):
    reviews = [{"rating": float("nan"), "text": " "}, {"rating": None, "text": ""}]
    profile = report(merging.null_cell_profile, reviews)
    result = profile.filter("column_name IN ('rating', 'text', '*')")
    assert_same_rows(
        result, [(1, "rating", 2, 2, 0), (1, "text", 2, 0, 1), (1, "*", 36, 10, 1)]
    )


def test_identical_normalized_texts_conflict_only_across_shards(report):
    reviews = [
        {},
        {"user_id": "U1", "text": "GOOD coffee"},
        {},
        {"shard_no": 2, "user_id": "U3"},
    ]
    assert_same_rows(
        report(loading.serving_key_conflicts, reviews),
        [
            ("product_embeddings", "", "A1", 2, 2, 1, 1),
            ("review_embeddings", "U3", "A1", 2, 2, 1, 1),
        ],
    )


def test_shard_categories_must_exactly_match_declared_categories(report):
    names = [*(name.replace("_", " & ") for name in schemas.SERVED_CATEGORIES), "4711"]
    reviews = [
        {"shard_no": s, "parent_asin": f"P{s + i}"} for s in (1, 2) for i in range(17)
    ]
    result = report(
        loading.check_shard_categories, reviews, [{"main_category": n} for n in names]
    )
    assert_same_rows(
        result, [(1, 17, [], [], 0, True), (2, 17, ["all_beauty"], [""], 1, False)]
    )


def test_scaler_drift_weights_products_by_review_count(report):
    reviews = [{}, {"parent_asin": "P2"}, *[{"shard_no": 2, "parent_asin": "P3"}] * 6]
    result = report(
        loading.scaler_drift_by_shard, reviews, [{"price": p} for p in "153"]
    )
    assert_same_rows(
        result,
        [
            (1, "price", 2, 3.0, 2.0, 3.0, 1.0, 2.0),
            (2, "price", 6, 3.0, 0.0, 3.0, 1.0, 0.0),
            (1, "rating_number", 2, 10.0, 0.0, 10.0, 0.0, None),
            (2, "rating_number", 6, 10.0, 0.0, 10.0, 0.0, None),
        ],
    )


def test_mixed_and_all_null_fields_are_inferred_as_strings(report):
    texts = ['{"a": 1, "b": null, "A": true}', '{"a": "1"}', "{}", "[]"]
    lines = [{"line_no": i, "line": text} for i, text in enumerate(texts)]
    assert_same_rows(
        report(raw_inputs.infer_json_schema, review_lines=lines, product_lines=[]).drop(
            "source"
        ),
        [
            ("a", "string", 1, 0, 0, 1, 1, 0, 0),
            ("b", "string", 2, 1, 0, 0, 0, 0, 0),
            ("A", "boolean", 2, 0, 1, 0, 0, 0, 0),
        ],
    )
