"""Tests that approximate reports stay within their error bounds."""

import itertools
import shutil
from collections import Counter

import numpy as np
import pytest

from larder.analytics.similarity import approx_similar_products
from larder.analytics.statistics import (
    PERCENTILES,
    approx_distinct_reviewers,
    approx_feature_quantiles,
)
from larder.analytics.wording import approx_frequent_phrases
from larder.sql_fragments import CATALOG_CTE, DATED_REVIEWS_CTE, USABLE_PAIRS_CTE
from tests import brute_force
from tests.builders import read_table
from tests.comparison import rows_of, run_sql

EXACT_DISTINCT_COUNTS = f"""
WITH {CATALOG_CTE}, {DATED_REVIEWS_CTE}
SELECT coalesce(category, '*') AS label, coalesce(year(review_date)::VARCHAR, '*') AS year,
    count(*) AS review_count, count(DISTINCT user_id) AS users, count(DISTINCT asin) AS articles
FROM dated JOIN catalog USING (parent_asin) GROUP BY CUBE (category, year(review_date))"""

FEATURE_VALUES = f"""
WITH {USABLE_PAIRS_CTE}
SELECT year, price, rating_number, kept.helpful_vote, length(reviews.text) AS text_length
FROM kept JOIN reviews USING (review_no)"""


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = approx_distinct_reviewers(spark, data_dir).collect()
    estimates = {(row.category, row.year): row for row in rows}
    exact_rows = run_sql(EXACT_DISTINCT_COUNTS, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact_row in exact_rows:
        row = estimates[exact_row["label"], exact_row["year"]]
        assert row.review_count == exact_row["review_count"]
        expected = pytest.approx(
            (exact_row["users"], exact_row["articles"]), rel=0.05, abs=2
        )
        assert (row.reviewers, row.articles) == expected


def test_duplicate_review_file_does_not_change_distinct_counts(
    spark, large_sample_dir, tmp_path
):
    shutil.copy(f"{large_sample_dir}/products.parquet", tmp_path)
    (tmp_path / "reviews.parquet").mkdir()
    for name in ("first.parquet", "second.parquet"):
        shutil.copy(
            f"{large_sample_dir}/reviews.parquet", tmp_path / "reviews.parquet" / name
        )
    baseline_df, duplicated_df = (
        approx_distinct_reviewers(spark, str(d)) for d in (large_sample_dir, tmp_path)
    )
    assert rows_of(baseline_df.drop("review_count")) == rows_of(
        duplicated_df.drop("review_count")
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    feature_values = (
        run_sql(FEATURE_VALUES, data_dir)
        .to_pandas()
        .melt("year", var_name="feature")
        .dropna()
    )
    groups = feature_values.groupby(["year", "feature"])["value"]
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups * len(PERCENTILES)
    for row in estimates:
        values = groups.get_group((row.year, row.feature)).to_numpy()
        assert row.value_count == len(values)
        assert row.estimate in values
        assert 100 * (values < row.estimate).mean() <= row.percent + 0.5
        assert 100 * (values <= row.estimate).mean() >= row.percent - 0.5


def test_reports_all_frequent_phrases_and_excludes_rare_phrases(spark, data_dir):
    estimates = approx_frequent_phrases(spark, data_dir).collect()
    reviews = read_table(data_dir, "reviews")
    for side, min_rating in (("low", 1), ("high", 4)):
        exact_counts = Counter(
            " ".join(bigram)
            for review in reviews
            if min_rating <= (review["rating"] or 0) <= min_rating + 1
            for bigram in itertools.pairwise(
                brute_force.cleaned(review["text"] or "").split()
            )
        )
        total, reported = exact_counts.total(), {
            row.phrase: row for row in estimates if row.side == side
        }
        assert {
            phrase for phrase in exact_counts if exact_counts[phrase] >= 0.002 * total
        } <= set(reported)
        for phrase, row in reported.items():
            assert row.total_phrases == total
            assert exact_counts[phrase] >= 0.001 * total
            assert abs(row.occurrences - exact_counts[phrase]) <= 0.0005 * total


def test_similar_products_meet_recall_threshold(spark, data_dir):
    vectors = brute_force.article_vectors(data_dir)
    index_by_asin = {asin: index for index, asin in enumerate(vectors)}
    unit_vectors = np.stack(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)

    actual = approx_similar_products(spark, data_dir).toPandas()
    query_idx = actual.asin.map(index_by_asin)
    neighbor_idx = actual.other_asin.map(index_by_asin)
    np.testing.assert_allclose(actual.similarity, similarities[query_idx, neighbor_idx])
    assert (
        actual.similarity >= np.sort(similarities)[query_idx, -5] - 1e-6
    ).mean() >= 0.85
    ranked = actual.sort_values(
        ["asin", "similarity", "other_asin"], ascending=[True, False, True]
    )
    assert list(ranked.position) == [1, 2, 3, 4, 5] * len(vectors)
