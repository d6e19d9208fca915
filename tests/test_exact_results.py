"""Tests that every query with an exact result matches its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from larder.analytics import (
    market,
    products,
    relations,
    similarity,
    statistics,
    timelines,
    wording,
)
from larder.analytics import expected_sql as analytics_sql
from larder.ml import expected_sql as ml_sql
from larder.ml import history
from larder.plans import (
    backfill,
    embeddings,
    end_to_end,
    extract,
    features,
    ingest,
    parse,
    publish,
    recovery,
    refresh,
    split,
    transform,
    upserts,
)
from larder.plans import expected_sql as plans_sql
from larder.quality import loading, merging, raw_inputs
from larder.quality import expected_sql as quality_sql
from larder.streaming import (
    daily_counts,
    line_ingestion,
    running_scaler,
    scheduled,
    sessions,
    store_ratings,
)
from larder.streaming import expected_sql as streaming_sql
from tests.comparison import assert_matches_sql

EXPECTED_SQL = {
    split.split_review_dump: plans_sql.SPLIT_REVIEW_DUMP,
    ingest.ingest_landing_folder: plans_sql.INGEST_LANDING_FOLDER,
    ingest.plan_pending_shards: plans_sql.PLAN_PENDING_SHARDS,
    parse.read_review_json: plans_sql.READ_REVIEW_JSON,
    parse.read_product_json: plans_sql.READ_PRODUCT_JSON,
    extract.merge_reviews_with_products: plans_sql.MERGE_REVIEWS_WITH_PRODUCTS,
    transform.transform_shards: plans_sql.TRANSFORM_SHARDS,
    transform.transform_shard_report: plans_sql.TRANSFORM_SHARD_REPORT,
    transform.cleaned_product_table: plans_sql.CLEANED_PRODUCT_TABLE,
    transform.cleaned_review_table: plans_sql.CLEANED_REVIEW_TABLE,
    transform.cleaned_feature_table: plans_sql.CLEANED_FEATURE_TABLE,
    recovery.resume_failed_load: plans_sql.RESUME_FAILED_LOAD,
    end_to_end.etl_end_to_end: plans_sql.ETL_END_TO_END,
    end_to_end.etl_through_shard_files: plans_sql.ETL_END_TO_END,
    backfill.backfill_unmatched_reviews: plans_sql.BACKFILL_UNMATCHED_REVIEWS,
    backfill.serve_backfilled_reviews: plans_sql.SERVE_BACKFILLED_REVIEWS,
    refresh.refresh_product_embeddings: plans_sql.REFRESH_PRODUCT_EMBEDDINGS,
    upserts.upsert_latest_reviews: plans_sql.UPSERT_LATEST_REVIEWS,
    upserts.upsert_product_catalog: plans_sql.UPSERT_PRODUCT_CATALOG,
    publish.load_database_table: plans_sql.LOAD_DATABASE_TABLE,
    features.features_global_scale: plans_sql.FEATURES_GLOBAL_SCALE,
    features.features_frozen_fit: plans_sql.FEATURES_FROZEN_FIT,
    features.one_hot_fitted_per_shard: plans_sql.ONE_HOT_FITTED_PER_SHARD,
    features.product_text_with_fallback: plans_sql.PRODUCT_TEXT_WITH_FALLBACK,
    embeddings.load_encoder_replies: plans_sql.LOAD_ENCODER_REPLIES,
    embeddings.embedding_request_chunks: plans_sql.EMBEDDING_REQUEST_CHUNKS,
    daily_counts.stream_daily_counts_with_late_rows: (
        streaming_sql.STREAM_DAILY_COUNTS_WITH_LATE_ROWS
    ),
    line_ingestion.stream_ingest_review_lines: streaming_sql.STREAM_INGEST_REVIEW_LINES,
    running_scaler.stream_running_scaler: streaming_sql.STREAM_RUNNING_SCALER,
    scheduled.scheduled_transform_load: streaming_sql.SCHEDULED_TRANSFORM_LOAD,
    sessions.stream_reviewer_sessions: streaming_sql.STREAM_REVIEWER_SESSIONS,
    store_ratings.stream_monthly_store_ratings: streaming_sql.STREAM_MONTHLY_STORE_RATINGS,
    loading.quarantine_unusable_rows: quality_sql.QUARANTINE_UNUSABLE_ROWS,
    loading.serving_key_conflicts: quality_sql.SERVING_KEY_CONFLICTS,
    loading.check_shard_categories: quality_sql.CHECK_SHARD_CATEGORIES,
    loading.scaler_drift_by_shard: quality_sql.SCALER_DRIFT_BY_SHARD,
    merging.reconcile_shard_counts: quality_sql.RECONCILE_SHARD_COUNTS,
    merging.audit_product_keys: quality_sql.AUDIT_PRODUCT_KEYS,
    merging.null_cell_profile: quality_sql.NULL_CELL_PROFILE,
    raw_inputs.infer_json_schema: quality_sql.INFER_JSON_SCHEMA,
    market.monthly_category_trends: analytics_sql.MONTHLY_CATEGORY_TRENDS,
    market.rating_dashboard_totals: analytics_sql.RATING_DASHBOARD_TOTALS,
    market.store_scorecard: analytics_sql.STORE_SCORECARD,
    market.price_band_ratings: analytics_sql.PRICE_BAND_RATINGS,
    market.category_tree_totals: analytics_sql.CATEGORY_TREE_TOTALS,
    products.product_rating_summary: analytics_sql.PRODUCT_RATING_SUMMARY,
    products.top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    products.most_helpful_reviews: analytics_sql.MOST_HELPFUL_REVIEWS,
    products.debiased_product_ratings: analytics_sql.DEBIASED_PRODUCT_RATINGS,
    relations.product_families: analytics_sql.PRODUCT_FAMILIES,
    relations.bundle_rank: analytics_sql.BUNDLE_RANK,
    relations.co_reviewed_products: analytics_sql.CO_REVIEWED_PRODUCTS,
    similarity.semantic_review_search: analytics_sql.SEMANTIC_REVIEW_SEARCH,
    similarity.substitutes_for_bestsellers: analytics_sql.SUBSTITUTES_FOR_BESTSELLERS,
    similarity.reviewer_taste_vectors: analytics_sql.REVIEWER_TASTE_VECTORS,
    statistics.feature_correlations: analytics_sql.FEATURE_CORRELATIONS,
    timelines.trending_products: analytics_sql.TRENDING_PRODUCTS,
    timelines.rolling_product_rating: analytics_sql.ROLLING_PRODUCT_RATING,
    timelines.review_bursts: analytics_sql.REVIEW_BURSTS,
    timelines.reviewer_cohort_retention: analytics_sql.REVIEWER_COHORT_RETENTION,
    wording.complaint_terms: analytics_sql.COMPLAINT_TERMS,
    history.review_history_features: ml_sql.REVIEW_HISTORY_FEATURES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since each query uses only one core on small tables."""

    @inheritable_thread_target(spark)
    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)

    pool, futures = ThreadPoolExecutor(4), {}
    for case in request.session.items:
        if case.module is request.module:
            query, fixture_name = (
                case.callspec.params["query"],
                case.callspec.params["tables"],
            )
            futures[case.name] = pool.submit(
                compare, query, request.getfixturevalue(fixture_name)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
