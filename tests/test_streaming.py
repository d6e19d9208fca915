"""Streaming jobs produce the same tables regardless of batch boundaries, crashes and restarts."""

import dataclasses
import itertools
import random
import time
from pathlib import Path

import numpy as np
import pytest

from larder import schemas
from larder.sources.tables import SourceTables
from larder.streaming import expected_sql
from larder.streaming.daily_counts import DailyCounts
from larder.streaming.inbox import Inbox
from larder.streaming.line_ingestion import LineIngestion
from larder.streaming.running_scaler import RunningScaler
from larder.streaming.session_slots import (
    SLOTS_PER_BLOCK,
    sessionize,
    aggregate_slot_activity,
)
from larder.streaming.sessions import SESSION_GAP_MS, SessionTracker
from larder.streaming.store_ratings import StoreRatings
from tests.builders import make_df, product, products, review, reviews
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of

SHARDS_IN_ORDER = ["shard_no <= 3", "shard_no > 3"]
LATER_REVIEWS_FIRST = ["shard_no >= 7", "shard_no < 7"]


@pytest.fixture
def tables(spark, odd_dir) -> SourceTables:
    return SourceTables(spark, odd_dir)


@pytest.fixture
def inbox(spark, folder) -> Inbox:
    return Inbox(spark, f"{folder}/inbox", schemas.REVIEWS)


def run_with_simulated_crash(job, df, batch_filters: list[str]) -> None:
    """Run one micro-batch per filter, then delete the last checkpoint commit to force a replay."""
    inbox = Inbox(df.sparkSession, f"{job.folder}/inbox", df.schema)
    for condition in batch_filters:
        inbox.deliver(df.filter(condition))
        job.run(inbox)
    last_batch_id = len(batch_filters) - 1
    for commit_file in Path(job.folder).glob(
        f"checkpoints/*/commits/*{last_batch_id}*"
    ):
        commit_file.unlink()
    assert job.run(inbox).recentProgress[0].batchId == last_batch_id


def test_store_ratings_do_not_double_count_reviews(tables, folder):
    job = StoreRatings(tables.products, folder)
    run_with_simulated_crash(job, tables.reviews, LATER_REVIEWS_FIRST)
    assert_matches_sql(
        job.read(), expected_sql.STREAM_MONTHLY_STORE_RATINGS, tables.folder
    )


def test_sessions_are_independent_of_arrival_order(spark, tables, folder):
    job = SessionTracker(spark, folder)
    run_with_simulated_crash(
        job, tables.reviews, ["hash(review_no) < 0", "hash(review_no) >= 0"]
    )
    assert_matches_sql(job.read(), expected_sql.STREAM_REVIEWER_SESSIONS, tables.folder)


def test_running_scaler_does_not_double_count_shards(tables, folder):
    job = RunningScaler(tables.products, folder)
    run_with_simulated_crash(job, tables.reviews, SHARDS_IN_ORDER)
    assert_matches_sql(
        job.scaled.read(), expected_sql.STREAM_RUNNING_SCALER, tables.folder
    )


def test_late_reviews_are_counted_and_stored_exactly_once(spark, tables, folder):
    job = DailyCounts(spark, folder)
    run_with_simulated_crash(job, tables.reviews, SHARDS_IN_ORDER)
    assert_matches_sql(
        job.read(), expected_sql.STREAM_DAILY_COUNTS_WITH_LATE_ROWS, tables.folder
    )
    assert (
        job.late_reviews.read().count()
        == job.read().groupBy().sum("late_count").first()[0]
        > 0
    )


def test_ingestion_drops_duplicates_and_quarantines_invalid_lines(
    spark, tables, folder
):
    job = LineIngestion(spark, folder)
    run_with_simulated_crash(job, tables.review_lines, ["line_no < 1e9", "true"])
    assert_matches_sql(
        job.read(), expected_sql.STREAM_INGEST_REVIEW_LINES, tables.folder
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/streamed_lines/batch=1")
    assert_same_rows(
        quarantined_df.filter("line = 'plain text'").select("status"), [("malformed",)]
    )


def test_sessions_spanning_multiple_blocks_match_brute_force(spark):
    gap_ms, rng = 10, random.Random(1)
    block_ms = gap_ms * SLOTS_PER_BLOCK
    timestamps_by_user = {
        "tireless": range(5, 4 * block_ms, gap_ms),
        "just in time": [block_ms - 1, block_ms + gap_ms - 1],
        "just too late": [block_ms - 2, block_ms + gap_ms - 1],
        "busy": list(
            itertools.accumulate(rng.choices([3, 10, 11], [300, 700, 1], k=20_000))
        ),
    }
    expected = []
    for user, timestamps in timestamps_by_user.items():
        session_boundaries = np.flatnonzero(np.diff(timestamps) > gap_ms) + 1
        for session in np.split(np.array(timestamps), session_boundaries):
            expected.append((user, int(session[0]), int(session[-1]), len(session), 0))
    rows = [
        (user, ts, None)
        for user, timestamps in timestamps_by_user.items()
        for ts in timestamps
    ]
    events_df = make_df(
        spark, "user_id string, timestamp_ms bigint, parent_asin string", rows
    )
    assert_same_rows(
        sessionize(aggregate_slot_activity(events_df, gap_ms), gap_ms), expected
    )


def test_sessions_across_multiple_periods_match_batch_result(spark, folder, inbox):
    rng = random.Random(1)
    events = [(user, rng.randrange(1, 900)) for user in "AB" for _ in range(200)]
    rows = [
        review(i, user_id=user, timestamp_ms=ts) for i, (user, ts) in enumerate(events)
    ]
    job = SessionTracker(spark, folder, gap_ms=10, slots_per_period=4)
    for batch in (rows[12:], rows[6:12], rows[:6]):
        inbox.deliver(reviews(spark, *batch))
        job.run(inbox)
    assert_same_rows(
        job.read(),
        rows_of(sessionize(aggregate_slot_activity(reviews(spark, *rows), 10), 10)),
    )


def test_late_review_merges_two_sessions_in_running_query(spark, folder, inbox):
    job = SessionTracker(spark, folder)
    gap_ms = SESSION_GAP_MS

    def deliver_reviews(*timestamps: int) -> None:
        inbox.deliver(
            reviews(
                spark, *(review(ts, user_id="U", timestamp_ms=ts) for ts in timestamps)
            )
        )

    deliver_reviews(1, 1 + 2 * gap_ms)
    query = job.run(inbox, interval="1 second")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        deliver_reviews(1 + gap_ms)
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [("U", 1, 1 + 2 * gap_ms, 3, 1)])


@dataclasses.dataclass
class FlakyEncoder:
    """Encoder wrapper that fails the first `failures` attempts to embed review text."""

    working: object
    failures: int

    def embed(self, df, text_col: str, output_col: str):
        if text_col == "reviewtext" and self.failures:
            self.failures -= 1
            raise OSError("the model is unavailable")
        return self.working.embed(df, text_col, output_col)
