"""Incrementally maintain user sessions from reviews that may arrive out of order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import integer_divide
from larder.operators.joins import build_key_prefilter, skew_safe_join
from larder.schemas import LONG, STRING, record
from larder.sinks.partitioned import PartitionedTable, collect_distinct_if_small
from larder.sinks.upsert import UpsertTable
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.streaming.session_slots import sessionize, aggregate_slot_activity
from larder.workspace import checkpoint, new_scratch_path

REVIEW_COLUMNS = ("user_id", "timestamp_ms", "parent_asin")
SESSION_GAP_MS = 30 * 60 * 1000
SLOTS_PER_PERIOD = 8192

SESSIONS = record(
    user_id=STRING, start_ms=LONG, end_ms=LONG, review_count=LONG, product_count=LONG
)
_ACTIVITY = record(
    user_id=STRING,
    slot=LONG,
    parent_asin=STRING,
    first_ms=LONG,
    last_ms=LONG,
    reviews=LONG,
    period=LONG,
    batch_id=LONG,
)
_USER_PERIOD_KEY = ["user_id", "period"]


@dataclass(frozen=True)
class SessionTracker:
    """Stores each batch's activity, then recomputes the sessions it may have affected.

    Spark's session windows require a watermark, which would drop late reviews. Here a review that
    arrives years late can still extend a session or merge two sessions.

    Activity and sessions are partitioned by `period` (171 days by default), and a session is
    stored in every period it overlaps. A batch reads only the affected users and periods,
    plus any other periods that their sessions extend into.
    """

    spark: SparkSession
    folder: str
    gap_ms: int = SESSION_GAP_MS
    slots_per_period: int = SLOTS_PER_PERIOD

    def read(self) -> DataFrame:
        """Return all stored sessions, one row per session."""
        is_start_period = F.col("period") == self._period(F.col("start_ms"))
        return self._sessions.read().filter(is_start_period).drop("period")

    def run(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        valid_df = inbox.stream().filter(
            F.isnotnull("user_id") & (F.col("timestamp_ms") > 0)
        )
        checkpoint_dir = f"{self.folder}/checkpoints/sessions"
        return run_stream(
            valid_df.select(*REVIEW_COLUMNS),
            self._handle_batch,
            checkpoint_dir,
            interval,
        )

    def sessions_in(self, keys_df: DataFrame) -> DataFrame:
        """Return stored sessions overlapping any of the distinct (user_id, period) keys given."""
        periods = collect_distinct_if_small(keys_df, "period")
        prefilter = build_key_prefilter(keys_df, _USER_PERIOD_KEY)
        partition_filter = (
            F.lit(True) if periods is None else F.col("period").isin(periods)
        )
        existing_df = self._sessions.read(
            lambda df: prefilter(df.filter(partition_filter))
        )
        return (
            existing_df.join(keys_df, _USER_PERIOD_KEY, "left_semi")
            .drop("period")
            .distinct()
        )

    @property
    def _sessions(self) -> UpsertTable:
        schema = record(SESSIONS, period=LONG)
        key_cols = [*_USER_PERIOD_KEY, "start_ms"]
        return UpsertTable(
            self.spark, f"{self.folder}/sessions", schema, key_cols, folders_by="period"
        )

    @property
    def _activity(self) -> PartitionedTable:
        path = f"{self.folder}/activity"
        return PartitionedTable(
            self.spark, path, _ACTIVITY, "period", then_by=("batch_id",)
        )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "period": self._period(F.col("first_ms")),
            "batch_id": F.lit(batch_id).cast(LONG),
        }
        new_activity_df = checkpoint(
            aggregate_slot_activity(batch_df, self.gap_ms).withColumns(partition_cols)
        )
        self._activity.replace(new_activity_df)

        # A review can only be merged into a session in its own slot or an adjacent one.
        candidate_periods = [
            integer_divide(F.col("slot") + offset, self.slots_per_period)
            for offset in (-1, 0, 1)
        ]
        keys_df = new_activity_df.select(
            "user_id", F.explode(F.array(candidate_periods)).alias("period")
        )
        keys_df = checkpoint(keys_df.distinct())
        affected_df = checkpoint(self._in_each_period(self.sessions_in(keys_df)))
        recomputed_df = sessionize(
            checkpoint(self._activity_of(keys_df, affected_df)), self.gap_ms
        )
        self._sessions.exchange(affected_df, self._in_each_period(recomputed_df))

    def _activity_of(self, keys_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Return all activity for `keys_df`, plus affected sessions' activity in other periods."""
        other_periods_df = affected_df.join(
            keys_df, _USER_PERIOD_KEY, "left_anti"
        ).select(*_USER_PERIOD_KEY, "start_ms", "end_ms")
        lookup_df = checkpoint(
            keys_df.unionByName(other_periods_df, allowMissingColumns=True)
        )
        activity_df = build_key_prefilter(lookup_df, _USER_PERIOD_KEY)(
            self._activity.read_folders_of(lookup_df)
        )
        is_in_session = F.col("first_ms").between(F.col("start_ms"), F.col("end_ms"))
        matched_df = skew_safe_join(activity_df, lookup_df, _USER_PERIOD_KEY).filter(
            F.isnull("start_ms") | is_in_session
        )
        return matched_df.select(*_ACTIVITY.names)

    def _in_each_period(self, sessions_df: DataFrame) -> DataFrame:
        periods = F.sequence(
            self._period(F.col("start_ms")), self._period(F.col("end_ms"))
        )
        return sessions_df.withColumn("period", F.explode(periods))

    def _period(self, timestamp_ms: Column) -> Column:
        return integer_divide(timestamp_ms, self.gap_ms * self.slots_per_period)


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `reviews`, restarting the tracker between deliveries, and return all sessions."""
    job = SessionTracker(spark, new_scratch_path(spark, "sessions"))
    reviews_df = SourceTables(spark, data_dir).reviews.select(
        "review_no", *REVIEW_COLUMNS
    )
    for inbox in replay_table(reviews_df, "review_no", job.folder):
        job.run(inbox)
    return job.read()
