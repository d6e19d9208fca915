"""Daily review counts with a watermark; late reviews go to a separate table and are not dropped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import utc_date
from larder.functions.ratings import stars
from larder.operators.joins import skew_safe_join
from larder.schemas import DATE, DOUBLE, LONG, REVIEWS, record
from larder.sinks.parquet import store
from larder.sinks.partitioned import PartitionedTable
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.streaming.totals import RunningTotals
from larder.workspace import new_scratch_path


@dataclass(frozen=True)
class DailyCounts:
    """Maintains daily counts of on-time and late reviews.

    A review is late if it is more than `open_days` older than the latest review in earlier shards.
    Spark's built-in watermark would advance per micro-batch and drop late rows. This watermark
    advances per shard, so the result does not depend on how shards are grouped into batches.
    """

    spark: SparkSession
    folder: str
    open_days: int = 30

    @property
    def late_reviews(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.folder}/late_reviews", REVIEWS)

    def run(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        valid_df = inbox.stream().filter(F.col("timestamp_ms") > 0)
        checkpoint_dir = f"{self.folder}/checkpoints/daily_counts"
        return run_stream(valid_df, self._handle_batch, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        avg_rating = F.try_divide("rating_sum", "rating_count").alias("on_time_rating")
        return self._totals.read().select(
            "review_date", "on_time_count", "late_count", avg_rating
        )

    @property
    def _totals(self) -> RunningTotals:
        return RunningTotals(
            self.spark,
            f"{self.folder}/daily_counts",
            key=record(review_date=DATE),
            sums=record(
                on_time_count=LONG,
                late_count=LONG,
                rating_count=LONG,
                rating_sum=DOUBLE,
            ),
        )

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_day, last_batch_id = (
            self._totals.read()
            .agg(F.max(F.unix_date("review_date")), F.max("batch_id"))
            .first()
        )
        if last_batch_id == batch_id:
            return
        dated_df = batch_df.withColumn("review_date", utc_date("timestamp_ms"))
        flagged_df = self._judge(dated_df, latest_day)
        is_late = F.col("late")
        on_time_rating = F.when(~F.col("late"), stars())
        self.late_reviews.replace(flagged_df.filter(is_late))
        increments_df = flagged_df.groupBy("review_date").agg(
            F.count_if(~is_late).alias("on_time_count"),
            F.count_if(is_late).alias("late_count"),
            F.count(on_time_rating).alias("rating_count"),
            F.coalesce(F.sum(on_time_rating), F.lit(0.0)).alias("rating_sum"),
        )
        self._totals.add(increments_df, batch_id)

    def _judge(self, reviews_df: DataFrame, latest_day: int | None) -> DataFrame:
        """Add the `late` flag. The unpartitioned window has only one row per shard in the batch."""
        review_day = F.unix_date("review_date")
        preceding_window = Window.orderBy("shard_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_max_day = F.greatest(
            F.max("newest").over(preceding_window), F.lit(latest_day).cast("int")
        )
        watermarks_df = (
            reviews_df.groupBy("shard_no")
            .agg(F.max(review_day).alias("newest"))
            .select(
                "shard_no", (prior_max_day - self.open_days).alias("first_open_day")
            )
        )
        joined_df = skew_safe_join(
            reviews_df, store(watermarks_df, f"{self.folder}/horizons"), "shard_no"
        )
        return joined_df.withColumn(
            "late", (review_day < F.col("first_open_day")).eqNullSafe(True)
        )


def stream_daily_counts_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `reviews` in shard order, restarting between deliveries, and return daily counts."""
    job = DailyCounts(spark, new_scratch_path(spark, "daily_counts"))
    for inbox in replay_table(
        SourceTables(spark, data_dir).reviews, "shard_no", job.folder
    ):
        job.run(inbox)
    return job.read()
