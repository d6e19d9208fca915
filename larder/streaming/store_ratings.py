"""Streaming aggregation of ratings by store and month."""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder import catalog
from larder.functions.dates import month_start
from larder.functions.ratings import is_low_rating, is_rated
from larder.operators.joins import skew_safe_join
from larder.schemas import DATE, DOUBLE, LONG, STRING, record
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.streaming.totals import RunningTotals
from larder.workspace import new_scratch_path

REVIEW_COLUMNS = ("parent_asin", "rating", "timestamp_ms")


@dataclass(frozen=True)
class StoreRatings:
    """Aggregates reviews by store and event-time month. Late data is never dropped."""

    products: DataFrame
    folder: str

    def run(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        rated = inbox.stream().filter((F.col("timestamp_ms") > 0) & is_rated())
        checkpoint_path = f"{self.folder}/checkpoints/store_ratings"
        return run_stream(
            rated.select(*REVIEW_COLUMNS), self._handle_batch, checkpoint_path, interval
        )

    def read(self) -> DataFrame:
        mean_rating = (F.col("rating_sum") / F.col("review_count")).alias("mean_rating")
        return self._totals.read().select(
            "store", "month_start", "review_count", mean_rating, "negative_count"
        )

    @functools.cached_property
    def _stores(self) -> DataFrame:
        """The product-to-store lookup table, materialized once and reused across batches."""
        return store(
            catalog.product_stores(self.products), f"{self.folder}/product_stores"
        )

    @property
    def _totals(self) -> RunningTotals:
        return RunningTotals(
            self.products.sparkSession,
            f"{self.folder}/monthly_store_ratings",
            key=record(store=STRING, month_start=DATE),
            sums=record(review_count=LONG, rating_sum=DOUBLE, negative_count=LONG),
        )

    def _handle_batch(self, reviews: DataFrame, batch_id: int) -> None:
        month = month_start("timestamp_ms").alias("month_start")
        grouped = skew_safe_join(reviews, self._stores, "parent_asin").groupBy(
            "store", month
        )
        increments = grouped.agg(
            F.count("*").alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.count_if(is_low_rating()).alias("negative_count"),
        )
        self._totals.add(increments, batch_id)


def stream_monthly_store_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `reviews`, restarting the job between batches, and return the monthly ratings."""
    tables = SourceTables(spark, data_dir)
    job = StoreRatings(tables.products, new_scratch_path(spark, "store_ratings"))
    reviews = tables.reviews.select("review_no", *REVIEW_COLUMNS)
    for inbox in replay_table(reviews, "review_no", job.folder):
        job.run(inbox)
    return job.read()
