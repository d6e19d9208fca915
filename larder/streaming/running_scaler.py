"""Standardise incoming shards using cumulative statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.scaling import (
    apply_scaler,
    fit_scaler,
    scaler_stats_schema,
    running_fits,
)
from larder.plans.cleaning import clean_product_columns, is_usable
from larder.plans.extract import merge
from larder.plans.transform import SCALED_COLUMNS
from larder.schemas import DOUBLE, LONG, record
from larder.sinks.keyed import KeyedTable
from larder.sinks.parquet import store
from larder.sinks.partitioned import PartitionedTable
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.workspace import new_scratch_path

REVIEW_COLUMNS = ("review_no", "shard_no", "parent_asin", "asin", "timestamp_ms")
SCALED_PAIRS = record(
    review_no=LONG,
    product_no=LONG,
    shard_no=LONG,
    pairs_seen=LONG,
    std_price=DOUBLE,
    std_rating_number=DOUBLE,
)


@dataclass(frozen=True)
class RunningScaler:
    """Stores cumulative scaler statistics after each shard, so earlier shards are never reread.

    A shard's statistics are written after its scaled rows and act as its commit marker.
    """

    products: DataFrame
    folder: str

    @property
    def scaled(self) -> PartitionedTable:
        return PartitionedTable(
            self.products.sparkSession, f"{self.folder}/scaled", SCALED_PAIRS
        )

    @property
    def fits(self) -> KeyedTable:
        schema = record(record(shard_no=LONG), scaler_stats_schema(SCALED_COLUMNS))
        path = f"{self.folder}/running_fits"
        return KeyedTable(self.products.sparkSession, path, schema, ["shard_no"])

    def run(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/checkpoints/running_scaler"
        reviews_df = inbox.stream().select(*REVIEW_COLUMNS)
        return run_stream(reviews_df, self._handle_batch, checkpoint_dir, interval)

    def _handle_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        cleaned_products_df = clean_product_columns(self.products)
        pairs_df = merge(self.fits.absent(batch_df), cleaned_products_df).filter(
            is_usable()
        )
        # Every usable pair has a price, so `price_count` is the cumulative number of pairs.
        previous_stats_df = (
            self.fits.read().orderBy(F.desc("price_count")).limit(1).drop("shard_no")
        )
        shard_stats_df = fit_scaler(pairs_df, SCALED_COLUMNS, by=["shard_no"])
        # One row per shard in the batch, preceded by the previous statistics (null `shard_no`).
        cumulative_window = Window.orderBy(F.asc_nulls_first("shard_no"))
        combined_df = shard_stats_df.unionByName(
            previous_stats_df, allowMissingColumns=True
        )
        cumulative_df = running_fits(
            combined_df, SCALED_COLUMNS, cumulative_window
        ).filter(F.isnotnull("shard_no"))
        stats_df = store(cumulative_df, f"{self.folder}/batch_fits")
        scaled_df = apply_scaler(pairs_df, stats_df, SCALED_COLUMNS, by=["shard_no"])
        self.scaled.replace(scaled_df.withColumn("pairs_seen", F.col("price_count")))
        self.fits.append(stats_df)


def stream_running_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `reviews` in shard order, restarting between deliveries, and return scaled pairs."""
    tables = SourceTables(spark, data_dir)
    job = RunningScaler(tables.products, new_scratch_path(spark, "running_scaler"))
    for inbox in replay_table(
        tables.reviews.select(*REVIEW_COLUMNS), "shard_no", job.folder
    ):
        job.run(inbox)
    return job.scaled.read()
