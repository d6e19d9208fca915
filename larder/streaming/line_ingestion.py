"""Streaming ingestion of raw review lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import month_index, month_start
from larder.operators.joins import build_key_prefilter, skew_safe_join
from larder.operators.partitioning import repartition_small_input
from larder.operators.ranking import first_per_key
from larder.schemas import DATE, DOUBLE, INT, LONG, STRING, record
from larder.session import run_concurrently
from larder.sinks.parquet import store
from larder.sinks.partitioned import PartitionedTable
from larder.sources.records import parse_reviews
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.workspace import new_scratch_path

REVIEW_KEY = ("user_id", "asin", "timestamp_ms")
INGESTED_REVIEWS = record(
    user_id=STRING,
    asin=STRING,
    timestamp_ms=LONG,
    line_no=LONG,
    month_start=DATE,
    parent_asin=STRING,
    rating=DOUBLE,
    text=STRING,
)


@dataclass(frozen=True)
class LineIngestion:
    """Appends deduplicated reviews, keeping the first occurrence, and quarantines invalid lines.

    A duplicate may arrive years later, so no watermark could bound the deduplication state.
    The target table serves as that state instead. It is partitioned by month, and because the
    timestamp is part of the review key, a batch only reads keys from the months it contains.
    """

    spark: SparkSession
    folder: str

    @property
    def reviews(self) -> PartitionedTable:
        schema = record(INGESTED_REVIEWS, month_no=INT)
        return PartitionedTable(
            self.spark, f"{self.folder}/ingested_reviews", schema, "month_no"
        )

    def read(self) -> DataFrame:
        return self.reviews.read().drop("month_no")

    def unseen(self, reviews_df: DataFrame) -> DataFrame:
        """Return the first row for each key not yet in the table, with `month_no` added."""
        incoming_df = reviews_df.withColumn(
            "month_no", F.coalesce(month_index("month_start"), F.lit(0))
        )
        existing_df = build_key_prefilter(reviews_df, REVIEW_KEY)(
            self.reviews.read_folders_of(incoming_df)
        )
        deduplicated_df = first_per_key(incoming_df, REVIEW_KEY, ["line_no"])
        return skew_safe_join(
            deduplicated_df, existing_df.select(*REVIEW_KEY), REVIEW_KEY, "left_anti"
        )

    def run(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        checkpoint_dir = f"{self.folder}/checkpoints/line_ingestion"
        return run_stream(inbox.stream(), self._handle_batch, checkpoint_dir, interval)

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = (
            F.isnotnull("user_id") & F.isnotnull("asin") & (F.col("timestamp_ms") > 0)
        )
        is_valid = has_key.eqNullSafe(True)
        parsed_df = parse_reviews(
            repartition_small_input(batch_df, "line_no")
        ).withColumns(
            {
                "line": F.when(~is_valid, F.col("line")),
                "month_start": month_start("timestamp_ms"),
            }
        )
        # Materialise to avoid parsing each line twice. Each batch overwrites the previous one.
        parsed_df = store(parsed_df, f"{self.folder}/parsed/streamed_lines")
        valid_df = parsed_df.filter(is_valid)
        invalid_df = parsed_df.filter(~is_valid)
        quarantine_dir = f"{self.folder}/quarantine/streamed_lines/batch={batch_id}"
        run_concurrently(
            self.spark,
            lambda: self.reviews.append(self.unseen(valid_df)),
            lambda: store(
                invalid_df.select("line_no", "status", "line"), quarantine_dir
            ),
        )


def stream_ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `review_lines`, restarting between deliveries, and return the ingested reviews."""
    job = LineIngestion(spark, new_scratch_path(spark, "ingestion"))
    for inbox in replay_table(
        SourceTables(spark, data_dir).review_lines, "line_no", job.folder
    ):
        job.run(inbox)
    return job.read()
