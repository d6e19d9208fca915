"""Scheduled job that transforms and loads incoming shards and records them in a ledger."""

import functools
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.encoders import TextEncoder, WordVectorEncoder
from larder.plans.cleaning import clean_review_columns, materialize_cleaned_catalog
from larder.plans.extract import merge
from larder.plans.load import ServingTable, run_load
from larder.plans.publish import publish_serving_tables
from larder.plans.transform import run_transform
from larder.schemas import LONG, SERVED_CATEGORIES, record
from larder.shards import Shards, batch_shards_by_size, filter_by_shard_numbers
from larder.sinks.database import Database
from larder.sinks.keyed import KeyedTable
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox, replay_table, run_stream
from larder.workspace import new_scratch_path

DEFAULT_INTERVAL = "5 minutes"

LEDGER = record(
    shard_no=LONG,
    review_rows=LONG,
    cleaned_rows=LONG,
    new_products=LONG,
    new_reviews=LONG,
    new_features=LONG,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScheduledLoad:
    """Incrementally loads complete review shards into the cleaned and serving tables in `folder`.

    If `database` is set, new rows are also published there. A shard is recorded in the ledger only
    after all steps succeed and is never reprocessed, even if redelivered. A backlog is committed
    in shard order, in runs of at most `max_run_shards` shards and `max_run_reviews` reviews.
    When there are many small shards, their cleaned rows are packed into shared files, so run time
    scales with row count rather than shard count.
    """

    products: DataFrame
    encoder: TextEncoder
    folder: str
    database: Database | None = None
    retry_delay_seconds: float = 120
    categories: Sequence[str] = SERVED_CATEGORIES
    max_run_shards: int = 100_000
    max_run_reviews: int = 50_000_000

    @property
    def ledger(self) -> KeyedTable:
        return KeyedTable(
            self.products.sparkSession, f"{self.folder}/ledger", LEDGER, ["shard_no"]
        )

    @functools.cached_property
    def catalog(self) -> DataFrame:
        return materialize_cleaned_catalog(self.products, self.folder)

    def run(
        self, inbox: Inbox, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Poll for new typed shards every `interval`; if None, process those available and stop."""
        checkpoint_dir = f"{self.folder}/checkpoints/shards"
        return run_stream(
            inbox.stream(),
            lambda batch_df, _: self.take(batch_df),
            checkpoint_dir,
            interval,
        )

    def take(self, reviews_df: DataFrame, is_review: Column | bool = True) -> None:
        """Transform, load and record every shard in `reviews_df` that is not yet in the ledger.

        Only rows matching `is_review` are counted.
        """
        while shard_sizes := self._next_shards(
            reviews_df.withColumn("is_review", F.lit(is_review))
        ):
            for shard_batch in batch_shards_by_size(
                shard_sizes.items(), self.max_run_reviews
            ):
                self._with_retry(
                    functools.partial(self._commit, reviews_df, shard_sizes),
                    shard_batch,
                )
            if len(shard_sizes) < self.max_run_shards:
                return
            reviews_df = Shards(first=max(shard_sizes) + 1).of(reviews_df)

    def _next_shards(self, reviews_df: DataFrame) -> dict[int, int]:
        """Return review counts for the lowest-numbered pending shards, in ascending shard order."""
        committed_df = self.ledger.read().select(
            "shard_no", F.lit(True).alias("is_done")
        )
        counts_df = (
            committed_df.unionByName(
                reviews_df.select("shard_no", "is_review"), allowMissingColumns=True
            )
            .groupBy("shard_no")
            .agg(
                F.count_if("is_review").alias("reviews"),
                F.max("is_done").alias("is_done"),
            )
            .filter(F.isnull("is_done"))
            .select("shard_no", "reviews")
        )
        return dict(counts_df.orderBy("shard_no").limit(self.max_run_shards).collect())

    def _with_retry(
        self, commit: Callable[[list[int]], None], shards: list[int]
    ) -> None:
        """Commit the shards as one batch. On failure, wait and retry in batches of 1, 2, 4, ...

        If a shard also fails when retried alone, the error is raised and the job stops.
        All preceding shards are committed by then.
        """
        batch_size, has_failed = len(shards), False
        while shards:
            shard_batch = shards[:batch_size]
            try:
                commit(shard_batch)
            except Exception:
                if has_failed and len(shard_batch) == 1:
                    raise
                log.exception(
                    "shards %d to %d failed; trying again",
                    shard_batch[0],
                    shard_batch[-1],
                )
                time.sleep(0 if has_failed else self.retry_delay_seconds)
                batch_size, has_failed = 1, True
            else:
                shards, batch_size = shards[batch_size:], 2 * batch_size

    def _commit(
        self,
        reviews_df: DataFrame,
        shard_sizes: Mapping[int, int],
        shard_numbers: list[int],
    ) -> None:
        spark = reviews_df.sparkSession
        shards = Shards(shard_numbers[0], shard_numbers[-1])
        selected_df = filter_by_shard_numbers(reviews_df, shard_numbers)
        pairs_df = clean_review_columns(merge(selected_df, self.catalog))
        # If the shard numbers have gaps, a closed range would clear the committed shards in them.
        overwrite_range = (
            shards if shards.at_most(len(shard_numbers)) else Shards(first=shards.first)
        )
        report_df = run_transform(
            pairs_df,
            self.folder,
            overwrite_range,
            categories=self.categories,
            may_pack=True,
        )
        tables = run_load(spark, self.folder, self.encoder, shards, self.categories)
        if self.database is not None:
            self._publish(tables, shards)
        review_counts = pa.table(
            {
                "shard_no": shard_numbers,
                "review_rows": [shard_sizes[n] for n in shard_numbers],
            }
        )
        self.ledger.append(
            _build_ledger_entries(
                spark.createDataFrame(review_counts), report_df, tables, shards
            )
        )

    def _publish(self, tables: list[ServingTable], shards: Shards) -> None:
        """Publish to the database. The job's first non-empty load overwrites any existing data."""
        if all(table.rows.exists() for table in tables):
            is_initial_load = (
                self.ledger.read().filter(F.col("cleaned_rows") > 0).isEmpty()
            )
            publish_serving_tables(
                tables, self.database, Shards() if is_initial_load else shards
            )


def scheduled_transform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `reviews`, restarting the scheduled job between deliveries, and return its ledger."""
    tables = SourceTables(spark, data_dir)
    base_dir = new_scratch_path(spark, "scheduled")
    job = ScheduledLoad(
        tables.products, WordVectorEncoder(tables.word_vectors), base_dir
    )
    for inbox in replay_table(tables.reviews, "shard_no", base_dir):
        job.run(inbox, interval=None)
    return job.ledger.read()


def _build_ledger_entries(
    counts_df: DataFrame,
    report_df: DataFrame,
    tables: list[ServingTable],
    shards: Shards,
) -> DataFrame:
    """Build one ledger row per shard in `counts_df`, including shards with no cleaned rows.

    The result is coalesced to one partition so that it is written as a single file.
    """
    metrics_df = counts_df.unionByName(
        report_df.select("shard_no", "cleaned_rows"), allowMissingColumns=True
    )
    agg_exprs = [
        F.max(col_name).alias(col_name) for col_name in ("review_rows", "cleaned_rows")
    ]
    for table in tables:
        col_name = f"new_{table.spec.source}"
        load_entry = F.struct("load_no", "added_rows").alias(col_name)
        load_log_df = shards.of(table.load_log.read()).select("shard_no", load_entry)
        metrics_df = metrics_df.unionByName(load_log_df, allowMissingColumns=True)
        agg_exprs.append(F.max(col_name).added_rows.alias(col_name))
    entries_df = metrics_df.coalesce(1).groupBy("shard_no").agg(*agg_exprs)
    return entries_df.filter(F.isnotnull("review_rows")).fillna(0)
