"""Scheduled ingestion of raw shard files from a landing directory.

Pending files are found by diffing the directory listing against the ledger, not by streaming new
paths. Files that arrive late or are repaired in place are therefore still loaded exactly once.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions import naming
from larder.operators.encoders import WordVectorEncoder
from larder.operators.partitioning import repartition_small_input
from larder.plans.extract import parse_file_lines
from larder.plans.ingest import read_cursor
from larder.plans.parse import parse_product_records
from larder.schemas import LONG, STRING, record
from larder.shards import Shards, batch_shards_by_size
from larder.sinks.files import copy_files
from larder.sinks.keyed import KeyedTable
from larder.sinks.parquet import store
from larder.sinks.upsert import UpsertTable
from larder.sources.files import FILE_LISTING, list_files, read_listed_files
from larder.sources.records import is_record
from larder.sources.tables import SourceTables
from larder.streaming.inbox import run_stream
from larder.streaming.scheduled import DEFAULT_INTERVAL, ScheduledLoad
from larder.workspace import new_scratch_path

# `status` is 'readable', 'unreadable' or 'other_name'. Only readable files have line counts.
FILE_REPORT = record(FILE_LISTING, status=STRING, lines=LONG, bad_lines=LONG)
BAD_LINES = record(shard_no=LONG, line_no=LONG, status=STRING, line=STRING)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardFileScheduler:
    """Feeds the `reviews/<pattern>` files under `landing` to `job` in ascending shard order.

    Starts at `first_shard`, which defaults to the shard number in the cursor file. A backlog is
    decompressed in batches of `max_run_bytes` of input files.
    """

    job: ScheduledLoad
    landing: str
    pattern: str = naming.SHARD_PATTERN
    first_shard: int | None = None
    max_run_bytes: int = 8 << 30

    @property
    def file_report(self) -> UpsertTable:
        """The status of each file as of its recorded size and modification time."""
        path = f"{self.job.folder}/reports/delivered_files"
        return UpsertTable(self._spark, path, FILE_REPORT, ["file_path"])

    @property
    def bad_lines(self) -> KeyedTable:
        path = f"{self.job.folder}/quarantine/shard_lines"
        return KeyedTable(self._spark, path, BAD_LINES, ["shard_no", "line_no"])

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Call `run_once` every `interval` in the background. The stream is only a trigger."""
        ticks = self._spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        checkpoint_path = new_scratch_path(self._spark, "clock")
        return run_stream(ticks, lambda *_: self.run_once(), checkpoint_path, interval)

    def run_once(self) -> None:
        """Process all pending shard files. Nothing is written if there are none."""
        listing = list_files(self._spark, self.landing)
        path = F.col("file_path")
        start_shard = self.first_shard
        if start_shard is None:
            cursor_file = listing.filter(path == naming.CURSOR_FILE)
            start_shard = read_cursor(read_listed_files(cursor_file, self.landing))
        rejected_files = self.file_report.read().filter(F.col("status") != "readable")
        files = (
            listing.filter(path != naming.CURSOR_FILE)
            .join(rejected_files, FILE_LISTING.names, "left_anti")
            .withColumn("shard_no", self._shard_number())
        )
        misnamed_files = files.filter(F.isnull("shard_no"))
        if count := misnamed_files.count():
            log.warning(
                "%d files are not named like shards; see %s",
                count,
                self.file_report.path,
            )
            flagged_files = misnamed_files.withColumn("status", F.lit("other_name"))
            self.file_report.upsert(flagged_files.to(FILE_REPORT))

        pending_files = self.job.ledger.absent(files)
        while shards := self._next_run(Shards(first=start_shard).of(pending_files)):
            self._load(shards.of(pending_files), shards)
            start_shard = shards.last + 1

    def _next_run(self, files: DataFrame) -> Shards | None:
        shard_sizes = files.select("shard_no", "size_bytes").orderBy("shard_no")
        candidates = shard_sizes.limit(self.job.max_run_shards).collect()
        batch = next(batch_shards_by_size(candidates, self.max_run_bytes), None)
        return Shards(batch[0], batch[-1]) if batch else None

    def _load(self, files: DataFrame, shards: Shards) -> None:
        lines = parse_file_lines(read_listed_files(files, self.landing)).withColumns(
            {
                "shard_no": self._shard_number(),
                "line": F.when(~is_record(), F.col("line")),
            }
        )
        # Materialize so that no file is decompressed twice. Each run overwrites the previous one.
        lines = store(lines, f"{self.job.folder}/parsed/shard_files")
        is_bad_line = F.isnotnull("line_no") & ~is_record()
        is_readable = F.col("status") != "unreadable_file"
        all_readable = F.bool_and(is_readable)
        file_stats = lines.groupBy("file_path").agg(
            F.when(all_readable, "readable").otherwise("unreadable").alias("status"),
            F.when(all_readable, F.count("line_no")).alias("lines"),
            F.when(all_readable, F.count_if(is_bad_line)).alias("bad_lines"),
        )
        report = self.file_report.upsert(files.join(file_stats, "file_path"))
        n_unreadable, n_bad = report.agg(
            F.count_if(F.isnull("lines")), F.sum("bad_lines")
        ).first()
        if n_unreadable or n_bad:
            log.warning(
                "%s: %d unreadable files and %d bad lines",
                shards,
                n_unreadable,
                n_bad or 0,
            )
        if n_bad:
            self.bad_lines.append(
                self.bad_lines.absent(lines.filter(is_bad_line), shards.of)
            )
        # Non-record rows match no product, but ensure a file without reviews gets a ledger entry.
        reviews = lines.filter(is_readable).withColumn("review_no", F.col("line_no"))
        self.job.take(reviews, is_review=is_record())

    def _shard_number(self) -> Column:
        return naming.shard_number(F.col("file_path"), self.pattern)

    @property
    def _spark(self) -> SparkSession:
        return self.job.products.sparkSession


def scheduled_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage `landing_files`, load the shards from the cursor onward and return the ledger."""
    tables = SourceTables(spark, data_dir)
    job_dir = new_scratch_path(spark, "scheduled_files")
    files = repartition_small_input(
        tables.landing_files.select("file_path", "file_bytes"), "file_path"
    )
    copy_results = copy_files(files.toDF("name", "content"), f"{job_dir}/landing")
    if n_failed := copy_results.filter(F.isnotnull("error")).count():
        log.warning("%d files could not be delivered", n_failed)
    products = parse_product_records(tables.product_lines, job_dir)
    job = ScheduledLoad(products, WordVectorEncoder(tables.word_vectors), job_dir)
    ShardFileScheduler(job, f"{job_dir}/landing", naming.SIX_DIGIT_PATTERN).run_once()
    return job.ledger.read()
