"""Ingest job: copy landing files into the raw zone and identify pending shards."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import naming
from larder.functions.numbers import integer_divide
from larder.functions.text import WHITE_SPACE
from larder.operators.partitioning import repartition_small_input
from larder.sinks.files import copy_files
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import new_scratch_path

RAW_ZONE_PREFIX = "raw/"
_LAST_PLANNED_SHARD = 999_999
_SHARDS_PER_BLOCK = 1000

log = logging.getLogger(__name__)


def raw_zone_path(folder: str) -> str:
    """Return the raw zone path that `run_ingest` copies files to."""
    return f"{folder}/{RAW_ZONE_PREFIX}"


def run_ingest(
    files: DataFrame, folder: str, subfolder: str = naming.REVIEW_FOLDER
) -> DataFrame:
    """Copy archives under `subfolder` to `folder/raw` without parsing, preserving relative paths.

    Returns the stored manifest. A file that could not be copied is listed with its `error`.
    """
    archives = files.filter(naming.is_archive_under(F.col("file_path"), subfolder))
    files_to_copy = repartition_small_input(
        archives.select("file_path", "file_bytes"), "file_path"
    ).toDF("name", "content")
    object_key = F.concat(F.lit(RAW_ZONE_PREFIX), "name").alias("object_key")
    copy_results = copy_files(files_to_copy, raw_zone_path(folder)).select(
        object_key, "size_bytes", "sha256", "error"
    )
    manifest = store(copy_results, f"{folder}/reports/ingest")
    if failed_count := manifest.filter(F.col("error").isNotNull()).count():
        log.warning(
            "%d files were not copied; see %s/reports/ingest", failed_count, folder
        )
    return manifest


def ingest_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest `landing_files` and list each copied file with its size and SHA-256."""
    manifest = run_ingest(
        SourceTables(spark, data_dir).landing_files, new_scratch_path(spark, "ingest")
    )
    return manifest.filter(F.col("error").isNull()).drop("error")


def read_cursor(files: DataFrame) -> int:
    """Read the next shard number from the end of the cursor file, defaulting to 1."""
    content = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    trailing_number_pattern = (
        rf"(?U)(?:\A|[{WHITE_SPACE}])([0-9]{{1,9}})[{WHITE_SPACE}]*\z"
    )
    cursor_row = (
        files.filter(F.col("file_path") == naming.CURSOR_FILE)
        .select(F.regexp_extract(content, trailing_number_pattern, 1))
        .first()
    )
    return int(cursor_row[0]) if cursor_row and cursor_row[0] else 1


def pending_shards(files: DataFrame) -> DataFrame:
    """List files with a six-digit shard number at or after the cursor.

    Each row includes the run order, output names and count of shards missing directly before it.
    """
    cursor = read_cursor(files)
    path = F.col("file_path")
    pending = (
        files.select(path, naming.shard_number(path).alias("shard_no"))
        .filter(F.col("shard_no").between(cursor, _LAST_PLANNED_SHARD))
        .withColumn("block", integer_divide("shard_no", _SHARDS_PER_BLOCK))
    )
    # An unpartitioned window is safe here: there are at most 1,000 blocks of 1,000 shards.
    preceding_blocks_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        pending.groupBy("block")
        .agg(F.count("*").alias("files"), F.max("shard_no").alias("last"))
        .select(
            "block",
            F.coalesce(F.sum("files").over(preceding_blocks_window), F.lit(0)).alias(
                "files_before"
            ),
            F.coalesce(
                F.max("last").over(preceding_blocks_window), F.lit(cursor - 1)
            ).alias("shard_before"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("shard_no")
    previous_shard_no = F.coalesce(F.lag("shard_no").over(block_window), "shard_before")
    return pending.join(block_offsets, "block").select(
        "shard_no",
        (F.col("files_before") + F.row_number().over(block_window)).alias("run_order"),
        path,
        naming.output_name(path, naming.MERGED_SUFFIX).alias("merged_name"),
        naming.output_name(path, naming.CLEANED_SUFFIX).alias("cleaned_name"),
        (F.col("shard_no") - previous_shard_no - 1).alias("missing_before"),
    )


def plan_pending_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending shards in `landing_files` without advancing the cursor."""
    return pending_shards(SourceTables(spark, data_dir).landing_files)
