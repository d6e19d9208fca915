"""Load raw files from any Spark-supported file system as input DataFrames for the jobs."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import storage
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import target_parallelism
from larder.schemas import BOOLEAN, LONG, STRING, record
from larder.sinks.files import arrow_file_system
from larder.workspace import checkpoint, materialize

FILE_LISTING = record(file_path=STRING, size_bytes=LONG, modified_ns=LONG)

# Checksums, success markers and temporary files that Hadoop and this library write next to data.
_METADATA_FILE_PATTERN = r"(\A|/)(\.[^/]*\.crc|\.writing-[0-9a-f]{32}|_SUCCESS)\z"
_LISTED_LEVELS = 2
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 << 20


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or compressed text file, directory or glob as (line_no, line) rows.

    Lines are numbered from 1 across files in path order. A line with invalid UTF-8 is null.
    Gzip is not splittable, so the lines are materialized once for parallel processing downstream.
    """
    text_df = spark.read.text(path, lineSep="\n").select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_no"),
        F.try_validate_utf8("value").alias("line"),
    )
    lines = materialize(text_df, "lines")
    # IDs are consecutive within an input split, so only the splits need a global sort.
    cumulative_lines = F.sum("lines").over(Window.orderBy("split"))
    offsets = (
        lines.groupBy("split")
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select("split", (cumulative_lines - F.col("last_read_no")).alias("offset"))
    )
    joined_df = skew_safe_join(lines, materialize(offsets, "line_offsets"), "split")
    return joined_df.select(
        (F.col("read_no") + F.col("offset")).alias("line_no"), "line"
    )


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list `input_dir` as a checkpointed `FILE_LISTING` with relative paths.

    The listing runs on executors, with upper-level subdirectories distributed across tasks. Unlike
    Spark's own listing, it includes zero-byte files and names that start with '.' or '_'.
    """
    if not storage.exists(spark, input_dir):
        raise FileNotFoundError(f"{input_dir} does not exist")
    file_system, root = arrow_file_system(spark, storage.full_uri(spark, input_dir))
    root = root.rstrip("/")

    def list_entries(path: str, recursive: bool) -> Iterator[tuple]:
        for info in file_system.get_file_info(
            FileSelector(f"{root}/{path}", recursive=recursive)
        ):
            rel_path = info.path.removeprefix(root).lstrip("/")
            yield rel_path, info.size or 0, info.mtime_ns or 0, info.type == FileType.Directory

    def expand_dirs(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_dir = batch["is_folder"].to_numpy(zero_copy_only=False)
                yield batch.filter(~is_dir)
                dir_paths = batch["file_path"].filter(is_dir).to_pylist()
                children = (
                    entry
                    for path in dir_paths
                    for entry in list_entries(path, recursive)
                )
                while chunk := list(itertools.islice(children, _ENTRIES_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)

        return entries.mapInArrow(
            expand_partition, record(FILE_LISTING, is_folder=BOOLEAN)
        )

    root_exprs = [
        "'' AS file_path",
        "0L AS size_bytes",
        "0L AS modified_ns",
        "true AS is_folder",
    ]
    entries = expand_dirs(
        spark.range(1, numPartitions=1).selectExpr(*root_exprs), recursive=False
    )
    for level in range(1, _LISTED_LEVELS + 1):
        repartitioned_df = entries.repartition(target_parallelism(spark), "file_path")
        entries = expand_dirs(repartitioned_df, recursive=level == _LISTED_LEVELS)
    files = entries.filter(
        ~F.col("is_folder") & ~F.col("file_path").rlike(_METADATA_FILE_PATTERN)
    )
    return checkpoint(files.select(*FILE_LISTING.names))


def read_listed_files(listing: DataFrame, input_dir: str) -> DataFrame:
    """Load `list_files` rows as (file_path, file_bytes). Downstream path filters skip reads."""
    spark = listing.sparkSession
    file_system, root = arrow_file_system(spark, storage.full_uri(spark, input_dir))

    @F.arrow_udf("binary")
    def read_file_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                yield pa.array([stream.read()], pa.binary())

    total_bytes = listing.agg(F.sum("size_bytes")).first()[0] or 0
    # Use more tasks than cores so that no later step shuffles file contents to gain parallelism.
    num_tasks = (
        spark.sparkContext.defaultParallelism + 1 + total_bytes // _BYTES_PER_TASK
    )
    paths = checkpoint(listing.select("file_path").repartition(num_tasks, "file_path"))
    return paths.withColumn("file_bytes", read_file_bytes("file_path"))


def read_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read `input_dir` as (file_path, file_bytes) rows with relative paths."""
    return read_listed_files(list_files(spark, input_dir), input_dir)
