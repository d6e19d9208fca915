"""Split job: partition one large review dump into numbered shard files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import storage
from larder.functions.naming import REVIEW_FOLDER, shard_file_name, shard_number
from larder.functions.numbers import integer_divide
from larder.operators.partitioning import repartition_small_input
from larder.operators.running import with_row_index
from larder.session import run_concurrently
from larder.sinks.files import write_gzip_lines
from larder.sinks.parquet import store
from larder.sources.files import list_files
from larder.sources.records import with_json_value
from larder.sources.tables import SourceTables
from larder.workspace import materialize, new_scratch_path

SHARD_SIZE = 65_000

log = logging.getLogger(__name__)


def assign_shards(lines: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Assign lines to shards in `line_no` order, adding 1-based `shard_no` and `position`."""
    if shard_size < 1:
        raise ValueError("a shard must hold at least one line")
    shard_columns = {
        "shard_no": integer_divide("row_index", shard_size) + 1,
        "position": (F.col("row_index") % shard_size + 1).cast("int"),
    }
    return with_row_index(lines, "line_no").withColumns(shard_columns).drop("row_index")


def run_split(lines: DataFrame, folder: str, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Write valid JSON lines to `folder/reviews/<shard file>` and the rest to `rejected_lines`.

    Returns each line's shard assignment; invalid lines are not assigned a position. Raises
    `FileExistsError` if the folder contains shards beyond this dump's last one, since their
    lines would be ingested twice.
    """
    parsed_df = with_json_value(repartition_small_input(lines, "line_no"))
    is_valid = F.col("value").isNotNull().alias("is_valid")
    validated_df = materialize(
        parsed_df.select("line_no", "line", is_valid), "checked_lines"
    )
    _require_no_stale_shards(validated_df.filter("is_valid"), folder, shard_size)
    rejected_df = validated_df.filter(~F.col("is_valid"))
    sharded_df = assign_shards(validated_df.filter("is_valid"), shard_size).withColumn(
        "file_name", shard_file_name(F.col("shard_no"))
    )
    # In valid JSON, CR and LF only occur between tokens, but readers treat them as line endings.
    single_line = F.regexp_replace("line", r"[\r\n]", " ")
    file_count, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_gzip_lines(
            sharded_df.withColumn("line", single_line), f"{folder}/reviews"
        ),
        lambda: store(rejected_df.drop("is_valid"), f"{folder}/rejected_lines"),
    )
    log.info("wrote %d shard files to %s", file_count, folder)
    return sharded_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "line_no", "is_valid", "shard_no", "position", "file_name"
    )


def split_review_dump(
    spark: SparkSession, data_dir: str, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Split `review_lines` into shards and return each line's file and position."""
    lines = SourceTables(spark, data_dir).review_lines
    return run_split(lines, new_scratch_path(spark, "split"), shard_size)


def _require_no_stale_shards(
    valid_lines: DataFrame, folder: str, shard_size: int
) -> None:
    spark = valid_lines.sparkSession
    if not storage.exists(spark, f"{folder}/{REVIEW_FOLDER}"):
        return
    path = F.concat(F.lit(REVIEW_FOLDER), "file_path")
    existing_files = list_files(spark, f"{folder}/{REVIEW_FOLDER}")
    max_shard = existing_files.agg(F.max(shard_number(path))).first()[0]
    if max_shard and (max_shard - 1) * shard_size >= valid_lines.count():
        raise FileExistsError(
            f"{folder} holds shards up to {max_shard}; split into a new folder"
        )
