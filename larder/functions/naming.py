"""Naming conventions for shard files and their outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_FOLDER = "reviews/"
CURSOR_FILE = "check_num/check.txt"
SHARD_PREFIX = "reviews_shard_"
SHARD_SUFFIX = ".jsonl.gz"
MERGED_SUFFIX = "_merge.jsonl.gz"
CLEANED_SUFFIX = "_cleaned"

# Shard file name patterns, with a single capture group for the shard number. The split job
# zero-pads numbers to six digits; shard numbers from 1,000,000 onward are longer.
SHARD_PATTERN = r"reviews_shard_([0-9]{6}|[1-9][0-9]{6,17})\.jsonl\.gz"
SIX_DIGIT_PATTERN = r"reviews_shard_([0-9]{6})\.jsonl\.gz"


def shard_file_name(shard_no: Column) -> Column:
    return F.format_string(f"{SHARD_PREFIX}%06d{SHARD_SUFFIX}", shard_no)


def shard_number(path: Column, pattern: str = SHARD_PATTERN) -> Column:
    """Extract the shard number from a path in the review folder, or null if it does not match."""
    return F.regexp_extract(path, rf"\A{REVIEW_FOLDER}(?:{pattern})\z", 1).try_cast(
        "bigint"
    )


def merged_shard_number(file_name: Column, pattern: str = SHARD_PATTERN) -> Column:
    """Extract the shard number from a merged output file name, or null if it does not match."""
    stem = F.left(file_name, F.length(file_name) - len(MERGED_SUFFIX))
    return shard_number(
        F.concat(F.lit(REVIEW_FOLDER), stem, F.lit(SHARD_SUFFIX)), pattern
    )


def is_archive_under(path: Column, folder: str = REVIEW_FOLDER) -> Column:
    """Check whether a path is a gzipped JSON Lines file at any depth under `folder`."""
    return path.startswith(folder) & path.endswith(SHARD_SUFFIX)


def is_extract_input(path: Column) -> Column:
    """Check whether a path is a gzipped JSON Lines file directly in the review folder."""
    return is_archive_under(path) & (F.locate("/", path, len(REVIEW_FOLDER) + 1) == 0)


def output_name(path: Column, suffix: str) -> Column:
    """Return a shard file's base name with its extension replaced by `suffix`."""
    file_name = F.substring_index(path, "/", -1)
    return F.concat(
        F.left(file_name, F.length(file_name) - len(SHARD_SUFFIX)), F.lit(suffix)
    )
