"""Shared column expressions for the corpus operators."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASHES_PER_BUCKET = 4


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a `transform` or `filter` lambda, Spark would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def complex_literal(value: list, schema: str) -> Column:
    """Build a large or nested literal from a single JSON string that Spark parses during planning.

    Use it downstream of `defer_to_executors`.
    """
    return F.from_json(F.lit(json.dumps(value)), schema)


def defer_to_executors(value: Column) -> Column:
    """Wrap `value` in a no-op generator so that all downstream projections run on the executors.

    Spark evaluates projections over local relations during planning, before constant folding,
    which would re-parse a `complex_literal` on every use.
    """
    return F.explode(F.array(value))


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this needs no Python worker."""
    literal = complex_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def build_membership_predicate(hashes: Collection[int]) -> Callable[[Column], Column]:
    """Build a membership predicate for a bounded set of 64-bit `hashes`.

    The set is embedded in the query plan as a hash table.
    """
    buckets = [[] for _ in range(len(hashes) // _HASHES_PER_BUCKET + 1)]
    for value in sorted(hashes):
        buckets[value % len(buckets)].append(value)
    hash_table = complex_literal(buckets, "array<array<bigint>>")
    return lambda value: F.array_contains(
        hash_table[F.pmod(value, len(buckets))], value
    )


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, marks and digits. Null gives an empty array."""
    return F.array_remove(
        F.split(F.lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold using the CRC-32 of the id as a string, modulo `num_folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
