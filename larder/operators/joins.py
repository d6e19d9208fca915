"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash takes eight bytes, regardless of key length.
MAX_BROADCAST_HASHES = 1_000_000

_KEY_HASH_COLUMN = "key_hash"

KeyPrefilter = Callable[[DataFrame], DataFrame]


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or
    after the join silently disables that optimization. Joining on both the key and its hash
    forces dedicated shuffles. Spark still broadcasts a side that is small enough.

    The join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_equal_types(left, right, keys)
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        right.withColumn(_KEY_HASH_COLUMN, key_hash), [*keys, _KEY_HASH_COLUMN], how
    )
    return joined.drop(_KEY_HASH_COLUMN)


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows.

    Intended for DataFrames with only a few fixed-width columns.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def keep_all(table: DataFrame) -> DataFrame:
    """Return `table` unchanged. This is the no-op `KeyPrefilter`."""
    return table


def build_key_prefilter(
    batch: DataFrame, key: Sequence[str], max_rows: int = MAX_BROADCAST_HASHES
) -> KeyPrefilter:
    """Build a filter that avoids shuffling a whole large table to join it with a small `batch`.

    The filter keeps every row whose key occurs in the batch, but allows false positives, so an
    exact join must follow. The batch is counted first: with at most `max_rows` rows, its key
    hashes are broadcast. A larger batch justifies the shuffle, so the filter keeps all rows.
    """
    if batch.count() > max_rows:
        return keep_all
    key_hash = F.xxhash64(*key)
    batch_hashes = F.broadcast(batch.select(key_hash.alias(_KEY_HASH_COLUMN)))

    def prefilter(table: DataFrame) -> DataFrame:
        _require_equal_types(table, batch, key)
        return (
            table.withColumn(_KEY_HASH_COLUMN, key_hash)
            .join(batch_hashes, _KEY_HASH_COLUMN, "left_semi")
            .drop(_KEY_HASH_COLUMN)
        )

    return prefilter


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Equal values of different types have different hashes."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"join key {key} has different types on the two sides")
