"""Validation and basic operations for numeric arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLOAT_BITS = 24


def vector_validation_error(vector: Column, size: int) -> Column:
    """Return 'wrong_size', 'not_finite' or 'all_zero' for an invalid vector, or null if valid."""
    # NaN sorts above all other values. array_contains returns null if there is no match and the
    # array contains a null.
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    has_null = F.array_contains(vector, F.lit(math.inf).cast("float")).isNull()
    return (
        F.when(vector.isNull() | (F.size(vector) != size), "wrong_size")
        .when(
            has_null | (max_value >= math.inf) | (min_value == -math.inf), "not_finite"
        )
        .when((max_value == 0) & (min_value == 0), "all_zero")
    )


def require_size(vector: Column, size: int) -> Column:
    """Return the vector unchanged, or fail the job if it is null or has the wrong size."""
    return F.when(F.size(vector) == size, vector).otherwise(
        F.raise_error(f"every vector must hold {size} numbers")
    )


def uniform_vector(seed: Column, size: int) -> Column:
    """Generate uniform pseudorandom floats in [0, 1), determined only by the `seed` string."""

    def hash_to_float(digest: Column, index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(index, digest), 64 - _FLOAT_BITS)
        return (bits / (1 << _FLOAT_BITS)).cast("float")

    return F.transform(F.array_repeat(F.unhex(F.md5(seed)), size), hash_to_float)


def one_hot_vector(index: Column, size: Column) -> Column:
    """One-hot encode `index` as a vector of length `size`. A null index gives all zeros."""
    zero = F.lit(0.0)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, size - index - 1),
    )
    return F.coalesce(encoded, F.array_repeat(zero, size))
