"""NumPy helpers for ragged arrays: variable-length rows stored in one flat array.

Row `i` of such an array is `values[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start, ..., start + length - 1` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group small non-negative integers into (value, indices) pairs, both in ascending order."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    order = np.argsort(downcast, kind="stable")
    starts = run_starts(downcast[order])
    return zip(downcast[order[starts]].tolist(), np.split(order, starts[1:]))
