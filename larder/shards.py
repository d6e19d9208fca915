"""Runs of consecutive shards, the unit in which jobs are run and repeated."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_LITERALS = 1000


@dataclass(frozen=True)
class Shards:
    """The shards from `first` to `last`, both included. None leaves that end open."""

    first: int | None = None
    last: int | None = None

    @classmethod
    def only(cls, shard_no: int) -> "Shards":
        return cls(shard_no, shard_no)

    @classmethod
    def spanning(cls, rows: DataFrame) -> "Shards | None":
        """From the lowest to the highest shard of `rows`; None if there are no rows."""
        first, last = rows.agg(F.min("shard_no"), F.max("shard_no")).first()
        return None if first is None else cls(first, last)

    @property
    def is_closed(self) -> bool:
        return self.first is not None and self.last is not None

    def at_most(self, count: int) -> bool:
        """Whether there is room for no more than `count` shards."""
        return self.is_closed and self.last - self.first < count

    def of(self, rows: DataFrame) -> DataFrame:
        """The rows in these shards. Other shards' folders and row groups are not read."""
        if self.first is not None:
            rows = rows.filter(F.col("shard_no") >= self.first)
        if self.last is not None:
            rows = rows.filter(F.col("shard_no") <= self.last)
        return rows


ALL_SHARDS = Shards()


def filter_by_shard_numbers(rows: DataFrame, numbers: Sequence[int]) -> DataFrame:
    """The rows of the listed shards. A long list is joined, as it would slow down every plan."""
    if len(numbers) <= _MAX_LITERALS:
        return rows.filter(F.col("shard_no").isin(list(numbers)))
    listed = rows.sparkSession.createDataFrame(pa.table({"shard_no": numbers}))
    spanned = Shards(min(numbers), max(numbers)).of(rows)
    return spanned.join(F.broadcast(listed), "shard_no", "left_semi")


def batch_shards_by_size(
    sizes: Iterable[tuple[int, int]], max_size: int
) -> Iterator[list[int]]:
    """Cut ascending (shard_no, size) into runs of whole shards of at most `max_size` together.

    A larger shard is a run of its own.
    """
    run, total = [], 0
    for shard_no, size in sizes:
        if run and total + size > max_size:
            yield run
            run, total = [], 0
        run.append(shard_no)
        total += size
    if run:
        yield run


def split_off_first_shard(
    rows: DataFrame, among: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows of the lowest shard that occurs in `among`, and those of all later shards."""
    span = Shards.spanning(among)
    if span is None:
        return rows, rows
    return Shards(last=span.first).of(rows), Shards(first=span.first + 1).of(rows)
