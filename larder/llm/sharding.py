"""Size-balanced sharding by minimax contiguous partitioning of groups of identical texts.

Groups are ordered by digest, which also shuffles the corpus. A binary search finds the smallest
byte capacity at which greedy packing needs no more than the given number of shards, and the
sequence is split using that capacity.

The search does not need to collect all groups. It tracks a bounded set of group boundaries and
queries Spark for more only in byte ranges where a greedy split point is uncertain. The resulting
capacity is still exact.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import null_to_empty
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import target_parallelism
from larder.operators.running import with_exclusive_running_total
from larder.workspace import materialize

ByteRange = tuple[int, int]
RangeRefiner = Callable[[Sequence[ByteRange]], Iterable[tuple[int, int, int]]]

ROW_OVERHEAD = 8
REFINEMENT_BINS = 16_384


def assign_shards(
    documents: DataFrame,
    shards: int,
    row_overhead: int = ROW_OVERHEAD,
    zoom_cells: int = REFINEMENT_BINS,
) -> DataFrame:
    """Build a shard manifest for `documents` (doc_id, text).

    The manifest has the columns (doc_id, digest, size, text_crc32, shard, slot).

    A row's size is its text's UTF-8 byte length plus `row_overhead`. Identical texts share a shard;
    null texts have zero length and form their own group. Slots are numbered from 0 within each
    shard, ordered by digest and id, and each duplicate row gets its own slot. The largest shard is
    minimal over all contiguous partitions. Within that capacity the split points are balanced so
    that the last shards are not undersized. With fewer groups than shards, some shards are empty.

    `zoom_cells` bounds the number of rows collected in one refinement step of the search.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("the shard count and the row overhead must be positive")
    with_offsets = _with_byte_offsets(documents, row_overhead)
    total_bytes = with_offsets.agg(F.sum("size")).first()[0] or 0
    groups = (
        with_offsets.groupBy("digest")
        .agg(F.min("offset").alias("start"))
        .select("start")
    )
    group_starts = materialize(groups, "group-starts")
    index = GroupBoundaryIndex(
        total_bytes, lambda ranges: _zoom(group_starts, ranges, zoom_cells)
    )
    splits = index.even_cuts(index.smallest_capacity(shards), shards)

    sharded = with_offsets.withColumn(
        "shard", _search_sorted(F.col("offset"), splits[1:-1])
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("row_no").alias("first_row_no"))
    slot = (F.col("row_no") - F.col("first_row_no")).alias("slot")
    manifest = sharded.join(F.broadcast(shard_starts), "shard")
    return manifest.select("doc_id", "digest", "size", "text_crc32", "shard", slot)


def write_shards(documents: DataFrame, manifest: DataFrame, output_path: str) -> None:
    """Write (doc_id, text, slot) to a new Parquet dataset partitioned by shard.

    A shard can be written by multiple tasks.
    """
    texts = documents.select(_text_digest().alias("digest"), "text").dropDuplicates(
        ["digest"]
    )
    rows = skew_safe_join(manifest, texts, "digest").select(
        "doc_id", "text", "slot", "shard"
    )
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)


class GroupBoundaryIndex:
    """A lazily refined index of the group boundaries between byte 0 and `total_bytes`.

    `refine` splits byte ranges into bins. For each bin containing group starts, it returns the
    first start, the last start and the number of starts.
    """

    def __init__(self, total_bytes: int, refine: RangeRefiner):
        self._total, self._zoom = total_bytes, refine
        self._known = sorted({0, total_bytes})
        # Start offsets of the ranges between known boundaries that may contain more boundaries.
        self._unexplored = {0} if total_bytes else set()

    def smallest_capacity(self, shards: int) -> int:
        self._explore([0])
        low, high = -(-self._total // shards), self._total
        while low < high:
            mid = (low + high) // 2
            low, high = (low, mid) if self.fits(mid, shards) else (mid + 1, high)
        return low

    def fits(self, capacity: int, shards: int) -> bool:
        """Check whether greedy packing fits all groups into `shards` shards of `capacity` bytes.

        More boundaries are fetched only while they could change the result.
        """
        while True:
            splits = self._greedy_cuts(capacity, shards, anywhere_unexplored=False)
            if splits[-1] == self._total:
                return True
            if (
                self._greedy_cuts(capacity, shards, anywhere_unexplored=True)[-1]
                < self._total
            ):
                return False
            self._explore(splits)

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Return balanced split points from 0 to the total size. `capacity` must satisfy `fits`.

        Each is the known boundary closest to an equal share of the remaining bytes, among those
        that keep both the current shard and the remaining shards within capacity.
        """
        known, last = self._known, len(self._known) - 1
        lower_bounds = [last]
        for _ in range(shards - 1):
            lower_bounds.append(bisect_left(known, known[lower_bounds[-1]] - capacity))
        splits = [0]
        for remaining in reversed(range(shards)):
            start = known[splits[-1]]
            low = max(lower_bounds[remaining], min(splits[-1] + 1, last))
            high = max(
                low, min(bisect_right(known, start + capacity) - 1, last - remaining)
            )
            target = start + (self._total - start) // (remaining + 1)
            upper = bisect_left(known, target, low, high)
            splits.append(
                min(max(upper - 1, low), upper, key=lambda i: abs(known[i] - target))
            )
        return [known[i] for i in splits]

    def _greedy_cuts(
        self, capacity: int, shards: int, anywhere_unexplored: bool
    ) -> list[int]:
        """Return split points that fill each shard up to the last known boundary that fits.

        With `anywhere_unexplored`, optimistically allow splits at any offset in unexplored ranges.
        """
        splits = [0]
        for _ in range(shards):
            limit = min(splits[-1] + capacity, self._total)
            boundary = self._known[bisect_right(self._known, limit) - 1]
            splits.append(
                limit
                if anywhere_unexplored and boundary in self._unexplored
                else boundary
            )
        return splits

    def _explore(self, boundaries: Iterable[int]) -> None:
        starts = sorted(self._unexplored.intersection(boundaries))
        ranges = [
            (start, self._known[bisect_right(self._known, start)]) for start in starts
        ]
        self._unexplored.difference_update(starts)
        known = set(self._known)
        for first, last, count in self._zoom(ranges) if ranges else ():
            known.update((first, last))
            if count > 2:
                self._unexplored.add(first)
        self._known = sorted(known)


def _text_digest() -> Column:
    return F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))


def _with_byte_offsets(documents: DataFrame, row_overhead: int) -> DataFrame:
    """Compute each row's byte `offset` and `row_no` in digest order. Large groups span tasks."""
    text_bytes = null_to_empty("text").cast("binary")
    sizes = documents.select(
        "doc_id",
        _text_digest().alias("digest"),
        (F.length(text_bytes).cast("long") + row_overhead).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place"),
    )
    sort_keys = ("digest", "doc_id", "place")
    ordered = (
        materialize(sizes, "sizes")
        .repartitionByRange(target_parallelism(documents.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", F.monotonically_increasing_id())
    )
    rows = materialize(ordered, "ordered-sizes")
    # `place` stores the per-partition row number in its low 33 bits and the partition id above.
    blocks = [
        lambda row_id: F.shiftright(row_id, 12),
        lambda block: F.shiftright(block, 21),
    ]
    for name, weight in (("offset", F.col("size")), ("row_no", F.lit(1))):
        with_totals = with_exclusive_running_total(rows, weight, "place", blocks)
        rows = materialize(with_totals.withColumnRenamed("total_before", name), name)
    return rows


def _zoom(group_starts: DataFrame, ranges: Sequence[ByteRange], num_bins: int) -> list:
    """Collect (first start, last start, group count) per equal-width bin of the sorted `ranges`."""
    bins_per_range = max(num_bins // len(ranges), 2)
    lows, highs = zip(*ranges)
    widths = [-((low - high) // bins_per_range) for low, high in ranges]
    start = F.col("start")
    range_index = F.col("stretch")
    low, high, width = (
        F.lit(list(values))[range_index] for values in (lows, highs, widths)
    )
    return (
        group_starts.withColumn("stretch", _search_sorted(start, lows[1:]))
        .filter((low <= start) & (start < high))
        .groupBy("stretch", start - (start - low) % width)
        .agg(
            F.min(start).alias("first"),
            F.max(start).alias("last"),
            F.count("*").alias("groups"),
        )
        .select("first", "last", "groups")
        .collect()
    )


def _search_sorted(
    value: Column, sorted_values: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the `sorted_values` that are <= `value`."""
    if not sorted_values:
        return F.lit(offset)
    mid = len(sorted_values) // 2
    left = _search_sorted(value, sorted_values[:mid], offset)
    right = _search_sorted(value, sorted_values[mid + 1 :], offset + mid + 1)
    return F.when(value < sorted_values[mid], left).otherwise(right)
