"""Find short benchmark items in long documents with a size-partitioned MinHash containment search.

An item is contained in a document if the fraction of its distinct word shingles found anywhere in
the document meets a threshold. Case and punctuation are ignored.

Items are partitioned by size, in powers of two. Each partition determines the size k of its items'
bottom-k MinHash sketches, the maximum hash value included in a document's sketch, and how many of
the k min-hashes must match. The matching fraction estimates containment directly, so unlike a
Jaccard estimate it does not shrink as the document grows. Candidates are then verified exactly.

The index is built by tasks and memory-mapped by the workers, so the corpus is never shuffled.
"""

import functools
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.array_files import ArrayStore
from larder.llm.ragged import (
    lengths_to_offsets,
    positions_by_value,
    concat_ranges,
    run_starts,
)
from larder.llm.words import (
    ShingleSets,
    bare_words,
    shingle_sets,
    shingles,
    text_slices,
)

THRESHOLD = 0.8
SHINGLE_WORDS = 5
SKETCH_SIZE = 32
MISS_PROBABILITY = 1e-9
SEGMENT_BYTES = 16 << 20

_PRESENCE_SLOTS_PER_MINIMUM = 16


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of benchmark items, where each segment file holds items from one size partition.

    `segments` maps each file name to the required number of min-hash matches.
    """

    folder: ArrayStore
    segments: dict[str, int]
    threshold: float
    shingle_words: int

    def items_in(self, text: Column | str) -> Column:
        """Return an array of (item_id, containment) for the items contained in `text`.

        Results are sorted by descending containment, then by id. Null or empty text has no matches.
        """

        @F.arrow_udf("array<struct<item_id:bigint,containment:double>>")
        def contained_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            result_type = pa.list_(
                pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
            )
            segments = [
                _Segment(self.folder.map(name), n) for name, n in self.segments.items()
            ]
            for texts in text_slices(batches):
                hashes, offsets = shingles(bare_words(texts), self.shingle_words)
                matches = defaultdict(list)
                for segment in segments:
                    for doc_index, items in segment.candidates(hashes, offsets):
                        doc_hashes = hashes[offsets[doc_index] : offsets[doc_index + 1]]
                        matches[doc_index] += segment.verified(
                            items, np.sort(doc_hashes), self.threshold
                        )
                yield pa.array(
                    [
                        sorted(matches[i], key=_match_sort_key)
                        for i in range(len(texts))
                    ],
                    result_type,
                )

        return contained_items(text)


def index_benchmark(
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sketch_size: int = SKETCH_SIZE,
    segment_bytes: int = SEGMENT_BYTES,
) -> BenchmarkIndex:
    """Build an index of `items` (item_id, text), with about `segment_bytes` of text per task.

    The false negative probability is at most `MISS_PROBABILITY`; sketches grow beyond `sketch_size`
    when a low threshold requires it. Rows are deduplicated. Items without words never match, and
    an item shorter than a shingle only matches a text consisting of exactly its words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    spark = items.sparkSession
    store = ArrayStore(spark, "benchmark-index")
    plans = [partition_plan(power, threshold, sketch_size) for power in range(32)]

    def write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        rows = pa.concat_batches(batches)
        texts = pa.concat_arrays(list(text_slices([rows["text"]])))
        sets = shingle_sets(bare_words(texts), shingle_words)
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        for power, positions in positions_by_value(
            np.log2(np.diff(sets.offsets)[non_empty]).astype(int)
        ):
            name, (size, min_matches) = (
                f"size-{1 << power}-{uuid.uuid4().hex}",
                plans[power],
            )
            item_indices = non_empty[positions]
            arrays = _build_segment_arrays(sets, item_indices, size)
            store.write(name, item_ids=rows["item_id"].take(item_indices), **arrays)
            yield pa.record_batch({"name": [name], "needed": [min_matches]})

    distinct_df = items.select(F.col("item_id").cast("long"), "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitioned_df = distinct_df.repartition(
        total_bytes // segment_bytes + 1, "item_id", "text"
    )
    segments = dict(
        partitioned_df.mapInArrow(
            write_segments, "name string, needed bigint"
        ).collect()
    )
    store.publish(spark)
    return BenchmarkIndex(store, segments, threshold, shingle_words)


def find_contamination(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return (doc_id, is_contaminated, containment, items) for each (doc_id, text) row.

    `items` is the result of `BenchmarkIndex.items_in`. `containment` is the maximum over those
    items, or 0 if there are none.
    """
    matches_df = documents.select("doc_id", index.items_in("text").alias("items"))
    return matches_df.select(
        "doc_id",
        (F.size("items") > 0).alias("is_contaminated"),
        F.coalesce(F.array_max("items.containment"), F.lit(0.0)).alias("containment"),
        "items",
    )


def drop_contaminated(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    return documents.filter(F.size(index.items_in("text")) == 0)


@functools.cache
def partition_plan(power: int, threshold: float, sketch_size: int) -> tuple[int, int]:
    """Return (sketch size, required matches) for shingle counts in [2**power, 2**(power + 1)).

    The min-hashes sample an item's shingles without replacement. The match count of a contained
    item therefore obeys Hoeffding's bound for a binomial variable, and is at least the sketch size
    minus the maximum number of missing shingles.
    """
    min_shingles = 1 << power
    max_shingles = (2 << power) - 1
    size = min(sketch_size, min_shingles)
    while True:
        max_missing = max_shingles - math.ceil(threshold * max_shingles - 1e-9)
        min_matches = max(
            min(size, min_shingles) - max_missing, _min_sketch_matches(size, threshold)
        )
        if min_matches >= 1 or size > max_missing:
            return size, max(
                min(min_matches, math.ceil(threshold * min_shingles - 1e-9)), 1
            )
        size *= 2


def _min_sketch_matches(sketch_size: int, threshold: float) -> int:
    """Return a lower bound on min-hash matches, violated with probability <= `MISS_PROBABILITY`."""
    if threshold == 1:
        return sketch_size
    for match_count in range(sketch_size):
        match_rate = match_count / sketch_size
        outcomes = ((match_rate, threshold), (1 - match_rate, 1 - threshold))
        kl_divergence = sum(p * math.log(p / q) for p, q in outcomes if p)
        if (
            match_rate >= threshold
            or math.exp(-sketch_size * kl_divergence) > MISS_PROBABILITY
        ):
            return match_count
    return sketch_size


def _build_segment_arrays(
    sets: ShingleSets, item_indices: np.ndarray, sketch_size: int
) -> dict[str, np.ndarray]:
    """Build a sorted min-hash inverted index and the full shingle sets for the selected items."""
    starts = sets.offsets[item_indices]
    lengths = np.diff(sets.offsets)[item_indices]
    sketch_lengths = np.minimum(lengths, sketch_size)
    min_hashes = sets.hashes[concat_ranges(starts, sketch_lengths)]
    order = np.argsort(min_hashes)
    presence = np.zeros(
        1 << (_PRESENCE_SLOTS_PER_MINIMUM * len(min_hashes)).bit_length(), np.uint8
    )
    presence[min_hashes.view(np.int64) & (len(presence) - 1)] = 1
    return {
        "minima": min_hashes[order],
        "owners": np.repeat(np.arange(len(item_indices)), sketch_lengths)[order],
        "presence": presence,
        "shingles": sets.hashes[concat_ranges(starts, lengths)],
        "offsets": lengths_to_offsets(lengths),
    }


class _Segment:
    """The memory-mapped arrays of one index file."""

    def __init__(self, arrays: dict[str, pa.Array], needed: int):
        self._needed = needed
        self._item_ids = arrays["item_ids"]
        self._minima = arrays["minima"].to_numpy()
        self._owners = arrays["owners"].to_numpy()
        self._presence = arrays["presence"].to_numpy().view(bool)
        self._shingles = arrays["shingles"].to_numpy()
        self._offsets = arrays["offsets"].to_numpy()

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for candidates with enough min-hash matches."""
        may_match = self._presence[hashes.view(np.int64) & (len(self._presence) - 1)]
        positions = np.flatnonzero(may_match & (hashes <= self._minima[-1]))
        positions = positions[
            self._minima[self._minima.searchsorted(hashes[positions])]
            == hashes[positions]
        ]
        doc_indices = offsets.searchsorted(positions, "right") - 1
        starts = run_starts(doc_indices)
        ends = np.append(starts, len(doc_indices))[1:]
        has_min_matches = ends - starts >= self._needed
        for start, end in zip(starts[has_min_matches], ends[has_min_matches]):
            matched_hashes = np.unique(hashes[positions[start:end]])
            lo, hi = (
                self._minima.searchsorted(matched_hashes, side)
                for side in ("left", "right")
            )
            items, counts = np.unique(
                self._owners[concat_ranges(lo, hi - lo)], return_counts=True
            )
            if len(items := items[counts >= self._needed]):
                yield int(doc_indices[start]), items

    def verified(
        self, items: np.ndarray, sorted_hashes: np.ndarray, threshold: float
    ) -> list:
        """Return (item_id, containment) for `items` whose exact containment meets `threshold`."""
        sizes = self._offsets[items + 1] - self._offsets[items]
        item_hashes = self._shingles[concat_ranges(self._offsets[items], sizes)]
        is_present = (
            sorted_hashes.take(sorted_hashes.searchsorted(item_hashes), mode="clip")
            == item_hashes
        )
        scores = (
            np.add.reduceat(is_present, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
            / sizes
        )
        is_match = scores >= threshold
        return list(
            zip(
                self._item_ids.take(items[is_match]).to_pylist(),
                scores[is_match].tolist(),
            )
        )


def _match_sort_key(match: tuple[int | None, float]) -> tuple[float, float]:
    item_id, containment = match
    return -containment, math.inf if item_id is None else item_id
