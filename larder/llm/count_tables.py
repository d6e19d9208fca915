"""Aggregate counts in Spark and store them as sorted hash arrays.

A corpus has about as many n-grams as words, far too many for one Spark row each. Tasks therefore
pre-aggregate their records and shuffle them as compressed blocks, one per target shard. Records
are sharded by hash range, and even the most frequent word costs only one record per block.

Each shard stores sorted keys and their counters. Leading key bits are implied by the shard and a
bucket directory, and counters are dictionary-encoded as ranks of their distinct combinations
(Pauls and Klein, 2011). The most frequent ranks take one byte, and an n-gram takes under six.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.array_files import ArrayStore
from larder.llm.ragged import lengths_to_offsets, positions_by_value, run_starts
from larder.llm.words import GOLDEN_GAMMA, mix64

BLOCK_SCHEMA = "shard int, block binary"

_BUFFERED_RECORDS = 2_000_000
_BUCKET_SIZE_BITS = 4
_RARE_RANK = 255


class Records(NamedTuple):
    """A columnar batch of unsigned integers. `counters` are summed for records with equal `ids`."""

    ids: Sequence[np.ndarray]
    counters: Sequence[np.ndarray]

    def take(self, indices: np.ndarray | slice) -> "Records":
        return Records(*([column[indices] for column in columns] for columns in self))


ShardHandler = Callable[[int, np.ndarray, Records], Iterable[pa.RecordBatch]]


def hash_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across `columns`."""
    keys = np.uint64(0)
    for column in columns:
        keys = mix64(column.astype(np.uint64) + GOLDEN_GAMMA + keys)
    return keys


def downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def sum_by_key(batches: Sequence[Records]) -> tuple[np.ndarray, Records]:
    """Sum counters by key and return the distinct keys in ascending order with one record each."""
    ids = [np.concatenate(chunks) for chunks in zip(*(batch.ids for batch in batches))]
    keys = hash_keys(ids)
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    ends = np.append(starts, len(keys))[1:] - 1
    first_indices = order[starts]
    counters = []
    for chunks in zip(*(batch.counters for batch in batches)):
        running_totals = np.concatenate(chunks)[order].cumsum(dtype=np.int64)
        counters.append(downcast(np.diff(running_totals[ends], prepend=0)))
    return keys[starts], Records([column[first_indices] for column in ids], counters)


def to_block_batch(shards: Sequence[int], batches: Iterable[Records]) -> pa.RecordBatch:
    blocks = pa.array(map(_serialize_block, batches), pa.binary())
    return pa.record_batch({"shard": pa.array(shards, pa.int32()), "block": blocks})


def deserialize_block(block: bytes) -> Records:
    row_count, id_count, column_count = struct.unpack_from("<QBB", block)
    header_size = struct.calcsize("<QBB")
    widths = list(block[header_size : header_size + column_count])
    raw = pa.decompress(
        block[header_size + column_count :], row_count * sum(widths), "zstd"
    )
    byte_planes = iter(np.frombuffer(raw, np.uint8).reshape(sum(widths), row_count))
    columns = [
        np.stack([next(byte_planes) for _ in range(width)], axis=1)
        .view(f"<u{width}")
        .ravel()
        for width in widths
    ]
    columns[0] = downcast(columns[0].cumsum(dtype=np.uint64))
    return Records(columns[:id_count], columns[id_count:])


class CountTable(NamedTuple):
    """A table of 2**`shard_bits` files that stores `kept_bits` per key after the implied prefix.

    With 32 stored bits, the false positive rate is about one in 300 million, regardless of table
    size. With 64, the full key is compared.
    """

    folder: ArrayStore
    name: str
    shard_bits: int
    kept_bits: int

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return _leading_bits(keys, self.shard_bits)

    def scatter(self, batches: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's records in bounded buffers and partition them by shard."""
        for buffered in _buffer_records(batches):
            keys, records = sum_by_key(buffered)
            shards = self.shards_of(keys)
            # Sorting each block by its first id column greatly improves compression.
            records = records.take(
                np.argsort(shards << 32 | records.ids[0].astype(np.uint32))
            )
            starts = run_starts(shards)
            shard_slices = map(slice, starts, np.append(starts, len(keys))[1:])
            yield to_block_batch(
                shards[starts].tolist(), map(records.take, shard_slices)
            )

    def gather(self, blocks: DataFrame, shard_handler: ShardHandler) -> DataFrame:
        """Lazily shuffle `blocks`, aggregate each shard and emit the blocks from `shard_handler`.

        Negative shard numbers denote summaries, which are aggregated but bypass the handler.
        """

        def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records_by_shard = defaultdict(list)
            for batch in batches:
                for shard, block in zip(
                    batch["shard"].to_pylist(), batch["block"].to_pylist()
                ):
                    records_by_shard[shard].append(deserialize_block(block))
            for shard in list(records_by_shard):
                keys, records = sum_by_key(records_by_shard.pop(shard))
                if shard < 0:
                    yield to_block_batch([shard], [records])
                else:
                    yield from shard_handler(shard, keys, records)

        return blocks.repartitionById(1 << self.shard_bits, "shard").mapInArrow(
            merge_shards, BLOCK_SCHEMA
        )

    def split_keys(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's bucket within its shard and its fingerprint (the stored key bits)."""
        within_shard = keys << np.uint64(self.shard_bits)
        fingerprints = (
            within_shard << np.uint64(bucket_bits) >> np.uint64(64 - self.kept_bits)
        )
        return _leading_bits(within_shard, bucket_bits), fingerprints.astype(
            f"u{self.kept_bits // 8}"
        )

    def file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}"

    def write(
        self, shard: int, keys: np.ndarray, counters: Sequence[np.ndarray]
    ) -> None:
        """Write one shard's keys and counters. `keys` must be in ascending order."""
        bucket_bits = max(len(keys).bit_length() - _BUCKET_SIZE_BITS, 0)
        buckets, fingerprints = self.split_keys(keys, bucket_bits)
        codes = pa.array(hash_keys(counters)).dictionary_encode().indices.to_numpy()
        rank_by_code = np.argsort(np.argsort(-np.bincount(codes), kind="stable"))
        ranks = rank_by_code[codes]
        row_by_rank = np.empty_like(rank_by_code)
        row_by_rank[ranks] = np.arange(len(ranks))
        rare_indices = np.flatnonzero(ranks >= _RARE_RANK)
        self.folder.write(
            self.file_name(shard),
            directory=downcast(
                lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
            ),
            keys=fingerprints,
            ranks=np.minimum(ranks, _RARE_RANK).astype(np.uint8),
            rare_places=rare_indices.astype(np.uint32),
            rare_ranks=downcast(ranks[rare_indices]),
            counters=np.array(
                [column[row_by_rank] for column in counters], np.int64
            ).ravel(),
        )


class MappedTable:
    """Reader for a fully written count table. Each task memory-maps shards on first access.

    `sizes` holds the number of keys in each shard; an empty shard has no file.
    """

    def __init__(self, table: CountTable, sizes: np.ndarray, counter_count: int):
        self.sizes = sizes
        self._table = table
        self._counter_count = counter_count
        self._shards: dict[int, dict[str, np.ndarray]] = {}

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one row per counter and one column per key, with zeros for missing keys."""
        counters = np.zeros((self._counter_count, len(keys)), np.int64)
        for shard, query_indices in positions_by_value(self._table.shards_of(keys)):
            if not self.sizes[shard]:
                continue
            if shard not in self._shards:
                self._shards[shard] = self._table.folder.map_numbers(
                    self._table.file_name(shard)
                )
            arrays = self._shards[shard]
            positions, hits = self._search(arrays, keys[query_indices])
            query_indices = query_indices[hits]
            positions = positions[hits]
            ranks = arrays["ranks"][positions].astype(np.intp)
            rare_indices = np.flatnonzero(ranks == _RARE_RANK)
            rare_offsets = arrays["rare_places"].searchsorted(
                positions[rare_indices].astype(np.uint32)
            )
            ranks[rare_indices] = arrays["rare_ranks"][rare_offsets]
            for row, values in zip(
                counters, arrays["counters"].reshape(self._counter_count, -1)
            ):
                row[query_indices] = values[ranks]
        return counters

    def _search(
        self, arrays: dict[str, np.ndarray], keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized binary search for each key within its bucket."""
        directory = arrays["directory"]
        stored = arrays["keys"]
        buckets, fingerprints = self._table.split_keys(
            keys, (len(directory) - 1).bit_length() - 1
        )
        positions = directory[buckets].astype(np.int64)
        lengths = directory[buckets + 1].astype(np.int64) - positions
        for _ in range(int(lengths.max() - 1).bit_length()):
            steps = lengths >> 1
            positions += steps * (
                stored.take(positions + steps, mode="clip") <= fingerprints
            )
            lengths -= steps
        return positions, np.flatnonzero(
            (lengths > 0) & (stored.take(positions, mode="clip") == fingerprints)
        )


def _leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(1) >> np.uint64(63 - bits)).view(np.int64)


def _buffer_records(batches: Iterable[Records]) -> Iterator[list[Records]]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch.ids[0])
        if row_count >= _BUFFERED_RECORDS:
            yield buffered
            buffered, row_count = [], 0
    if row_count:
        yield buffered


def _serialize_block(records: Records) -> bytes:
    """Delta-encode the first column, split all columns into byte planes and compress with zstd."""
    deltas = np.diff(records.ids[0].astype(np.uint64), prepend=np.uint64(0))
    columns = [
        downcast(column) for column in (deltas, *records.ids[1:], *records.counters)
    ]
    widths = [column.itemsize for column in columns]
    byte_planes = b"".join(
        column.astype(f"<u{width}").view(np.uint8)[byte::width].tobytes()
        for column, width in zip(columns, widths)
        for byte in range(width)
    )
    header = struct.pack(
        "<QBB", len(columns[0]), len(records.ids), len(columns)
    ) + bytes(widths)
    return header + pa.compress(byte_planes, "zstd", asbytes=True)
