"""Read lines from gzip files, rejecting corrupt files entirely.

With `ignoreCorruptFiles`, Spark keeps the lines read before the error in a truncated file.
A partial upload must contribute no lines, so blocks are emitted only after the checksum passes.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.partitioning import repartition_small_input

MAX_BUFFERED_BYTES = 256 << 20
_BLOCK_BYTES = 4 << 20


def decompress_lines(
    files: DataFrame, buffer_limit: int = MAX_BUFFERED_BYTES
) -> DataFrame:
    """Decompress (file_path, file_bytes) rows into (file_path, readable, line_no, line) rows.

    An empty or unreadable file yields one row with a null `line_no`. A line with invalid UTF-8
    keeps its number but has a null `line`. Files are decompressed once, in line-aligned blocks.
    Those that expand beyond `buffer_limit` bytes are verified first and streamed in a second pass.
    """

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["file_bytes"]):
                yield from _iter_file_batches(
                    path.as_py(), content.as_py(), buffer_limit
                )

    return (
        repartition_small_input(files.select("file_path", "file_bytes"), "file_path")
        .mapInArrow(
            decompress,
            "file_path string, readable boolean, line_no bigint, line binary",
        )
        .withColumn("line", F.try_validate_utf8(F.col("line").cast("string")))
    )


def _iter_file_batches(
    path: str, content: bytes, buffer_limit: int
) -> Iterator[pa.RecordBatch]:
    blocks = _verified_blocks(content, buffer_limit)

    def build_batch(line_numbers: pa.Array, lines: pa.Array) -> pa.RecordBatch:
        file_columns = [
            pa.repeat(value, len(lines)) for value in (path, blocks is not None)
        ]
        names = ["file_path", "readable", "line_no", "line"]
        return pa.record_batch([*file_columns, line_numbers, lines], names)

    line_count = 0
    for block in blocks or ():
        lines = pc.split_pattern(
            pa.array([block.removesuffix(b"\n")], pa.binary()), b"\n"
        ).values
        yield build_batch(pa.array(np.arange(len(lines)) + line_count + 1), lines)
        line_count += len(lines)
    if line_count == 0:
        yield build_batch(pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()))


def _verified_blocks(content: bytes, buffer_limit: int) -> Iterable[bytes] | None:
    """Return the decompressed blocks, or None if `content` is not a complete, valid gzip file."""
    if not content:
        return None
    buffered_blocks, total_bytes = [], 0
    try:
        for block in _iter_gzip_blocks(content):
            total_bytes += len(block)
            if total_bytes <= buffer_limit:
                buffered_blocks.append(block)
    except (OSError, EOFError, zlib.error):
        return None
    return (
        buffered_blocks if total_bytes <= buffer_limit else _iter_gzip_blocks(content)
    )


def _iter_gzip_blocks(content: bytes) -> Iterator[bytes]:
    with gzip.open(io.BytesIO(content)) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block + stream.readline()
