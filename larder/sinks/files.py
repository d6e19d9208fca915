"""Executor-side sinks for files with exact names and contents.

Spark's writers choose their own file names and have no binary format. These sinks write
through Arrow's file systems instead, with the session's object store endpoint and credentials.
Each file is written to a temporary path and renamed when complete, so task retries are safe.
"""

import contextlib
import gzip
import hashlib
import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrame, SparkSession

from larder import storage

_READ_BYTES = 1 << 20
_GZIP_LEVEL = 4

# Maps Arrow S3 options to their Hadoop configuration keys.
_OBJECT_STORE_OPTIONS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
}


def copy_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Lazily write each (name, content) row as a file under `output_dir`.

    An action on the result runs the copy and yields (name, size_bytes, sha256, error), computed
    from the written file. A failed copy sets `error` and does not stop the others.
    """
    folder = TaskFolder(files.sparkSession, output_dir)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        utf8 = pa.string()
        schema = pa.schema(
            {"name": utf8, "size_bytes": pa.int64(), "sha256": utf8, "error": utf8}
        )
        for batch in batches:
            pairs = zip(batch["name"].to_pylist(), batch["content"])
            results = [
                _copy_file(folder, name, content.as_buffer()) for name, content in pairs
            ]
            yield pa.RecordBatch.from_pylist(results, schema=schema)

    result_schema = "name string, size_bytes bigint, sha256 string, error string"
    return files.select("name", "content").mapInArrow(copy_partition, result_schema)


def write_gzip_lines(lines: DataFrame, output_dir: str) -> int:
    """Write (file_name, position, line) rows as one gzip file per name and return the file count.

    Each file is streamed through a single task, so callers must limit the lines per file.
    """
    folder = TaskFolder(lines.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, chunks in itertools.groupby(
            _iter_file_chunks(batches), operator.itemgetter(0)
        ):
            with folder.create(name) as raw, gzip.GzipFile(
                "", "wb", _GZIP_LEVEL, raw, 0
            ) as gz:
                for _, chunk in chunks:
                    gz.write(chunk)
            yield pa.record_batch({"file_name": [name]})

    sorted_df = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "position"
    )
    return (
        sorted_df.select("file_name", "line")
        .mapInArrow(write_files, "file_name string")
        .count()
    )


def arrow_file_system(spark: SparkSession, uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-compatible URI to an Arrow file system and the path within it."""
    if not uri.startswith("s3a://"):
        return FileSystem.from_uri(uri)
    options = {
        option: value
        for option, hadoop_key in _OBJECT_STORE_OPTIONS.items()
        if (value := storage.hadoop_setting(spark, hadoop_key))
    }
    if storage.hadoop_setting(spark, "fs.s3a.connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return S3FileSystem(**options), unquote(uri.removeprefix("s3a://")).rstrip("/")


class TaskFolder:
    """A serializable handle to a directory that the driver creates and tasks write to."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._files, self._root = arrow_file_system(
            spark, storage.make_folder(spark, output_dir)
        )

    @contextlib.contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"not a plain relative path: {name!r}")
        target_path = f"{self._root}/{name}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.writing-{uuid.uuid4().hex}"
        self._files.create_dir(parent_dir)
        try:
            with self._files.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            self._files.move(temp_path, target_path)
        except OSError:
            with contextlib.suppress(OSError):
                self._files.delete_file(temp_path)
            raise

    def measure(self, name: str) -> tuple[int, str]:
        """Return the size in bytes and the SHA-256 checksum of a stored file."""
        size, digest = 0, hashlib.sha256()
        with self._files.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            while block := stream.read(_READ_BYTES):
                size += len(block)
                digest.update(block)
        return size, digest.hexdigest()


def _copy_file(folder: TaskFolder, name: str, content: pa.Buffer) -> dict:
    try:
        with folder.create(name) as stream:
            stream.write(content)
        size, digest = folder.measure(name)
    except (OSError, ValueError) as error:
        return {"name": name, "error": str(error)}
    return {"name": name, "size_bytes": size, "sha256": digest}


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield (file_name, chunk) pairs, concatenating each batch's lines per file."""
    for batch in batches:
        rows = zip(batch["file_name"].to_pylist(), batch["line"].to_pylist())
        for name, group in itertools.groupby(rows, operator.itemgetter(0)):
            yield name, "".join(f"{line}\n" for _, line in group).encode()
