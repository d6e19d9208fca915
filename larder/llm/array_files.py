"""Arrays written to shared storage by tasks and memory-mapped by workers.

Workers on the same host share the mapped pages, and only the pages in use consume memory. The
files survive executor loss.
"""

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from larder import storage
from larder.sinks.files import TaskFolder
from larder.workspace import new_scratch_path


class ArrayStore:
    """A new scratch directory of Arrow files, each holding named arrays of arbitrary length."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.location = new_scratch_path(spark, purpose)
        self._writer = TaskFolder(spark, self.location)
        uri = storage.full_uri(spark, self.location)
        self.mounted_at = (
            FileSystem.from_uri(uri)[1] if uri.startswith("file:") else None
        )

    def write(self, name: str, **arrays: np.ndarray | pa.Array) -> None:
        """Write an Arrow file from a task. A retry overwrites the entire file."""
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(array)], pa.array(array))
                for key, array in arrays.items()
            }
        )
        with self._writer.create(name) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def publish(self, spark: SparkSession) -> None:
        """Distribute finished files to executors for mapping, unless the directory is mounted."""
        if self.mounted_at is None:
            spark.sparkContext.addFile(self.location, recursive=True)

    def map(self, name: str) -> dict[str, pa.Array]:
        local_dir = self.mounted_at or SparkFiles.get(self.location.rpartition("/")[2])
        with pa.memory_map(f"{local_dir}/{name}") as mapped_file:
            batch = pa.ipc.open_file(mapped_file).get_batch(0)
        return {key: batch[key].values for key in batch.schema.names}

    def map_numbers(self, name: str) -> dict[str, np.ndarray]:
        return {key: array.to_numpy() for key, array in self.map(name).items()}
