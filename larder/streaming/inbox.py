"""A file-based streaming source and helpers for running streaming queries over it."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder import storage
from larder.sinks.parquet import conform_to_schema

REPLAY_DELIVERIES = 2


@dataclass(frozen=True)
class Inbox:
    """A landing directory where each delivery is a Parquet subdirectory published in one rename.

    A micro-batch reads all available deliveries, so a shard contained in a single delivery
    is never split across batches, regardless of its file count.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        name = f"delivery-{uuid.uuid4().hex}"
        storage.publish_folder(
            conform_to_schema(df, self.schema), self.path, name, compression="zstd"
        )

    def stream(self) -> DataFrame:
        storage.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process all available data and return, or run in the background if `interval` is given.

    Spark replays the last micro-batch after a failure, so `handle_batch` must be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
    )
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def replay_table(
    df: DataFrame,
    order_col: str,
    base_dir: str,
    num_deliveries: int = REPLAY_DELIVERIES,
) -> Iterator[Inbox]:
    """Replay a table into `<base_dir>/inbox` in ascending ranges of the integer `order_col`.

    Yields the inbox after each delivery so the caller can restart its job.
    """
    inbox = Inbox(df.sparkSession, f"{base_dir}/inbox", df.schema)
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return
    step = (max_value - min_value) // num_deliveries + 1
    for start in range(min_value, max_value + 1, step):
        inbox.deliver(
            df.filter(F.col(order_col).between(start, min(start + step - 1, max_value)))
        )
        yield inbox
