"""Shard-partitioned tables, where reprocessing a shard overwrites only its partition."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import storage
from larder.schemas import require_schema
from larder.shards import ALL_SHARDS, Shards
from larder.sinks.parquet import conform_to_schema, empty_table

_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"compression": "gzip", "ignoreNullFields": "false"},
}
MAX_LISTED_PARTITIONS = 1000


def collect_distinct_if_small(df: DataFrame, column: str) -> list | None:
    """Return a column's distinct values, or None if there are more than `MAX_LISTED_PARTITIONS`."""
    rows = df.select(column).distinct().limit(MAX_LISTED_PARTITIONS + 1).collect()
    return [value for (value,) in rows] if len(rows) <= MAX_LISTED_PARTITIONS else None


@dataclass(frozen=True)
class PartitionedTable:
    """A Snappy Parquet or gzip JSON Lines table, partitioned by the column `by`.

    To clear partitions of a Parquet table, `always_set` must name a column that is never null.
    `then_by` adds subpartition columns, in which case `replace` overwrites only subpartitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by: str = "shard_no"
    file_format: str = "parquet"
    always_set: str | None = None
    then_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def may_hold(self, shards: Shards) -> bool:
        """Return False if directory names alone show that none of `shards` is stored."""
        return bool(self._folders(self._numbers(shards)))

    def read(self, shards: Shards = ALL_SHARDS) -> DataFrame:
        df = self._load(self.spark.read.schema(self.schema), self._numbers(shards))
        return shards.of(self._real(df))

    def read_folders_of(self, batch: DataFrame) -> DataFrame:
        """Read at least the partitions that `batch` touches. `by` must be an integer column."""
        partition_values = collect_distinct_if_small(batch, self.by)
        df = self._real(
            self._load(self.spark.read.schema(self.schema), partition_values)
        )
        return (
            df
            if partition_values is None
            else df.filter(F.col(self.by).isin(partition_values))
        )

    def read_verified(
        self,
        shards: Shards = ALL_SHARDS,
        file_col: str | None = None,
        pos_col: str | None = None,
    ) -> DataFrame:
        """Like `read`, but fail if the stored schema differs from the declared one.

        Reading with a declared schema would silently fill a missing column with nulls. If given,
        `file_col` adds a column with each row's file name, which changes on every write,
        and `pos_col` adds one with its row index within that file.
        """
        df = self._load(self.spark.read, self._numbers(shards), file_col, pos_col)
        typed_df = df.withColumn(
            self.by, F.col(self.by).cast(self.schema[self.by].dataType)
        )
        metadata_cols = [name for name in (file_col, pos_col) if name]
        require_schema(typed_df.drop(*metadata_cols).schema, self.schema)
        return shards.of(self._real(typed_df, *metadata_cols))

    def replace(
        self, df: DataFrame, num_tasks: int | None = None, shuffle: bool = True
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        With `num_tasks`, each task writes whole partitions. Otherwise Spark rebalances by size,
        which splits large partitions but assigns many small ones to a single task. If `shuffle`
        is false, each input task writes a file per partition, so use that only for a few of them.
        """
        writer = self._partition_writer(df, num_tasks, shuffle)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")

    def replace_with_nothing(self, partitions: DataFrame) -> None:
        """Clear `partitions` that were reprocessed but produced no rows.

        Dynamic overwrite only touches partitions that have rows, so `replace` would leave their
        stale output. Instead, a single job writes a placeholder to each: a blank line in JSON,
        which every reader skips, or an all-null row in Parquet, which `read` filters out.
        """
        if self.file_format == "parquet" and self.always_set is None:
            raise ValueError(
                f"{self.path} could not tell an emptied folder from a row of nulls"
            )
        if not self.exists() or partitions.isEmpty():
            return
        files = self.spark.read.load(self.path, "binaryFile")
        if self.by not in files.columns:
            return
        existing_df = files.select(F.col(self.by).cast(self.schema[self.by].dataType))
        stale_df = partitions.select(self.by).join(existing_df, self.by, "left_semi")
        if self.file_format == "parquet":
            self.replace(stale_df.to(self.schema))
        else:
            writer = self._writer(stale_df.withColumn("line", F.lit(""))).format("text")
            writer.save(
                self.path, None, "overwrite", self.by, partitionOverwriteMode="dynamic"
            )

    def append(self, df: DataFrame) -> None:
        """Append the rows of `df` to their partitions as new files."""
        self._partition_writer(df, None).save(self.path, mode="append")

    def _numbers(self, shards: Shards) -> range | None:
        is_small_range = self.by == "shard_no" and shards.at_most(MAX_LISTED_PARTITIONS)
        return range(shards.first, shards.last + 1) if is_small_range else None

    def _folders(self, partition_values: Collection[int] | None) -> list[str]:
        """Return the paths to read, globbing partitions by name to avoid listing other files."""
        if partition_values is None:
            return [self.path] if self.exists() else []
        pattern = f"{self.path}/{self.by}={{{','.join(map(str, partition_values))}}}"
        return storage.glob_paths(self.spark, pattern)

    def _load(
        self,
        reader: DataFrameReader,
        partition_values: Collection[int] | None,
        file_col: str | None = None,
        pos_col: str | None = None,
    ) -> DataFrame:
        if paths := self._folders(partition_values):
            try:
                df = reader.load(paths, self.file_format, basePath=self.path)
                return self._located(df, F.col("_metadata"), file_col, pos_col)
            except AnalysisException as error:
                # Writing an empty DataFrame leaves a directory with no data files.
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        metadata_stub = F.expr("named_struct('file_name', '', 'row_index', 0L)")
        return self._located(
            empty_table(self.spark, self.schema), metadata_stub, file_col, pos_col
        )

    def _located(
        self, df: DataFrame, metadata: Column, file_col: str | None, pos_col: str | None
    ) -> DataFrame:
        aliases = [(file_col, "file_name"), (pos_col, "row_index")]
        return df.select(
            "*", *(metadata[field].alias(name) for name, field in aliases if name)
        )

    def _real(self, df: DataFrame, *metadata_cols: str) -> DataFrame:
        """Drop placeholder rows, then select the declared columns and `metadata_cols`."""
        if self.always_set is not None:
            df = df.filter(F.isnotnull(self.always_set))
        return df.select(*self.schema.names, *metadata_cols)

    def _partition_writer(
        self, df: DataFrame, num_tasks: int | None, shuffle: bool = True
    ) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema)
        if shuffle:
            df = (
                df.repartition(num_tasks, self.by)
                if num_tasks
                else df.hint("rebalance", self.by)
            )
        return self._writer(df).partitionBy(self.by, *self.then_by)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
