"""Keyed tables that support upserts and deletes."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder import storage
from larder.operators.joins import KeyPrefilter, keep_all
from larder.operators.ranking import last_per_key
from larder.schemas import BOOLEAN, LONG, record
from larder.sinks.parquet import conform_to_schema, empty_table

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_METADATA_SCHEMA = record(version=LONG, removed=BOOLEAN)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: a Parquet snapshot followed by versioned change directories.

    An upsert writes only the changed rows and commits with a single rename, so readers see the
    previous version until it completes. After `max_changes` upserts the table is compacted into a
    new snapshot, and older directories are no longer read. Concurrent writers are not supported.

    `folders_by` names a partition column determined by the key; prefilters on it prune partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    max_changes: int = 32
    folders_by: str | None = None

    def read(self, prefilter: KeyPrefilter = keep_all) -> DataFrame:
        """Return the current rows that pass `prefilter`, a filter on a subset of key columns."""
        version_dirs = self._live_folders()
        if not version_dirs:
            return empty_table(self.spark, self.schema)
        df = prefilter(self._scan(version_dirs[:1]))
        if len(version_dirs) > 1:
            changes_df = prefilter(self._scan(version_dirs[1:]))
            unchanged_df = df.join(changes_df, list(self.key), "left_anti")
            df = unchanged_df.unionByName(
                last_per_key(changes_df, self.key, ["version"])
            )
        return df.filter(~F.col("removed")).select(*self.schema.names)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return its rows as stored.

        Rows whose optional `removed` column is true are tombstones that delete their key.
        """
        version_dirs = self._live_folders()
        version = int(version_dirs[-1].split("-")[0]) + 1 if version_dirs else 1
        new_dir = self._publish(df, version, _CHANGES if version_dirs else _SNAPSHOT)
        if len(version_dirs) >= self.max_changes:
            self._publish(self.read(), version + 1, _SNAPSHOT)
        return (
            self._scan([new_dir]).filter(~F.col("removed")).select(*self.schema.names)
        )

    def exchange(self, existing_df: DataFrame, desired_df: DataFrame) -> None:
        """Replace the stored rows in `existing_df` with `desired_df`, writing only the diff."""
        key = list(self.key)
        values = F.struct(*(name for name in self.schema.names if name not in key))
        old_df = existing_df.select(*key, values.alias("old"))
        new_df = desired_df.select(*key, values.alias("new"))
        changes_df = old_df.join(new_df, key, "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        self.upsert(changes_df.select(*key, "new.*", F.isnull("new").alias("removed")))

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest snapshot and all later changes."""
        version_dirs: list[str] = []
        for name in storage.list_child_names(self.spark, self.path):
            if name.endswith(_SNAPSHOT):
                version_dirs = [name]
            elif name.endswith(_CHANGES):
                version_dirs.append(name)
        return version_dirs

    def _scan(self, version_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(record(self.schema, _METADATA_SCHEMA))
        paths = [f"{self.path}/{name}" for name in version_dirs]
        if self.folders_by is None:
            return reader.parquet(*paths)
        # Partition discovery supports only one root path at a time.
        return functools.reduce(DataFrame.unionByName, map(reader.parquet, paths))

    def _publish(self, df: DataFrame, version: int, kind: str) -> str:
        removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        versioned_df = df.withColumns(
            {"version": F.lit(version).cast(LONG), "removed": removed}
        )
        output_df = conform_to_schema(
            versioned_df, record(self.schema, _METADATA_SCHEMA)
        )
        if self.folders_by is not None:
            output_df = output_df.hint("rebalance", self.folders_by)
        dir_name = f"{version:010d}-{kind}"
        storage.publish_folder(output_df, self.path, dir_name, self.folders_by)
        return dir_name
