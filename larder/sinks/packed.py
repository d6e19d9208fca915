"""Shard-partitioned tables that can compact many small shards into shared files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder import storage
from larder.operators.joins import MAX_BROADCAST_HASHES
from larder.schemas import LONG, STRING, record, require_schema
from larder.shards import ALL_SHARDS, Shards
from larder.sinks.parquet import conform_to_schema, write_parquet
from larder.sinks.partitioned import PartitionedTable
from larder.sinks.upsert import UpsertTable

_INDEX_ENTRY = record(shard_no=LONG, pack=STRING)


@dataclass(frozen=True)
class PackableTable(PartitionedTable):
    """A Parquet table that stores each shard in its own partition or in a shared *pack*.

    Writing, listing and opening a directory costs as much as thousands of rows, so a pack stores
    a batch of shards in one directory under `<path>_packs`. An index maps each packed shard to its
    current pack. Reads ignore that shard's stale rows in older packs and in its own partition.
    """

    def may_hold(self, shards: Shards) -> bool:
        return super().may_hold(shards) or bool(self.pack_folders(shards))

    def read(self, shards: Shards = ALL_SHARDS) -> DataFrame:
        return self._with_packed(super().read(shards), shards, verifies=False)

    def read_folders_of(self, batch: DataFrame) -> DataFrame:
        return self._with_packed(
            super().read_folders_of(batch), ALL_SHARDS, verifies=False
        )

    def read_verified(
        self,
        shards: Shards = ALL_SHARDS,
        file_col: str | None = None,
        pos_col: str | None = None,
    ) -> DataFrame:
        unpacked_df = super().read_verified(shards, file_col, pos_col)
        return self._with_packed(unpacked_df, shards, True, file_col, pos_col)

    def pack_folders(self, shards: Shards = ALL_SHARDS) -> dict[str, int]:
        """Map each pack directory containing any of `shards` to how many of them it contains."""
        if not self._has_index():
            return {}
        counts = self._index.read(shards.of).groupBy("pack").count().collect()
        return {f"{self._packs}/pack={name}": count for name, count in sorted(counts)}

    def pack(self, df: DataFrame, shards: DataFrame) -> None:
        """Overwrite distinct `shards` with `df` as a new pack. Each task writes one file."""
        pack_name = f"run-{uuid.uuid4().hex}"
        write_parquet(
            conform_to_schema(df, self.schema),
            f"{self._packs}/pack={pack_name}",
            "error",
        )
        self._index.upsert(shards.select("shard_no", F.lit(pack_name).alias("pack")))

    def release(self, shards: DataFrame) -> None:
        """Remove `shards` from the pack index. Call this after overwriting their own partitions."""
        if self._has_index():
            entries = self._index.read().join(
                shards.select("shard_no"), "shard_no", "left_semi"
            )
            if not entries.isEmpty():
                self._index.upsert(entries.withColumn("removed", F.lit(True)))

    def replace_with_nothing(self, partitions: DataFrame) -> None:
        super().replace_with_nothing(partitions)
        self.release(partitions)

    @property
    def _packs(self) -> str:
        return f"{self.path}_packs/rows"

    @property
    def _index(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.path}_packs/index", _INDEX_ENTRY, ["shard_no"]
        )

    def _has_index(self) -> bool:
        return storage.exists(self.spark, self._index.path)

    def _with_packed(
        self,
        unpacked_df: DataFrame,
        shards: Shards,
        verifies: bool,
        file_col: str | None = None,
        pos_col: str | None = None,
    ) -> DataFrame:
        pack_dirs = self.pack_folders(shards)
        if not pack_dirs:
            return unpacked_df
        schema = record(self.schema, pack=STRING)
        reader = self.spark.read if verifies else self.spark.read.schema(schema)
        packed_df = reader.load(list(pack_dirs), "parquet", basePath=self._packs)
        require_schema(packed_df.schema, schema)
        packed_df = self._located(packed_df, F.col("_metadata"), file_col, pos_col)
        index_df = self._index.read(shards.of)
        if sum(pack_dirs.values()) <= MAX_BROADCAST_HASHES:
            index_df = F.broadcast(index_df)
        current_packed_df = shards.of(packed_df).join(
            index_df, _INDEX_ENTRY.names, "left_semi"
        )
        current_unpacked_df = unpacked_df.join(index_df, "shard_no", "left_anti")
        return current_packed_df.select(*unpacked_df.columns).unionByName(
            current_unpacked_df
        )
