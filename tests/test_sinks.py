"""Sinks do not lose or duplicate data on rewrites or after failures."""

import gzip
import math
from pathlib import Path

import pytest

from larder import storage
from larder.schemas import DOUBLE, LONG, STRING, STRINGS, SchemaMismatch, record
from larder.session import object_store_settings
from larder.shards import Shards
from larder.sinks.files import arrow_file_system, copy_files, write_gzip_lines
from larder.sinks.partitioned import PartitionedTable
from larder.sinks.upsert import UpsertTable
from tests.builders import count_spark_jobs, list_data_files, make_df
from tests.comparison import assert_same_rows

NOTES_SCHEMA = record(shard_no=LONG, note=STRING)
PRICES_SCHEMA = record(item=STRING, price=DOUBLE)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partition_overwrite_preserves_other_partitions(spark, folder, file_format):
    table = PartitionedTable(
        spark, folder, NOTES_SCHEMA, file_format=file_format, always_set="note"
    )
    table.replace(make_df(spark, NOTES_SCHEMA, [(1, "old"), (2, "old"), (3, "old")]))
    original_files = list_data_files(f"{folder}/shard_no=1")
    table.replace(make_df(spark, NOTES_SCHEMA, [(2, "new")]))
    table.replace_with_nothing(make_df(spark, "shard_no bigint", [(3,), (4,)]))
    assert_same_rows(table.read(), [(1, "old"), (2, "new")])
    assert list_data_files(f"{folder}/shard_no=1") == original_files


def test_clearing_shards_uses_constant_number_of_spark_jobs(spark, folder):
    table = PartitionedTable(spark, folder, NOTES_SCHEMA, file_format="json")
    table.replace(
        make_df(spark, NOTES_SCHEMA, [(shard_no, "old") for shard_no in range(30)])
    )

    def count_jobs_to_clear(first_shard: int, last_shard: int) -> int:
        shards_df = spark.range(first_shard, last_shard + 1, numPartitions=1).toDF(
            "shard_no"
        )
        return count_spark_jobs(spark, lambda: table.replace_with_nothing(shards_df))

    assert count_jobs_to_clear(1, 1) == count_jobs_to_clear(2, 29)
    assert_same_rows(spark.read.json(folder), [("old", 0)])


def test_reading_shard_range_prunes_partitions(spark, folder):
    table = PartitionedTable(spark, folder, NOTES_SCHEMA)
    table.replace(make_df(spark, NOTES_SCHEMA, [(1, "a"), (2, "b"), (12, "c")]))
    assert len(table.read(Shards(2, 5)).inputFiles()) == 1
    assert_same_rows(table.read_verified(Shards(2, 5)), [(2, "b")])
    assert_same_rows(table.read_verified(Shards.only(7)), [])


def test_json_output_preserves_nulls_empty_values_and_line_breaks(spark, folder):
    schema = record(NOTES_SCHEMA, tags=STRINGS, score=DOUBLE, never_set=STRING)
    rows = [(1, "a\nb\r é 😀", [None, ""], math.nan, None), (1, "", [], None, None)]
    table = PartitionedTable(spark, folder, schema, file_format="json")
    table.replace(make_df(spark, schema, rows))
    assert_same_rows(table.read(), rows)
    assert all(name.endswith(".json.gz") for name in list_data_files(folder))


def test_read_verified_raises_on_schema_mismatch(spark, folder):
    PartitionedTable(spark, folder, NOTES_SCHEMA).replace(
        make_df(spark, NOTES_SCHEMA, [(1, "a")])
    )
    with pytest.raises(SchemaMismatch, match="price:double"):
        PartitionedTable(
            spark, folder, record(NOTES_SCHEMA, price=DOUBLE)
        ).read_verified()


def test_upsert_table_inserts_updates_and_deletes_across_snapshots(spark, folder):
    table = UpsertTable(spark, folder, PRICES_SCHEMA, ["item"], max_changes=2)
    table.upsert(make_df(spark, PRICES_SCHEMA, [("a", 1.0), ("b", 1.0), ("c", 1.0)]))
    table.upsert(make_df(spark, PRICES_SCHEMA, [("b", None), ("d", 2.0)]))
    table.exchange(
        table.read().filter("item >= 'c'"), make_df(spark, PRICES_SCHEMA, [("d", 3.0)])
    )
    table.upsert(make_df(spark, PRICES_SCHEMA, [("e", 4.0)]))
    assert_same_rows(table.read(), [("a", 1.0), ("b", None), ("d", 3.0), ("e", 4.0)])
    assert (
        sum(
            name.endswith("snapshot")
            for name in storage.list_child_names(spark, folder)
        )
        == 2
    )


def test_failed_upsert_leaves_table_unchanged(spark, folder):
    table = UpsertTable(spark, folder, PRICES_SCHEMA, ["item"])
    table.upsert(make_df(spark, PRICES_SCHEMA, [("0", 1.0)]))
    price_expr = "if(id < 7, 2D, raise_error('stop')) AS price"
    failing_df = spark.range(8).selectExpr("string(id) AS item", price_expr)
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    assert_same_rows(table.read(), [("0", 1.0)])


def test_copy_files_reports_failures_and_continues(spark, folder):
    Path(folder, "taken", "by a folder").mkdir(parents=True)
    source_files = [("a b/é.gz", b"\x00\xff"), ("../escape", b"x"), ("taken", b"x")]
    results_df = copy_files(
        make_df(spark, "name string, content binary", source_files), folder
    )
    expected = [
        ("a b/é.gz", 2, False),
        ("../escape", None, True),
        ("taken", None, True),
    ]
    assert_same_rows(
        results_df.selectExpr("name", "size_bytes", "error IS NOT NULL"), expected
    )
    written_paths = [path for path in Path(folder).parent.rglob("*") if path.is_file()]
    assert [path.read_bytes() for path in written_paths] == [b"\x00\xff"]


def test_write_gzip_lines_preserves_order_across_batches(spark, folder, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    columns = "string(id % 2) AS file_name", "-id AS position", "string(id) AS line"
    lines_df = spark.range(100).selectExpr(*columns)
    assert write_gzip_lines(lines_df, folder) == 2
    written_lines = gzip.decompress(Path(folder, "1").read_bytes()).split()
    assert list(map(int, written_lines)) == list(range(99, 0, -2))


def test_file_sinks_use_session_object_store_config(spark, set_conf):
    for name, value in object_store_settings("http://storage.example:9000").items():
        set_conf(name.removeprefix("spark.hadoop."), value)
    set_conf("fs.s3a.endpoint.region", "us-east-1")
    file_system, path = arrow_file_system(spark, "s3a://bucket/raw%20area/")
    (options,) = file_system.__reduce__()[1]
    assert options["endpoint_override"] == "http://storage.example:9000"
    assert options["scheme"] == "http"
    assert path == "bucket/raw area"
