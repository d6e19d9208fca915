"""Test the physical plan properties that jobs rely on at scale."""

import datetime
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import repartition_small_input, group_task_count
from larder.operators.ranking import first_per_key, top_per_group
from larder.plans.cleaning import read_usable_pairs
from larder.plans.extract import read_merged_shard_files
from larder.schemas import DATE, LONG, record
from larder.shards import Shards
from larder.sources.tables import SourceTables
from larder.streaming.inbox import Inbox
from larder.streaming.line_ingestion import LineIngestion
from larder.streaming.sessions import SessionTracker
from larder.streaming.totals import RunningTotals
from larder.workspace import checkpoint, is_single_process, materialize
from tests.builders import make_df, lines, review, review_line, reviews


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_uses_pushdown_and_column_pruning_without_python_udfs(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        read_usable_pairs(SourceTables(spark, odd_dir)).select("asin", "store")
    )
    expected_filters = (
        "IsNotNull(timestamp_ms), IsNotNull(asin), IsNotNull(parent_asin)"
    )
    assert f"PushedFilters: [{expected_filters}]" in plan
    assert (
        "ReadSchema: struct<asin:string,parent_asin:string,timestamp_ms:bigint>" in plan
    )
    assert "ReadSchema: struct<price:string,store:string,parent_asin:string>" in plan
    assert "Python" not in plan


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(
    spark, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", 32)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "rand(1) x"
    )
    joined = skew_safe_join(df, df.groupBy("key").count(), "key")
    result = (
        joined.groupBy("key")
        .agg(F.sum(F.col("x") / F.col("count")).alias("x"))
        .agg(F.max("x"))
    )
    result.collect()
    assert "skew=true" in plan_of(result)


def test_window_group_limit_runs_before_each_shuffle(spark, plan_of):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id", "id % 2 product", "id % 9 customer"
    )
    deduplicated_df = first_per_key(df, ["customer", "product"], ["id"])
    nodes = plan_of(top_per_group(deduplicated_df, ["product"], ["id"], 3)).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 2
    assert all(
        "WindowGroupLimit" in node and "Partial" in node for node in shuffle_inputs
    )


def test_task_count_scales_with_rows_and_is_null_for_oversized_groups(spark):
    def get_task_count(num_groups: int, size_expr: str) -> int | None:
        sizes_df = spark.range(num_groups).selectExpr(f"{size_expr} AS size")
        return sizes_df.agg(group_task_count(spark, "size")).first()[0]

    assert get_task_count(12, "100") >= spark.sparkContext.defaultParallelism
    assert get_task_count(1_000_000, "65000") == 65_000
    assert get_task_count(12, "if(id = 0, 30000, 5000)") is None
    assert get_task_count(12, "1000000") is None


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=4 * cores)
    assert repartition_small_input(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_input(
            spark.range(1000, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_shard_filter_prunes_merged_file_partitions(spark, folder, plan_of):
    shard_dir = Path(
        folder, "merged_files", "merged_name=reviews_shard_000007_merge.jsonl.gz"
    )
    shard_dir.mkdir(parents=True)
    (shard_dir / "part-0.json").write_text("{}")
    plan = plan_of(Shards.only(7).of(read_merged_shard_files(spark, folder)))
    assert ">= 7" in plan.partition("PartitionFilters")[2]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_only_local_mode_masters_are_single_process():
    assert all(map(is_single_process, ["local", "local[*]", "local[4,2]"]))
    assert not any(
        map(is_single_process, ["local-cluster[2,1,1024]", "yarn", "spark://local:1"])
    )


def deliver_and_run(job, df: DataFrame) -> None:
    inbox = Inbox(df.sparkSession, f"{job.folder}/inbox", df.schema)
    inbox.deliver(df)
    job.run(inbox)


def assert_all_scans_are_pruned(plan: str, predicate: str) -> None:
    filters = re.findall(r"PartitionFilters: \[(.*?)]", re.sub(r"#\d+L?", "", plan))
    assert filters and all(predicate in scan_filter for scan_filter in filters)


def test_running_totals_prune_partitions_to_batch_years(spark, folder, plan_of):
    totals = RunningTotals(spark, folder, record(day=DATE), record(reviews=LONG))
    daily_counts = [(datetime.date(year, 1, 1), 1) for year in (2020, 2021)]
    for batch_id in range(2):
        totals.add(make_df(spark, "day date, reviews bigint", daily_counts), batch_id)
    affected_df = totals.touched_by(
        make_df(spark, "day date, reviews bigint", daily_counts[1:])
    )
    assert_all_scans_are_pruned(plan_of(affected_df), "(year = 2021)")


def test_line_ingestion_prunes_partitions_to_batch_months(spark, folder, plan_of):
    job = LineIngestion(spark, folder)
    deliver_and_run(
        job, lines(spark, review_line("U1"), review_line("U1", timestamp=1))
    )
    batch_df = spark.createDataFrame(job.read().filter("timestamp_ms = 1").toArrow())
    assert_all_scans_are_pruned(
        plan_of(job.unseen(batch_df)), f"(month_no = {1970 * 12 + 1})"
    )


def test_session_tracker_prunes_partitions_to_batch_periods(spark, folder, plan_of):
    job = SessionTracker(spark, folder)
    deliver_and_run(
        job, reviews(spark, review(1), review(2, user_id="U1", timestamp_ms=1))
    )
    affected_df = job.sessions_in(
        make_df(spark, "user_id string, period bigint", [("U1", 0)])
    )
    assert_all_scans_are_pruned(plan_of(affected_df), "(period = 0)")
    assert [session.start_ms for session in affected_df.collect()] == [1]
