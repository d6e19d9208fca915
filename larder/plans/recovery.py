"""Recovery job: simulate a partially failed load, then resume it from the persisted state."""

import functools

from pyspark.sql import DataFrame, SparkSession

from larder.plans.load import ServingTable, prepare_load, run_load
from larder.plans.serving import PRODUCT_EMBEDDINGS
from larder.shards import Shards
from larder.sources.tables import SourceTables


def read_serving_keys(tables: list[ServingTable]) -> DataFrame:
    """Return every serving key with its source shard. Product keys have an empty `user_id`."""
    keys = (
        table.rows.read().select(*table.spec.labelled_key(), "shard_no")
        for table in tables
    )
    return functools.reduce(DataFrame.unionByName, keys)


def resume_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it and return the serving keys.

    The first attempt writes only the product table for the last shard. The restart is a regular
    load and is given no information about where the first attempt stopped.
    """
    tables = SourceTables(spark, data_dir)
    folder, encoder = prepare_load(tables)
    if shards := Shards.spanning(tables.reviews):
        run_load(spark, folder, encoder, Shards(last=shards.last - 1))
        ServingTable(spark, folder, PRODUCT_EMBEDDINGS).load(
            encoder, Shards.only(shards.last)
        )
    return read_serving_keys(run_load(spark, folder, encoder))
