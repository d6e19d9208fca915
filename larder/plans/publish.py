"""Publish jobs: copy the serving tables, or their core columns, to a relational database."""

import contextlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import first_per_key
from larder.plans.cleaning import read_usable_pairs
from larder.plans.load import ServingTable
from larder.plans.serving import REVIEW_FEATURES
from larder.schemas import DOUBLE, INT, ORIGIN, STRING, record
from larder.shards import ALL_SHARDS, Shards, batch_shards_by_size
from larder.sinks.database import (
    INSERT_BATCH_SIZE,
    Database,
    DatabaseTable,
    in_process_database,
)
from larder.sources.tables import SourceTables
from larder.workspace import materialize

DATABASE_SETTING = "spark.larder.database.url"
MAX_TRANSACTION_ROWS = 2_000_000

CORE_REVIEWS = record(
    user_id=STRING,
    asin=STRING,
    parent_asin=STRING,
    rating=DOUBLE,
    average_rating=DOUBLE,
    helpful_vote=INT,
    year=INT,
    month=INT,
    verified_purchase=INT,
)


def publish_serving_tables(
    tables: Sequence[ServingTable],
    database: Database,
    shards: Shards = ALL_SHARDS,
    batch_size: int = INSERT_BATCH_SIZE,
) -> list[DatabaseTable]:
    """Copy each serving table's rows from `shards` into a database table of the same name.

    A range with no lower bound recreates the tables. Otherwise only new keys are inserted,
    and any missing table is created and backfilled through `shards.last`.
    """
    if missing := [table.rows.path for table in tables if not table.rows.exists()]:
        raise FileNotFoundError(f"nothing has been loaded into {', '.join(missing)}")
    published = []
    for table in tables:
        spec = table.spec
        db_table = DatabaseTable(
            database, spec.name, spec.schema, spec.key, spec.max_lengths, batch_size
        )
        should_recreate = shards.first is None or not db_table.exists()
        df = table.rows_of(Shards(last=shards.last) if should_recreate else shards)
        copy_by_shards(df, db_table, should_recreate)
        published.append(db_table)
    return published


def copy_by_shards(
    df: DataFrame,
    table: DatabaseTable,
    recreates: bool,
    max_rows: int = MAX_TRANSACTION_ROWS,
) -> None:
    """Insert a materialized `df` in batches of whole shards, up to `max_rows` per transaction.

    If `recreates` is set, the table is first recreated from the first shard alone. After a
    failure, earlier batches stay committed, and reinserting them is idempotent.
    """
    counts = (
        df.groupBy("shard_no").count().repartition(1).sortWithinPartitions("shard_no")
    )
    shard_sizes = counts.toLocalIterator()
    if recreates:
        first_shard = next(shard_sizes, None)
        table.recreate(Shards.only(first_shard.shard_no).of(df) if first_shard else df)
    for batch in batch_shards_by_size(shard_sizes, max_rows):
        table.add_new(Shards(batch[0], batch[-1]).of(df))


def core_review_table(
    database: Database, batch_size: int = INSERT_BATCH_SIZE
) -> DatabaseTable:
    key = REVIEW_FEATURES.key
    return DatabaseTable(
        database, "core_reviews", CORE_REVIEWS, key, batch_size=batch_size
    )


def core_reviews(cleaned_df: DataFrame) -> DataFrame:
    """Return the core columns of the first valid row for each `(user_id, asin)`."""
    valid_df = REVIEW_FEATURES.offer(cleaned_df).filter(F.col("fault").isNull())
    core_df = valid_df.select(*CORE_REVIEWS.names, *ORIGIN.names)
    return first_per_key(core_df, REVIEW_FEATURES.key, ORIGIN.names)


def load_database_table(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Create the database table from the first shard, insert the rest and read it back.

    If `database` is omitted, the JDBC URL comes from the session's `spark.larder.database.url`.
    If that is also unset, a local session uses a temporary in-process database.
    """
    deduplicated_df = core_reviews(read_usable_pairs(SourceTables(spark, data_dir)))
    # Sort by shard so that each transaction reads only the Parquet pages of its own shards.
    df = materialize(deduplicated_df.sortWithinPartitions("shard_no"), "first_reviews")
    if database is None and (url := spark.conf.get(DATABASE_SETTING, None)):
        database = Database(spark, url)
    with (
        contextlib.nullcontext(database) if database else in_process_database(spark)
    ) as db:
        table = core_review_table(db)
        copy_by_shards(df, table, recreates=True)
        return materialize(table.read(split_by=("month", range(1, 13))), "core_reviews")
