"""Running totals, updated per micro-batch in a table that dashboards can read at any time.

Spark's built-in streaming aggregation would disable adaptive query execution for the whole
query, including skew handling in the upstream joins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.joins import build_key_prefilter
from larder.schemas import INT, LONG, record
from larder.sinks.upsert import UpsertTable
from larder.workspace import checkpoint


class RunningTotals:
    """Per-key sums. Each row records the last batch that updated it, making retries idempotent.

    The last `key` column must be a date; the table is partitioned by its year.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: StructType, sums: StructType
    ):
        self._key, self._sums = key.names, sums.names
        schema = record(key, sums, batch_id=LONG, year=INT)
        self._table = UpsertTable(spark, path, schema, key.names, folders_by="year")

    def read(self) -> DataFrame:
        """Return the keys with their sums and `batch_id`."""
        return self._table.read().drop("year")

    def touched_by(self, increments: DataFrame) -> DataFrame:
        """Return a superset of the rows with the keys of `increments`, pruning year partitions."""
        years = increments.agg(F.collect_set(F.year(self._key[-1]))).first()[0]
        partition_filter = F.col("year").isin(years) | F.isnull("year")
        key_prefilter = build_key_prefilter(increments, self._key)
        return self._table.read(lambda df: key_prefilter(df.filter(partition_filter)))

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Atomically add one batch's `increments`, which must have one row per key."""
        increments = checkpoint(increments.withColumn("year", F.year(self._key[-1])))
        stored = self.touched_by(increments).select(
            *self._key, F.struct("*").alias("stored")
        )
        sums = {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in self._sums
        }
        self._table.upsert(
            increments.join(stored, self._key, "left")
            .filter(~F.col("stored.batch_id").eqNullSafe(batch_id))
            .withColumns(sums | {"batch_id": F.lit(batch_id).cast(LONG)})
        )
