"""Helpers for reading and writing plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder import storage
from larder.schemas import VECTOR, require_schema


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str,
    *partition_cols: str,
    dynamic_overwrite: bool = False,
    compression: str = "snappy",
) -> None:
    """Write Parquet, disabling dictionary encoding for vectors as their values rarely repeat."""
    encoding_options = {
        f"parquet.enable.dictionary#{field.name}.list.element": "false"
        for field in df.schema
        if field.dataType.simpleString() == VECTOR.simpleString()
    }
    overwrite_mode = "dynamic" if dynamic_overwrite else "static"
    writer = df.write.options(partitionOverwriteMode=overwrite_mode, **encoding_options)
    writer.parquet(path, mode, list(partition_cols) or None, compression=compression)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the job's previous output at `path` with `df` and read it back."""
    write_parquet(df, path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, raising `SchemaMismatch` if a type differs."""
    selected_df = df.select(*schema.names)
    require_schema(selected_df.schema, schema)
    return selected_df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
