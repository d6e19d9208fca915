"""Directory operations for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Return a value from the session's Hadoop configuration, such as `fs.s3a.endpoint`."""
    return _hadoop_settings(spark).get(key)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified, percent-encoded URI."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    return full_uri(spark, location)


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def publish_folder(
    df: DataFrame,
    parent_dir: str,
    name: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write `df` as Parquet to a hidden staging directory, then publish it with a single rename."""
    spark = df.sparkSession
    staging_dir = f"{parent_dir}/_writing-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir, partitionBy=partition_by, compression=compression)
    fs, source = _get_filesystem_and_path(spark, staging_dir)
    _, target = _get_filesystem_and_path(spark, f"{parent_dir}/{name}")
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(
            f"could not publish {parent_dir}/{name}; is another writer running?"
        )


def _hadoop_settings(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(_hadoop_settings(spark)), path
