"""SparkSession setup for the CLI and tests.

The jobs run in any session: their results depend neither on its time zone nor on its
ANSI and case-sensitivity settings. They rely on adaptive execution, which is Spark's default.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "true",
    DUPLICATE_JSON_KEYS_SETTING: "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Cap partition discovery, which would otherwise launch one listing task per shard.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Scheduled jobs rerun the same few hundred stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording each expression's Python call site makes building a plan six times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the S3A settings for a self-hosted object store, such as `http://storage:9000`.

    Credentials are not included: Hadoop reads them from its configuration or the environment.
    """
    is_http = endpoint.startswith("http://")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false" if is_http else "true",
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
