"""Builders for small, fully synthetic test inputs."""

import gzip
import json
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder import schemas

DAY_MS = 86_400_000
MAY_2020_MS = 1_588_687_728_923

_DEFAULT_REVIEW = {
    "rating": 5.0,
    "text": "Good coffee!",
    "asin": "A1",
    "parent_asin": "P1",
    "verified_purchase": True,
    "helpful_vote": 0,
}
_DEFAULT_PRODUCT = {
    "main_category": "Grocery",
    "title": "Bitter Coffee",
    "average_rating": 4.5,
    "rating_number": 10,
    "price": "2.50",
    "store": "Corner Shop",
}


def review(review_no: int, shard_no: int = 1, **changes) -> dict:
    """Build a valid review of product P1 by user U<review_no>."""
    ids = {"review_no": review_no, "shard_no": shard_no, "user_id": f"U{review_no}"}
    return _DEFAULT_REVIEW | ids | {"timestamp_ms": MAY_2020_MS} | changes


def product(product_no: int, **changes) -> dict:
    """Build a valid record for product P<product_no>."""
    return (
        _DEFAULT_PRODUCT
        | {"product_no": product_no, "parent_asin": f"P{product_no}"}
        | changes
    )


def review_line(user_id: str | None, **changes) -> str:
    return json.dumps(
        _DEFAULT_REVIEW | {"user_id": user_id, "timestamp": MAY_2020_MS} | changes
    )


def make_product_line(parent_asin: str | None, **changes) -> str:
    return json.dumps(_DEFAULT_PRODUCT | {"parent_asin": parent_asin} | changes)


def gzip_lines(*texts: str) -> bytes:
    return gzip.compress("".join(f"{text}\n" for text in texts).encode())


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def reviews(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.REVIEWS, rows)


def products(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.PRODUCTS, rows)


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return make_df(spark, schemas.LINES, enumerate(texts, start=1))


def files(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return make_df(spark, "file_path string, file_bytes binary", contents.items())


def write_table(
    data_dir: Path, name: str, schema: StructType, rows: list[dict]
) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)),
        data_dir / f"{name}.parquet",
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_data_files(directory: str) -> set[str]:
    """Recursively list the part files in `directory`. Their names change on every rewrite."""
    return {str(path) for path in Path(directory).rglob("part-*")}


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that `action` triggers across all threads."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - before


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes that `action` writes across all threads."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before
