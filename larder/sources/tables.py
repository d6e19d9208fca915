"""Readers for the source Parquet tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder import schemas


@dataclass(frozen=True)
class SourceTables:
    """Reads `<folder>/<table>.parquet` with an explicit schema to skip schema inference."""

    spark: SparkSession
    folder: str

    @property
    def reviews(self) -> DataFrame:
        return self._read("reviews", schemas.REVIEWS)

    @property
    def products(self) -> DataFrame:
        return self._read("products", schemas.PRODUCTS)

    @property
    def review_lines(self) -> DataFrame:
        return self._read("review_lines", schemas.LINES)

    @property
    def product_lines(self) -> DataFrame:
        return self._read("product_lines", schemas.LINES)

    @property
    def landing_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDING_FILES)

    @property
    def encoder_replies(self) -> DataFrame:
        return self._read("encoder_replies", schemas.ENCODER_REPLIES)

    @property
    def word_vectors(self) -> DataFrame:
        return self._read("word_vectors", schemas.WORD_VECTORS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
