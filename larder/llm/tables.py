"""Readers for the corpus tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusTables:
    """Reads corpus tables from `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary 0/1 labels (doc_id, quality, toxic) for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (item_id, text) that must be excluded from the training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Web pages (page_id, url, html)."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns (conv_id, turn, role, text)."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
