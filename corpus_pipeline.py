"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages except the last filter rows and preserve the input schema. The stages share executors, so
each calls `configure_arrow_batch_size` to limit memory usage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder import storage
from larder.llm.decontamination import drop_contaminated, index_benchmark
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.quality import drop_low_quality
from larder.llm.queries import TOKENIZER_FILE, train_quality_model
from larder.llm.tables import CorpusTables
from larder.llm.tokenization import BpeTokenizer, tokenize
from larder.llm.words import configure_arrow_batch_size
from larder.session import build_session
from larder.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents, using a classifier trained on labels in `sf_dir`."""
    configure_arrow_batch_size(spark)
    return drop_low_quality(docs, train_quality_model(CorpusTables(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, exact and near duplicates, keeping one row (lowest id) per cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(
        docs, index_benchmark(CorpusTables(spark, sf_dir).benchmark)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, token_ids, n_tokens, decoded). Null text has no tokens."""
    configure_arrow_batch_size(spark)
    return tokenize(docs, BpeTokenizer.named(spark, TOKENIZER_FILE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run `STAGES` on `documents` and return each stage's output table, `output_dir/<name>`.

    Each table is published with a single rename when its stage completes and is never overwritten,
    so an interrupted run resumes at the first missing table. Use a new `output_dir` for new input.
    """
    docs = CorpusTables(spark, sf_dir).documents
    results = {}
    for name, stage in STAGES:
        if not storage.exists(spark, f"{output_dir}/{name}"):
            storage.publish_folder(stage(spark, docs, sf_dir), output_dir, name)
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in a new directory in the shared scratch space and return the final output."""
    *_, encoded = run_stages(spark, sf_dir, new_scratch_path(spark, "corpus")).values()
    return encoded


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for each stage's table; finished ones are kept"
    )
    args = parser.parse_args(argv)
    for name, result in run_stages(build_session(), args.tables, args.output).items():
        print(f"{name}: {result.count()} documents")


if __name__ == "__main__":
    main()
