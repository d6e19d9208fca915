"""Queries that run the corpus operators with production settings on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import find_contamination, index_benchmark
from larder.llm.expressions import assign_fold
from larder.llm.language_model import fit_language_model, score_documents
from larder.llm.licenses import scan_licenses
from larder.llm.near_duplicates import near_duplicate_classes
from larder.llm.quality import QualityModel, fit_quality_model, score_quality
from larder.llm.sharding import assign_shards
from larder.llm.tables import CorpusTables
from larder.llm.tokenization import BpeTokenizer, ids_sha256, tokenize
from larder.llm.url_filter import index_rules, apply_url_rules

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(CorpusTables(spark, data_dir).documents)


def train_quality_model(tables: CorpusTables) -> QualityModel:
    """Train the quality model on four of five label folds, holding out fold 0 for testing."""
    return fit_quality_model(
        tables.documents, tables.labels.filter(assign_fold("doc_id", 5) != 0)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    tables = CorpusTables(spark, data_dir)
    held_out = (assign_fold("doc_id", 5) == 0).alias("held_out")
    scored = score_quality(tables.documents, train_quality_model(tables))
    return scored.select("doc_id", held_out, "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(CorpusTables(spark, data_dir).documents)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(CorpusTables(spark, data_dir).documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven document folds."""
    documents = CorpusTables(spark, data_dir).documents
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    model = fit_language_model(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    tables = CorpusTables(spark, data_dir)
    return find_contamination(tables.documents, index_benchmark(tables.benchmark))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(CorpusTables(spark, data_dir).pages, index_rules(rules))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    documents = CorpusTables(spark, data_dir).documents
    return tokenize(documents, BpeTokenizer.named(spark, TOKENIZER_FILE)).select(
        "doc_id",
        "n_tokens",
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
