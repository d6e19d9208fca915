"""Embedding jobs: local models, placeholder vectors, and hosted service requests and responses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.numbers import integer_divide
from larder.functions.text import clean_or_default, text_digest
from larder.functions.vectors import vector_validation_error
from larder.operators import encoders
from larder.operators.partitioning import target_parallelism
from larder.operators.ranking import last_per_key
from larder.operators.running import with_row_index
from larder.operators.sentence_models import pretrained_encoder
from larder.plans.cleaning import read_usable_pairs
from larder.schemas import EMBEDDING_SIZE, MAX_ASIN_LENGTH
from larder.session import run_concurrently
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint, new_scratch_path

MODEL_SETTING = "spark.larder.sentenceModel"

log = logging.getLogger(__name__)


def reply_failure_reason() -> Column:
    """Return 'failed' for a non-200 reply, else its vector validation error (null if valid)."""
    succeeded = F.col("status_code").eqNullSafe(200)
    return F.when(
        succeeded, vector_validation_error(F.col("embedding"), EMBEDDING_SIZE)
    ).otherwise("failed")


def article_vectors(replies: DataFrame) -> DataFrame:
    """Return (asin, reply_no, embedding) from the latest valid reply for each ASIN."""
    valid_replies = replies.filter(reply_failure_reason().isNull()).select(
        "asin", "reply_no", "embedding"
    )
    return last_per_key(valid_replies, ["asin"], ["reply_no"])


def store_replies(replies: DataFrame, folder: str) -> DataFrame:
    """Write `article_vectors`, `articles_to_retry` and invalid replies; summarize each ASIN."""
    validated = replies.withColumn("fault", reply_failure_reason())
    history = (
        validated.select("asin", "reply_no", "fault")
        .distinct()
        .groupBy("asin")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_and(F.col("fault").isNotNull()).alias("needs_retry"),
            F.max_by("fault", "reply_no").alias("last_fault"),
        )
    )
    invalid_replies = validated.filter(F.col("fault").isNotNull()).dropDuplicates(
        ["reply_no"]
    )

    def store_history() -> DataFrame:
        stored = store(history, f"{folder}/reports/replies")
        store(
            stored.filter("needs_retry").drop("needs_retry"),
            f"{folder}/articles_to_retry",
        )
        return stored

    stored_history, vectors, _ = run_concurrently(
        replies.sparkSession,
        store_history,
        lambda: store(article_vectors(replies), f"{folder}/article_vectors"),
        lambda: store(invalid_replies, f"{folder}/quarantine/replies"),
    )
    return stored_history.join(vectors, "asin", "left").select(
        "asin", "attempts", "reply_no", "embedding", "needs_retry", "last_fault"
    )


def load_encoder_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `encoder_replies` and return each ASIN's latest valid embedding and retry status."""
    replies = SourceTables(spark, data_dir).encoder_replies
    return store_replies(replies, new_scratch_path(spark, "replies"))


def embedding_request_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = encoders.REQUEST_SIZE
) -> DataFrame:
    """Batch each shard's distinct cleaned reviews into embedding requests, in arrival order."""
    cleaned_text = clean_or_default("text")
    derived_columns = {
        "content": text_digest(cleaned_text),
        "chars": F.length(cleaned_text),
    }
    distinct_reviews = (
        read_usable_pairs(
            SourceTables(spark, data_dir), uses_text=True, **derived_columns
        )
        .groupBy("shard_no", "user_id", "asin", *derived_columns)
        .agg(F.min("review_no").alias("review_no"))
        .select("shard_no", "review_no", "chars")
    )
    indexed = with_row_index(
        checkpoint(distinct_reviews), "review_no", within=["shard_no"]
    )
    chunk_no = integer_divide("row_index", chunk_size).cast("int").alias("chunk_no")
    return indexed.groupBy("shard_no", chunk_no).agg(
        F.count("*").cast("int").alias("row_count"),
        F.sort_array(F.collect_list("review_no")).alias("review_nos"),
        F.sum("chars").alias("text_chars"),
    )


def placeholder_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a placeholder embedding for each ASIN within the serving table's length limit."""
    reviews = SourceTables(spark, data_dir).reviews
    asins = (
        reviews.filter(F.length("asin") <= MAX_ASIN_LENGTH).select("asin").distinct()
    )
    # Each short ID expands into a large vector, so input size underestimates the work.
    asins = asins.repartition(target_parallelism(spark), "asin")
    return encoders.PlaceholderEncoder().embed(asins, "asin", "embedding")


def embed_with_sentence_model(
    spark: SparkSession, data_dir: str, encoder: encoders.SentenceEncoder | None = None
) -> DataFrame:
    """Embed the distinct cleaned product and review texts for each ASIN.

    If `encoder` is omitted, use the model set in `spark.larder.sentenceModel`, falling back to
    an encoder built from `word_vectors`. The `model` column records which one was used.
    Product rows have a null `user_id`.
    """
    tables = SourceTables(spark, data_dir)
    products = read_usable_pairs(tables).select(
        F.lit("product").alias("kind"),
        F.lit(None).cast("string").alias("user_id"),
        "asin",
        F.col("product_information").alias("text"),
    )
    reviews = read_usable_pairs(tables, uses_text=True).select(
        F.lit("review").alias("kind"), "user_id", "asin", "text"
    )
    texts = products.unionByName(reviews).distinct()
    encoder = encoder or _configured_encoder(tables)
    return encoder.embed(texts, "text", "embedding").withColumn(
        "model", F.lit(encoder.name)
    )


def _configured_encoder(tables: SourceTables) -> encoders.SentenceEncoder:
    if model_location := tables.spark.conf.get(MODEL_SETTING, None):
        return pretrained_encoder(model_location)
    log.warning(
        "%s names no pretrained model; word vectors stand in for it", MODEL_SETTING
    )
    return encoders.WordVectorEncoder(tables.word_vectors).as_sentence_encoder()
