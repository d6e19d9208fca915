"""Reports based on embedding similarity."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.ratings import is_high_rating
from larder.functions.text import clean_text
from larder.operators.encoders import WordVectorEncoder
from larder.operators.joins import skew_safe_join
from larder.operators.matrices import to_matrix
from larder.operators.neighbors import exact_nearest_neighbors, nearest_neighbors
from larder.operators.partitioning import repartition_small_input
from larder.operators.ranking import top_per_group
from larder.operators.vector_math import vector_mean
from larder.plans.embeddings import article_vectors
from larder.schemas import EMBEDDING_SIZE, STRINGS
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint

SEARCH_PHRASES = (
    "stale bitter coffee",
    "leaky crushed box",
    "delicious chocolate gift",
)
SEARCH_RESULTS_LIMIT = 20
BESTSELLERS_LIMIT = 20
SUBSTITUTES_LIMIT = 10
SIMILAR_PRODUCTS_LIMIT = 5


def semantic_review_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = SEARCH_PHRASES
) -> DataFrame:
    """Find the reviews most similar to each phrase by exact nearest-neighbor search in one scan."""
    tables = SourceTables(spark, data_dir)
    encoder = WordVectorEncoder(tables.word_vectors, precision="double")
    queries = spark.createDataFrame(pa.table({"phrase": list(phrases)}))
    cleaned_queries = queries.withColumn("text", clean_text("phrase"))
    query_vectors = encoder.embed(cleaned_queries, "text", "vector").toArrow()
    review_texts = repartition_small_input(
        tables.reviews.filter(F.isnotnull("text")), "review_no"
    ).select("review_no", "asin", clean_text("text").alias("text"))
    review_vectors = encoder.embed(review_texts, "text", "vector").drop("text")
    neighbors = exact_nearest_neighbors(
        review_vectors,
        "vector",
        to_matrix(query_vectors["vector"]),
        SEARCH_RESULTS_LIMIT,
        "review_no",
    )
    phrase = F.get(F.lit(query_vectors["phrase"].to_pylist()), "probe")
    return neighbors.select(
        phrase.alias("phrase"), "position", "review_no", "asin", "similarity"
    )


def substitutes_for_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbors of each of the most-reviewed ASINs."""
    tables = SourceTables(spark, data_dir)
    vectors = checkpoint(article_vectors(tables.encoder_replies).drop("reply_no"))
    review_counts = tables.reviews.groupBy("asin").count()
    bestsellers = (
        vectors.join(review_counts, "asin")
        .orderBy(F.desc("count"), "asin")
        .limit(BESTSELLERS_LIMIT)
        .toArrow()
    )
    query_vectors = to_matrix(bestsellers["embedding"]).reshape(
        len(bestsellers), EMBEDDING_SIZE
    )
    candidates = vectors.withColumnRenamed("asin", "other_asin")
    # Fetch one extra neighbor because each bestseller also matches itself.
    neighbors = exact_nearest_neighbors(
        candidates, "embedding", query_vectors, SUBSTITUTES_LIMIT + 1, "other_asin"
    )
    asin = F.get(F.lit(bestsellers["asin"].to_pylist()).cast(STRINGS), "probe")
    substitutes = neighbors.withColumn("asin", asin).filter(
        F.col("asin") != F.col("other_asin")
    )
    return top_per_group(
        substitutes, ["probe"], ["position"], SUBSTITUTES_LIMIT
    ).select("asin", "position", "other_asin", "similarity")


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors per ASIN, avoiding an all-pairs comparison."""
    vectors = article_vectors(SourceTables(spark, data_dir).encoder_replies)
    points = vectors.withColumnsRenamed({"asin": "id", "embedding": "vector"})
    return nearest_neighbors(points, SIMILAR_PRODUCTS_LIMIT).select(
        F.col("id").alias("asin"),
        "position",
        F.col("other_id").alias("other_asin"),
        "similarity",
    )


def reviewer_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's taste vector: the mean embedding of the ASINs they rated highly."""
    tables = SourceTables(spark, data_dir)
    has_keys = F.isnotnull("user_id") & F.isnotnull("asin")
    likes = (
        tables.reviews.filter(is_high_rating() & has_keys)
        .select("user_id", "asin")
        .distinct()
    )
    like_counts = likes.groupBy("user_id").agg(F.count("*").alias("liked_articles"))
    taste_vectors = (
        skew_safe_join(likes, article_vectors(tables.encoder_replies), "asin")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("embedded_articles"),
            vector_mean("embedding").alias("taste"),
        )
    )
    return like_counts.join(taste_vectors, "user_id")
