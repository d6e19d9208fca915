"""Word and phrase frequency reports for negative and positive reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.functions.ratings import is_high_rating, is_low_rating
from larder.functions.text import bigrams, clean_text, words
from larder.operators.partitioning import repartition_small_input
from larder.operators.ranking import top_per_group
from larder.sources.tables import SourceTables

COMPLAINT_TERMS_LIMIT = 20
MIN_COMPLAINTS = 5

# Minimum share of all occurrences for a phrase to be reported. With this many counters, the
# sketch's estimation error is below 0.025% of all occurrences.
FREQUENT_SHARE = 0.0015
_SKETCH_COUNTERS = 12_000
_TASKS_PER_MERGE = 256


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top words by smoothed ratio of negative to positive reviews."""
    tables = SourceTables(spark, data_dir)
    word = F.explode(F.array_distinct(words(clean_text("text")))).alias("word")
    scored_df = (
        catalog.with_category(_load_polarized_reviews(tables), tables.products)
        .select("category", "rating", word)
        .groupBy("category", "word")
        .agg(
            F.count_if(is_low_rating()).alias("low_reviews"),
            F.count_if(is_high_rating()).alias("high_reviews"),
        )
        .filter(F.col("low_reviews") >= MIN_COMPLAINTS)
        .withColumn("score", (F.col("low_reviews") + 1) / (F.col("high_reviews") + 1))
    )
    return top_per_group(
        scored_df, ["category"], [F.desc("score"), "word"], COMPLAINT_TERMS_LIMIT
    ).select("category", "position", "word", "low_reviews", "high_reviews", "score")


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in negative and positive reviews, with approximate counts.

    Each task builds a fixed-size frequent-items sketch, which avoids shuffling individual phrases.
    Sketches are merged in two stages so that no single task has to merge them all.
    """
    polarity = F.when(is_low_rating(), "low").otherwise("high").alias("side")
    tokenized_df = _load_polarized_reviews(SourceTables(spark, data_dir)).select(
        polarity,
        F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("merge_group"),
        F.split(clean_text("text"), " ").alias("words"),
    )
    bigram_cols = F.inline(bigrams("words")).alias("word", "follower")
    phrase = F.concat_ws(" ", "word", "follower")
    num_counters = F.lit(_SKETCH_COUNTERS)
    sketches_df = (
        tokenized_df.select("side", "merge_group", bigram_cols)
        .groupBy("side", "merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", phrase, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total_phrases"),
        )
        .groupBy("side")
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
            F.sum("total_phrases").alias("total_phrases"),
        )
    )
    max_candidates = F.lit(int(2 / FREQUENT_SHARE))
    top_phrases = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_candidates
    )
    return sketches_df.select(
        "side", F.inline(top_phrases).alias("phrase", "occurrences"), "total_phrases"
    ).filter(F.col("occurrences") >= FREQUENT_SHARE * F.col("total_phrases"))


def _load_polarized_reviews(tables: SourceTables) -> DataFrame:
    """Load low-rated and high-rated reviews with non-null text."""
    return repartition_small_input(
        tables.reviews.filter(
            (is_low_rating() | is_high_rating()) & F.isnotnull("text")
        ),
        "review_no",
    )
