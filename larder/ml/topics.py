"""Topic modelling of review text with latent Dirichlet allocation (LDA).

Individual reviews are so short that the model would learn only their stock phrases. It is
therefore trained on reviews pooled by product and rating polarity (Mehrotra et al., 2013).

Words are hashed to buckets, so rare words are never out of vocabulary. MLlib's online optimizer
samples documents with replacement and leaves some unseen, so the model is fitted here by
expectation maximisation (EM), which uses every pool in every iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.dates import utc_date
from larder.functions.ratings import is_low_rating, stars
from larder.functions.text import clean_text, words
from larder.operators.joins import skew_safe_join
from larder.operators.matrices import from_matrix, to_matrix, normalize_rows
from larder.operators.partitioning import target_parallelism, repartition_small_input
from larder.operators.ranking import first_per_key, top_per_group
from larder.schemas import DOUBLE, INT, LONG, STRINGS, record
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint, materialize, new_scratch_path

TOPIC_TRENDS = record(
    topic=INT,
    top_words=STRINGS,
    year=INT,
    review_count=LONG,
    share=DOUBLE,
    mean_rating=DOUBLE,
)

NUM_TOPICS = 12
NUM_TOP_WORDS = 10
NUM_WORD_BUCKETS = 1 << 16
_HTML_TAG_PATTERN = "</?[A-Za-z][^<>]*>"
_REVIEWS_PER_POOL = 100
_EM_ITERATIONS = 8
_INFERENCE_ITERATIONS = 6
_POOLS_PER_BATCH = 500
_SEED_POOLS = 100
# Dirichlet priors, as pseudo-counts per topic in a pool (alpha) and per bucket in a topic (beta).
_POOL_PRIOR, _BUCKET_PRIOR = 0.1, 0.001


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Replace `text` with `tokens`, removing HTML tags, stop words and rows with null text."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="tokens",
        stopWords=[word.replace("'", "") for word in stop_words],
        caseSensitive=True,
    )
    cleaned_text = clean_text(F.regexp_replace("text", _HTML_TAG_PATTERN, " "))
    tokenized = reviews.filter(F.isnotnull("text")).withColumn(
        "words", words(cleaned_text)
    )
    return materialize(
        remover.transform(tokenized).drop("text", "words"), "review_tokens"
    )


def train_topic_model(
    tokenized: DataFrame, folder: str, topics: int = NUM_TOPICS
) -> np.ndarray:
    """Fit, save and return the model: a matrix of word counts with shape (topics, buckets)."""
    spark = tokenized.sparkSession
    pools = _pool_reviews(tokenized.filter(F.size("tokens") > 0))
    pools = checkpoint(pools.repartition(target_parallelism(spark), "pool"))
    model = _initialize_topics(pools, topics)
    for _ in range(_EM_ITERATIONS):
        model = _compute_expected_counts(pools, model)
    model_table = pa.table({"topic": np.arange(topics), "counts": from_matrix(model)})
    store(spark.createDataFrame(model_table), f"{folder}/model")
    return model


def assign_topics(tokenized: DataFrame, model: np.ndarray) -> DataFrame:
    """Add each review's most likely `topic`, or null if it has no tokens."""
    topic_word_probs, corpus_probs = _bucket_probabilities(model)
    # Smooth each topic with the corpus distribution so that no single word can rule it out.
    weights = np.log((topic_word_probs / corpus_probs + 1) / 2).astype(np.float32)
    broadcast_weights = tokenized.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("int")
    def predict_topic(buckets: pa.Array) -> pa.Array:
        bucket_ids = buckets.flatten().to_numpy()
        review_idx = buckets.value_parent_indices().to_numpy()
        scores = [
            np.bincount(review_idx, row[bucket_ids], len(buckets))
            for row in broadcast_weights.value
        ]
        is_empty = buckets.value_lengths().to_numpy() == 0
        return pa.array(np.argmax(scores, axis=0).astype(np.int32), mask=is_empty)

    return tokenized.withColumn(
        "topic", predict_topic(F.transform("tokens", _hash_bucket))
    )


def top_words(tokenized: DataFrame, model: np.ndarray) -> DataFrame:
    """Return (topic, top_words): the words that are frequent in each topic and rarer elsewhere.

    Each hash bucket is represented by its most frequent word in the reviews.
    """
    topic_word_probs, corpus_probs = _bucket_probabilities(model)
    topic_scores = from_matrix(
        (topic_word_probs * np.log(topic_word_probs / corpus_probs)).T
    )
    salience = {"bucket": np.arange(NUM_WORD_BUCKETS), "per_topic": topic_scores}
    word_counts = (
        tokenized.select(F.explode("tokens").alias("word")).groupBy("word").count()
    )
    word_counts = word_counts.withColumn("bucket", _hash_bucket(F.col("word")))
    scored = (
        first_per_key(word_counts, ["bucket"], [F.desc("count"), "word"])
        .join(tokenized.sparkSession.createDataFrame(pa.table(salience)), "bucket")
        .select("word", F.posexplode("per_topic").alias("topic", "salience"))
    )
    ranked = top_per_group(
        scored, ["topic"], [F.desc("salience"), "word"], NUM_TOP_WORDS
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    return ranked.groupBy("topic").agg(sorted_words["word"].alias("top_words"))


def discover_review_topics(
    spark: SparkSession, data_dir: str, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return the top words, share of the year's review texts and mean rating per topic and year.

    The year is null for reviews without a valid timestamp, and the topic is null for texts that
    contain only stop words.
    """
    year = F.when(F.col("timestamp_ms") > 0, F.year(utc_date("timestamp_ms"))).alias(
        "year"
    )
    reviews = repartition_small_input(
        SourceTables(spark, data_dir).reviews, "review_no"
    )
    tokenized = tokenize_reviews(
        reviews.select("review_no", "parent_asin", "rating", "text", year)
    )
    if tokenized.filter(F.size("tokens") > 0).isEmpty():
        return _aggregate_yearly_shares(
            tokenized.withColumn("topic", F.lit(None).cast(INT))
        ).to(TOPIC_TRENDS)
    model = train_topic_model(tokenized, new_scratch_path(spark, "topic_model"), topics)
    yearly_shares = _aggregate_yearly_shares(assign_topics(tokenized, model))
    return yearly_shares.join(top_words(tokenized, model), "topic", "left").select(
        *TOPIC_TRENDS.names
    )


def _aggregate_yearly_shares(reviews: DataFrame) -> DataFrame:
    review_count = F.col("review_count")
    return (
        reviews.groupBy("topic", "year")
        .agg(F.count("*").alias("review_count"), F.avg(stars()).alias("mean_rating"))
        .withColumn(
            "share", review_count / F.sum(review_count).over(Window.partitionBy("year"))
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_WORD_BUCKETS))


def _pool_reviews(tokenized: DataFrame) -> DataFrame:
    """Group word `buckets` into pools of up to about 100 reviews, splitting popular products."""
    keyed = tokenized.withColumn("subject", F.xxhash64("parent_asin", is_low_rating()))
    with_counts = skew_safe_join(keyed, keyed.groupBy("subject").count(), "subject")
    salt = F.pmod(F.xxhash64("review_no"), F.ceil(F.col("count") / _REVIEWS_PER_POOL))
    pooled_buckets = F.flatten(
        F.collect_list(F.transform("tokens", _hash_bucket))
    ).alias("buckets")
    return with_counts.groupBy(F.xxhash64("subject", salt).alias("pool")).agg(
        pooled_buckets
    )


def _initialize_topics(pools: DataFrame, topics: int) -> np.ndarray:
    """Seed topics by farthest-first selection from the largest pools, smoothed with their mean."""
    seeds = (
        pools.orderBy(F.desc(F.size("buckets")), "pool")
        .limit(_SEED_POOLS)
        .toArrow()["buckets"]
    )
    counts = np.stack(
        [np.bincount(seed.values, minlength=NUM_WORD_BUCKETS) for seed in seeds]
    )
    unit_vectors = normalize_rows(np.sqrt(counts[:, counts.any(axis=0)]))
    selected = [0]
    while len(selected) < topics:
        selected.append(
            int((unit_vectors @ unit_vectors[selected].T).max(axis=1).argmin())
        )
    return counts[selected] + counts.mean(axis=0)


def _compute_expected_counts(pools: DataFrame, model: np.ndarray) -> np.ndarray:
    """Run one EM iteration, summing the expected topic-word counts over all pools."""
    broadcast_probs = pools.sparkSession.sparkContext.broadcast(
        _bucket_probabilities(model)[0].T.copy()
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(broadcast_probs.value)
        for batch in batches:
            for start in range(0, len(batch), _POOLS_PER_BATCH):
                chunk = batch["buckets"].slice(start, _POOLS_PER_BATCH)
                np.add.at(totals, *_infer_topic_counts(chunk, broadcast_probs.value))
        nonzero_buckets = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "counts": from_matrix(totals[nonzero_buckets])}
        )

    topic_sums = F.array(
        *(F.sum(F.col("counts")[topic]) for topic in range(len(model)))
    ).alias("counts")
    partial_counts = pools.mapInArrow(
        accumulate_counts, "bucket bigint, counts array<double>"
    )
    total_counts = partial_counts.groupBy("bucket").agg(topic_sums).toArrow()
    updated_model = np.zeros(model.shape)
    updated_model[:, total_counts["bucket"].to_numpy()] = to_matrix(
        total_counts["counts"]
    ).T
    return updated_model


def _infer_topic_counts(
    pools: pa.ListArray, bucket_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets of each pool and their expected word counts per topic."""
    token_pool_ids = np.repeat(np.arange(len(pools)), pools.value_lengths())
    flat_idx = token_pool_ids * NUM_WORD_BUCKETS + pools.flatten().to_numpy()
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    pool_ids, bucket_ids = np.divmod(flat_idx, NUM_WORD_BUCKETS)
    offsets = pool_ids.searchsorted(np.arange(len(pools)))
    likelihood = bucket_probs[bucket_ids]
    topic_mixtures = np.ones((len(pools), bucket_probs.shape[1]))
    for _ in range(_INFERENCE_ITERATIONS):
        expected_counts = topic_mixtures[pool_ids] * likelihood
        expected_counts *= (counts / expected_counts.sum(axis=1))[:, None]
        topic_mixtures = np.add.reduceat(expected_counts, offsets) + _POOL_PRIOR
    return bucket_ids, expected_counts


def _bucket_probabilities(model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed bucket probabilities per topic and for the whole corpus."""
    counts = model + _BUCKET_PRIOR
    return counts / counts.sum(axis=1, keepdims=True), counts.sum(axis=0) / counts.sum()
