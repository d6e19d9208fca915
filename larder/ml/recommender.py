"""Recommender combining implicit-feedback matrix factorization (Hu et al., 2008) and popularity.

The model is trained on all interactions between users (the `owner` column) and items, without
generating item pairs. To avoid scoring every item for every user, users with similar preferences
are grouped into segments, and a single scan finds the top items per segment. A user's candidates
are their segment's top items plus the most popular items overall.
"""

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.analytics.relations import get_user_product_pairs
from larder.ml import training
from larder.operators.joins import broadcast_if_small, skew_safe_join
from larder.operators.matrices import to_matrix, normalize_rows
from larder.operators.neighbors import exact_nearest_neighbors
from larder.operators.partitioning import target_parallelism
from larder.operators.ranking import top_per_group
from larder.operators.running import with_exclusive_running_total
from larder.schemas import DOUBLE, INT, STRING, record
from larder.session import run_concurrently
from larder.sinks.parquet import empty_table, store
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint, materialize, new_scratch_path

RECOMMENDATIONS_SCHEMA = record(
    user_id=STRING, position=INT, parent_asin=STRING, score=DOUBLE
)

RECOMMENDATIONS_LIMIT = 10
NUM_FACTORS = 16
SEGMENTS = 256
CANDIDATES_PER_SEGMENT = 30
# Users or items with more interactions are salted across multiple ALS IDs to avoid task skew.
MAX_EDGES_PER_FACTOR = 1_000_000
# Up to this limit, a user's items are collected into one array and candidates are never shuffled.
MAX_LISTED_EDGES = 1000

# Weight of an item's share of all reviews in its score, scaled by the user's review count.
_POPULARITY_WEIGHT = 3.0
_RANK_BLOCK_SIZE = 10_000
_OWNERS_PER_TASK = 25_000


def train_recommender(history: DataFrame, folder: str) -> None:
    """Train on distinct (owner, item) rows and save the model under `folder/model`.

    A score is the dot product of an `owners` vector and an `items` vector. `popularity` holds the
    item ranking, and `segments` holds the top items for each user segment.
    """
    spark = history.sparkSession
    user_ids, item_ids = run_concurrently(
        spark,
        lambda: _assign_factor_ids(history, "owner"),
        lambda: _assign_factor_ids(history, "item"),
    )
    interactions = _with_factor_id(
        _with_factor_id(history, user_ids, "owner"), item_ids, "item"
    )
    num_blocks = target_parallelism(spark)
    model = ALS(
        rank=NUM_FACTORS,
        maxIter=5,
        implicitPrefs=True,
        alpha=10.0,
        regParam=1.0,
        userCol="owner_id",
        itemCol="item_id",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=1,
    ).fit(interactions.withColumn("rating", F.lit(1.0)))

    num_interactions = history.count()
    users = _build_factor_vectors(
        user_ids, model.userFactors, "owner", _POPULARITY_WEIGHT / num_interactions**0.5
    )
    items = _build_factor_vectors(
        item_ids, model.itemFactors, "item", 1 / num_interactions**0.5
    )
    users, items = checkpoint(users), store(items, f"{folder}/model/items")
    run_concurrently(
        spark,
        lambda: store(_rank_by_popularity(items), f"{folder}/model/popularity"),
        lambda: _write_segments(users, items, folder),
    )


def recommend(
    history: DataFrame, folder: str, count: int = RECOMMENDATIONS_LIMIT
) -> DataFrame:
    """Return each user's top `count` unreviewed candidates as (owner, item, score, position)."""
    spark = history.sparkSession
    users, items, segments = (
        spark.read.parquet(f"{folder}/model/{name}")
        for name in ("owners", "items", "segments")
    )
    users = users.withColumnRenamed("vector", "taste")
    regular_history, heavy_history = _split_by_activity(history)
    top_items = _read_top_items(spark, folder, count)

    # Both tables are bounded by the number of segments and top items, regardless of catalog size.
    segment_items = segments.groupBy("segment").agg(
        F.collect_list("item").alias("shelf")
    )
    candidate_items = segments.select("item").union(top_items.select("item"))
    candidate_vectors = items.join(F.broadcast(candidate_items), "item", "left_semi")

    num_partitions = max(target_parallelism(spark), users.count() // _OWNERS_PER_TASK)
    seen = _collect_seen_and_popular(
        regular_history.repartition(num_partitions, "owner"), top_items, count
    )
    profiles = seen.join(users.repartition(num_partitions, "owner"), "owner")
    unseen_item = F.explode(
        F.array_except(F.concat(F.coalesce("shelf", F.array()), "popular"), "seen")
    )
    unseen = profiles.join(F.broadcast(segment_items), "segment", "left").withColumn(
        "item", unseen_item
    )
    recommendations = _top_scored_items(
        unseen.join(F.broadcast(candidate_vectors), "item"), count
    )
    if heavy_history is None:
        return recommendations

    heavy_users = broadcast_if_small(heavy_history.select("owner").distinct())
    users = users.join(heavy_users, "owner", "left_semi")
    segment_candidates = users.join(F.broadcast(segments), "segment")
    popular_candidates = _popular_candidates(heavy_history, folder, count)
    candidates = (
        segment_candidates.select("owner", "item")
        .union(popular_candidates.select("owner", "item"))
        .distinct()
    )
    unseen = candidates.join(heavy_history, ["owner", "item"], "left_anti")
    with_item_vectors = skew_safe_join(unseen, items, "item")
    return recommendations.unionByName(
        _top_scored_items(skew_safe_join(with_item_vectors, users, "owner"), count)
    )


def recommend_popular(
    history: DataFrame, folder: str, count: int = RECOMMENDATIONS_LIMIT
) -> DataFrame:
    """Return the popularity baseline: the most reviewed items that each user has not reviewed."""
    regular_history, heavy_history = _split_by_activity(history)
    seen = _collect_seen_and_popular(
        regular_history, _read_top_items(history.sparkSession, folder, count), count
    )
    unseen_item = F.posexplode(F.slice(F.array_except("popular", "seen"), 1, count))
    recommendations = seen.select(
        "owner", "popular", unseen_item.alias("place", "item")
    ).select(
        "owner",
        "item",
        (F.array_position("popular", F.col("item")) - 1).alias("rank"),
        (F.col("place") + 1).alias("position"),
    )
    if heavy_history is None:
        return recommendations
    candidates = _popular_candidates(heavy_history, folder, count)
    unseen = candidates.join(heavy_history, ["owner", "item"], "left_anti")
    return recommendations.unionByName(
        top_per_group(unseen, ["owner"], ["rank"], count)
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user. Held-out reviews are used only for evaluation."""
    reviews = SourceTables(spark, data_dir).reviews
    folder = new_scratch_path(spark, "recommender")
    is_held_out = training.is_held_out("review_no")
    history = checkpoint(get_user_product_pairs(reviews.filter(~is_held_out)))
    held_out = get_user_product_pairs(reviews.filter(is_held_out))
    if history.isEmpty():
        return empty_table(spark, RECOMMENDATIONS_SCHEMA)
    train_recommender(history, folder)

    def get_hits(recommendations: DataFrame) -> DataFrame:
        return recommendations.join(held_out, ["owner", "item"], "left_semi")

    recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: store(recommend(history, folder), f"{folder}/recommendations"),
        lambda: get_hits(recommend_popular(history, folder)).count(),
    )
    metrics = get_hits(recommendations).agg(
        F.count("*").alias("hits"),
        F.lit(baseline_hits).cast("bigint").alias("baseline_hits"),
    )
    training.report_metrics(metrics, folder)
    return recommendations.select(
        F.col("owner").alias("user_id"),
        "position",
        F.col("item").alias("parent_asin"),
        "score",
    )


def _assign_factor_ids(history: DataFrame, key_col: str) -> DataFrame:
    """Assign each key a contiguous range of 32-bit ALS IDs as (key_col, edges, parts, first_id)."""
    counts = history.groupBy(key_col).agg(F.count("*").alias("edges"))
    num_parts = F.ceil(F.col("edges") / MAX_EDGES_PER_FACTOR)
    counts = checkpoint(
        counts.withColumns({"parts": num_parts, "place": F.xxhash64(key_col)})
    )
    block_fns = [lambda sort_key: F.shiftright(sort_key, 52)]
    id_ranges = with_exclusive_running_total(counts, F.col("parts"), "place", block_fns)
    return materialize(
        id_ranges.withColumnRenamed("total_before", "first_id"), "factor_ids"
    )


def _with_factor_id(
    interactions: DataFrame, id_ranges: DataFrame, key_col: str
) -> DataFrame:
    salted_id = F.col("first_id") + F.pmod(F.xxhash64("owner", "item"), "parts")
    return skew_safe_join(interactions, id_ranges, key_col).select(
        *interactions.columns, salted_id.alias(f"{key_col}_id")
    )


def _build_factor_vectors(
    id_ranges: DataFrame, factors: DataFrame, key_col: str, interaction_weight: float
) -> DataFrame:
    """Return (key_col, edges, vector) for each key.

    The vector is the sum of the key's salted factors, followed by its weighted interaction count.
    """
    factor_sums = [F.sum(F.col("features")[i]) for i in range(NUM_FACTORS)]
    vector = F.array(*factor_sums, F.col("edges") * interaction_weight).alias("vector")
    salted_ids = F.explode(
        F.sequence("first_id", F.col("first_id") + F.col("parts") - 1)
    )
    return (
        id_ranges.withColumn("id", salted_ids)
        .join(factors, "id")
        .groupBy(key_col, "edges")
        .agg(vector)
    )


def _write_segments(users: DataFrame, items: DataFrame, folder: str) -> None:
    """Write each user's segment assignment and the top items per segment.

    Sampled user vectors serve as segment centers, and each user is assigned to the most similar.
    """
    sampled = users.orderBy(F.xxhash64("owner")).limit(SEGMENTS)
    padded = sampled.select(F.array_append("vector", 0.0)).toArrow()
    centers = normalize_rows(to_matrix(padded[0]))

    @F.arrow_udf("bigint")
    def assign_segment(vectors: pa.Array) -> pa.Array:
        return pa.array((to_matrix(vectors) @ centers[:, :-1].T).argmax(axis=1))

    assignments = users.select(
        "owner", "vector", assign_segment("vector").alias("segment")
    )
    store(assignments, f"{folder}/model/owners")
    # Add a dimension that equalizes item norms, so cosine similarity ranks like the dot product.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x**2)
    max_squared_norm = items.agg(F.max(squared_norm)).first()[0]
    augmented_items = items.withColumn(
        "vector", F.array_append("vector", F.sqrt(max_squared_norm - squared_norm))
    )
    neighbors = exact_nearest_neighbors(
        augmented_items, "vector", centers, CANDIDATES_PER_SEGMENT, "item"
    )
    store(
        neighbors.select(F.col("probe").alias("segment"), "item"),
        f"{folder}/model/segments",
    )


def _rank_by_popularity(items: DataFrame) -> DataFrame:
    """Return (item, rank) with zero-based ranks, ordered by `edges` descending, then by `item`."""

    def get_block_key(sort_key: Column) -> Column:
        return F.struct(
            sort_key["rarity"], F.left(sort_key["item"], F.lit(4)).alias("item")
        )

    sort_key = F.struct((-F.col("edges")).alias("rarity"), "item").alias("place")
    block_fns = [get_block_key, lambda sort_key: sort_key["rarity"]]
    ranked = with_exclusive_running_total(
        items.select("item", sort_key), F.lit(1), "place", block_fns
    )
    return ranked.select("item", F.col("total_before").alias("rank"))


def _split_by_activity(history: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split `history` into the interactions of regular users and those of heavy users.

    Heavy users have more than `MAX_LISTED_EDGES` interactions. The second result is None if there
    are no heavy users.
    """
    counts = history.groupBy("owner").count()
    heavy_users = materialize(
        counts.filter(F.col("count") > MAX_LISTED_EDGES).drop("count"), "prolific"
    )
    if heavy_users.isEmpty():
        return history, None
    heavy_users = broadcast_if_small(heavy_users)
    heavy_history = materialize(
        skew_safe_join(history, heavy_users, "owner", "left_semi"), "prolific_edges"
    )
    return skew_safe_join(history, heavy_users, "owner", "left_anti"), heavy_history


def _read_top_items(spark: SparkSession, folder: str, count: int) -> DataFrame:
    """Read enough top (item, rank) rows to leave `count` after excluding `MAX_LISTED_EDGES` items."""
    popularity = spark.read.parquet(f"{folder}/model/popularity")
    return popularity.filter(F.col("rank") < MAX_LISTED_EDGES + count)


def _collect_seen_and_popular(
    history: DataFrame, top_items: DataFrame, count: int
) -> DataFrame:
    """Collect each user's n `seen` items and the n + `count` most `popular` items in rank order."""
    ranked_items = [
        row.item for row in sorted(top_items.collect(), key=lambda row: row.rank)
    ]
    seen = history.groupBy("owner").agg(F.collect_list("item").alias("seen"))
    return seen.withColumn(
        "popular", F.slice(F.lit(ranked_items), 1, F.size("seen") + count)
    )


def _top_scored_items(candidates: DataFrame, count: int) -> DataFrame:
    """Score (owner, taste, item, vector) rows and return the top `count` items per user."""
    dot_product = sum(
        F.col("taste")[i] * F.col("vector")[i] for i in range(NUM_FACTORS + 1)
    )
    # Factors carry floating-point noise that depends on input order. Round so it cannot break ties.
    scored = candidates.select("owner", "item", F.round(dot_product, 5).alias("score"))
    return top_per_group(scored, ["owner"], [F.desc("score"), "item"], count)


def _popular_candidates(history: DataFrame, folder: str, count: int) -> DataFrame:
    """Return the n + `count` most popular items per user with n seen, leaving `count` or more unseen."""
    popularity = history.sparkSession.read.parquet(f"{folder}/model/popularity")
    last_rank = F.col("last")
    block_start = F.col("start")
    ranks = (
        history.groupBy("owner")
        .agg((F.count("*") + count - 1).alias("last"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_rank, F.lit(_RANK_BLOCK_SIZE)))
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _RANK_BLOCK_SIZE - 1, last_rank)
                )
            ),
        )
    )
    return skew_safe_join(ranks.select("owner", "rank"), popularity, "rank")
