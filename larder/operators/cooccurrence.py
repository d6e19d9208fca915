"""Exact top-k item co-occurrence that tolerates skew in the number of items per owner.

Counting pairs is quadratic in each owner's item count, so owners are handled in two ways.

*Non-hub* owners' items are split into baskets of bounded size, and the basket comparisons are
distributed evenly across tasks.

*Hubs* are owners with more pairs than the input has rows, and their pairs are never generated.
There are fewer hubs than the square root of the row count. Each item is tagged with its set of
hubs. Items with the same hub set have the same overlap with any other item, so a top neighbour
that co-occurs only through hubs is always among the first few items of some set. Sets are compared
as tiles of binary matrices, largest first, pruning tiles whose sets are too small to match the
query set's current top results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import target_parallelism
from larder.operators.ranking import top_per_group
from larder.operators.running import with_exclusive_running_total
from larder.workspace import checkpoint

MIN_COOCCURRENCES = 2
_BASKET_SIZE = 256
_COMPARISONS_PER_TASK = 8_000_000
_TILE_ROWS = 2048
_HUBS_PER_MATMUL = 4096


def top_cooccurring_items(
    edges: DataFrame,
    k: int,
    basket_size: int = _BASKET_SIZE,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return (item, other, shared, position): each item's top `k` neighbours by shared owners.

    `edges` must contain distinct (owner, item) rows and is read repeatedly. Neighbours share at
    least two owners, and ties are broken by ascending item.
    """
    degrees = checkpoint(edges.groupBy("owner").agg(F.count("*").alias("degree")))
    degree = F.col("degree")
    num_edges = degrees.agg(F.sum(degree)).first()[0] or 0
    is_hub = degree > max(basket_size, math.isqrt(num_edges))
    num_hubs, num_comparisons = degrees.agg(
        F.count_if(is_hub), F.sum(F.when(~is_hub, degree**2))
    ).first()

    non_hub_edges = skew_safe_join(
        edges, degrees.filter((degree > 1) & ~is_hub), "owner"
    )
    pair_counts = _count_non_hub_pairs(non_hub_edges, basket_size, num_comparisons or 0)
    if not num_hubs:
        return _best(pair_counts, k)

    hub_sets = checkpoint(_build_hub_sets(edges, degrees.filter(is_hub)))
    candidates = _best(_add_shared_hub_counts(pair_counts, hub_sets), k).drop(
        "position"
    )
    merged_counts = (
        candidates.unionByName(_top_hub_cooccurrences(hub_sets, k, tile_rows))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )
    return top_per_group(merged_counts, ["item"], [F.desc("shared"), "other"], k)


def _count_non_hub_pairs(
    edges: DataFrame, basket_size: int, num_comparisons: float
) -> DataFrame:
    """Return (item, other, shared) with item < other. `edges` must include the owner's `degree`."""
    basket_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("degree") / basket_size))
    baskets = edges.groupBy("owner", basket_id.alias("basket")).agg(
        F.collect_list("item").alias("items")
    )
    other_baskets = baskets.withColumnsRenamed(
        {"basket": "other_basket", "items": "others"}
    )
    # Rows explode after the shuffle, so size partitions by comparison count, not shuffle size.
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(num_comparisons / _COMPARISONS_PER_TASK))
    return (
        skew_safe_join(baskets, other_baskets, "owner")
        .repartition(num_partitions, "owner", "basket", "other_basket")
        .select(F.explode("items").alias("item"), "others")
        .select("item", F.explode("others").alias("other"))
        .filter(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """Return each item's top `k` neighbours from pairs listed in one direction only."""
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    symmetric_pairs = pairs.filter(F.col("shared") >= MIN_COOCCURRENCES).select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)), "shared"
    )
    return top_per_group(symmetric_pairs, ["item"], [F.desc("shared"), "other"], k)


def _build_hub_sets(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return (item, hubs, hub_set) for items with a hub: the sorted hub IDs and their digest."""
    hub_ids = hubs.select(
        "owner", (F.row_number().over(Window.orderBy("owner")) - 1).alias("hub")
    )
    return (
        skew_safe_join(edges, hub_ids, "owner")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
        .withColumn("hub_set", F.unhex(F.md5(F.col("hubs").cast("string"))))
    )


def _add_shared_hub_counts(pairs: DataFrame, hub_sets: DataFrame) -> DataFrame:
    item_hubs = hub_sets.select("item", "hubs")
    with_hubs = skew_safe_join(pairs, item_hubs, "item", "left")
    with_hubs = skew_safe_join(
        with_hubs, item_hubs.toDF("other", "other_hubs"), "other", "left"
    )
    shared_hub_count = F.coalesce(
        F.array_size(F.array_intersect("hubs", "other_hubs")), F.lit(0)
    )
    return with_hubs.select(
        "item", "other", (F.col("shared") + shared_hub_count).alias("shared")
    )


def _top_hub_cooccurrences(hub_sets: DataFrame, k: int, tile_rows: int) -> DataFrame:
    """Return (item, other, shared): each item's top neighbours, counting only shared hubs."""
    hub_sets = hub_sets.filter(F.size("hubs") >= MIN_COOCCURRENCES)
    # Fetch one extra result, because the top matches may include the item itself.
    limit = k + 1
    representatives = top_per_group(hub_sets, ["hub_set"], ["item"], limit)
    candidates = checkpoint(_assign_tiles(representatives, tile_rows))
    queries = candidates.filter(F.col("position") == 1).select("hub_set", "hubs")

    def select_top_matches(matches: DataFrame) -> DataFrame:
        return top_per_group(matches, ["hub_set"], [F.desc("shared"), "other"], limit)

    def search_tiles(probes: DataFrame) -> DataFrame:
        return _compare_tiles(probes, candidates, limit, tile_rows)

    initial_matches = checkpoint(
        select_top_matches(
            search_tiles(queries.withColumn("tile", F.lit(0).cast("bigint")))
        )
    )
    thresholds = initial_matches.filter(F.col("position") == limit).select(
        "hub_set", F.col("shared").alias("bar")
    )
    # For each overlap threshold (`bar`), find the last tile with a set of at least that many hubs.
    tile_bounds = (
        candidates.groupBy(F.size("hubs").cast("bigint").alias("size"))
        .agg(F.max("tile").alias("last"))
        .select(
            "last", F.explode(F.sequence(F.lit(MIN_COOCCURRENCES), "size")).alias("bar")
        )
        .groupBy("bar")
        .agg(F.max("last").alias("last"))
    )
    with_thresholds = queries.join(thresholds, "hub_set", "left").fillna(
        MIN_COOCCURRENCES, ["bar"]
    )
    remaining_probes = skew_safe_join(
        with_thresholds, tile_bounds.filter(F.col("last") > 0), "bar"
    ).withColumn("tile", F.explode(F.sequence(F.lit(1), "last")))
    top_matches = select_top_matches(
        initial_matches.drop("position").unionByName(search_tiles(remaining_probes))
    )
    pairs = skew_safe_join(hub_sets, top_matches, "hub_set").filter(
        F.col("item") != F.col("other")
    )
    return pairs.select("item", "other", "shared")


def _assign_tiles(candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Add a `tile` index, assigned in descending order of hub set size."""
    sort_key = F.struct(
        (-F.size("hubs")).alias("smallness"), F.xxhash64("item").alias("lot")
    )
    block_key_fns = [
        lambda key: key.withField("lot", F.shiftright(key["lot"], 54)),
        lambda key: key["smallness"],
    ]
    ranked = with_exclusive_running_total(
        candidates.withColumn("place", sort_key), F.lit(1), "place", block_key_fns
    )
    return ranked.select(
        *candidates.columns, F.floor(F.col("total_before") / tile_rows).alias("tile")
    )


def _compare_tiles(
    probes: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return (hub_set, other, shared): the top `k` candidates per (hub_set, tile) in `probes`."""
    salt_counts = probes.groupBy("tile").agg(
        F.ceil(F.count("*") / tile_rows).alias("strips")
    )
    salt_counts = checkpoint(salt_counts)
    salted_probes = skew_safe_join(probes, salt_counts, "tile").select(
        "tile",
        F.pmod(F.xxhash64("hub_set"), "strips").alias("strip"),
        "hub_set",
        "hubs",
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    replicated = candidates.join(salt_counts, "tile").select(
        "tile", all_salts, "item", "hubs"
    )
    replicated = replicated.toDF("offer_tile", "offer_strip", "other", "other_hubs")

    def find_top_matches(queries: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("other")
        overlaps = _count_overlaps(
            queries["hubs"].combine_chunks(), tile["other_hubs"].combine_chunks()
        )
        top_idx = np.argsort(-overlaps, axis=1, kind="stable")[:, :k]
        query_idx = np.arange(len(queries)).repeat(top_idx.shape[1])
        matches = {
            "hub_set": queries["hub_set"].take(query_idx),
            "other": tile["other"].take(top_idx.ravel()),
            "shared": overlaps[query_idx, top_idx.ravel()].astype(np.int64),
        }
        return pa.table(matches).filter(matches["shared"] >= MIN_COOCCURRENCES)

    def group_by_tile(df: DataFrame):
        key_cols = df.columns[:2]
        return df.repartition(target_parallelism(df.sparkSession), *key_cols).groupBy(
            *key_cols
        )

    schema = f"hub_set binary, other {dict(candidates.dtypes)['item']}, shared bigint"
    return (
        group_by_tile(salted_probes)
        .cogroup(group_by_tile(replicated))
        .applyInArrow(find_top_matches, schema)
    )


def _count_overlaps(left_sets: pa.ListArray, right_sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of shared hub counts between `left_sets` and `right_sets`."""
    coords = [
        (s.value_parent_indices().to_numpy(), s.flatten().to_numpy())
        for s in (left_sets, right_sets)
    ]
    common_hubs = np.intersect1d(coords[0][1], coords[1][1])
    overlaps = np.zeros(
        (len(left_sets), len(right_sets)),
        np.int16 if len(common_hubs) < 1 << 15 else np.int32,
    )
    for start in range(0, len(common_hubs), _HUBS_PER_MATMUL):
        chunk = common_hubs[start : start + _HUBS_PER_MATMUL]
        matrices = [
            np.zeros((num_rows, len(chunk)), np.float32) for num_rows in overlaps.shape
        ]
        for matrix, (row_idx, hub_ids) in zip(matrices, coords):
            in_chunk = np.isin(hub_ids, chunk)
            matrix[row_idx[in_chunk], chunk.searchsorted(hub_ids[in_chunk])] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(overlaps.dtype)
    return overlaps
