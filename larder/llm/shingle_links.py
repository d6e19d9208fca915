"""Exact verification of candidates by the probability Jaccard similarity of their shingles.

`shingle_sets` has the columns (node, shingles, weights). `members` has (bucket, node, star) and the
node's `shingle_set_stats`. `star` identifies a component of nodes already known to be connected.

Pruning and tile comparison use the same upper bound. If A shares c shingles with B, accounting for
s of A's total weight w, and B has n shingles with a maximum weight of m, then their similarity is
at most s / (w + (n - c) / m).
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.prob_minhash import probability_jaccard
from larder.llm.ragged import lengths_to_offsets
from larder.operators.graphs import DisjointSets
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import target_parallelism
from larder.workspace import materialize


class _BucketMember(NamedTuple):
    tile: tuple[int, int, int]
    chunk: int
    star: int
    shingles: np.ndarray
    weights: np.ndarray


def shingle_set_stats() -> dict[str, Column]:
    """Return the shingle count (n), total weight (w) and maximum weight (m) used in the bound."""
    return {
        "size": F.size("weights"),
        "weight": F.aggregate("weights", F.lit(0).cast("long"), lambda acc, x: acc + x),
        "heaviest": F.array_max("weights"),
    }


def verified(pairs: DataFrame, shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the `pairs` (source, target) whose similarity is at least `threshold`."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                _iter_weighted_sets(batch, "source_"),
                _iter_weighted_sets(batch, "target_"),
            )
            is_similar = [
                probability_jaccard(*a, *b) >= threshold for a, b in set_pairs
            ]
            yield batch.select(["source", "target"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    for key in ("source", "target"):
        lookup = shingle_sets.select("node", "shingles", "weights")
        pairs = skew_safe_join(
            pairs, lookup.toDF(key, f"{key}_shingles", f"{key}_weights"), key
        )
    return pairs.mapInArrow(filter_similar, "source bigint, target bigint")


def filter_by_similarity_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the `members` of multi-component buckets whose similarity bound reaches `threshold`.

    A shingle unique to one node across these buckets cannot be shared. This prunes, with linear
    work, heavily edited copies of a text and pages that only share boilerplate.
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("star") < F.max("star")).alias("is_mixed"),
        F.min("size").alias("partner_size"),
        F.max("heaviest").alias("partner_heaviest"),
    )
    candidates = skew_safe_join(members, bucket_stats.filter("is_mixed"), "bucket")
    candidates = materialize(candidates, "undecided")
    unique_stats = (
        shingle_sets.join(candidates.select("node").distinct(), "node")
        .select("node", F.inline(F.arrays_zip("shingles", "weights")))
        .groupBy("shingles")
        .agg(
            F.count("*").alias("nodes"),
            F.min("node").alias("node"),
            F.min("weights").alias("w"),
        )
        .filter(F.col("nodes") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own_size"), F.sum("w").alias("own_weight"))
    )
    num_unshared = F.greatest(
        F.col("partner_size") - F.col("size") + F.col("own_size"), F.lit(0)
    )
    shared_weight = F.col("weight") - F.col("own_weight")
    bound = shared_weight / (F.col("weight") + num_unshared / F.col("partner_heaviest"))
    return (
        candidates.join(unique_stats, "node", "left")
        .fillna(0)
        .filter(bound >= threshold)[members.columns]
    )


def bridges(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, chunk_size: int
) -> DataFrame:
    """Return edges (source, target) between components that connect each bucket's similar nodes.

    A bucket's largest component and its remaining nodes are hashed separately into chunks of about
    `chunk_size` shingles. Each pair of chunks forms a tile unless both belong to that component,
    so a huge cluster with a few other nodes takes linear work. A tile emits fewer edges than it
    has nodes.
    """
    size = F.col("size")
    largest = F.max(F.struct("size", "star"))
    layouts = (
        members.groupBy("bucket", "star")
        .agg(F.sum(F.least(size, F.lit(chunk_size))).alias("size"))
        .groupBy("bucket")
        .agg(
            largest.star.alias("main_star"),
            F.ceil(F.max(size) / chunk_size).alias("main_chunks"),
            F.ceil((F.sum(size) - F.max(size)) / chunk_size).alias("other_chunks"),
        )
    )
    num_main = F.col("main_chunks")
    num_other = F.col("other_chunks")
    node_hash = F.xxhash64("bucket", "node")
    is_main = F.col("star") == F.col("main_star")
    chunk = F.when(is_main, num_other + F.pmod(node_hash, num_main)).otherwise(
        F.pmod(node_hash, num_other)
    )
    num_paired_chunks = F.when(is_main, num_other).otherwise(num_other + num_main)
    tile_keys = ("bucket", "low", "high")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in itertools.groupby(
            _iter_members(batches), lambda member: member.tile
        ):
            if edges := list(_find_tile_links(list(group), threshold)):
                yield pa.record_batch(list(np.array(edges).T), ["source", "target"])

    return (
        skew_safe_join(members, layouts.filter(num_other > 0), "bucket")
        .join(shingle_sets.select("node", "shingles", "weights"), "node")
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)))
        .withColumn("chunk", chunk)
        .withColumns(
            {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
        )
        .select(*tile_keys, "chunk", "star", "shingles", "weights")
        .repartition(target_parallelism(members.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, "chunk", "star")
        .mapInArrow(find_edges, "source bigint, target bigint")
    )


def _find_tile_links(
    members: list[_BucketMember], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges between components by comparing members across two chunks or within one.

    `members` must be sorted by (chunk, star).
    """
    _, low, high = members[0].tile
    group_keys = np.array(
        [member.star if low == high else member.chunk for member in members]
    )
    sizes = np.array([len(member.shingles) for member in members])
    max_weights = np.array([member.weights.max() for member in members])
    offsets = lengths_to_offsets(sizes)
    encoded = pa.array(
        np.concatenate([member.shingles for member in members])
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    weight_by_code = np.zeros(len(encoded.dictionary), np.int64)
    components = DisjointSets()
    for i, start in enumerate(group_keys.searchsorted(group_keys, "right")):
        if start == len(members):
            break
        left = members[i]
        left_codes = codes[offsets[i] : offsets[i + 1]]
        weight_by_code[left_codes] = left.weights
        matched_weights = weight_by_code[codes[offsets[start] :]]
        weight_by_code[left_codes] = 0
        shared_weight = np.add.reduceat(
            matched_weights, offsets[start:-1] - offsets[start]
        )
        num_unshared = np.maximum(sizes[start:] - shared_weight, 0)
        bound = shared_weight / (
            left.weights.sum() + num_unshared / max_weights[start:]
        )
        for right in (members[start + j] for j in np.flatnonzero(bound >= threshold)):
            if components.find(left.star) == components.find(right.star):
                continue
            set_pair = (left.shingles, left.weights, right.shingles, right.weights)
            if probability_jaccard(*set_pair) >= threshold:
                components.unite(left.star, right.star)
                yield left.star, right.star


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_BucketMember]:
    for batch in batches:
        columns = (
            batch.select(["bucket", "low", "high", "chunk", "star"])
            .to_pydict()
            .values()
        )
        for (*tile, chunk, star), weighted_set in zip(
            zip(*columns), _iter_weighted_sets(batch)
        ):
            yield _BucketMember(tuple(tile), chunk, star, *weighted_set)


def _iter_weighted_sets(
    batch: pa.RecordBatch, prefix: str = ""
) -> Iterator[tuple[np.ndarray, ...]]:
    shingles = batch[f"{prefix}shingles"]
    weights = batch[f"{prefix}weights"]
    hashes = shingles.flatten().to_numpy().view(np.uint64)
    counts = weights.flatten().to_numpy()
    offsets = lengths_to_offsets(shingles.value_lengths().to_numpy()).tolist()
    return (
        (hashes[start:end], counts[start:end])
        for start, end in itertools.pairwise(offsets)
    )
