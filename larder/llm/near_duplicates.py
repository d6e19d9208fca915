"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Each text is represented as a set of lower-cased word shingles, weighted by frequency. Two texts
are connected by an edge if their signatures share a band and their exact probability Jaccard
similarity meets the threshold. Each connected component of this graph is a duplicate class.

The search neither caps bucket sizes nor expands a bucket into one row per pair:

1. Texts with identical shingles are deduplicated into a single node.
2. Each bucket's most central node is verified against its other members. This resolves buckets
   of straightforward near duplicates in linear time.
3. In buckets that still contain several classes, nodes with too many unique shingles to match any
   other are pruned. The rest are compared in tiles of bounded size, distributed across executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import shingle_links
from larder.llm.prob_minhash import band_keys, compute_signatures
from larder.llm.words import lower_words, shingle_sets, text_slices
from larder.operators.graphs import connected_components
from larder.operators.joins import broadcast_if_small, skew_safe_join
from larder.workspace import materialize


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH banding and tiling settings for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 6e-5 at the threshold and
    3e-11 at similarity 0.9. `tile_shingles` bounds per-task memory and never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")
        if (
            min(self.shingle_words, self.bands, self.band_registers, self.tile_shingles)
            < 1
        ):
            raise ValueError("sizes must be positive")

    @property
    def lowest_similarity(self) -> float:
        """The threshold minus a rounding tolerance, so pairs exactly at the threshold match."""
        return self.threshold - math.ulp(1e3)


DEFAULT_SETTINGS = NearDuplicateSettings()


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return (doc_id, class_id, is_duplicate) for each row of `documents` (doc_id, text).

    `class_id` is the lowest id in the class, with nulls ordered last. Exactly one row per class,
    which has that id, is not flagged as a duplicate, even if the input has identical rows. A text
    shorter than a shingle matches only texts with the same words. Null, empty and blank texts form
    one class. Empty input gives an empty result.
    """
    classified = _assign_duplicate_classes(documents, settings)
    return classified.select("identity.doc_id", "class_id", "is_duplicate")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the canonical row of each class from `near_duplicate_classes`, with all columns."""
    duplicates = _assign_duplicate_classes(documents, settings).filter("is_duplicate")
    duplicate_keys = materialize(
        duplicates.select("identity", "repeats_kept_row").distinct(), "dropped"
    )
    keyed_rows = documents.select(
        _row_key().alias("identity"), F.struct("*").alias("document")
    )
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("repeats_kept_row")
    if not repeated_canonical_keys.isEmpty():
        canonical_copies = keyed_rows.join(
            broadcast_if_small(repeated_canonical_keys), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["identity"])
        )
    return deduplicated.select("document.*")


def _row_key() -> Column:
    """Build a join key that identifies a row across scans, even if its id is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _assign_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (identity, class_id, is_duplicate, repeats_kept_row) for each row."""
    sketches = materialize(_compute_sketches(documents, settings), "sketches")
    sort_key = F.struct(F.isnull("identity.doc_id"), "identity", "row")
    nodes = sketches.groupBy("content").agg(
        F.min(sort_key).alias("first"),
        F.min("row").alias("node"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(nodes, "nodes")
    members = materialize(_find_candidate_buckets(nodes), "buckets")
    candidates = nodes.join(members, "node", "left_semi").select(
        "first.identity", "node"
    )
    weighted_sets = _build_shingle_sets(
        documents, materialize(candidates, "candidates"), settings
    )

    components = _find_connected_components(
        members, materialize(weighted_sets, "shingles"), settings
    )
    component = F.coalesce("component", "node").alias("component")
    nodes = nodes.join(components, "node", "left").select("content", "first", component)
    nodes = materialize(nodes, "components")
    canonical_rows = nodes.groupBy("component").agg(F.min("first").alias("first"))
    classes = skew_safe_join(nodes.drop("first"), canonical_rows, "component")
    return skew_safe_join(sketches, classes, "content").select(
        "identity",
        F.col("first.identity.doc_id").alias("class_id"),
        (F.col("row") != F.col("first.row")).alias("is_duplicate"),
        (F.col("identity") == F.col("first.identity")).alias("repeats_kept_row"),
    )


def _compute_sketches(
    documents: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (row, identity, content, buckets) for each document.

    `content` is a digest of the weighted shingles, and `buckets` contains the LSH band keys.
    """

    @F.arrow_udf("content binary, buckets array<bigint>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            weighted_sets = shingle_sets(lower_words(texts), settings.shingle_words)
            signatures = compute_signatures(
                weighted_sets, settings.bands * settings.band_registers
            )
            keys = band_keys(signatures, settings.bands).view(np.int64).ravel()
            buckets = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * settings.bands, keys
            )
            weighted_hashes = np.split(
                weighted_sets.hashes + weighted_sets.counts.view(np.uint64),
                weighted_sets.offsets[1:-1],
            )
            digests = pa.array(
                map(xxhash.xxh3_128_digest, weighted_hashes), pa.binary()
            )
            yield pa.StructArray.from_arrays([digests, buckets], ["content", "buckets"])

    sketches = documents.select(
        _row_key().alias("identity"), sketch("text").alias("sketch")
    )
    return sketches.select(
        F.monotonically_increasing_id().alias("row"), "identity", "sketch.*"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, partners) for multi-node buckets, deduplicated by member set.

    `partners` counts the other members of all the node's buckets, once per shared band.
    """
    members = nodes.select("node", F.explode("buckets").alias("band_key"))
    candidate_buckets = (
        members.groupBy("band_key")
        .agg(
            F.bit_xor(F.xxhash64("node")).alias("bucket"),
            (F.count("*") - 1).alias("partners"),
        )
        .filter(F.col("partners") > 0)
    )
    return (
        skew_safe_join(members, candidate_buckets, "band_key")
        .groupBy("node")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.sum("partners").alias("partners"),
        )
        .select(F.explode("buckets").alias("bucket"), "node", "partners")
    )


def _build_shingle_sets(
    documents: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build the weighted sets used by `shingle_links`, only for `candidates` (identity, node)."""

    @F.arrow_udf("shingles array<bigint>, weights array<int>")
    def build_weighted_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            weighted_sets = shingle_sets(lower_words(texts), settings.shingle_words)
            columns = (
                weighted_sets.hashes.view(np.int64),
                weighted_sets.counts.astype(np.int32),
            )
            list_arrays = [
                pa.ListArray.from_arrays(weighted_sets.offsets, column)
                for column in columns
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["shingles", "weights"])

    return (
        documents.select(_row_key().alias("identity"), "text")
        .join(broadcast_if_small(candidates), "identity")
        .dropDuplicates(["identity"])
        .select("node", build_weighted_sets("text").alias("set"))
        .select("node", "set.*")
        .withColumns(shingle_links.shingle_set_stats())
    )


def _find_connected_components(
    members: DataFrame, weighted_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return (node, component) for every node in a candidate bucket."""
    min_similarity = settings.lowest_similarity
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("partners", "node")).alias("centre")
    )
    centre = F.col("centre.node")
    centre_pairs = skew_safe_join(members, centres, "bucket").filter(
        F.col("node") != centre
    )
    centre_pairs = materialize(
        centre_pairs.select("bucket", "node", centre.alias("centre")), "spokes"
    )
    candidate_pairs = (
        centre_pairs.select("node", "centre").distinct().toDF("source", "target")
    )
    edges = materialize(
        shingle_links.verified(candidate_pairs, weighted_sets, min_similarity), "links"
    )
    initial_components = connected_components(
        weighted_sets.drop("shingles", "weights"), edges
    )
    initial_components = materialize(
        initial_components.withColumnRenamed("component", "star"), "stars"
    )

    candidates = shingle_links.filter_by_similarity_bound(
        centre_pairs.join(initial_components, "node"), weighted_sets, min_similarity
    )
    candidates = materialize(candidates, "hopeful")
    if candidates.isEmpty():
        return initial_components.select("node", F.col("star").alias("component"))
    cross_component_edges = shingle_links.bridges(
        candidates, weighted_sets, min_similarity, settings.tile_shingles
    )
    contracted_nodes = initial_components.select(
        F.col("node").alias("member"), F.col("star").alias("node")
    )
    merged_components = connected_components(
        contracted_nodes, materialize(cross_component_edges, "bridges")
    )
    return merged_components.select(F.col("member").alias("node"), "component")
