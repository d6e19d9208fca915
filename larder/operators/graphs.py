"""Iterative graph algorithms, checkpointed regularly to limit recomputation after executor loss."""

import itertools
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import skew_safe_join
from larder.workspace import checkpoint

MAX_TASK_EDGES = 200_000

_STEPS_PER_CHECKPOINT = 5
_BASE_SALTS = 1024


class DisjointSets:
    """In-memory union-find over the nodes of a single task."""

    def __init__(self) -> None:
        self.parents: dict[Hashable, Hashable] = {}

    def find(self, node: Hashable) -> Hashable:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def unite(self, node: Hashable, other: Hashable) -> None:
        root = self.find(node)
        other_root = self.find(other)
        if root != other_root:
            self.parents[max(root, other_root)] = min(root, other_root)


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` with its connected `component`, given `edges` (source, target).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to its
    lowest-hash neighbour, and the resulting self-loops are dropped. Regardless of topology, the
    graph is expected to shrink by a constant factor per step. Once at most `max_task_edges`
    edges remain, union-find contracts them in a final step.
    """
    mappings = []
    edges = checkpoint(_simplify_edges(edges))
    for step in itertools.count():
        if (num_edges := edges.count()) <= max_task_edges:
            mappings += [checkpoint(_find_component_roots(edges))] if num_edges else []
            break
        mapping = checkpoint(_min_hash_neighbors(edges, seed=step))
        mappings.append(mapping)
        edges = checkpoint(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", mapping), "target", mapping
                )
            )
        )

    labelled = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _relabel_nodes(mappings.pop(), "new_name", composed_mapping)
    return _relabel_nodes(labelled, "component", composed_mapping)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to distinct `node` rows, given their distinct `edges` (source, target).

    Dangling nodes distribute their score across all nodes. Both inputs are read repeatedly.

    Each score is a base score shared by all nodes plus contributions from incoming edges. The base
    score is tracked as a virtual node with a null ID. Each iteration is then a single join, and
    the iterations between two checkpoints reuse one shuffle of the edges.
    """
    num_nodes = max(nodes.count(), 1)
    weighted_edges = checkpoint(_build_weighted_edges(nodes, edges, damping, num_nodes))
    base_node = F.lit(None).cast(nodes.schema["node"].dataType).alias("node")
    ranks = nodes.limit(1).select(base_node, F.lit(1 / num_nodes).alias("amount"))
    salts = F.sequence(F.lit(0), F.when(F.isnull("node"), _BASE_SALTS - 1).otherwise(0))
    join_condition = F.col("source").eqNullSafe(F.col("node")) & (
        F.col("salt") == F.col("copy")
    )
    for step in range(1, iterations + 1):
        ranks = (
            weighted_edges.join(
                ranks.withColumn("copy", F.explode(salts)), join_condition, "left"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("amount")).alias("amount"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
            ranks = checkpoint(ranks)
    base_score = ranks.filter(F.isnull("node")).agg(F.sum("amount")).first()[0]
    score = F.lit(base_score) + F.coalesce("amount", F.lit(0.0))
    return nodes.join(ranks, "node", "left").withColumn("score", score).drop("amount")


def _build_weighted_edges(
    nodes: DataFrame, edges: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Return (source, target, weight) transition weights, including those of the base node.

    The base node links to nearly every node, so its edges get a `salt` to avoid join skew.
    """
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
    edge_weights = skew_safe_join(edges, out_degrees, "source").select(
        "source", "target", (damping / F.col("degree")).alias("weight")
    )
    teleport_prob = F.when(F.isnull("degree"), 1.0).otherwise(1 - damping)
    edges_to_base = (
        nodes.select(F.col("node").alias("source"))
        .join(out_degrees, "source", "left")
        .select("source", (teleport_prob / num_nodes).alias("weight"))
    )
    node_edges = edge_weights.unionByName(edges_to_base, allowMissingColumns=True)
    # Every score includes the base score, so the base node's weights are summed over all sources.
    edges_from_base = node_edges.groupBy("target").agg(F.sum("weight").alias("weight"))
    salt = F.when(
        F.isnull("source"), F.pmod(F.hash("target"), F.lit(_BASE_SALTS))
    ).otherwise(0)
    return node_edges.unionByName(edges_from_base, allowMissingColumns=True).withColumn(
        "salt", salt
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return (
        non_loop_edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Return (old_name, new_name), mapping each node to its lowest-hash neighbour, itself included."""
    endpoints = F.array("source", "target")
    return (
        edges.withColumn("old_name", F.explode(endpoints))
        .withColumn("choice", F.explode(endpoints))
        .groupBy("old_name")
        .agg(F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("new_name"))
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (old_name, new_name), mapping each non-root node to its component's smallest node.

    The caller must check that `edges` is small enough for a single task.
    """

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        components, node_type = DisjointSets(), None
        for batch in batches:
            node_type = batch["source"].type
            for source, target in zip(
                batch["source"].to_pylist(), batch["target"].to_pylist()
            ):
                components.unite(source, target)
        if node_ids := list(components.parents):
            roots = pa.array(map(components.find, node_ids), node_type)
            yield pa.record_batch(
                {"source": pa.array(node_ids, node_type), "target": roots}
            )

    return (
        edges.repartition(1)
        .mapInArrow(run_union_find, edges.schema)
        .toDF("old_name", "new_name")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("old_name").alias(column), F.col("new_name").alias("renamed")
    )
    joined = skew_safe_join(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)
