"""Cosine nearest neighbor search: exact for a few probe vectors, approximate for all rows."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.operators.joins import broadcast_if_small, skew_safe_join
from larder.operators.matrices import to_matrix, normalize_rows
from larder.operators.partitioning import target_parallelism
from larder.operators.ranking import top_per_group
from larder.schemas import DOUBLE, record
from larder.workspace import checkpoint, materialize

LEAF_ROWS = 2048

_RANK_DECIMALS = 6
_TILE_ROWS = 2048
# A cell of up to this many times the leaf size is split and searched within a single task.
_LEAVES_PER_TASK = 16
_RECALL_SAMPLE_SIZE = 256
_TRAINING_ROWS = 1000
_TRAINING_STEPS = 4
_MIN_CHILDREN, _MAX_CHILDREN = 8, 128
_CHILDREN_PER_POINT = 2


def exact_nearest_neighbors(
    df: DataFrame, vector_col: str, probes: np.ndarray, k: int, tie_break_col: str
) -> DataFrame:
    """Find the exact `k` nearest rows to each query vector in `probes`, in a single scan.

    Replaces `vector_col` with `probe` (a row index into `probes`), `similarity` and `position`.
    Similarities equal to six decimals are ordered by `tie_break_col`. Zero vectors never match.
    """
    unit_probes = normalize_rows(probes)

    @F.arrow_udf("array<struct<probe: bigint, similarity: double>>")
    def find_candidates(vectors: pa.Array) -> pa.Array:
        """Return the matches that could rank in the top `k`, based on this batch alone."""
        unit_vectors = normalize_rows(to_matrix(vectors))
        is_comparable = np.outer(unit_vectors.any(axis=1), unit_probes.any(axis=1))
        scores = np.where(is_comparable, unit_vectors @ unit_probes.T, -np.inf)
        kth = max(len(unit_vectors) - k, 0)
        thresholds = np.partition(scores, kth, axis=0)[kth] - 2 * 10.0**-_RANK_DECIMALS
        mask = is_comparable & (scores >= thresholds)
        matches = [pa.array(np.nonzero(mask)[1]), pa.array(scores[mask])]
        return _to_list_array(
            mask, pa.StructArray.from_arrays(matches, ["probe", "similarity"])
        )

    other_cols = [name for name in df.columns if name != vector_col]
    # As a plain column, this UDF runs in the same Python call as a UDF that produces the vectors.
    candidates = df.select(*other_cols, find_candidates(vector_col).alias("matches"))
    matches = candidates.select(*other_cols, F.inline_outer("matches")).where(
        F.isnotnull("probe")
    )
    order_by = [F.round("similarity", _RANK_DECIMALS).desc(), tie_break_col]
    return top_per_group(matches, ["probe"], order_by, k)


def nearest_neighbors(
    points: DataFrame, k: int, target_recall: float = 0.95, leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """Find `k` approximate nearest neighbors for every (id, vector) row.

    Returns (id, other_id, similarity, position) rows.

    Points are partitioned by hierarchical k-means until no cell exceeds `leaf_rows`. Each point is
    assigned to its two nearest child cells, so cells overlap, and is compared only within its
    leaves. The cost per point thus barely grows with the input, and the cell count is unbounded.
    Every level doubles the rows, so only cells too large for one task are split with a shuffle.

    Recall is estimated against an exact search for a sample of points. Until it reaches
    `target_recall`, matches are added from further trees, each with twice the previous leaf size.
    """
    hashed = points.select("id", "vector", F.xxhash64("vector").alias("vector_hash"))
    points = materialize(hashed, "points")
    # Add one for the self-match. No neighbor list can hold more duplicates of a vector than this.
    search_k = k + 1
    targets = materialize(
        top_per_group(points, ["vector_hash"], ["id"], search_k), "targets"
    )
    vectors = targets.select("id", "vector")
    id_type = points.schema["id"].dataType
    schema = record(id=id_type, other_id=id_type, similarity=DOUBLE)
    sample = (
        vectors.orderBy(F.xxhash64("id"))
        .limit(max(_RECALL_SAMPLE_SIZE, search_k))
        .toArrow()
    )
    thresholds = _compute_similarity_thresholds(vectors, sample, search_k)

    def match_against_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_matches(pa.table(batch), sample, search_k).to_batches()

    # These initial matches fill every neighbor list, even if a point's leaves are very small.
    best = vectors.mapInArrow(match_against_sample, schema)
    for tree_index in itertools.count():
        root = vectors.withColumn("cell", F.lit(tree_index).cast("bigint"))
        matches = _search_tree(
            root,
            leaf_rows << tree_index,
            leaf_rows * _LEAVES_PER_TASK,
            search_k,
            schema,
        )
        deduplicated = (
            best.unionByName(matches).groupBy("id", "other_id").max("similarity")
        )
        best = checkpoint(
            _top_matches(deduplicated.toDF(*matches.columns), search_k).drop("position")
        )
        if _estimate_recall(best, thresholds, k) >= target_recall:
            break

    representatives = targets.where(F.col("position") == 1).select("id", "vector_hash")
    matches_by_hash = best.join(representatives, "id").drop("id")
    all_matches = skew_safe_join(
        points.select("id", "vector_hash"), matches_by_hash, "vector_hash"
    )
    neighbors = all_matches.where(F.col("id") != F.col("other_id")).drop("vector_hash")
    return _top_matches(neighbors, k)


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], [F.desc("similarity"), "other_id"], k)


def _compute_similarity_thresholds(
    vectors: DataFrame, sample: pa.Table, k: int
) -> dict:
    """Map each sampled id to the lowest similarity among its exact `k` nearest neighbors."""
    if not len(sample):
        return {}
    exact_matches = exact_nearest_neighbors(
        vectors, "vector", to_matrix(sample["vector"]), k, "id"
    )
    min_scores = exact_matches.groupBy("probe").min("similarity").collect()
    return {
        sample["id"][probe].as_py(): score - 10.0**-_RANK_DECIMALS
        for probe, score in min_scores
    }


def _estimate_recall(matches: DataFrame, thresholds: dict, k: int) -> float:
    neighbors = matches.where(
        F.col("id").isin(list(thresholds)) & (F.col("id") != F.col("other_id"))
    )
    hits = [
        row.similarity >= thresholds[row.id]
        for row in _top_matches(neighbors, k).collect()
    ]
    return np.mean(hits) if hits else 1.0


def _search_tree(
    root: DataFrame, leaf_rows: int, rows_per_task: int, k: int, schema: StructType
) -> DataFrame:
    """Find the top `k` matches for every (id, vector, cell) row of `root` in each of its leaves."""
    cells = _split_large_cells(
        _split_root(root, leaf_rows), leaf_rows, max(leaf_rows, rows_per_task)
    )
    if leaf_rows > rows_per_task:
        return _apply_in_tiles(
            cells, cells, lambda left, right: _find_matches(left, right, k), schema
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        leaves = _iter_leaves(cell.sort_by("draw"), leaf_rows)
        return pa.concat_tables(_find_matches(leaf, leaf, k) for leaf in leaves)

    num_members = _CHILDREN_PER_POINT * root.count()
    num_partitions = max(
        target_parallelism(root.sparkSession), num_members // rows_per_task
    )
    partitioned = cells.withColumn("draw", _sampling_key()).repartition(
        num_partitions, "cell"
    )
    return partitioned.groupBy("cell").applyInArrow(search_cell, schema)


def _sampling_key() -> Column:
    """Return a pseudorandom key. A cell's rows with the lowest keys form its training sample."""
    return F.xxhash64("cell", "id")


def _split_root(root: DataFrame, leaf_rows: int) -> DataFrame:
    """Split the root cell, sending its single training sample to every task to avoid a shuffle."""
    cell_size = root.count()
    if cell_size <= leaf_rows:
        return root
    sample = root.orderBy(_sampling_key()).limit(_TRAINING_ROWS).toArrow()

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_to_children(
                pa.table(batch), sample, cell_size, leaf_rows
            ).to_batches()

    return root.mapInArrow(assign_batches, root.schema)


def _split_large_cells(members: DataFrame, leaf_rows: int, max_rows: int) -> DataFrame:
    """Split the cells of (id, vector, cell) rows level by level, until none exceeds `max_rows`."""

    def assign_chunk(chunk: pa.Table, sample: pa.Table) -> pa.Table:
        return _assign_to_children(
            chunk, sample.sort_by("position"), sample["size"][0].as_py(), leaf_rows
        )

    finished = members.limit(0)
    while True:
        cell_sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        oversized = materialize(
            cell_sizes.where(F.col("size") > max_rows), "crowded_cells"
        )
        if oversized.isEmpty():
            return finished.unionByName(members)
        oversized = broadcast_if_small(oversized)
        finished = finished.unionByName(
            skew_safe_join(members, oversized, "cell", "left_anti")
        )
        parents = skew_safe_join(members, oversized, "cell")
        # Sampling keys are uniform, so drop those far too high to be sampled before the shuffle.
        candidates = parents.where(
            (_sampling_key() / 2.0**64 + 0.5) * F.col("size") < 2 * _TRAINING_ROWS
        )
        samples = top_per_group(candidates, ["cell"], [_sampling_key()], _TRAINING_ROWS)
        children = _apply_in_tiles(
            parents, checkpoint(samples), assign_chunk, members.schema
        )
        members = materialize(children, "cells")


def _iter_leaves(cell: pa.Table, leaf_rows: int) -> Iterator[pa.Table]:
    """Recursively split a complete `cell` and yield its leaves. Rows must be in random order."""
    if len(cell) <= leaf_rows:
        yield cell
        return
    sample = cell[:_TRAINING_ROWS]
    offsets = range(0, len(cell), _TILE_ROWS)
    members = pa.concat_tables(
        _assign_to_children(
            cell.slice(offset, _TILE_ROWS), sample, len(cell), leaf_rows
        )
        for offset in offsets
    ).combine_chunks()
    child_ids = members["cell"].to_numpy()
    for child_id in np.unique(child_ids):
        indices = np.random.default_rng(child_id).permutation(
            np.flatnonzero(child_ids == child_id)
        )
        yield from _iter_leaves(members.take(indices), leaf_rows)


def _assign_to_children(
    members: pa.Table, sample: pa.Table, cell_size: int, leaf_rows: int
) -> pa.Table:
    """Fit k-means on a cell's `sample` and assign `members` to their nearest child cells.

    `members` may be a subset of the cell's `cell_size` rows.
    """
    unit_vectors = normalize_rows(to_matrix(sample["vector"]))
    cell_id = sample["cell"][0].as_py()
    target_children = 4 * _CHILDREN_PER_POINT * cell_size // leaf_rows
    centers = np.resize(
        unit_vectors,
        (np.clip(target_children, _MIN_CHILDREN, _MAX_CHILDREN), unit_vectors.shape[1]),
    )
    for _ in range(_TRAINING_STEPS):
        membership = np.eye(len(centers))[(unit_vectors @ centers.T).argmax(axis=1)]
        centers = normalize_rows(centers + membership.T @ unit_vectors)
    rng = np.random.default_rng(cell_id % 2**64)
    child_ids = rng.integers(2**63, size=len(centers))
    members = members.select(["id", "vector"]).sort_by("id")
    # A small jitter breaks ties, spreading points evenly across equally close centers.
    jitter = 1e-12 * rng.random((len(members), len(centers)))
    similarities = normalize_rows(to_matrix(members["vector"])) @ centers.T
    nearest = _top_k_indices(similarities + jitter, _CHILDREN_PER_POINT)
    replicated = members.take(np.arange(len(members)).repeat(_CHILDREN_PER_POINT))
    return replicated.append_column("cell", pa.array(child_ids[nearest.ravel()]))


def _apply_in_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to every pair of left and right chunks (a few thousand rows each) per `cell`."""
    sides = {"left": left, "right": right}
    tagged = [
        df.select("cell", F.lit(name).alias("side")) for name, df in sides.items()
    ]
    count_exprs = (
        F.ceil(F.count_if(F.col("side") == name) / _TILE_ROWS).alias(name)
        for name in sides
    )
    chunk_counts = materialize(
        tagged[0].union(tagged[1]).groupBy("cell").agg(*count_exprs), "strips"
    )
    chunk_counts = broadcast_if_small(chunk_counts)

    def group_by_tile(name: str):
        df, tile_cols = skew_safe_join(sides[name], chunk_counts, "cell"), ["cell"]
        for side in sides:
            all_chunk_ids = F.explode(F.sequence(F.lit(0), F.col(side) - 1))
            chunk_id = F.pmod(F.xxhash64("id"), side) if side == name else all_chunk_ids
            df, tile_cols = df.withColumn(f"{side}_strip", chunk_id), [
                *tile_cols,
                f"{side}_strip",
            ]
        # Re-alias to avoid ambiguous columns when both sides derive from the same DataFrame.
        df = df.select(*(F.col(column).alias(column) for column in df.columns))
        return df.repartition(target_parallelism(df.sparkSession), *tile_cols).groupBy(
            *tile_cols
        )

    empty_table = to_arrow_schema(schema).empty_table()

    def apply_if_nonempty(left_chunk: pa.Table, right_chunk: pa.Table) -> pa.Table:
        return (
            func(left_chunk, right_chunk)
            if len(left_chunk) and len(right_chunk)
            else empty_table
        )

    return (
        group_by_tile("left")
        .cogroup(group_by_tile("right"))
        .applyInArrow(apply_if_nonempty, schema)
    )


def _find_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query as (id, other_id, similarity) rows."""
    query_vectors, candidate_vectors = (
        normalize_rows(to_matrix(side["vector"])) for side in (queries, candidates)
    )
    indices, similarities = [], []
    for chunk in np.array_split(
        query_vectors, 1 + len(query_vectors) * len(candidate_vectors) // _TILE_ROWS**2
    ):
        scores = chunk @ candidate_vectors.T
        indices.append(_top_k_indices(scores, k))
        similarities.append(np.take_along_axis(scores, indices[-1], 1))
    top_indices = np.concatenate(indices)
    return pa.table(
        {
            "id": queries["id"].take(
                np.arange(len(queries)).repeat(top_indices.shape[1])
            ),
            "other_id": candidates["id"].take(top_indices.ravel()),
            "similarity": np.concatenate(similarities).ravel(),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, highest first."""
    kth = max(scores.shape[1] - k, 0)
    indices = np.argpartition(scores, kth, axis=1)[:, kth:]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1), axis=1), 1
    )


def _to_list_array(mask: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split `values` in order into one list per row of `mask`, with one value per true entry."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
