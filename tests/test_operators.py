"""Test distributed operators against brute-force results, including skewed keys and edge cases."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window

from larder.operators.cooccurrence import top_cooccurring_items
from larder.operators.graphs import connected_components, page_rank
from larder.operators.joins import build_key_prefilter, skew_safe_join
from larder.operators.neighbors import exact_nearest_neighbors, nearest_neighbors
from larder.operators.ranking import first_per_key, last_per_key
from larder.operators.running import with_row_index
from larder.operators.scaling import (
    apply_scaler,
    fit_scaler,
    combine_scaler_stats,
    running_fits,
)
from larder.operators.vector_math import compute_moments
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows_of

POINTS_SCHEMA = "id bigint, vector array<double>"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(spark, how):
    left = make_df(
        spark, "key string, a int", [("x", 1), ("x", 2), ("X", 3), (None, 4)]
    )
    right = make_df(spark, "key string, b int", [("x", 1), ("x", 2), (None, 3)])
    assert rows_of(skew_safe_join(left, right, "key", how)) == rows_of(
        left.join(right, "key", how)
    )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        skew_safe_join(spark.range(1), make_df(spark, "id int", [(0,)]), "id")


def test_key_prefilter_applies_only_to_small_batches(spark):
    table_df = spark.range(10)
    batch_df = spark.range(8, 12)
    assert_same_rows(build_key_prefilter(batch_df, ["id"])(table_df), [(8,), (9,)])
    assert build_key_prefilter(batch_df, ["id"], max_rows=3)(table_df) is table_df


def test_deduplication_treats_null_keys_as_equal(spark):
    df = make_df(
        spark, "key string, a int, b int", [(None, 1, 2), (None, 1, 1), ("k", 2, 0)]
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["a", "b"]), [(None, 1, 1), ("k", 2, 0)]
    )
    assert_same_rows(last_per_key(df, ["key"], ["a", "b"]), [(None, 1, 2), ("k", 2, 0)])


def test_row_index_is_contiguous_for_sparse_keys(spark):
    keys = [-(2**63), -1, 0, 65_535, 65_536, 2**40 - 1, 2**40, 2**63 - 1]
    df = make_df(spark, "number bigint", [(key,) for key in reversed(keys)])
    indexed_df = with_row_index(df, "number").select("row_index", "number")
    assert_same_rows(indexed_df, list(enumerate(keys)))


def test_scaler_ignores_nulls_and_returns_zero_for_constant_values(spark):
    values = [("varied", 1.0), ("varied", 3.0), ("varied", None), ("null", None)]
    values += [("same", 0.1)] * 3
    df = make_df(spark, "part string, x double", values)
    scaled_df = apply_scaler(df, fit_scaler(df, ["x"], ["part"]), ["x"], ["part"])
    expected = [("varied", -1.0), ("varied", 1.0), *values[2:4], *[("same", 0.0)] * 3]
    assert_same_rows(scaled_df.select("part", "std_x"), expected)


def test_combined_scaler_stats_match_global_fit_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(1).normal(size=(3, 20))
    df = make_df(
        spark, "part int, x double", [(i, x) for (i, _), x in np.ndenumerate(values)]
    )
    stats_df = fit_scaler(df, ["x"], ["part"])
    expected = [
        (i, 20 * (i + 1), values[: i + 1].mean(), values[: i + 1].std())
        for i in range(3)
    ]
    assert_same_rows(running_fits(stats_df, ["x"], Window.orderBy("part")), expected)
    assert_same_rows(combine_scaler_stats(stats_df, ["x"]), [expected[-1][1:]])


@pytest.mark.parametrize("max_task_edges", [0, 30, 1000])
def test_connected_components_handles_chain_star_and_isolated_node(
    spark, max_task_edges
):
    chain = list(itertools.pairwise(range(120)))
    star = [(leaf, 120) for leaf in range(120, 180)]
    edges_df = make_df(spark, "source bigint, target bigint", chain + star + star)
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.range(181).toDF("node"), edges_df, max_task_edges
    )
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        list(range(120)),
        list(range(120, 180)),
        [180],
    ]


@pytest.mark.parametrize(
    "edges", [[(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (2, 4)], []]
)
def test_page_rank_matches_power_iteration(spark, edges):
    adjacency = np.zeros((6, 6))
    for source, target in edges:
        adjacency[source, target] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(5):
        scores = 0.15 / 6 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = make_df(spark, "source bigint, target bigint", edges)
    ranks_df = page_rank(spark.range(6).toDF("node"), edges_df, iterations=5)
    assert_same_rows(ranks_df, list(enumerate(scores.tolist())))


@pytest.mark.parametrize("hubs", [0, 5, 100])
def test_top_cooccurring_items_are_exact_with_skewed_basket_sizes(spark, hubs):
    rng = random.Random(hubs)
    sizes = [rng.randint(100, 140) for _ in range(hubs)]
    sizes += [rng.randint(1, 12) for _ in range(150)]
    baskets = [rng.sample(range(150), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    top_pairs = defaultdict(list)
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        if count >= 2 and len(top_pairs[item]) < 4:
            top_pairs[item].append((item, other, count, len(top_pairs[item]) + 1))

    edges = [
        (f"owner {i}", item) for i, basket in enumerate(baskets) for item in basket
    ]
    edges_df = make_df(spark, "owner string, item int", edges)
    result = top_cooccurring_items(edges_df, 4, basket_size=5, tile_rows=40)
    expected = [row for rows in top_pairs.values() for row in rows]
    assert_same_rows(result.select("item", "other", "shared", "position"), expected)


def test_exact_search_breaks_ties_by_id_and_skips_zero_vectors(spark):
    vectors = [[0.0, 0.0], [0.0, 1.0], [3.0, 0.0], [1.0, 0.0], [1.0, 1.0], [-1.0, 0.0]]
    df = make_df(spark, POINTS_SCHEMA, enumerate(vectors))
    result = exact_nearest_neighbors(
        df, "vector", np.array([[2.0, 0.0], [0.0, 0.0]]), 3, "id"
    )
    assert_same_rows(
        result.select("probe", "position", "id"), [(0, 1, 2), (0, 2, 3), (0, 3, 4)]
    )


@pytest.mark.parametrize("leaf_rows", [2048, 64])
def test_approximate_search_has_high_recall_with_duplicate_vectors(spark, leaf_rows):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 16))
    vectors = centers[rng.integers(30, size=4500)] + rng.normal(size=(4500, 16))
    vectors[::3] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    third_best = np.partition(similarities, -3, axis=1)[:, -3]

    df = make_df(spark, POINTS_SCHEMA, enumerate(vectors.tolist()))
    result = nearest_neighbors(df, 3, leaf_rows=leaf_rows).toPandas()
    assert (
        len(result)
        == len(result.drop_duplicates(["id", "other_id"]))
        == 3 * len(vectors)
    )
    np.testing.assert_allclose(
        result.similarity, similarities[result.id, result.other_id]
    )
    assert (result.similarity >= third_best[result.id] - 1e-6).mean() >= 0.9


def test_approximate_search_partitions_collinear_vectors(spark):
    df = make_df(spark, POINTS_SCHEMA, [(i, [2.0**i, 0.0]) for i in range(100)])
    result = nearest_neighbors(df, 2, leaf_rows=10)
    assert_same_rows(
        result.select("id", "similarity"), [(i, 1.0) for i in range(100)] * 2
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_approximate_search_returns_all_neighbors_when_fewer_than_k(spark, size):
    df = make_df(spark, POINTS_SCHEMA, [(i, [1.0, float(i)]) for i in range(size)])
    result = nearest_neighbors(df, 5).select("id", "other_id")
    assert_same_rows(result, list(itertools.permutations(range(size), 2)))


def test_distributed_moments_match_numpy(spark):
    vectors = np.random.default_rng(1).normal(3, 1, size=(200, 4))
    moments = compute_moments(
        make_df(spark, POINTS_SCHEMA, enumerate(vectors.tolist())).repartition(5),
        "vector",
        4,
    )
    assert moments.count == 200
    np.testing.assert_allclose(moments.mean, vectors.mean(axis=0))
    np.testing.assert_allclose(moments.covariance, np.cov(vectors.T, bias=True))
