"""Test ProbMinHash and near-duplicate clustering against brute-force implementations."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import prob_minhash, shingle_links
from larder.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from larder.llm.words import lower_words, shingle_sets
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus


def make_shingle_sets(*texts: str, width: int = 1):
    return shingle_sets(lower_words(pa.array(texts)), width)


def brute_force_classes(texts: list[str]) -> list[int]:
    counts = [corpus.count_shingles(text.lower().split()) for text in texts]
    classes = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        low, high = sorted((classes[i], classes[j]))
        if (
            low != high
            and corpus.probability_jaccard(counts[i], counts[j]) >= 0.8 - 1e-12
        ):
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


def test_early_stopping_does_not_change_signatures():
    rng = random.Random(1)
    texts = [" ".join(corpus.random_words(rng, count, 300)) for count in (1, 7, 0, 400)]
    sets, size = make_shingle_sets(*texts), 16
    signatures = prob_minhash.compute_signatures(sets, size)
    assert not signatures[2].any()
    for text_index in (0, 1, 3):
        text_slice = slice(*sets.offsets[text_index : text_index + 2])
        waits, registers = prob_minhash.generate_arrivals(
            sets.hashes[text_slice], 0, 1000, size
        )
        times = waits.cumsum(axis=1) / sets.counts[text_slice, None]
        min_indices = [
            np.where(registers == r, times, np.inf).min(axis=1).argmin()
            for r in range(size)
        ]
        assert list(signatures[text_index]) == list(
            sets.hashes[text_slice][min_indices]
        )


@pytest.mark.parametrize("seed", range(4))
def test_signatures_approximate_probability_jaccard(seed):
    rng = random.Random(seed)
    word_lists = [corpus.random_words(rng, count, 25) for count in (40, 90)]
    expected = corpus.probability_jaccard(
        *(corpus.count_shingles(words, 1) for words in word_lists)
    )
    left, right = (make_shingle_sets(" ".join(words)) for words in word_lists)
    exact = prob_minhash.probability_jaccard(
        left.hashes, left.counts, right.hashes, right.counts
    )
    matches = prob_minhash.compute_signatures(
        left, 8192
    ) == prob_minhash.compute_signatures(right, 8192)
    assert exact == pytest.approx(expected)
    assert matches.mean() == pytest.approx(expected, abs=0.025)


def test_classes_match_brute_force_with_skew_chains_and_boilerplate(spark):
    rng = random.Random(2)
    original, boilerplate, revision = (
        corpus.random_words(rng, count) for count in (150, 70, 120)
    )
    word_lists = [corpus.edited(rng, original, rng.randint(1, 4)) for _ in range(70)]
    word_lists += [
        boilerplate + corpus.random_words(rng, rng.randint(4, 25)) for _ in range(50)
    ]
    for _ in range(25):
        word_lists.append(revision := corpus.edited(rng, revision, 2))
    word_lists += [corpus.random_words(rng, 60) for _ in range(20)]
    word_lists += [
        boilerplate * 2,
        boilerplate * 3,
        ["spam"] * 500,
        ["spam"] * 300 + ["ham"],
        *word_lists[:9],
    ]
    rng.shuffle(word_lists)
    texts = [" ".join(words) for words in word_lists]

    expected = [
        (i, class_id, i != class_id)
        for i, class_id in enumerate(brute_force_classes(texts))
    ]
    small_tiles = NearDuplicateSettings(tile_shingles=600)
    assert_same_rows(
        near_duplicate_classes(corpus.documents(spark, texts), small_tiles), expected
    )
    assert 30 < len({class_id for _, class_id, _ in expected}) < len(texts) - 60


@pytest.mark.parametrize("tile_shingles", [10, 1000])
def test_tiled_comparison_links_similar_members_of_different_stars(
    spark, tile_shingles
):
    shingles = {1: range(0, 10), 2: range(1, 11), 3: range(5, 15), 4: range(20, 30)}
    rows = [
        (node, list(node_shingles), [1] * 10)
        for node, node_shingles in shingles.items()
    ]
    sets_df = make_df(
        spark, "node long, shingles array<long>, weights array<int>", rows
    )
    stats_df = sets_df.withColumns(shingle_links.shingle_set_stats()).drop(
        "shingles", "weights"
    )
    members_df = stats_df.selectExpr("*", "7L AS bucket", "-node AS star")
    candidates_df = shingle_links.filter_by_similarity_bound(members_df, sets_df, 0.8)
    assert_same_rows(candidates_df.select("node"), [(1,), (2,)])
    links = shingle_links.bridges(members_df, sets_df, 0.8, tile_shingles).collect()
    assert [sorted(link) for link in links] == [[-2, -1]]


def test_clusters_edge_case_rows_and_keeps_one_per_class(spark):
    rng = random.Random(3)
    long_doc = corpus.random_words(rng, 200_000)
    boundary = corpus.random_words(rng, 14)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "One two"),
            (5, "one\tTWO"),
            (6, "one three"),
        ],
        *[
            (7, "said twice"),
            (7, "said twice"),
            (7, "same id"),
            (None, "same id"),
            (None, "no id"),
        ],
        *[(8, " ".join(long_doc)), (9, " ".join(corpus.edited(rng, long_doc, 100)))],
        *[(10, " ".join(long_doc[:100_000] + corpus.random_words(rng, 100_000)))],
        *[
            (11, " ".join(boundary)),
            (12, " ".join(boundary[:12])),
            (13, " ".join(boundary[4:])),
        ],
    ]
    docs_df = corpus.with_clashing_columns(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    retained_ids = [1, 4, 6, 7, 7, None, 8, 10, 11, 13]
    duplicates = [(2, 1), (3, 1), (5, 4), (7, 7), (None, 7), (9, 8), (12, 11)]
    expected = [(doc_id, doc_id, False) for doc_id in retained_ids] + [
        (*row, True) for row in duplicates
    ]
    assert_same_rows(near_duplicate_classes(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "identity"),
        [(doc_id, "extra") for doc_id in retained_ids],
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(corpus.documents(spark, [])).collect() == []
