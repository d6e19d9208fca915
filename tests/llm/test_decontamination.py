"""Test the containment search against a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest

from larder.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
    partition_plan,
)
from larder.llm.queries import benchmark_contamination
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_containment(
    texts: dict, items: dict, threshold: float = 0.8
) -> list[tuple]:
    def get_shingles(text: str) -> set:
        return set(corpus.count_shingles(re.findall(r"[^\W_]+", text.lower())))

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items.items()}
    return [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in zip(texts, map(get_shingles, texts.values()))
        for item_id, shingles in shingles_by_item.items()
        if shingles
        and (containment := len(shingles & doc_shingles) / len(shingles)) >= threshold
    ]


def matches(df):
    return df.selectExpr("doc_id", "inline(items)")


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_matches_brute_force_across_item_sizes_with_shared_prefix(spark, threshold):
    rng = random.Random(1)
    prefix = corpus.random_words(rng, 12)
    sizes = [5, 6, 9, 14, 20, 36, 60, 150, 700] * 4
    items = [
        prefix * (i % 3 == 0) + corpus.random_words(rng, n) for i, n in enumerate(sizes)
    ]
    texts = [prefix + corpus.random_words(rng, 50) for _ in range(40)]
    for item in items * 3:
        edited_item = corpus.edited(rng, item, rng.randint(0, len(item) // 15 + 1))
        texts.append(
            corpus.random_words(rng, rng.choice([0, 3000])) + edited_item + ["end"]
        )
    texts, items = (dict(enumerate(map(" ".join, words))) for words in (texts, items))

    index = index_benchmark(
        make_df(spark, ITEMS_SCHEMA, items.items()), threshold, segment_bytes=10_000
    )
    result = find_contamination(corpus.documents(spark, texts.values()), index)
    expected = brute_force_containment(texts, items, threshold)
    assert_same_rows(matches(result), expected)
    assert any(containment < 1 for *_, containment in expected)


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 1.0])
def test_item_at_containment_threshold_meets_partition_min_matches(threshold):
    rng = np.random.default_rng(1)
    for size in [*range(1, 140), 255, 256, 5000]:
        sketch_size, min_matches = partition_plan(size.bit_length() - 1, threshold, 32)
        overlap = next(n for n in range(size + 1) if n / size >= threshold)
        assert (
            rng.hypergeometric(
                overlap, size - overlap, min(sketch_size, size), 2000
            ).min()
            >= min_matches
        )


def test_handles_edge_case_items_and_documents(spark, capsys):
    question = "What is the capital of the old kingdom?"
    items = [
        (2, question),
        (2, question),
        (1, question),
        (None, question),
        (3, None),
        (4, "?"),
    ]
    index = index_benchmark(
        corpus.with_clashing_columns(make_df(spark, ITEMS_SCHEMA, [*items, (5, "Yes")]))
    )
    long_text = "filler " * 500_000 + '"WHAT is the capital\nof the old kingdom"'
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes, it is so."),
        (3, "Yes, it is so."),
        (None, "yes!"),
    ]
    df = corpus.with_clashing_columns(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, [*rows, (4, long_text)])
    )

    result = find_contamination(df, index)
    assert_same_rows(
        result.select("doc_id", "is_contaminated", "containment", "items.item_id"),
        [(doc_id, False, 0.0, []) for doc_id in (1, 2, 3, 3)]
        + [(None, True, 1.0, [5]), (4, True, 1.0, [1, 2, None])],
    )
    assert "Exchange" not in corpus.get_physical_plan(result, capsys)
    clean_df = drop_contaminated(df, index)
    assert (clean_df.columns, clean_df.count()) == (df.columns, 4)
    assert find_contamination(df.limit(0), index).collect() == []
    assert (
        drop_contaminated(df, index_benchmark(make_df(spark, ITEMS_SCHEMA, []))).count()
        == 6
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    items = {row["item_id"]: row["text"] for row in read_table(sample_dir, "benchmark")}
    expected = brute_force_containment(texts, items)
    assert expected
    assert_same_rows(matches(benchmark_contamination(spark, sample_dir)), expected)
