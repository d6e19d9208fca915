"""Test minimax partitioning against a dynamic programming reference."""

import functools
import hashlib
import itertools
import random
import zlib

import pytest

from larder.llm.queries import NUM_SHARDS, document_shards
from larder.llm.sharding import GroupBoundaryIndex, assign_shards, write_shards
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus


def optimal_max_shard_size(sizes: list[int], shards: int) -> int:
    offsets = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(num_groups: int, num_shards: int) -> int:
        if num_shards == 1:
            return offsets[num_groups]
        return min(
            max(min_capacity(n, num_shards - 1), offsets[num_groups] - offsets[n])
            for n in range(num_groups + 1)
        )

    return min_capacity(len(sizes), shards)


@pytest.mark.parametrize("seed", range(40))
def test_capacity_is_optimal_with_partially_fetched_boundaries(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1.1) * 9) for _ in range(rng.choice([1, 3, 9, 80]))]
    shards = rng.randint(1, 9)
    starts = [0, *itertools.accumulate(sizes)]

    def fetch_boundaries(ranges):
        for low, high in ranges:
            starts_in_range = (start for start in starts if low <= start < high)
            for _, bucket in itertools.groupby(
                starts_in_range, lambda s: 3 * (s - low) // (high - low)
            ):
                bucket = list(bucket)
                yield bucket[0], bucket[-1], len(bucket)

    index = GroupBoundaryIndex(sum(sizes), fetch_boundaries)
    capacity = index.smallest_capacity(shards)
    cuts = index.even_cuts(capacity, shards)
    shard_sizes = [end - start for start, end in itertools.pairwise(cuts)]
    assert capacity == optimal_max_shard_size(sizes, shards) == max(shard_sizes)
    assert set(cuts) <= set(starts) and (cuts[0], cuts[-1], len(shard_sizes)) == (
        0,
        sum(sizes),
        shards,
    )
    assert min(shard_sizes) >= 0


def assert_valid_sharding(manifest_df, texts: list[str | None], shards: int):
    assignments = manifest_df.toPandas()
    digests = {
        text: hashlib.sha256(text.encode()).digest()
        for text in texts
        if text is not None
    }
    sorted_texts = sorted(texts, key=lambda text: digests.get(text, b""))
    contents = [(text or "").encode() for text in sorted_texts]
    assignments = assignments.sort_values(["shard", "slot"]).assign(
        text=list(map(repr, sorted_texts))
    )
    assert list(assignments["size"]) == [len(content) + 8 for content in contents]
    assert list(assignments.text_crc32) == list(map(zlib.crc32, contents))
    assert list(assignments.slot) == list(assignments.groupby("shard").cumcount())
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert set(assignments.shard) == set(range(min(shards, assignments.text.nunique())))
    return assignments


def test_sharding_is_optimal_with_skewed_and_edge_case_rows(spark, folder, capsys):
    rng = random.Random(1)
    texts = ["é" * rng.randrange(300) + str(number) for number in range(120)] + [
        "hot"
    ] * 60
    rows = [*enumerate([*texts, None, None, ""]), (0, texts[0]), (None, "no id")]
    docs_df = corpus.with_clashing_columns(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    manifest_df = assign_shards(docs_df, 7, zoom_cells=16)
    assignments = assert_valid_sharding(manifest_df, [text for _, text in rows], 7)
    group_sizes = assignments.groupby("text", sort=False)["size"].sum()
    assert assignments.groupby("shard")["size"].sum().max() == optimal_max_shard_size(
        list(group_sizes), 7
    )
    corpus.assert_native_plan(corpus.get_physical_plan(manifest_df, capsys))
    assert rows_of(assign_shards(docs_df.repartition(3), 7, zoom_cells=16)) == rows_of(
        manifest_df
    )

    write_shards(docs_df, manifest_df, folder)
    written_df = spark.read.parquet(folder)
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_same_rows(
        written_df.select(assignment_cols), rows_of(manifest_df.select(assignment_cols))
    )


@pytest.mark.parametrize("texts", [["a", "b"], ["x" * 2_000_000, *"abcdefgh"]])
def test_minimizes_empty_shards_with_few_groups_or_an_oversized_group(spark, texts):
    assert_valid_sharding(assign_shards(corpus.documents(spark, texts), 4), texts, 4)


def test_empty_input_returns_empty_manifest(spark):
    assert assign_shards(corpus.documents(spark, []), 3).collect() == []


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    texts = [row["text"] for row in read_table(sample_dir, "documents")]
    assignments = assert_valid_sharding(
        document_shards(spark, sample_dir), texts, NUM_SHARDS
    )
    shard_sizes = assignments.groupby("shard")["size"].sum()
    group_sizes = assignments.groupby("text")["size"].sum()
    assert shard_sizes.max() - shard_sizes.min() <= group_sizes.max()
