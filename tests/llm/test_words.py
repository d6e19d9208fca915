"""Test the word splitting, hashing and array storage utilities shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from larder.llm.array_files import ArrayStore
from larder.llm.words import (
    bare_words,
    lower_words,
    shingle_sets,
    split_words,
    text_slices,
)
from tests.llm.corpus import count_shingles

TEXTS = [
    "",
    " ",
    "One",
    " Émile,\tit's\u00a0A-1\n",
    "a b a b a b a b c",
    "?!",
    "x " * 9,
]


def as_lists(words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes)
    return pa.ListArray.from_arrays(words.offsets, flat_words).to_pylist()


@pytest.mark.parametrize(
    ("split", "expected"),
    [
        (split_words, ["Émile,", "it's\u00a0A-1"]),
        (lower_words, ["émile,", "it's", "a-1"]),
        (bare_words, ["émile", "it", "s", "a", "1"]),
    ],
)
def test_word_splitting_drops_empty_tokens(split, expected):
    actual = as_lists(split(pa.array(TEXTS)))
    assert actual[:2] == [[], []]
    assert actual[3] == expected


def test_shingles_do_not_cross_document_boundaries():
    sets = shingle_sets(lower_words(pa.array(TEXTS)), 5)
    for text, start, end in zip(TEXTS, sets.offsets, sets.offsets[1:]):
        expected = shingle_sets(lower_words(pa.array([text])), 5)
        assert list(sets.hashes[start:end]) == list(expected.hashes)
        assert sorted(sets.counts[start:end]) == sorted(
            count_shingles(text.split()).values()
        )


def test_slices_keep_texts_intact_and_replace_invalid_utf8():
    # The invalid UTF-8 byte is synthetic.
    invalid_utf8 = pa.array([b"a\xffb"], pa.binary()).view(pa.string())
    slices = list(
        text_slices([pa.array(["abc", None, "x" * 50, "d"]), invalid_utf8], limit=10)
    )
    assert [part.to_pylist() for part in slices] == [
        ["abc", "", "x" * 50],
        ["d"],
        ["a\ufffdb"],
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_arrays_written_by_retried_task_can_be_memory_mapped_by_another_task(
    spark, is_mounted
):
    store = ArrayStore(spark, "arrays")
    if not is_mounted:
        store.mounted_at = None

    def write(batches):
        if TaskContext.get().attemptNumber() == 0:
            store.write("numbers", few=np.arange(9))
            raise OSError("the executor was lost")
        store.write("numbers", few=np.arange(3), none=np.arange(0))
        yield from batches

    def read(batches):
        yield pa.record_batch({"id": store.map_numbers("numbers")["few"]})

    spark.range(1, numPartitions=1).mapInArrow(write, "id long").collect()
    store.publish(spark)
    rows = spark.range(1, numPartitions=1).mapInArrow(read, "id long").collect()
    assert [row.id for row in rows] == [0, 1, 2]
