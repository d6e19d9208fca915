"""Test that I-Match fingerprints depend only on the terms within the IDF range."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm.fingerprints import (
    IMatchSettings,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus

SETTINGS = IMatchSettings(min_idf=1.0, max_idf=4.0)


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    rng = random.Random(1)
    return [
        ["the", f"typo{i}", *corpus.random_words(rng, 120, 3000)] for i in range(120)
    ]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return build_lexicon(corpus.documents(spark, map(" ".join, texts)), SETTINGS)


def compute_fingerprints(spark, lexicon, texts) -> list[str]:
    result = fingerprint_texts(
        corpus.documents(spark, texts), lexicon, settings=SETTINGS
    )
    return [fingerprint for _, fingerprint in sorted(result.collect())]


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark, texts, lexicon):
    doc_freqs = Counter(term for words in texts for term in set(words))
    in_range = [
        (t,) for t, count in doc_freqs.items() if 1 <= math.log(len(texts) / count) <= 4
    ]
    assert 0 < len(in_range) < len(doc_freqs) - len(texts)
    assert_same_rows(
        lexicon, rows_of(make_df(spark, "t string", in_range).select(F.xxhash64("t")))
    )


def test_fingerprint_ignores_order_case_repeats_stop_words_and_typos(
    spark, texts, lexicon
):
    words = texts[0]
    reordered = ", ".join(sorted(words[2:] * 2000)).upper() + " unheard"
    original, rewritten, extended = compute_fingerprints(
        spark,
        lexicon,
        [" ".join(words), reordered, f"{reordered} {' '.join(texts[1])}"],
    )
    assert original == rewritten != extended
    assert len(original.split("-")) == SETTINGS.lexicons


def test_randomized_lexicons_distinguish_edited_from_unrelated_texts(
    spark, texts, lexicon
):
    originals = texts[:40]
    versions = {
        "slightly": [words[:-3] + texts[-1][:3] for words in originals],
        "heavily": [words[:-30] + texts[-1][:30] for words in originals],
        "unrelated": texts[40:80],
    }
    all_texts = [
        *originals,
        *(words for version in versions.values() for words in version),
    ]
    fingerprints = compute_fingerprints(spark, lexicon, map(" ".join, all_texts))
    rows = [
        (list(versions)[i // 40], fingerprints[i % 40], fp)
        for i, fp in enumerate(fingerprints[40:])
    ]
    pairs = make_df(spark, "version string, one string, other string", rows)
    mean = dict(
        pairs.groupBy("version")
        .agg(F.avg(fingerprint_similarity("one", "other")))
        .collect()
    )
    assert mean["slightly"] > 0.5 > mean["heavily"] > 0.05 > 0.01 > mean["unrelated"]


def test_long_texts_keep_some_signatures_when_a_quarter_is_replaced(spark):
    rng, vocab_size = random.Random(2), 150_000
    term_hash = F.xxhash64(F.concat(F.lit("w"), F.col("id").cast("string"))).alias(
        "term"
    )
    originals = [corpus.random_words(rng, 2000, vocab_size) for _ in range(40)]
    edited_texts = [
        words[:1500] + corpus.random_words(rng, 500, vocab_size) for words in originals
    ]
    full_lexicon = spark.range(vocab_size).select(term_hash)
    fingerprints = compute_fingerprints(
        spark, full_lexicon, map(" ".join, originals + edited_texts)
    )
    rows = zip(
        fingerprints[:40], fingerprints[40:], fingerprints[1:40] + fingerprints[:1]
    )
    triples = make_df(spark, "original string, edited string, unrelated string", rows)
    is_edit_closer = fingerprint_similarity(
        "original", "edited"
    ) > fingerprint_similarity("original", "unrelated")
    assert triples.filter(is_edit_closer).count() >= 36


@pytest.mark.parametrize("lexicons", [1, 2, 9, 10])
def test_emits_one_signature_per_lexicon_even_for_empty_text(
    spark, texts, lexicon, lexicons
):
    df = corpus.documents(spark, [" ".join(texts[0]), ""])
    result = fingerprint_texts(df, lexicon, settings=IMatchSettings(lexicons=lexicons))
    assert [len(row.fingerprint.split("-")) for row in result.collect()] == [
        lexicons
    ] * 2


def test_lexicon_too_large_to_inline_produces_same_fingerprints(spark, texts, lexicon):
    df = corpus.documents(spark, [*map(" ".join, texts[:9] * 2), None, "unheard"])
    inline = fingerprint_texts(df, lexicon, settings=SETTINGS)
    joined = fingerprint_texts(df, lexicon, settings=SETTINGS, max_inline_terms=10)
    assert rows_of(joined) == rows_of(inline)


def test_similarity_ignores_signatures_empty_in_both_texts(spark):
    rows = [("a-b--", "a-b--"), ("a-b--d", "x-b--"), ("a--", "b--"), (None, "a")]
    pairs = make_df(spark, "one string, other string", rows)
    result = pairs.select(fingerprint_similarity("one", "other")).collect()
    assert [similarity for (similarity,) in result] == [1, 1 / 3, 0, None]


def test_handles_edge_case_rows(spark, lexicon, capsys):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "rare words"),
        (4, "rare words"),
        (None, "others"),
    ]
    df = corpus.with_clashing_columns(make_df(spark, corpus.DOCUMENTS_SCHEMA, rows))
    result = fingerprint_texts(df, lexicon, ["doc_id", "terms"], SETTINGS)
    fingerprints = {row.doc_id: row.fingerprint for row in result.collect()}
    assert (result.columns, result.count()) == (
        ["doc_id", "terms", "fingerprint"],
        len(rows),
    )
    assert fingerprints[1] == fingerprints[2] == fingerprints[3]
    assert len({fingerprints[1], fingerprints[4], fingerprints[None]}) == 3
    plan = corpus.get_physical_plan(result, capsys)
    corpus.assert_native_plan(plan)
    assert "Exchange" not in plan
    assert fingerprint_texts(df.limit(0), build_lexicon(df.limit(0))).collect() == []
