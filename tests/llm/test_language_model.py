"""Test the distributed Kneser-Ney model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm.array_files import ArrayStore
from larder.llm.count_tables import CountTable, MappedTable, hash_keys
from larder.llm.language_model import (
    FALLBACK_DISCOUNTS,
    fit_language_model,
    score_documents,
)
from larder.llm.queries import document_perplexity
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

START, END = "start", "end"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.totals = {}
        for length in range(order, 0, -1):
            for (*context, token), count in counts.items():
                self.followers[tuple(context)][token] = count
            self.discounts[length - 1] = [0, *self.estimate(Counter(counts.values()))]
            counts = Counter(ngram[1:] for ngram in counts)
        for context, successors in self.followers.items():
            backoff_mass = sum(
                self.discounts[len(context)][min(count, 3)]
                for count in successors.values()
            )
            self.totals[context] = sum(successors.values()), backoff_mass

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, context: tuple, token) -> float:
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if context not in self.totals:
            return backoff_prob
        count, (total, backoff_mass) = (
            self.followers[context].get(token, 0),
            self.totals[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + backoff_mass * backoff_prob
        ) / total

    def row(self, text: str | None) -> tuple:
        counts = [self.unigrams[token] for token in tokenize(text)]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        baseline = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.ngrams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            baseline,
            score,
            10 ** (-score / len(counts)),
        )


def make_skewed_texts(count: int) -> list[str]:
    """Generate texts in which one word accounts for about a third of all tokens."""
    rng = random.Random(count)
    words = [f"w{i}" for i in range(600)]
    weights = [3.5, *(1 / rank for rank in range(1, len(words)))]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40))) for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order, capsys):
    edge_cases = [
        None,
        "",
        " \t",
        "W1\x0bw1 É é a\u00a0b",
        "</s> <s>",
        "w2 " * 70_000,
        "twice",
        "twice",
    ]
    train_texts = make_skewed_texts(300) + edge_cases
    rows = [
        *enumerate(train_texts + make_skewed_texts(30) + ["never seen w1"]),
        (None, "w1"),
        (0, "w1"),
    ]
    train_df = corpus.with_clashing_columns(corpus.documents(spark, train_texts))
    model = fit_language_model(train_df, order)
    reference = ReferenceKneserNey(train_texts, order)

    df = corpus.with_clashing_columns(make_df(spark, corpus.DOCUMENTS_SCHEMA, rows))
    scored = score_documents(df, model)
    assert_same_rows(scored, [(doc_id, *reference.row(text)) for doc_id, text in rows])
    assert "Exchange" not in corpus.get_physical_plan(scored, capsys)


@pytest.mark.parametrize("kept_bits", [32, 64])
def test_count_table_round_trips_skewed_counts_and_returns_zero_for_missing_keys(
    spark, kept_bits
):
    keys, missing_keys = np.split(hash_keys([np.arange(100_000)]), 2)
    counters = np.random.default_rng(1).zipf(1.3, size=(2, len(keys))) % 2**40
    table = CountTable(
        ArrayStore(spark, "counts"), "test", shard_bits=0, kept_bits=kept_bits
    )
    table.write(0, np.sort(keys), counters[:, np.argsort(keys)])
    mapped = MappedTable(table, np.array([len(keys)]), counter_count=2)
    np.testing.assert_array_equal(mapped.look_up(keys), counters)
    assert not mapped.look_up(missing_keys).any()


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKneserNey(make_skewed_texts(300), 3)
    for context in [
        (START, START),
        (START, "w0"),
        (b"w0", b"w0"),
        (b"?", b"w1"),
        (b"?", b"?"),
    ]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.unigrams, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_fits_and_scores_empty_input(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_language_model(empty_df)
    assert score_documents(empty_df, model).collect() == []
    scored = score_documents(corpus.documents(spark, ["a b"]), model)
    assert_same_rows(scored, [(0, 3, 0, 0.0, 0.0, 1.0)])


def test_sample_corpus_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKneserNey(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 3
    )
    n_train_tokens = reference.unigrams.total()
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_in_vocab, *scores = reference.row(text)
        expected.append(
            (doc_id, doc_id in held_out, n_tokens, n_in_vocab, n_train_tokens, *scores)
        )
    assert_same_rows(document_perplexity(spark, sample_dir), expected)
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score, _ in expected
            if is_held_out
        )
        > 0
    )
