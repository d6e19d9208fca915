"""Test the CRF against exhaustive enumeration and the quality classifier on held-out labels."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from larder.llm.crf import ChainCrf, fit_crf
from larder.llm.line_features import FEATURE_NAMES, measure_lines, add_context_features
from larder.llm.quality import drop_low_quality, fit_quality_model, score_quality
from larder.llm.queries import document_quality
from larder.llm.ragged import lengths_to_offsets
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(dice: random.Random) -> str:
    """Generate a synthetic line of spam."""
    return " ".join(f"{word}$$$" for word in corpus.prose(dice).upper().split())


def make_labelled_documents(spark, count: int = 60):
    rng = random.Random(1)
    generators = [corpus.prose if doc_id % 3 else junk for doc_id in range(count)]
    texts = ["\n".join(generate(rng) for _ in range(4)) for generate in generators]
    labels = [
        (doc_id, int(generate is corpus.prose))
        for doc_id, generate in enumerate(generators)
    ]
    return corpus.documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(spark):
    docs_df, labels_df = make_labelled_documents(spark)
    edge_case_docs_df = make_df(
        spark, corpus.DOCUMENTS_SCHEMA, [(100, None), (101, ""), (None, "No id.")]
    )
    edge_case_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(100, 0), (101, 1), (None, 1), (1, None), (2, 7), (999, 0)],
    )
    training_dfs = (
        docs_df.union(edge_case_docs_df).union(docs_df),
        labels_df.union(edge_case_labels_df),
    )
    return fit_quality_model(*map(corpus.with_clashing_columns, training_dfs))


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(np.array([3, 0, 1, 6, 2]))
    features = rng.normal(size=(12, 4))
    crf = ChainCrf(rng.normal(size=4), rng.normal(size=(2, 2)))
    marginals = []
    transitions = np.zeros((2, 2))
    log_partition = 0.0
    for emissions in np.split(features @ crf.weights, offsets[1:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(emissions))), int)
        weights = np.exp(
            [p @ emissions + crf.transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ paths / weights.sum())
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(transitions, (path[:-1], path[1:]), weight)
    posterior = crf.posterior(features, offsets)
    np.testing.assert_allclose(posterior.marginals, marginals)
    np.testing.assert_allclose(posterior.transitions, transitions)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=400), 10)
    features = np.column_stack(
        [2 * labels - 1 + rng.normal(0, 1.5, 4000), np.ones(4000)]
    )
    offsets = np.arange(0, 2001, 40)
    crf = fit_crf(features[:2000], labels[:2000], offsets, penalty=1.0, iterations=100)
    crf_correct = (crf.posterior(features[2000:], offsets).marginals > 0.5) == labels[
        2000:
    ]
    baseline_correct = (features[2000:, 0] > 0) == labels[2000:]
    assert crf_correct.mean() > baseline_correct.mean() + 0.1


def test_line_features_do_not_cross_document_boundaries():
    lines = measure_lines(pa.array(["Ab ab 1.\r\n\nX$\nX$", "", "X$"]))
    features = pd.DataFrame(lines.measures, columns=FEATURE_NAMES)
    assert (list(lines.numbers), list(lines.offsets)) == ([1, 3, 4, 1], [0, 3, 3, 4])
    assert list(features.is_repeated_line) == [0, 1, 1, 0]
    assert list(features.symbol_share) == [0, 0.5, 0.5, 0.5]
    assert features.repeated_word_share[0] == pytest.approx(2 / 3)
    current, previous, following = np.split(
        add_context_features(lines.measures, lines.offsets), 3, axis=1
    )
    assert (previous[1] == current[0]).all() and (following[1] == current[2]).all()
    assert not (previous[[0, 3]].any() or following[[2, 3]].any())


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    rng = random.Random(2)
    text = "\n".join(
        [*(corpus.prose(rng) for _ in range(6)), *(junk(rng) for _ in range(6))]
    )
    result_df = corpus.documents(spark, [text]).select(
        model.score("text"), model.line_labels("text")
    )
    score, lines = result_df.first()
    assert [line.line for line in lines] == text.split("\n")
    assert lines[0].is_good and not lines[-1].is_good
    lengths = [len(line.line) for line in lines]
    assert score == pytest.approx(
        np.average([line.probability for line in lines], None, lengths)
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    good_text = corpus.prose(rng)
    mostly_spam_lines = [corpus.prose(rng) for _ in range(300)] + [
        junk(rng) for _ in range(3000)
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\u3000"),
        (4, good_text),
        (4, good_text),
        (None, good_text),
    ]
    docs_df = make_df(
        spark, corpus.DOCUMENTS_SCHEMA, [*rows, (5, "\n".join(mostly_spam_lines))]
    )
    docs_df = corpus.with_clashing_columns(docs_df)
    scored_df = score_quality(docs_df, model)
    expected = [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (None, 1), (5, 0)]
    assert_same_rows(scored_df.select("doc_id", "predicted"), expected)
    assert_same_rows(scored_df.where("doc_id < 4").select("score"), [(0.0,)] * 3)
    filtered_df = drop_low_quality(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (docs_df.columns, 3)
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df, labels_df = make_labelled_documents(spark)
    doc_limited_model = fit_quality_model(docs_df, labels_df, max_documents=10)
    line_limited_model = fit_quality_model(
        docs_df.repartition(5), labels_df, max_lines=43
    )
    np.testing.assert_array_equal(
        doc_limited_model.crf.weights, line_limited_model.crf.weights
    )


def test_model_fitted_without_labels_scores_one_half(spark):
    docs_df = corpus.documents(spark, ["Some words.\nMore words."])
    untrained_model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert_same_rows(score_quality(docs_df, untrained_model), [(0, 0.5, 1)])


def test_predicts_held_out_labels(spark, sample_dir):
    predictions = document_quality(spark, sample_dir).toPandas()
    assert len(predictions) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
