"""Tests that each text gets exactly one embedding, computed without truncation."""

import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from larder.operators.encoders import SentenceEncoder, WordVectorEncoder
from larder.operators.sentence_models import load_model, pretrained_encoder
from larder.plans import expected_sql
from larder.plans.embeddings import embed_with_sentence_model, placeholder_embeddings
from larder.sources.tables import SourceTables
from tests import brute_force
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.onnx_lookup import build_lookup_model

TEXTS = [
    "",
    "unheard",
    "gift",
    "gift",
    "bitter unheard coffee coffee",
    "box " * 700 + "stale",
]


def assert_embeds_like_word_vectors(embedded_df, data_dir: str) -> None:
    vocabulary = brute_force.word_vectors(data_dir)
    actual = embedded_df.toPandas()
    expected = [brute_force.embed_text(text, vocabulary) for text in actual.text]
    np.testing.assert_allclose(np.stack(actual.embedding), expected, atol=2e-6)


@pytest.fixture
def texts(spark):
    return make_df(spark, "place int, text string", enumerate(TEXTS))


@pytest.mark.parametrize("max_broadcast_words", [1000, 0])
def test_word_vector_sums_match_for_broadcast_and_join(
    spark, odd_dir, texts, max_broadcast_words
):
    vocabulary_df = SourceTables(spark, odd_dir).word_vectors
    encoder = WordVectorEncoder(vocabulary_df, max_broadcast_words=max_broadcast_words)
    embedded_df = encoder.embed(texts, "text", "embedding")
    assert embedded_df.count() == len(TEXTS)
    assert_embeds_like_word_vectors(embedded_df, odd_dir)


def test_onnx_model_embeds_texts_longer_than_context_window(odd_dir, texts, tmp_path):
    vocabulary = {"unknown": np.zeros(384)} | brute_force.word_vectors(odd_dir)
    token_ids = {word: token_id for token_id, word in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="unknown"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    Path(tmp_path, "model.onnx").write_bytes(
        build_lookup_model(np.stack(list(vocabulary.values())))
    )

    embedded_df = pretrained_encoder(str(tmp_path)).embed(texts, "text", "embedding")
    assert_embeds_like_word_vectors(embedded_df, odd_dir)


def test_sentence_transformer_splits_long_texts_into_windows(monkeypatch):
    class StubTransformer:
        """Stub model that counts the tokens 'a' and 'b' after truncating to its context window."""

        max_seq_length = 6
        tokenizer = SimpleNamespace(
            tokenize=str.split,
            num_special_tokens_to_add=lambda: 2,
            convert_tokens_to_string=" ".join,
        )

        def __init__(self, name: str):
            assert name == "stub"

        def encode(self, texts: list[str]) -> np.ndarray:
            return np.array(
                [[text.split()[:4].count(word) for word in "ab"] for text in texts]
            )

    stub_module = SimpleNamespace(SentenceTransformer=StubTransformer)
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    vectors = load_model("stub")(["b", "", "a a a x x x x b b b b"])
    np.testing.assert_allclose(vectors, [[0, 1], [0, 0], [0.6, 0.8]])


def test_as_sentence_encoder_rejects_vocabulary_over_broadcast_limit(spark, odd_dir):
    encoder = WordVectorEncoder(
        SourceTables(spark, odd_dir).word_vectors, max_broadcast_words=0
    )
    with pytest.raises(ValueError, match="too large"):
        encoder.as_sentence_encoder()


def test_sentence_encoder_uses_batches_of_200(spark):
    def model(batch: list[str]) -> np.ndarray:
        return np.array([[float(text), len(batch)] for text in batch])

    df = spark.range(401).selectExpr("id", "string(id) AS text")
    encoder = SentenceEncoder(lambda: model, size=2, tasks=1)
    rows = encoder.embed(df, "text", "vector").collect()
    assert sorted((row.id, row.vector[0]) for row in rows) == [
        (n, n) for n in range(401)
    ]
    assert [row.vector[1] for row in rows] == [200] * 400 + [1]


def test_single_partition_is_repartitioned_across_inference_tasks(spark):
    df = spark.range(100, numPartitions=1).selectExpr("'the same text' AS text")
    encoder = SentenceEncoder(lambda: lambda batch: np.ones((len(batch), 384)), tasks=4)
    embedded_df = encoder.embed(df, "text", "vector")
    partition_counts_df = embedded_df.groupBy(F.spark_partition_id(), "vector").count()
    assert_same_rows(partition_counts_df.select("count"), [(25,)] * 4)


def test_model_output_shape_mismatch_fails_job(texts):
    encoder = SentenceEncoder(lambda: lambda batch: np.zeros((1, 384)), tasks=1)
    with pytest.raises(Exception, match="answered 5 texts with shape"):
        encoder.embed(texts, "text", "vector").collect()


def test_all_distinct_product_and_review_texts_are_embedded(spark, odd_dir):
    embedded_df = embed_with_sentence_model(spark, odd_dir)
    reference_query = f"""
        SELECT 'product', NULL, asin, product_information
        FROM ({expected_sql.CLEANED_PRODUCT_TABLE})
        UNION SELECT 'review', user_id, asin, text FROM ({expected_sql.CLEANED_REVIEW_TABLE})"""
    expected = [
        tuple(row.values()) for row in run_sql(reference_query, odd_dir).to_pylist()
    ]
    assert_same_rows(embedded_df.drop("embedding", "model"), expected)
    assert embedded_df.first().model.startswith("stand-in")
    assert_embeds_like_word_vectors(embedded_df, odd_dir)


def test_placeholder_vectors_are_uniform_distinct_and_deterministic(spark, sample_dir):
    actual = placeholder_embeddings(spark, sample_dir).toPandas().sort_values("asin")
    asins = {row["asin"] for row in read_table(sample_dir, "reviews")} - {None}
    assert list(actual.asin) == sorted(asin for asin in asins if len(asin) <= 15)

    vectors = np.stack(actual.embedding)
    assert np.unique(vectors, axis=0).shape == (len(actual), 384)
    assert vectors.min() >= 0 and vectors.max() < 1
    np.testing.assert_allclose(
        np.histogram(vectors, 10, (0, 1))[0] / vectors.size, 0.1, atol=0.005
    )
    assert np.abs(np.corrcoef(vectors.T) - np.eye(384)).max() < 0.25
    rerun = placeholder_embeddings(spark, sample_dir).toPandas().sort_values("asin")
    np.testing.assert_array_equal(np.stack(rerun.embedding), vectors)
