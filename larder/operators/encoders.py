"""Text encoders. Each adds exactly one vector to every row, computed on the executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import text_digest, words
from larder.functions.vectors import uniform_vector
from larder.operators.joins import skew_safe_join
from larder.operators.matrices import from_matrix, to_matrix, normalize_rows
from larder.operators.partitioning import target_parallelism
from larder.schemas import EMBEDDING_SIZE, VECTOR

REQUEST_SIZE = 200
MAX_BROADCAST_WORDS = 100_000
_TEXTS_PER_MATMUL = 128

Model = Callable[[list[str]], np.ndarray]


class TextEncoder(Protocol):
    def embed(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the embedding of the cleaned, non-null text in `input_col`."""


@dataclass(frozen=True)
class PlaceholderEncoder:
    """Generates dummy embeddings for testing a data load without a model.

    The vectors are derived from the text, so task retries produce the same values.
    """

    size: int = EMBEDDING_SIZE

    def embed(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.withColumn(output_col, uniform_vector(F.col(input_col), self.size))


@dataclass(frozen=True)
class SentenceEncoder:
    """Embeds `batch_size` texts at a time with a user-supplied model, loaded once per task.

    Spark sizes partitions by bytes and would process a whole shard on only a few cores. Inference
    costs far more than a shuffle, so the input is first repartitioned evenly into `tasks`
    partitions: by default the core count or the shuffle partition count, whichever is larger.
    """

    load_model: Callable[[], Model]
    size: int = EMBEDDING_SIZE
    batch_size: int = REQUEST_SIZE
    tasks: int | None = None
    name: str = "unnamed"

    def embed(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        load_model = self.load_model
        size = self.size
        batch_size = self.batch_size

        @F.arrow_udf(VECTOR)
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                yield from_matrix(_encode_texts(model, texts, size, batch_size))

        repartitioned = df.repartition(
            self.tasks or target_parallelism(df.sparkSession)
        )
        return repartitioned.withColumn(output_col, embed_batches(input_col))


class WordVectorEncoder:
    """Embeds text as the L2-normalized sum of its word vectors, or zeros if no word is known.

    A vocabulary of up to `max_broadcast_words` (about 150 MB) is broadcast to avoid a shuffle.
    A larger vocabulary is joined with the tokens of the distinct texts.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        size: int = EMBEDDING_SIZE,
        precision: Literal["float", "double"] = "float",
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        self._word_vectors = word_vectors.select("word", "embedding")
        self._size = size
        self._vector_type = f"array<{precision}>"
        self._numpy_type = np.float32 if precision == "float" else np.float64
        self._vocabulary = None
        if word_vectors.count() <= max_broadcast_words:
            table = self._word_vectors.toArrow()
            matrix = (
                to_matrix(table["embedding"])
                .astype(np.float32)
                .reshape(len(table), size)
            )
            sc = word_vectors.sparkSession.sparkContext
            self._vocabulary = sc.broadcast((table["word"].combine_chunks(), matrix))

    def embed(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        if self._vocabulary is None:
            return self._embed_by_join(df, input_col, output_col)
        vocabulary = self._vocabulary
        dtype = self._numpy_type

        @F.arrow_udf(self._vector_type)
        def embed_texts(texts: pa.Array) -> pa.Array:
            return from_matrix(
                _normalized_word_vector_sums(texts, *vocabulary.value, dtype)
            )

        return df.withColumn(output_col, embed_texts(input_col))

    def as_sentence_encoder(self) -> SentenceEncoder:
        """Return an equivalent batched `SentenceEncoder`. Requires a broadcast vocabulary."""
        if self._vocabulary is None:
            raise ValueError(
                "the vocabulary is too large to stand in for a sentence model"
            )
        vocabulary = self._vocabulary

        def encode(texts: list[str]) -> np.ndarray:
            return _normalized_word_vector_sums(
                pa.array(texts), *vocabulary.value, np.float32
            )

        return SentenceEncoder(
            lambda: encode, self._size, name="stand-in: summed word vectors"
        )

    def _embed_by_join(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        keyed = df.withColumn("text_digest", text_digest(input_col))
        distinct_texts = keyed.select("text_digest", input_col).distinct()
        tokens = distinct_texts.select(
            "text_digest", F.explode(words(input_col)).alias("word")
        )
        word_counts = tokens.groupBy("text_digest", "word").count()
        weighted_sum = Summarizer.sum(
            array_to_vector("embedding"), F.col("count").cast("double")
        )
        vector_sums = (
            skew_safe_join(word_counts, self._word_vectors, "word")
            .groupBy("text_digest")
            .agg(weighted_sum.alias("total"))
        )
        unit_vectors = (
            Normalizer(inputCol="total", outputCol="unit")
            .transform(vector_sums)
            .select("text_digest", vector_to_array("unit").alias("unit"))
        )
        vector = F.coalesce("unit", F.array_repeat(F.lit(0.0), self._size))
        embedded = skew_safe_join(keyed, unit_vectors, "text_digest", "left")
        return embedded.select(
            *df.columns, vector.cast(self._vector_type).alias(output_col)
        )


def _encode_texts(
    model: Model, texts: pa.Array, size: int, batch_size: int
) -> np.ndarray:
    """Return one vector per text, deduplicating the texts before calling the model."""
    dict_encoded = texts.dictionary_encode()
    distinct_texts = dict_encoded.dictionary.to_pylist()
    vectors = np.empty((len(distinct_texts), size), np.float32)
    for start in range(0, len(distinct_texts), batch_size):
        batch = distinct_texts[start : start + batch_size]
        output = np.asarray(model(batch))
        if output.shape != (len(batch), size):
            raise ValueError(
                f"the model answered {len(batch)} texts with shape {output.shape}"
            )
        vectors[start : start + batch_size] = output
    return vectors[dict_encoded.indices.to_numpy()]


def _normalized_word_vector_sums(
    texts: pa.Array, vocabulary: pa.Array, embeddings: np.ndarray, dtype: type
) -> np.ndarray:
    """Multiply word counts by the embedding matrix in batches of texts and normalize each row."""
    tokens = pc.split_pattern(texts, " ")
    vocab_idx = pc.index_in(tokens.flatten(), vocabulary)
    word_ids = vocab_idx.drop_null().to_numpy()
    text_ids = pc.list_parent_indices(tokens).filter(vocab_idx.is_valid()).to_numpy()

    vectors = np.empty((len(texts), embeddings.shape[1]), dtype)
    for start in range(0, len(texts), _TEXTS_PER_MATMUL):
        num_rows = min(_TEXTS_PER_MATMUL, len(texts) - start)
        token_slice = slice(*np.searchsorted(text_ids, [start, start + num_rows]))
        unique_ids, col_idx = np.unique(word_ids[token_slice], return_inverse=True)
        flat_idx = (text_ids[token_slice] - start) * len(unique_ids) + col_idx
        counts = np.bincount(flat_idx, minlength=num_rows * len(unique_ids)).reshape(
            num_rows, len(unique_ids)
        )
        vectors[start : start + num_rows] = normalize_rows(
            counts.astype(np.float64) @ embeddings[unique_ids]
        )
    return vectors
