"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The CRF uses each line's features, those of its two neighbours and the neighbours' labels. A
document's score is the length-weighted mean of its lines' marginal probabilities of being good,
i.e. the expected fraction of its characters that are in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.crf import ChainCrf, fit_crf
from larder.llm.line_features import (
    FEATURE_NAMES,
    Lines,
    measure_lines,
    add_context_features,
)
from larder.llm.ragged import lengths_to_offsets, owners
from larder.llm.words import slice_bounds, text_slices
from larder.workspace import materialize

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_LINES = 150_000

_LINES_PER_STEP = 50_000
_MIN_STDDEV = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with the mean and standard deviation used to standardise line features."""

    crf: ChainCrf
    mean: np.ndarray
    deviation: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1. Null, empty and blank texts score 0."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                lines = measure_lines(texts)
                text_ids = owners(lines.offsets)
                good_chars = np.bincount(
                    text_ids, self._marginals(lines) * lines.lengths, len(texts)
                )
                yield pa.array(
                    good_chars
                    / np.maximum(np.bincount(text_ids, lines.lengths, len(texts)), 1)
                )

        return quality_score(text)

    def line_labels(self, text: Column | str) -> Column:
        """Return an array with one (line_no, line, probability, is_good) per non-blank line."""

        @F.arrow_udf(
            "array<struct<line_no:bigint,line:string,probability:double,is_good:boolean>>"
        )
        def label_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_slices(batches):
                lines = measure_lines(texts)
                marginals = self._marginals(lines)
                labelled = pa.StructArray.from_arrays(
                    [lines.numbers, lines.texts, marginals, marginals >= 0.5],
                    ["line_no", "line", "probability", "is_good"],
                )
                yield pa.ListArray.from_arrays(lines.offsets, labelled)

        return label_lines(text)

    def _marginals(self, lines: Lines) -> np.ndarray:
        marginals = []
        for start, count in slice_bounds(np.diff(lines.offsets), _LINES_PER_STEP):
            bounds = lines.offsets[start : start + count + 1]
            raw_features = lines.measures[bounds[0] : bounds[-1]]
            offsets = bounds - bounds[0]
            features = add_context_features(
                (raw_features - self.mean) / self.deviation, offsets
            )
            marginals.append(self.crf.posterior(features, offsets).marginals)
        return np.concatenate(marginals)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = 1.0,
    iterations: int = 100,
) -> QualityModel:
    """Fit a quality model on `documents` (doc_id, text) and `labels` (doc_id, quality).

    Every line inherits its document's label. Training uses a bounded sample of whole labelled
    documents in hash order, limited to `max_documents` documents and `max_lines` lines in total.
    Labels other than 0 or 1, or with a null id, are ignored, and conflicting labels resolve to 0.
    If there are no labels, the model assigns every line a probability of 0.5.
    """
    sample = _sample_training_data(documents, labels, max_documents, max_lines)
    values = sample["measures"].combine_chunks().flatten().to_numpy()
    raw_features = values.reshape(-1, len(FEATURE_NAMES)).astype(float)
    line_counts = sample["lines"].to_numpy()
    mean = raw_features.sum(axis=0) / max(len(raw_features), 1)
    variance = np.square(raw_features - mean).sum(axis=0) / max(len(raw_features), 1)
    stddev = np.maximum(np.sqrt(variance), _MIN_STDDEV)
    offsets = lengths_to_offsets(line_counts)
    features = add_context_features((raw_features - mean) / stddev, offsets)
    targets = np.repeat(sample["quality"].to_numpy(), line_counts)
    return QualityModel(
        fit_crf(features, targets, offsets, penalty, iterations), mean, stddev
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, score, predicted) for every row, including duplicates.

    `predicted` is 1 if the score is at least `threshold`, and 0 otherwise.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least `threshold`, preserving all columns."""
    return documents.filter(model.score("text") >= threshold)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect (quality, lines, measures) for the sampled documents in a deterministic order."""

    @F.arrow_udf("array<float>")
    def line_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in map(measure_lines, text_slices(batches)):
            yield pa.ListArray.from_arrays(
                lines.offsets * len(FEATURE_NAMES), lines.measures.ravel()
            )

    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    keys = ["id_hash", "text_hash"]
    features = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id"), F.xxhash64("text"), "quality", line_measures("text")
        )
        .toDF(*keys, "quality", "measures")
        .dropDuplicates(keys)
        .withColumn("lines", (F.size("measures") / len(FEATURE_NAMES)).cast("int"))
    )
    candidates = materialize(features, "quality-sample").filter(
        F.col("lines") <= max_lines
    )
    line_counts = candidates.select(*keys, "lines").orderBy(*keys).limit(max_documents)
    running_totals = line_counts.withColumn(
        "lines", F.sum("lines").over(Window.orderBy(*keys))
    )
    sample = candidates.join(
        F.broadcast(running_totals.filter(F.col("lines") <= max_lines)),
        keys,
        "left_semi",
    )
    return sample.toArrow().sort_by([(name, "ascending") for name in keys])
