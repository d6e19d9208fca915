"""Shared helpers for supervised models: train/test split, persistence and evaluation."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.running import with_exclusive_running_total
from larder.sinks.parquet import conform_to_schema, store
from larder.workspace import checkpoint

HOLDOUT_MODULUS = 5
_SCORE_BINS_PER_LOGIT = 10_000

Trainer = Callable[[DataFrame, str], PipelineModel]

log = logging.getLogger(__name__)


def is_held_out(row_number_col: str) -> Column:
    """Flag every fifth record as held out, using its row number for a deterministic split."""
    return F.col(row_number_col) % HOLDOUT_MODULUS == 0


def make_sql_transformer(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions and is saved with the model."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def impute_with_indicator(name: str, expression: str) -> dict[str, str]:
    """Return SQL expressions for a zero-imputed numeric feature and its missing-value indicator."""
    return {
        name: f"coalesce(double({expression}), 0D)",
        f"{name}_missing": f"double(({expression}) IS NULL)",
    }


def fit_and_save_pipeline(
    stages: Sequence[Estimator | Transformer], df: DataFrame, folder: str
) -> PipelineModel:
    """Fit the pipeline, save it to `folder/model` and return the reloaded model.

    A freshly fitted model would serialize its training summary, and with it the SparkSession,
    into every task. That fails in a session that has ever observed metrics.
    """
    Pipeline(stages=list(stages)).fit(df).save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def predict(
    trainer: Trainer,
    df: DataFrame,
    is_train: Column,
    folder: str,
    output_schema: StructType,
    fallback: Mapping[str, Column],
) -> DataFrame:
    """Train on rows matching `is_train` and save predictions for the rest with `output_schema`.

    If the training set is empty, no model is fitted and `fallback` supplies the prediction columns.
    """
    train_df = df.filter(is_train)
    test_df = df.filter(~is_train)
    if train_df.isEmpty():
        log.warning("nothing to learn from for %s", folder)
        predictions = test_df.withColumns(dict(fallback))
    else:
        predictions = trainer(train_df, folder).transform(test_df)
    return store(conform_to_schema(predictions, output_schema), f"{folder}/predictions")


def uniform_prior() -> dict[str, Column]:
    """Return equal class probabilities, for use as a binary classifier's `fallback`."""
    return {"probabilities": array_to_vector(F.lit([0.5, 0.5]))}


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Write a single row of held-out `metrics` to `folder/quality` and log it."""
    saved_metrics = store(metrics, f"{folder}/quality")
    if log.isEnabledFor(logging.INFO):
        log.info("held-out quality of %s: %s", folder, saved_metrics.first().asDict())


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and calibration metrics from `label` and `probability`."""
    score_counts = scored.groupBy("probability").agg(
        F.sum(F.col("label").cast("double")).alias("positives"),
        F.sum(1.0 - F.col("label")).alias("negatives"),
        F.sum("probability").alias("expected"),
    )
    score_counts = checkpoint(score_counts)
    ranked = with_exclusive_running_total(
        score_counts, F.col("negatives"), "probability", [_logit_bin]
    )
    negatives_below = F.col("total_before") + F.col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return ranked.withColumn("wins", F.col("positives") * negatives_below).agg(
        (positives + negatives).cast("bigint").alias("rows"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        (positives / (positives + negatives)).alias("positive_share"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
    )


def _logit_bin(probability: Column) -> Column:
    """Assign equal-width log-odds bins, which stay small even if most scores are near 0 or 1."""
    clipped = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.floor(F.log(clipped / (1 - clipped)) * _SCORE_BINS_PER_LOGIT)
