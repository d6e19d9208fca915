"""Forecast monthly review volume per category as a proxy for demand.

Most categories have too few reviews to estimate their own trend or seasonality. A single Poisson
regression therefore fits both on the global totals, and the forecast is allocated to categories
by their recent share of reviews. Monthly weights decay exponentially with a one-year half-life.
"""

import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.functions.dates import month_index, month_start
from larder.ml import training
from larder.sinks.parquet import store
from larder.sources.tables import SourceTables
from larder.workspace import materialize, new_scratch_path

CUT_OFF = datetime.date(2022, 10, 1)
HORIZON_MONTHS = 12

_HALF_LIFE_MONTHS = 12
_NEWTON_STEPS = 50
# Added to every monthly count to keep the fit finite after years without reviews.
_REVIEW_PSEUDOCOUNT = 0.01
_MAX_YEARLY_LOG_GROWTH = 1.0


def forecast_volumes(monthly_counts: DataFrame) -> DataFrame:
    """Return (category, month, review_count, year_ago_count, forecast) for months 0 to 11.

    `monthly_counts` has columns (category, month, reviews), with `month` relative to the cutoff.
    Only negative months are used for training, and only categories present in them are forecast.
    """
    month, reviews = F.col("month"), F.col("reviews")
    monthly_totals = dict(
        monthly_counts.filter(month < 0).groupBy(month).agg(F.sum(reviews)).collect()
    )
    factors = _normalized_global_forecast(monthly_totals)
    counts = F.sort_array(F.collect_list(F.struct(month, reviews)))
    categories = (
        monthly_counts.filter(month < HORIZON_MONTHS)
        .groupBy("category")
        .agg(counts.alias("counts"))
    )
    history = F.filter("counts", lambda x: x.month < 0)
    weighted_counts = F.transform(
        history, lambda x: x.reviews * 2 ** (x.month / _HALF_LIFE_MONTHS)
    )
    forecast_inputs = categories.filter(F.size(history) > 0).select(
        "category",
        F.map_from_entries("counts").alias("counts"),
        # Sum in chronological order so that floating-point rounding is independent of other rows.
        F.aggregate(weighted_counts, F.lit(0.0), lambda acc, x: acc + x).alias(
            "weighted"
        ),
        F.posexplode(F.lit(factors.tolist())).alias("month", "factor"),
    )
    return forecast_inputs.select(
        "category",
        month,
        F.coalesce(F.try_element_at("counts", month), F.lit(0)).alias("review_count"),
        F.coalesce(F.try_element_at("counts", month - HORIZON_MONTHS), F.lit(0)).alias(
            "year_ago_count"
        ),
        (F.col("weighted") * F.col("factor")).alias("forecast"),
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUT_OFF
) -> DataFrame:
    """Return forecast and actual review counts per category for the twelve months from `cutoff`."""
    if cutoff.day != 1:
        raise ValueError("the cut-off must be the first day of a month")
    tables = SourceTables(spark, data_dir)
    folder = new_scratch_path(spark, "demand_model")
    month_offset = month_index(month_start("timestamp_ms")) - month_index(F.lit(cutoff))
    monthly_counts = (
        catalog.with_category(
            tables.reviews.filter(F.col("timestamp_ms") > 0), tables.products
        )
        .groupBy("category", month_offset.alias("month"))
        .agg(F.count("*").alias("reviews"))
    )
    forecasts = forecast_volumes(materialize(monthly_counts, "monthly_reviews"))
    dated_forecasts = forecasts.withColumn(
        "month", F.add_months(F.lit(cutoff), "month")
    )
    predictions = store(
        dated_forecasts.withColumnRenamed("month", "month_start"),
        f"{folder}/predictions",
    )
    actual = F.col("review_count")
    metrics = predictions.agg(
        F.sum(F.abs(F.col("forecast") - actual)).alias("absolute_error"),
        F.sum(F.abs(F.col("year_ago_count") - actual)).alias(
            "absolute_error_of_year_ago"
        ),
    )
    training.report_metrics(metrics, folder)
    return predictions


def _normalized_global_forecast(monthly_totals: dict[int, int]) -> np.ndarray:
    """Return the global forecast per month, divided by the time-decayed sum of past reviews."""
    if not any(monthly_totals.values()):
        return np.zeros(HORIZON_MONTHS)
    train_months = np.arange(min(monthly_totals), 0)
    observed = np.array([monthly_totals.get(month, 0) for month in train_months])
    counts = observed + _REVIEW_PSEUDOCOUNT
    weights = 2.0 ** (train_months / _HALF_LIFE_MONTHS)
    design = _design_matrix(train_months)
    # A small ridge penalty keeps trend and seasonality near zero when the history is short.
    ridge = np.diag([0, *[1] * (1 + HORIZON_MONTHS)]) * (1 + 1e-4 * weights @ counts)
    coefs = np.array(
        [np.log(weights @ counts / weights.sum()), *[0] * (1 + HORIZON_MONTHS)]
    )
    for _ in range(_NEWTON_STEPS):
        expected = np.exp(design @ coefs)
        gradient = design.T @ (weights * (counts - expected)) - ridge @ coefs
        step = np.linalg.solve(
            (design.T * weights * expected) @ design + ridge, gradient
        )
        coefs += step / max((design @ step).max() / 10, np.abs(step).max(), 1)
    coefs[1] = min(coefs[1], _MAX_YEARLY_LOG_GROWTH)
    return np.exp(_design_matrix(np.arange(HORIZON_MONTHS)) @ coefs) / (
        weights @ observed
    )


def _design_matrix(months: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, time in years and one-hot encoded calendar month."""
    return np.column_stack(
        [
            np.ones(len(months)),
            months / HORIZON_MONTHS,
            np.eye(HORIZON_MONTHS)[months % HORIZON_MONTHS],
        ]
    )
