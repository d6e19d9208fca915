"""Expressions for validating and classifying a review's `rating` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_rated() -> Column:
    """Check for a rating of one to five stars. Zero, NaN and null count as unrated."""
    return F.col("rating").between(1, 5)


def is_low_rating() -> Column:
    return F.col("rating").between(1, 2)


def is_high_rating() -> Column:
    return F.col("rating").between(4, 5)


def stars() -> Column:
    """Return the rating, or null if it is missing or invalid."""
    return F.when(is_rated(), F.col("rating"))
