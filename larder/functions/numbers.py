"""Numeric parsing and validation. Invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with an optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_price(text: Column) -> Column:
    """Parse a finite decimal, returning null for anything else, such as '$5.99' or 'NaN'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_price_sql(text: str) -> str:
    """Return `parse_price` as a Spark SQL expression that can be persisted with a model."""
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def overflows_int(number: Column) -> Column:
    """Check whether a number is non-null and outside the signed 32-bit range."""
    return number.isNotNull() & number.try_cast("int").isNull()


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
