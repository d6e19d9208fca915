"""UTC date expressions for epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.numbers import integer_divide

_SECONDS_PER_DAY = 86_400


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, first truncating toward zero to whole seconds."""
    epoch_days = F.floor(integer_divide(millis, 1000) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.try_cast("int"))


def month_start(millis: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(millis), "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)
