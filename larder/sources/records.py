"""Parse raw JSON lines into typed review and product records.

Spark's JSON reader accepts single quotes, ignores trailing content after the first value and
coerces types. These parsers accept exactly one strict JSON value per line and validate each
field independently, so one invalid field does not affect the others.
"""

import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions import variants
from larder.session import DUPLICATE_JSON_KEYS_SETTING

FieldReader = Callable[[Column], Column]


def with_json_value(lines_df: DataFrame) -> DataFrame:
    """Add `value`: the parsed `line`, or null unless it is exactly one strict JSON value.

    Spark's parser stops after the first value. To detect trailing content, the line is parsed as
    `[<line>,<hash of line>]`; the hash is the second element only if the line is a single value.

    JSON objects may contain duplicate keys, in which case the last value is used. Spark controls
    this with a session config read at execution time, so this function enables it and does not
    restore it. Sessions from `build_session` already have it enabled.
    """
    lines_df.sparkSession.conf.set(DUPLICATE_JSON_KEYS_SETTING, "true")
    line_hash = F.xxhash64("line")
    wrapped_json = F.concat(
        F.lit("["), "line", F.lit(","), line_hash.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("sealed", "$[1]", "bigint") == line_hash
    # The explode blocks predicate pushdown, which would repeat the parse for every later filter.
    return (
        lines_df.withColumn(
            "sealed", F.explode(F.array(F.try_parse_json(wrapped_json)))
        )
        .withColumn(
            "value", F.when(is_single_value, F.variant_get("sealed", "$[0]", "variant"))
        )
        .drop("sealed")
    )


def parse_reviews(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column, adding `status` and the typed review fields."""
    field_readers = {
        "rating": variants.as_double,
        "text": variants.as_string,
        "asin": variants.as_string,
        "parent_asin": variants.as_string,
        "user_id": variants.as_string,
        "timestamp": variants.as_long,
        "verified_purchase": variants.as_boolean,
        "helpful_vote": variants.as_long,
    }
    return _parse(lines_df, field_readers).withColumnRenamed(
        "timestamp", "timestamp_ms"
    )


def parse_products(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column, adding `status` and the 14 typed product metadata fields."""
    image_keys = {name: name for name in schemas.PRODUCT_IMAGE.names}
    field_readers = {
        "main_category": variants.as_string,
        "title": variants.as_string,
        "average_rating": variants.as_double,
        "rating_number": variants.as_long,
        "features": variants.as_strings,
        "description": variants.as_strings,
        "price": _price_text,
        "images": functools.partial(variants.as_string_records, keys=image_keys),
        "videos": functools.partial(
            variants.as_json_texts, line=F.col("line"), key="videos"
        ),
        "store": variants.as_string,
        "categories": variants.as_strings,
        "details": functools.partial(
            variants.as_string_record, keys=schemas.DETAIL_KEYS
        ),
        "parent_asin": variants.as_string,
        "bought_together": variants.as_strings,
    }
    return _parse(lines_df, field_readers)


def is_record() -> Column:
    """Return a predicate for lines that parsed as JSON objects, even with invalid field types."""
    return F.col("status").isin("ok", "bad_field")


def _parse(lines_df: DataFrame, field_readers: Mapping[str, FieldReader]) -> DataFrame:
    """Add the typed fields and a `status` of 'malformed', 'not_object', 'bad_field' or 'ok'."""
    parsed_df = with_json_value(lines_df).withColumn(
        "raw", variants.members(F.col("value"), field_readers)
    )
    raw = F.col("raw")
    typed_df = parsed_df.withColumns(
        {key: reader(raw[key]) for key, reader in field_readers.items()}
    )
    type_errors = (
        F.col(key).isNull() & variants.is_present(raw[key]) for key in field_readers
    )
    status = (
        F.when(F.col("value").isNull(), "malformed")
        .when(raw.isNull(), "not_object")
        .when(functools.reduce(operator.or_, type_errors), "bad_field")
        .otherwise("ok")
    )
    return typed_df.select(*lines_df.columns, status.alias("status"), *field_readers)


def _price_text(value: Column) -> Column:
    is_number = variants.as_double(value).isNotNull()
    raw_number = variants.extract_raw_number(F.col("line"), "price")
    return F.when(is_number, raw_number).otherwise(variants.as_string(value))
