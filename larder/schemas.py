"""Declared schemas of the source, merged, cleaned and serving tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
BINARY = BinaryType()
STRINGS = ArrayType(STRING)
VECTOR = ArrayType(FloatType())

EMBEDDING_SIZE = 384
MAX_ASIN_LENGTH = 15
MAX_USER_ID_LENGTH = 30

# Default categories to one-hot encode in the feature table. Jobs can override them.
SERVED_CATEGORIES = (
    "all_beauty",
    "all_electronics",
    "fashion",
    "home",
    "arts_crafts_sewing",
    "cell_phones_accessories",
    "computers",
    "grocery",
    "health_personal_care",
    "industrial_scientific",
    "movies_tv",
    "office_products",
    "pet_supplies",
    "sports_outdoors",
    "tools_home_improvement",
    "toys_games",
    "unspecified",
)
CATEGORY_PREFIX = "main_category_"


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def record(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `fields`."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def require_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise `SchemaMismatch` unless column names and types match, ignoring column order."""
    actual = {field.simpleString() for field in actual_schema}
    expected = {field.simpleString() for field in expected_schema}
    if actual != expected:
        raise SchemaMismatch(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


REVIEW_IMAGE = record(
    small_image_url=STRING, medium_image_url=STRING, large_image_url=STRING
)
PRODUCT_IMAGE = record(thumb=STRING, large=STRING, variant=STRING, hi_res=STRING)

# Maps each product detail column to its key in the metadata JSON.
DETAIL_KEYS = {
    "package_dimensions": "Package Dimensions",
    "item_weight": "Item Weight",
    "manufacturer": "Manufacturer",
    "date_first_available": "Date First Available",
    "brand": "Brand",
    "color": "Color",
    "age_range": "Age Range (Description)",
}

REVIEWS = record(
    review_no=LONG,
    shard_no=LONG,
    rating=DOUBLE,
    title=STRING,
    text=STRING,
    images=ArrayType(REVIEW_IMAGE),
    asin=STRING,
    parent_asin=STRING,
    user_id=STRING,
    timestamp_ms=LONG,
    verified_purchase=BOOLEAN,
    helpful_vote=LONG,
)
PRODUCTS = record(
    product_no=LONG,
    main_category=STRING,
    title=STRING,
    average_rating=DOUBLE,
    rating_number=LONG,
    features=STRINGS,
    description=STRINGS,
    price=STRING,
    images=ArrayType(PRODUCT_IMAGE),
    videos=STRINGS,
    store=STRING,
    categories=STRINGS,
    details=record(**dict.fromkeys(DETAIL_KEYS, STRING)),
    parent_asin=STRING,
    bought_together=STRINGS,
)
LINES = record(line_no=LONG, line=STRING)
LANDING_FILES = record(
    file_path=STRING, modified_at=TimestampNTZType(), file_bytes=BINARY
)
ENCODER_REPLIES = record(reply_no=LONG, asin=STRING, status_code=INT, embedding=VECTOR)
WORD_VECTORS = record(word=STRING, embedding=VECTOR)

# Lineage columns for a row's source review and product. Deduplication keeps the lowest origin.
ORIGIN = record(shard_no=LONG, review_no=LONG, product_no=LONG)

MERGED = record(
    review_no=LONG,
    product_no=LONG,
    shard_no=LONG,
    parent_asin=STRING,
    asin=STRING,
    helpful_vote=LONG,
    rating=DOUBLE,
    text=STRING,
    timestamp_ms=LONG,
    user_id=STRING,
    verified_purchase=BOOLEAN,
    main_category=STRING,
    title=STRING,
    average_rating=DOUBLE,
    rating_number=LONG,
    features=STRINGS,
    description=STRINGS,
    price=STRING,
    store=STRING,
    categories=STRINGS,
    bought_together=STRINGS,
)


def feature_schema(
    vote_type: DataType, categories: Sequence[str] = SERVED_CATEGORIES
) -> StructType:
    return record(
        asin=STRING,
        average_rating=DOUBLE,
        helpful_vote=vote_type,
        parent_asin=STRING,
        rating=DOUBLE,
        store=STRING,
        user_id=STRING,
        year=INT,
        month=INT,
        std_price=DOUBLE,
        std_rating_number=DOUBLE,
        **{CATEGORY_PREFIX + category: DOUBLE for category in categories},
        verified_purchase=INT,
    )


def full_schema(categories: Sequence[str] = SERVED_CATEGORIES) -> StructType:
    return record(
        record(review_no=LONG, product_no=LONG, shard_no=LONG),
        feature_schema(LONG, categories),
        text=STRING,
        product_information=STRING,
    )


CLEANED_PRODUCTS = record(asin=STRING, product_information=STRING)
CLEANED_REVIEWS = record(user_id=STRING, asin=STRING, text=STRING)
CLEANED_FEATURES = feature_schema(vote_type=LONG)
CLEANED_FULL = full_schema()

SERVED_PRODUCTS = record(
    asin=STRING, product_information=STRING, product_embedding=VECTOR
)
SERVED_REVIEWS = record(
    reviewerid=STRING, asin=STRING, reviewtext=STRING, review_embedding=VECTOR
)
SERVED_FEATURES = feature_schema(vote_type=INT)
