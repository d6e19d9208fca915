"""Strictly typed access to parsed JSON (Spark's VARIANT type).

Spark's built-in casts are lenient: they coerce "5" to a number and 5 to a string. These accessors
return null unless the JSON value has the requested type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

KINDS = ("null", "boolean", "number", "string", "array", "object")


def kind(value: Column) -> Column:
    """Return the value's JSON type, one of `KINDS`."""
    kind_by_type = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in kind_by_type.items() for name in pair)
    )
    return F.try_element_at(lookup, _type_name(value))


def _type_name(value: Column) -> Column:
    """Return the value's type name without parameters, e.g. DECIMAL for DECIMAL(3,1)."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def members(value: Column, keys: Iterable[str]) -> Column:
    """Extract an object's case-sensitive `keys` into a struct, or return null for non-objects."""
    return value.try_cast(StructType([StructField(key, VariantType()) for key in keys]))


def is_object(value: Column) -> Column:
    """Check for a JSON object. Cheaper than `kind`, which inspects every nested value."""
    return members(value, ["any_key"]).isNotNull()


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for non-arrays."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    is_number = _type_name(value).isin("BIGINT", "DECIMAL", "DOUBLE")
    return F.when(is_number, value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    """Parse a JSON boolean or a case-insensitive 'true' or 'false' string."""
    text = F.lower(value.try_cast("string"))
    return F.when(text == "true", True).when(text == "false", False)


def as_strings(value: Column) -> Column:
    """Cast a JSON array containing only strings and nulls to a string array."""
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, value.try_cast("array<string>"))


def as_json_texts(value: Column, line: Column, key: str) -> Column:
    """Serialize each element of `value`, the array at top-level `key` in `line`, as JSON.

    VARIANT parsing sorts object keys, so nested objects and arrays are re-read from the raw line.
    """

    def serialize_item(item: Column, raw_json: Column) -> Column:
        is_nested = is_object(item) | array_elements(item).isNotNull()
        return F.when(is_nested, raw_json).when(is_present(item), F.to_json(item))

    items = array_elements(value)
    raw_items = F.from_json(line, f"`{key}` array<string>")[key]
    return F.when(
        F.size(items) > 0, F.zip_with(items, raw_items, serialize_item)
    ).otherwise(as_strings(value))


def as_string_record(value: Column, keys: dict[str, str]) -> Column:
    """Convert an object to a struct of strings. `keys` maps field names to JSON keys."""
    record = members(value, keys.values())
    fields = [as_string(record[key]).alias(name) for name, key in keys.items()]
    return F.when(record.isNotNull(), F.struct(*fields))


def as_string_records(value: Column, keys: dict[str, str]) -> Column:
    """Convert a JSON array containing only objects and nulls to structs of strings."""
    is_object_array = F.schema_of_variant(value).rlike("^ARRAY<(OBJECT|VOID)")
    return F.when(
        is_object_array,
        F.transform(array_elements(value), lambda item: as_string_record(item, keys)),
    )


def extract_raw_number(line: Column, key: str) -> Column:
    """Extract the original numeric literal at a top-level key of a valid JSON line.

    Parsing would turn 12.50 into 12.5, so the number is quoted first.
    """
    quoted = F.regexp_replace(line, rf'("{key}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.from_json(quoted, f"`{key}` string")[key]
