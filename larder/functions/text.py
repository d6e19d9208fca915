"""Text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators, for use in a (?U) pattern's character class.
WHITE_SPACE = r"\s\x1c-\x1f"
_DISALLOWED_CHARS_PATTERN = f"(?U)[^a-z{WHITE_SPACE}]"
_WORD_SEPARATOR_PATTERN = r"\W+"

# Default values for missing text, by column.
TEXT_DEFAULTS = {
    "title": "No title",
    "description": "No description",
    "store": "Unknown Store",
    "main_category": "unspecified",
    "text": "No comment",
}


def clean_text(text: Column | str) -> Column:
    """Normalise text to lowercase a-z words separated by single spaces.

    Digits, punctuation and accented letters are removed, not replaced by spaces. Null stays null.
    """
    letters_and_space = F.regexp_replace(F.lower(text), _DISALLOWED_CHARS_PATTERN, "")
    return F.trim(F.regexp_replace(letters_and_space, _WORD_SEPARATOR_PATTERN, " "))


def clean_text_sql(text: str) -> str:
    """Return `clean_text` as a Spark SQL expression that can be persisted with a model."""
    letters_and_space = (
        f"regexp_replace(lower({text}), r'{_DISALLOWED_CHARS_PATTERN}', '')"
    )
    return (
        f"trim(regexp_replace({letters_and_space}, r'{_WORD_SEPARATOR_PATTERN}', ' '))"
    )


def clean_or_default(column: str) -> Column:
    """Fill nulls with the column's `TEXT_DEFAULTS` value, then clean the text."""
    return clean_text(F.coalesce(column, F.lit(TEXT_DEFAULTS[column])))


def first_paragraph(description: Column | str) -> Column:
    """Return a description's first paragraph, even if null, or the default if it has none."""
    return F.when(F.size(description) > 0, F.get(description, 0)).otherwise(
        TEXT_DEFAULTS["description"]
    )


def words(cleaned_text: Column | str) -> Column:
    """Split cleaned text into words, preserving their order."""
    return F.array_remove(F.split(cleaned_text, " "), "")


def bigrams(tokens: Column | str) -> Column:
    """Return adjacent word pairs as an array of structs. `tokens` must not be empty."""
    num_bigrams = F.size(tokens) - 1
    return F.arrays_zip(
        F.slice(tokens, 1, num_bigrams), F.slice(tokens, 2, num_bigrams)
    )


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of the text for equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def to_snake_case(cleaned_text: Column | str) -> Column:
    """Convert cleaned text to snake_case for use in column names."""
    return F.replace(cleaned_text, F.lit(" "), F.lit("_"))
