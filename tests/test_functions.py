"""Unit tests for column expressions."""

import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from larder.functions import naming
from larder.functions.dates import utc_date
from larder.functions.numbers import overflows_int, parse_price, parse_price_sql
from larder.functions.text import clean_text, clean_text_sql, first_paragraph
from larder.functions.vectors import (
    one_hot_vector,
    require_size,
    vector_validation_error,
)
from tests import brute_force
from tests.builders import MAY_2020_MS, make_df


@pytest.fixture
def evaluate(spark):
    def run(expression, sql_type: str, values) -> list:
        df = make_df(spark, f"place int, value {sql_type}", enumerate(values))
        results = df.select("place", expression(F.col("value"))).collect()
        return [result for _, result in sorted(results)]

    return run


def test_clean_text_returns_only_lowercase_words(evaluate):
    expected = {
        "  Café No.1!\t\nOK ": "caf no ok",
        "No.1!<br />OK": "nobr ok",
        "a b\x1cc": "a b c",
        "Cell Phones & Accessories": "cell phones accessories",
        "123": "",
        None: None,
    }
    assert evaluate(clean_text, "string", expected) == list(expected.values())


@pytest.mark.parametrize(
    "clean", [clean_text, lambda _: F.expr(clean_text_sql("value"))]
)
def test_clean_text_matches_python_reference_for_every_character(evaluate, clean):
    characters = [chr(code) for code in range(0x1FFFF) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "x".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    rng = random.Random(1)
    texts += ["".join(rng.choices("aZ .\t é", k=12)) for _ in range(500)]
    assert evaluate(clean, "string", texts) == [
        brute_force.cleaned(text) for text in texts
    ]


@pytest.mark.parametrize(
    "parse", [parse_price, lambda _: F.expr(parse_price_sql("value"))]
)
def test_parse_price_accepts_only_finite_decimals(evaluate, parse):
    valid = {"12.99": 12.99, " 7 ": 7.0, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0}
    invalid = [
        "",
        "$5",
        "1,249.00",
        "from 7.64",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        None,
    ]
    assert evaluate(parse, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 10,
    ]


def test_utc_date_truncates_milliseconds_toward_zero(evaluate):
    expected = {
        MAY_2020_MS: date(2020, 5, 5),
        0: date(1970, 1, 1),
        -999: date(1970, 1, 1),
        -1000: date(1969, 12, 31),
        2**63 - 1: None,
    }
    assert evaluate(utc_date, "bigint", expected) == list(expected.values())


def test_first_paragraph_distinguishes_missing_description_from_null_element(evaluate):
    actual = evaluate(
        first_paragraph, "array<string>", [None, [], [None, "B"], ["A", "B"]]
    )
    assert actual == ["No description", "No description", None, "A"]


def test_overflows_int_detects_values_outside_int32_range(evaluate):
    actual = evaluate(
        overflows_int, "bigint", [None, 2**31 - 1, -(2**31), 2**31, -(2**31) - 1]
    )
    assert actual == [False, False, False, True, True]


def test_shard_names_round_trip_beyond_a_million_shards(evaluate):
    def build_path(shard_no):
        return F.concat(F.lit(naming.REVIEW_FOLDER), naming.shard_file_name(shard_no))

    def round_trip_merged_name(shard_no):
        return naming.merged_shard_number(
            naming.output_name(build_path(shard_no), naming.MERGED_SUFFIX)
        )

    shard_numbers = [1, 1000, 999_999, 3_000_000]
    assert (
        evaluate(lambda n: naming.shard_number(build_path(n)), "bigint", shard_numbers)
        == shard_numbers
    )
    assert evaluate(round_trip_merged_name, "bigint", shard_numbers) == shard_numbers


def test_shard_number_is_null_for_nonstandard_file_names(evaluate):
    names = [
        "reviews_shard_1.jsonl.gz",
        "reviews_shard_0000001.jsonl.gz",
        "x/reviews_shard_000001",
    ]
    paths = [naming.REVIEW_FOLDER + name for name in names]
    assert evaluate(naming.shard_number, "string", paths) == [None] * 3


def test_vector_validation_errors(evaluate):
    cases = [
        ([0.0, -1.0], None),
        (None, "wrong_size"),
        ([math.nan], "wrong_size"),
        ([1.0, None], "not_finite"),
        ([1.0, math.nan], "not_finite"),
        ([-math.inf, 1.0], "not_finite"),
        ([math.inf, None], "not_finite"),
        ([0.0, -0.0], "all_zero"),
    ]
    vectors, errors = zip(*cases)
    assert evaluate(
        lambda vector: vector_validation_error(vector, 2), "array<float>", vectors
    ) == list(errors)


def test_vector_size_mismatch_fails_job(evaluate):
    with pytest.raises(Exception, match="every vector must hold 2 numbers"):
        evaluate(
            lambda vector: require_size(vector, 2), "array<float>", [[1.0, 2.0], [1.0]]
        )


def test_one_hot_vector_is_all_zeros_for_an_unknown_value(evaluate):
    actual = evaluate(
        lambda index: one_hot_vector(index, F.lit(3)), "int", [0, 2, None]
    )
    assert actual == [[1, 0, 0], [0, 0, 1], [0, 0, 0]]
