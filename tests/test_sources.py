"""Tests for reading raw files and lines. All malformed inputs are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from larder.sources.archives import decompress_lines
from larder.sources.files import read_folder, read_lines
from larder.sources.records import parse_products, parse_reviews, with_json_value
from tests.builders import gzip_lines, files, lines
from tests.comparison import assert_same_rows


def test_line_must_contain_exactly_one_strict_json_value(spark):
    valid = ["{}", " [1] \r", "null", '"x"', "-1.5e3", '{"a": 1, "a": 2}']
    invalid = ["", " ", "{} {}", "1,2", "1],[2", "1]", "[1"]
    invalid += ["{'a': 1}", "[1,]", "NaN", "01", '"\t"']
    parsed_df = with_json_value(lines(spark, *valid, *invalid))
    expected = [(line, line in valid) for line in valid + invalid]
    assert_same_rows(parsed_df.select("line", F.isnotnull("value")), expected)


def test_type_mismatch_nulls_only_affected_field(spark):
    raw_df = lines(
        spark,
        '{"rating": 4, "asin": "A", "verified_purchase": "TRUE", "Text": "x", "title": 1}',
        '{"rating": "4", "asin": "B", "text": "t"}',
        '{"asin": 5, "verified_purchase": false}',
        "[]",
        "{bad",
    )
    assert_same_rows(
        parse_reviews(raw_df).select(
            "status", "rating", "asin", "text", "verified_purchase"
        ),
        [
            ("ok", 4.0, "A", None, True),
            ("bad_field", None, "B", "t", None),
            ("bad_field", None, None, None, False),
            ("not_object", None, None, None, None),
            ("malformed", None, None, None, None),
        ],
    )


def test_numeric_price_preserves_original_formatting(spark):
    raw_df = lines(
        spark,
        '{"details": {"price": 1}, "price": 12.50}',
        '{"title": "\\"price\\": 3", "price" : 1E2}',
        '{"price": "from 7.49"}',
        '{"price": [1]}',
    )
    expected = [(1, "12.50"), (2, "1E2"), (3, "from 7.49"), (4, None)]
    assert_same_rows(parse_products(raw_df).select("line_no", "price"), expected)


def test_videos_are_json_strings_with_original_key_order(spark):
    raw_df = lines(
        spark, '{"videos": [{"url": "u", "id": 1}, "x", null]}', '{"videos": []}', "{}"
    )
    expected = [(1, ['{"url":"u","id":1}', '"x"', None]), (2, []), (3, None)]
    assert_same_rows(parse_products(raw_df).select("line_no", "videos"), expected)


@pytest.mark.parametrize("max_held_bytes", [1 << 20, 3])
def test_corrupt_archive_yields_no_lines(spark, max_held_bytes):
    valid_archive = gzip_lines(*map(str, range(50_000)))
    archives = {
        "cut": valid_archive[: len(valid_archive) // 2],
        "plain": b"1\n",
        "zero": b"",
        "empty": gzip_lines(),
        "members": gzip_lines("a", "") + gzip.compress(b"\xff\nb\rc"),
    }
    assert_same_rows(
        decompress_lines(files(spark, archives), max_held_bytes),
        [
            ("cut", False, None, None),
            ("plain", False, None, None),
            ("zero", False, None, None),
            ("empty", True, None, None),
            ("members", True, 1, "a"),
            ("members", True, 2, ""),
            ("members", True, 3, None),
            ("members", True, 4, "b\rc"),
        ],
    )


def test_line_numbers_are_preserved_across_archive_blocks(spark):
    archive_df = files(
        spark, {"large": gzip_lines(*(f"{i:0999d}" for i in range(1, 10_001)))}
    )
    assert (
        decompress_lines(archive_df).filter("line = lpad(line_no, 999, '0')").count()
        == 10_000
    )


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    set_conf("spark.sql.files.openCostInBytes", 0)
    input_lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    (tmp_path / "a.jsonl.gz").write_bytes(gzip_lines(*input_lines[:20]))
    (tmp_path / "b.jsonl").write_text("\n".join(input_lines[20:890]) + "\n")
    (tmp_path / "c.jsonl").write_text("\n".join(input_lines[890:]))
    assert_same_rows(
        read_lines(spark, str(tmp_path)), list(enumerate(input_lines, start=1))
    )


def test_read_folder_uses_relative_paths_and_includes_empty_and_hidden_files(
    spark, tmp_path
):
    contents = {
        "top.txt": b"1",
        "a b/c+%20é/deep.jsonl.gz": b"\x00\xff",
        "a b/empty": b"",
    }
    contents |= {"_under/.dot": b"2", "1/2/3/4/5/deepest": b"3"}
    for name, content in contents.items():
        path = tmp_path / "landing zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    assert_same_rows(
        read_folder(spark, f"{tmp_path}/landing zone/"), list(contents.items())
    )
