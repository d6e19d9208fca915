"""Tests for split, ingest, extract and backfill job output. Malformed input here is synthetic."""

import gzip
from pathlib import Path

import pytest

from larder.plans.backfill import write_unmatched_reviews, run_backfill, waiting_reviews
from larder.plans.extract import (
    extract_landed_files,
    merged_counts_table,
    read_merged_shard_files,
    run_extract,
    run_file_extract,
)
from larder.plans.ingest import read_cursor, run_ingest
from larder.plans.parse import latest_crawled_products, store_review_lines
from larder.plans.split import run_split
from larder.quality.raw_inputs import audit_landing_files
from larder.shards import Shards
from tests import brute_force
from tests.builders import (
    gzip_lines,
    files,
    lines,
    product,
    make_product_line,
    products,
    read_table,
    review,
    review_line,
    reviews,
)
from tests.comparison import assert_same_rows, rows_of


def test_split_preserves_order_and_writes_no_empty_shards(spark, folder):
    run_split(lines(spark, "1", "{bad", '"é"', "[\r3]", "", "4"), folder, shard_size=2)
    shard_contents = {
        path.name: gzip.decompress(path.read_bytes()).decode()
        for path in Path(folder, "reviews").iterdir()
    }
    assert shard_contents == {
        "reviews_shard_000001.jsonl.gz": '1\n"é"\n',
        "reviews_shard_000002.jsonl.gz": "[ 3]\n4\n",
    }
    assert_same_rows(
        spark.read.parquet(f"{folder}/rejected_lines"), [(2, "{bad"), (5, "")]
    )


def test_split_rerun_fails_if_it_would_leave_stale_shards(spark, folder):
    dump_df = lines(spark, *"123456")
    for _ in range(2):
        run_split(dump_df, folder, shard_size=2)
    with pytest.raises(FileExistsError, match="holds shards up to 3"):
        run_split(dump_df, folder, shard_size=4)
    contents = [
        gzip.decompress(p.read_bytes())
        for p in sorted(Path(folder, "reviews").iterdir())
    ]
    assert contents == [b"1\n2\n", b"3\n4\n", b"5\n6\n"]


def test_ingest_copies_archives_byte_for_byte_and_is_idempotent(spark, folder):
    expected = {"reviews/a.jsonl.gz": b"not gzip", "reviews/deep er/b.jsonl.gz": b""}
    landing_df = files(
        spark, expected | {"reviews/c.JSONL.GZ": b"x", "other/d.jsonl.gz": b"x"}
    )
    assert rows_of(run_ingest(landing_df, folder)) == rows_of(
        run_ingest(landing_df, folder)
    )
    raw_dir = Path(folder, "raw")
    copies = (path for path in raw_dir.rglob("*") if path.is_file())
    assert {
        str(path.relative_to(raw_dir)): path.read_bytes() for path in copies
    } == expected


@pytest.mark.parametrize(
    ("content", "cursor"),
    [
        (b"2\n3\n\n17\n", 17),
        (b"0", 0),
        (b"", 1),
        (b"4 x5", 1),
        (b"1234567890", 1),
        (b"\xff 6", 6),
    ],
)
def test_read_cursor_returns_last_number_in_file(spark, content, cursor):
    assert read_cursor(files(spark, {"check_num/check.txt": content})) == cursor


def test_invalid_lines_are_quarantined_with_raw_text(spark, folder):
    store_review_lines(
        lines(spark, review_line("U1"), '{"rating": "five"}', "[]", "{"), folder
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine/review_lines"),
        [
            (2, "bad_field", '{"rating": "five"}'),
            (3, "not_object", "[]"),
            (4, "malformed", "{"),
        ],
    )


def test_extract_rerun_overwrites_only_selected_shards(spark, folder):
    catalog_df = products(spark, product(1), product(2, parent_asin="P1"))
    run_extract(
        reviews(spark, review(1, 1), review(2, 2), review(3, 3)), catalog_df, folder
    )
    corrected_df = reviews(
        spark, review(7, 1), review(8, 2), review(9, 3, parent_asin="unknown")
    )
    merged_table = run_extract(corrected_df, catalog_df, folder, Shards(first=2))
    source_ids_df = merged_table.read().select("review_no", "product_no")
    assert_same_rows(source_ids_df, [(1, 1), (1, 2), (8, 1), (8, 2)])
    assert_same_rows(
        merged_counts_table(merged_table, folder).read(), [(1, 2), (2, 2), (3, 0)]
    )


def test_nonstandard_file_name_is_quarantined_or_read_with_custom_pattern(
    spark, folder
):
    landing_df = files(
        spark, {"reviews/food_part_7.jsonl.gz": gzip_lines(*map(review_line, "AB"))}
    )
    run_file_extract(landing_df, lines(spark, make_product_line("P1")), folder)
    quarantined_df = spark.read.parquet(f"{folder}/quarantine/unnumbered_files")
    assert_same_rows(quarantined_df, [("food_part_7_merge.jsonl.gz", 2)])
    sharded_df = read_merged_shard_files(spark, folder, r"food_part_(\d+)\.jsonl\.gz")
    assert_same_rows(sharded_df.select("shard_no", "user_id"), [(7, "A"), (7, "B")])


def test_newly_unreadable_file_is_reported_and_stale_output_is_removed(spark, folder):
    valid_gzip = gzip_lines(review_line("U1"), "{bad")
    metadata_df = lines(spark, make_product_line("P1"))
    landing_files = {
        "reviews/a.jsonl.gz": valid_gzip,
        "reviews/b=1%.jsonl.gz": valid_gzip,
    }
    assert (
        run_file_extract(files(spark, landing_files), metadata_df, folder)
        .read()
        .count()
        == 2
    )

    landing_files["reviews/b=1%.jsonl.gz"] = valid_gzip[:-4]
    merged_df = run_file_extract(
        files(spark, landing_files), metadata_df, folder
    ).read()
    assert_same_rows(merged_df.select("merged_name"), [("a_merge.jsonl.gz",)])
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine/review_files"),
        [
            ("reviews/a.jsonl.gz", 2, "malformed", "{bad"),
            ("reviews/b=1%.jsonl.gz", None, "unreadable_file", None),
        ],
    )


def test_backfill_is_idempotent_and_keeps_unmatched_reviews_pending(spark, folder):
    reviews_df = reviews(spark, *(review(n, parent_asin=f"P{n}") for n in (1, 2, 3)))
    merged_table = run_extract(reviews_df, products(spark, product(1)), folder)
    crawl_df = lines(
        spark,
        make_product_line("P2"),
        make_product_line("P2", title="New"),
        make_product_line("P1"),
    )
    latest_products_df = latest_crawled_products(crawl_df, folder)
    for _ in range(2):
        write_unmatched_reviews(reviews_df, products(spark, product(1)), folder)
        run_backfill(latest_products_df, folder)
    assert run_backfill(latest_products_df, folder).isEmpty()
    assert_same_rows(
        merged_table.read().select("review_no", "title"),
        [(1, "Bitter Coffee"), (2, "New")],
    )
    assert_same_rows(waiting_reviews(spark, folder).read().select("review_no"), [(3,)])


def test_file_audit_matches_brute_force(spark, data_dir):
    expected = []
    for file in read_table(data_dir, "landing_files"):
        path = file["file_path"]
        size = len(file["file_bytes"])
        if not brute_force.is_review_file(path):
            expected.append((path, "ignored", size, None, None))
        elif (raw_lines := brute_force.read_gzip_lines(file["file_bytes"])) is None:
            expected.append((path, "unreadable", size, None, None))
        else:
            invalid_count = sum(
                brute_force.json_object(line) is None for line in raw_lines
            )
            expected.append(
                (
                    path,
                    "readable" if raw_lines else "empty",
                    size,
                    len(raw_lines),
                    invalid_count,
                )
            )
    assert_same_rows(audit_landing_files(spark, data_dir), expected)


def test_file_extract_matches_brute_force(spark, data_dir):
    review_types = {"asin": str, "user_id": str, "text": str, "helpful_vote": int}
    product_types = {
        "title": str,
        "rating_number": int,
        "store": str,
        "categories": list,
    }

    def parse_records(raw_lines, types: dict[str, type]):
        for record in filter(None, map(brute_force.json_object, raw_lines)):
            values = [
                record[key] if type(record.get(key)) is types[key] else None
                for key in types
            ]
            if isinstance(record.get("parent_asin"), str):
                yield record["parent_asin"], values

    product_lines = [row["line"] for row in read_table(data_dir, "product_lines")]
    catalog = list(parse_records(product_lines, product_types))
    expected = [
        (
            Path(file["file_path"]).name.replace(".jsonl", "_merge.jsonl"),
            join_key,
            *review_values,
            *product_values,
        )
        for file in read_table(data_dir, "landing_files")
        if brute_force.is_review_file(file["file_path"])
        for join_key, review_values in parse_records(
            brute_force.read_gzip_lines(file["file_bytes"]) or [], review_types
        )
        for parent_asin, product_values in catalog
        if parent_asin == join_key
    ]
    merged_df = extract_landed_files(spark, data_dir)
    assert expected
    assert_same_rows(
        merged_df.select("merged_name", "parent_asin", *review_types, *product_types),
        expected,
    )
