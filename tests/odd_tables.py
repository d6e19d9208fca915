"""Generate small synthetic source tables with a high proportion of edge-case values."""

import gzip
import json
import math
import random
from datetime import datetime
from pathlib import Path

from larder import schemas
from tests.builders import DAY_MS, gzip_lines, product, review, write_table

_WORDS = "stale bitter coffee leaky crushed box delicious chocolate gift good no title".split()
_PARENTS = [f"P{number}" for number in range(1, 25)]
_START_MS = 1_577_836_800_000
_HALF_HOUR_MS = 1_800_000

_EDGE_CASE_TEXTS = [
    None,
    "",
    "123 !?",
    "  Café No.1!<br />\t\nOK ",
    "a b\x1fc d 😀",
    "Good " * 7000,
]
_EDGE_CASE_ASINS = [None, "", "A" * 16, "P2-1"]
_INVALID_PRICES = [None, "", "NaN", "$5.99", "1,249.00", "from 7.49", "1e999"]
_EDGE_CASE_PRICES = [*_INVALID_PRICES, " 3.5 ", "-2", "0", "1E1"]
_CATEGORIES = [
    "Grocery",
    "Grocery",
    " GROCERY ",
    "Toys & Games",
    "Home",
    "Garden!",
    "42",
    None,
]
_EDGE_CASE_LISTS = [None, [], [None], ["", "b"], ["First <b>one</b>", None, "Third"]]

# Deliberately malformed lines, plus valid JSON that does not contain a record.
_EDGE_CASE_LINES = [
    "",
    "plain text",
    '{"asin": "cut off',
    "{'asin': 'single quotes'}",
    '{"asin": "A1",}',
    '{"asin": "A1"}{"asin": "A2"}',
    '{"rating": NaN}',
    "1, 2",
    "[]",
    "null",
    '"text"',
    " {} ",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    reviews = _make_reviews(rng, 600)
    products = _make_products(rng, _PARENTS[:20] + ["P1", "P1", "P2", "P3", None, ""])
    review_lines = _make_json_lines(
        rng, [_make_review_record(rng, row) for row in _make_reviews(rng, 150)]
    )
    crawled_products = (
        _make_products(rng, _PARENTS[:8] + _PARENTS[19:] + ["P1", "P22", None])
        + products[10:13]
    )
    product_lines = _make_json_lines(
        rng, [_make_product_record(rng, row) for row in crawled_products]
    )

    write_table(output_dir, "reviews", schemas.REVIEWS, reviews)
    write_table(output_dir, "products", schemas.PRODUCTS, products)
    for name, lines in (
        ("review_lines", review_lines),
        ("product_lines", product_lines),
    ):
        line_rows = [
            {"line_no": 5 + i**5, "line": line} for i, line in enumerate(lines)
        ]
        write_table(
            output_dir, name, schemas.LINES, rng.sample(line_rows, len(line_rows))
        )
    write_table(
        output_dir,
        "landing_files",
        schemas.LANDING_FILES,
        _make_landing_files(review_lines),
    )
    write_table(
        output_dir, "encoder_replies", schemas.ENCODER_REPLIES, _make_replies(rng)
    )
    vocabulary = [{"word": word, "embedding": _vector(rng)} for word in _WORDS]
    write_table(output_dir, "word_vectors", schemas.WORD_VECTORS, vocabulary)


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_sentence(rng: random.Random) -> str:
    words = rng.choices([*_WORDS, "unheard"], k=rng.randint(1, 7))
    return " ".join(words).capitalize() + rng.choice([".", "!", ""])


def _vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, 0.05) for _ in range(schemas.EMBEDDING_SIZE)]


def _make_reviews(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed reviews: about a third share one product and a third share one customer.

    The first shard has no usable rows.
    """
    rows = [review(-5, shard_no=2, parent_asin="unknown")]
    for i in range(count):
        parent_asin = _maybe_edge_case(rng, rng.choice(_PARENTS), ["P1"], 0.33)
        user_id = _maybe_edge_case(rng, f"U{rng.randint(1, 40)}", ["U0"], 0.33)
        day = i // 30 * 30 - _maybe_edge_case(rng, 0, [1, 30, 31, 365])
        time_of_day = rng.choice([0, 1, 2]) * _HALF_HOUR_MS + rng.randint(-1, 1)
        timestamp_ms = _START_MS + day * DAY_MS + time_of_day
        row = {
            "rating": _maybe_edge_case(
                rng, rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]), [None, 0.0, 4.5, 6.0]
            ),
            "title": _maybe_edge_case(rng, "Headline", [None]),
            "text": _maybe_edge_case(rng, _random_sentence(rng), _EDGE_CASE_TEXTS),
            "images": rng.choice(
                [None, [], [None], [{"small_image_url": "small.jpg"}]]
            ),
            "asin": _maybe_edge_case(
                rng, f"{parent_asin}-{rng.randint(1, 3)}", _EDGE_CASE_ASINS, 0.05
            ),
            "parent_asin": _maybe_edge_case(
                rng, parent_asin, [None, "", "p1", " P2 ", "unknown"], 0.08
            ),
            "user_id": _maybe_edge_case(
                rng, user_id, [None, "", "U" * 31, "U0 ", "u0", "O'Ü"]
            ),
            "timestamp_ms": _maybe_edge_case(
                rng, timestamp_ms, [None, 0, -1, -1001], 0.08
            ),
            "verified_purchase": rng.choice([True, True, False, None]),
            "helpful_vote": _maybe_edge_case(
                rng, rng.choice([0, 0, 1, 7]), [None, -1, 2**31 - 1, 2**31]
            ),
        }
        id_fields = {
            "review_no": i**4 + i,
            "shard_no": (3, 4, 7, 2**33)[4 * i // count],
        }
        rows.append(_maybe_edge_case(rng, row, rows, 0.05) | id_fields)
    return rng.sample(rows, len(rows))


def _make_products(rng: random.Random, parent_asins: list[str | None]) -> list[dict]:
    category_paths = [
        ["Food"],
        ["Food", "Tea"],
        ["Food", "Tea", "Green"],
        ["Food", None, "Tea"],
        ["Home"],
    ]
    rows = [product(1)]
    for i, parent_asin in enumerate(parent_asins[1:]):
        related_asins = [*_PARENTS, parent_asin, None]
        rows.append(
            {
                "product_no": 2**32 + 3 * i,
                "main_category": rng.choice(_CATEGORIES),
                "title": _maybe_edge_case(
                    rng, _random_sentence(rng), _EDGE_CASE_TEXTS[:5], 0.3
                ),
                "average_rating": rng.choice([None, 3.5, 4.8]),
                "rating_number": rng.choice([None, 0, 3, 250, 2**40]),
                "features": rng.choice(_EDGE_CASE_LISTS),
                "description": rng.choice(_EDGE_CASE_LISTS),
                "price": _maybe_edge_case(
                    rng, f"{rng.randint(1, 9)}.50", _EDGE_CASE_PRICES, 0.4
                ),
                "store": rng.choice(
                    [None, "", "Corner Shop", "CORNER  SHOP!", "Deli 24"]
                ),
                "categories": rng.choice([*category_paths, None, [], [None]]),
                "parent_asin": parent_asin,
                "bought_together": rng.choice([None, rng.choices(related_asins, k=5)]),
            }
        )
    return rows


def _make_review_record(rng: random.Random, row: dict) -> dict:
    record = {
        key: value for key, value in row.items() if not key.endswith(("_no", "_ms"))
    }
    overrides = [
        {"rating": "five"},
        {"rating": 4},
        {"verified_purchase": "True"},
        {"verified_purchase": 1},
        {"helpful_vote": 1.5},
        {"timestamp": "1577836800000"},
        {"timestamp": 2**70},
        {"asin": 12},
        {"text": ["list"]},
        {"Text": "another key"},
    ]
    return (
        record
        | {"timestamp": row["timestamp_ms"]}
        | _maybe_edge_case(rng, {}, overrides, 0.3)
    )


def _make_product_record(rng: random.Random, row: dict) -> dict:
    overrides = [
        {"price": 12.5},
        {"price": 7},
        {"price": True},
        {"average_rating": 4},
        {"rating_number": "many"},
        {"features": "no list"},
        {"details": {"Brand": "Acme", "brand": "other", "Age Range (Description)": 3}},
        {"details": {}, "Title": "another key"},
        {"images": [{"thumb": "t.jpg", "Large": "l.jpg"}, None]},
        {"videos": [{"title": "Clip"}, None]},
    ]
    record = {key: value for key, value in row.items() if key != "product_no"}
    return record | _maybe_edge_case(rng, {}, overrides, 0.7)


def _make_json_lines(rng: random.Random, records: list[dict]) -> list[str]:
    lines = [json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records]
    return rng.sample(lines + _EDGE_CASE_LINES, len(lines) + len(_EDGE_CASE_LINES))


def _make_landing_files(lines: list[str]) -> list[dict]:
    contents = {
        "check_num/check.txt": b"2\n3\n",
        "reviews/reviews_shard_000001.jsonl.gz": gzip_lines(*lines[:60]),
        "reviews/reviews_shard_000003.jsonl.gz": gzip_lines(*lines)[:-9],
        "reviews/reviews_shard_000004.jsonl.gz": lines[0].encode(),
        "reviews/reviews_shard_000009.jsonl.gz": b"",
        "reviews/reviews_shard_000999.jsonl.gz": gzip_lines(),
        "reviews/reviews_shard_003000.jsonl.gz": gzip_lines(*lines[60:-1])
        + gzip.compress(b"{}"),
        "reviews/odd name=100%.jsonl.gz": gzip_lines(*lines[:30]),
        "reviews/reviews_shard_000011.JSONL.GZ": gzip_lines(*lines[:5]),
        "reviews/reviews_shard_000012.jsonl.gz.tmp": gzip_lines(*lines[:5]),
        "reviews/sub folder/reviews_shard_000013.jsonl.gz": gzip_lines(*lines[:5]),
        "other/reviews_shard_000014.jsonl.gz": gzip_lines(*lines[:5]),
    }
    return [
        {"file_path": path, "modified_at": datetime(2023, 1, 1), "file_bytes": content}
        for path, content in contents.items()
    ]


def _make_replies(rng: random.Random) -> list[dict]:
    size = schemas.EMBEDDING_SIZE
    shared_vector = _vector(rng)
    edge_cases = [None, [], [0.5], [0.0] * size, shared_vector, shared_vector]
    edge_cases += [
        [*shared_vector[1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    replies = [
        {
            "reply_no": 7 * i,
            "asin": f"{rng.choice(_PARENTS)}-{rng.randint(1, 4)}",
            "status_code": _maybe_edge_case(rng, 200, [None, 429, 500]),
            "embedding": _maybe_edge_case(rng, _vector(rng), edge_cases, 0.35),
        }
        for i in range(150)
    ]
    return replies + replies[:10]
