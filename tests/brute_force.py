"""Python reference implementations of the logic that DuckDB cannot verify."""

import gzip
import json
import math
import re
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np

from tests.builders import read_table


def cleaned(text: str) -> str:
    valid_chars = (
        char for char in text.lower() if char in ascii_lowercase or char.isspace()
    )
    return " ".join("".join(valid_chars).split())


def json_object(line: str) -> dict | None:
    """Parse `line` as strict JSON, returning None unless it is exactly one object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_gzip_lines(content: bytes) -> list[str] | None:
    """Return the decompressed lines, or None if `content` is not a complete gzip stream."""
    try:
        text = gzip.decompress(content).decode()
    except (OSError, EOFError, zlib.error):
        return None
    if not text:
        return [] if content else None
    return text.removesuffix("\n").split("\n")


def is_review_file(path: str) -> bool:
    return path.rpartition("/")[0] == "reviews" and path.endswith(".jsonl.gz")


def word_vectors(data_dir: str) -> dict[str, np.ndarray]:
    return {
        row["word"]: np.array(row["embedding"])
        for row in read_table(data_dir, "word_vectors")
    }


def embed_text(text: str, vocabulary: dict[str, np.ndarray]) -> np.ndarray:
    total = sum(
        (vocabulary[word] for word in text.split() if word in vocabulary), np.zeros(384)
    )
    return total / (np.linalg.norm(total) or 1)


def article_vectors(data_dir: str) -> dict[str, np.ndarray]:
    """Return the embedding from the latest valid encoder reply for each article."""
    vectors = {}
    for reply in sorted(
        read_table(data_dir, "encoder_replies"), key=lambda row: row["reply_no"]
    ):
        embedding = reply["embedding"] or []
        is_finite = all(
            value is not None and math.isfinite(value) for value in embedding
        )
        if (
            reply["status_code"] == 200
            and len(embedding) == 384
            and is_finite
            and any(embedding)
        ):
            vectors[reply["asin"]] = np.array(embedding)
    return vectors


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2


def expected_file_ledger(data_dir: str) -> list[tuple]:
    """Compute the scheduled job's ledger for the readable shard files from the cursor onward."""
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table(data_dir, "landing_files")
    }
    cursor = int(files.get("check_num/check.txt", b"1").split()[-1])
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    products = (
        json_object(row["line"]) or {} for row in read_table(data_dir, "product_lines")
    )
    listing_counts = Counter(
        product["parent_asin"]
        for product in products
        if isinstance(product.get("parent_asin"), str)
        and re.fullmatch(decimal_pattern, str(product.get("price")))
        and math.isfinite(float(product["price"]))
    )

    def get_typed(record: dict, key: str, expected_type: type):
        return record[key] if type(record.get(key)) is expected_type else None

    ledger, seen_keys = [], (set(), set(), set())
    for path in sorted(files):
        match = re.fullmatch(r"reviews/reviews_shard_([0-9]{6})\.jsonl\.gz", path)
        if (
            not match
            or int(match[1]) < cursor
            or (lines := read_gzip_lines(files[path])) is None
        ):
            continue
        records = [record for record in map(json_object, lines) if record is not None]
        pairs = [
            (get_typed(record, "user_id", str), record["asin"])
            for record in records
            if None
            not in (get_typed(record, "timestamp", int), get_typed(record, "asin", str))
            and -(2**63) <= record["timestamp"] < 2**63
            for _ in range(listing_counts[get_typed(record, "parent_asin", str)])
        ]
        feature_keys = {(user, asin) for user, asin in pairs if user is not None}
        incoming_keys = (
            {asin for _, asin in pairs if len(asin) <= 15},
            {
                (user, asin)
                for user, asin in feature_keys
                if len(user) <= 30 and len(asin) <= 15
            },
            feature_keys,
        )
        insert_counts = [
            len(keys - seen) for keys, seen in zip(incoming_keys, seen_keys)
        ]
        seen_keys = tuple(map(set.union, seen_keys, incoming_keys))
        ledger.append((int(match[1]), len(records), len(pairs), *insert_counts))
    return ledger
