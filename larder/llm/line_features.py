"""Language-independent, line-level feature extraction for batches of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.ragged import lengths_to_offsets, owners
from larder.llm.words import GOLDEN_GAMMA, hash_strings, lower_words, mix64

LOWER, UPPER, DIGIT, SPACE, FULL_STOP, COMMA, PUNCTUATION, SYMBOL = range(8)
_NUM_CHARACTER_CLASSES = 8
_SHORT_WORD_LENGTH = 3

FEATURE_NAMES = (
    "log_chars",
    "log_words",
    "log_word_length",
    "upper_share",
    "digit_share",
    "space_share",
    "full_stop_share",
    "comma_share",
    "punctuation_share",
    "symbol_share",
    "starts_upper",
    "ends_with_full_stop",
    "short_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "is_repeated_line",
)


class Lines(NamedTuple):
    """Trimmed, non-blank lines with features. Text `i` spans rows `offsets[i]:offsets[i + 1]`."""

    texts: pa.Array
    numbers: np.ndarray
    lengths: np.ndarray
    measures: np.ndarray
    offsets: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    """Compute the features in `FEATURE_NAMES` for each non-blank line.

    Line `numbers` are one-based and count blank lines too. Repeated words are detected within a
    line; repeated bigrams and lines are detected within a text.
    """
    raw_lines = pc.split_pattern(texts, "\n")
    raw_offsets = lengths_to_offsets(pc.list_value_length(raw_lines).to_numpy())
    trimmed = pc.utf8_trim_whitespace(raw_lines.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(non_blank_indices)
    offsets = non_blank_indices.searchsorted(raw_offsets)
    text_indices = owners(offsets)
    lengths = pc.utf8_length(lines).to_numpy()
    features = {
        **_character_features(lines, lengths),
        **_word_features(lines, lengths, text_indices),
        "is_repeated_line": _is_repeated(hash_strings(lines), text_indices),
    }
    matrix = np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )
    return Lines(
        lines,
        non_blank_indices - raw_offsets[text_indices] + 1,
        lengths,
        matrix,
        offsets,
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the features of the current, previous and next line, each with a bias term.

    Missing neighbours at text boundaries are zero-padded.
    """
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    has_lines = np.diff(offsets) > 0
    previous[offsets[:-1][has_lines]] = 0
    following[offsets[1:][has_lines] - 1] = 0
    return np.hstack([current, previous, following])


def _character_features(lines: pa.Array, lengths: np.ndarray) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        "".join(lines.to_pylist()).encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    char_classes = class_lookup[code_points]
    offsets = lengths_to_offsets(lengths)
    bins = (
        np.repeat(np.arange(len(lines)) * _NUM_CHARACTER_CLASSES, lengths)
        + char_classes
    )
    shares = (
        np.bincount(bins, minlength=len(lines) * _NUM_CHARACTER_CLASSES)
        .reshape(-1, _NUM_CHARACTER_CLASSES)
        .T
        / lengths
    )
    return {
        "log_chars": np.log(lengths),
        "upper_share": shares[UPPER],
        "digit_share": shares[DIGIT],
        "space_share": shares[SPACE],
        "full_stop_share": shares[FULL_STOP],
        "comma_share": shares[COMMA],
        "punctuation_share": shares[PUNCTUATION],
        "symbol_share": shares[SYMBOL],
        "starts_upper": char_classes[offsets[:-1]] == UPPER,
        "ends_with_full_stop": char_classes[offsets[1:] - 1] == FULL_STOP,
    }


def _word_features(
    lines: pa.Array, lengths: np.ndarray, text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    words = lower_words(lines)
    word_counts = np.diff(words.offsets)
    line_indices = owners(words.offsets)
    hashes = words.hashes()
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.offsets[:-1]] = 0
    is_short = pc.utf8_length(words.distinct).to_numpy() <= _SHORT_WORD_LENGTH

    def compute_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices[mask], minlength=len(lines)) / word_counts

    bigram_hashes = previous_hashes * GOLDEN_GAMMA + hashes
    return {
        "log_words": np.log(word_counts),
        "log_word_length": np.log(lengths / word_counts),
        "short_word_share": compute_share(is_short[words.codes]),
        "repeated_word_share": compute_share(_is_repeated(hashes, line_indices)),
        "repeated_pair_share": compute_share(
            _is_repeated(bigram_hashes, text_indices[line_indices])
        ),
    }


def _is_repeated(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    keys = hashes + mix64(group_ids.view(np.uint64))
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.zeros(len(keys), bool)
    repeated[order[duplicate_positions]] = repeated[order[duplicate_positions + 1]] = (
        True
    )
    return repeated


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in ".。":
        return FULL_STOP
    if character in ",，、":
        return COMMA
    if character.isupper():
        return UPPER
    class_by_category = {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}
    return class_by_category.get(unicodedata.category(character)[0], SYMBOL)
