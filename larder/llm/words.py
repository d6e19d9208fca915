"""Tokenize batches of text into words and word shingles, represented as 64-bit hash arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from larder.llm.ragged import lengths_to_offsets, owners, concat_ranges, run_starts

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# SplitMix64 multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text `i` are `distinct[codes[offsets[i] : offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


class ShingleSets(NamedTuple):
    """Distinct shingle `hashes` per text, sorted ascending, with their occurrence `counts`."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into contiguous (start, length) slices that exceed `limit` by at most one row."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    return zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist())


def text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in slices of about `limit` bytes. Nulls become empty strings."""
    for batch in batches:
        texts = batch.fill_null("") if batch.null_count else batch
        for start, length in slice_bounds(pc.binary_length(texts).to_numpy(), limit):
            yield _sanitize_utf8(texts.slice(start, length))
        # Workers are reused, so Arrow would otherwise retain its peak allocation across stages.
        pa.default_memory_pool().release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice `SLICE_BYTES`, unless the session already sets a limit.

    With Spark's 64 MB default, every task holds several times that amount off-heap. The setting
    is read at query execution time, so it is not restored afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace without normalizing the words."""
    return _lists_to_words(pc.ascii_split_whitespace(texts))


def lower_words(texts: pa.Array) -> Words:
    """Split on Unicode whitespace and lowercase the words."""
    words = _lists_to_words(pc.utf8_split_whitespace(texts))
    return words._replace(distinct=pc.utf8_lower(words.distinct))


def bare_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters, marks and digits, treating punctuation as a separator."""
    raw_tokens = split_words(texts)
    lowercased = pc.utf8_lower(raw_tokens.distinct)
    subtokens = split_words(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    )
    lengths = np.diff(subtokens.offsets)[raw_tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[raw_tokens.codes], lengths)]
    return Words(
        subtokens.distinct, codes, lengths_to_offsets(lengths)[raw_tokens.offsets]
    )


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's `width`-word shingles, in text order.

    A text with fewer words produces one shingle of all its words. A text with no words has none.
    """
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    num_positions = len(words.codes) + (width - 1) * len(lengths)
    padded = np.zeros(num_positions + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    window_hashes = np.zeros(num_positions, np.uint64)
    for shift in reversed(range(width)):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + num_positions]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
        counts
    )


def shingle_sets(words: Words, width: int) -> ShingleSets:
    hashes, offsets = shingles(words, width)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    unique_indices = run_starts(owners(offsets), hashes)
    counts = np.diff(unique_indices, append=len(hashes))
    return ShingleSets(
        hashes[unique_indices], counts, np.searchsorted(unique_indices, offsets)
    )


def _lists_to_words(token_lists: pa.ListArray) -> Words:
    """Dictionary-encode tokens, dropping the empty strings Arrow's split leaves at either end."""
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts
