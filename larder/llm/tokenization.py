"""BPE encoding and decoding of text columns with a tokenization automaton.

The tokenizer file's own normaliser and pre-tokenizer split texts into words, because their Unicode
tables are part of the tokenizer. The automaton encodes each word as token ids, and decoding emits
its arc labels. The results match those of the `tokenizers` library without special tokens added or
skipped, and without truncation or padding.
"""

import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.bpe_automaton import TokenAutomaton
from larder.llm.ragged import lengths_to_offsets
from larder.llm.words import Words, slice_bounds, split_words, text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY = 1 << 19

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_BYTES_PER_STEP = 1 << 17
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class PreTokenizer:
    """Applies a tokenizer file's added-token splitting, normalisation and pre-tokenization."""

    def __init__(self, config: dict):
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.added_ids, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def pieces(self, text: str) -> list[str | int]:
        """Split a text into words, replacing added tokens with their ids."""
        parts = self._added_pattern.split(text)
        pieces = self._words(parts[0])
        for token, segment in zip(parts[1::2], parts[2::2]):
            pieces += [self.added_ids[token], *self._words(segment)]
        return pieces

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def drops_white_space(self) -> bool:
        """Check whether whitespace-separated chunks can be encoded independently."""
        probe = " a b\tc\n\n1  . d "
        chunk_words = [word for chunk in probe.split() for word in self._words(chunk)]
        has_whitespace_token = any(token.split() != [token] for token in self.added_ids)
        return self._words(probe) == chunk_words and not has_whitespace_token


class BpeTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library.

    The automaton is compiled once and broadcast. Its size depends only on the vocabulary, which
    is limited to `MAX_VOCABULARY` tokens. Unsupported options in the file raise a `ValueError`.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_supported(config)
        model = config["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        automaton = TokenAutomaton(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._splitter = PreTokenizer(config)
        self._emits_bytes = config.get("decoder") is not None
        labels = _arc_labels(
            model["vocab"], self._splitter.added_ids, self._emits_bytes
        )
        # Pickle the class too: a plain broadcast would require it to be installed on the workers.
        self._automaton = spark.sparkContext.broadcast(cloudpickle.dumps(automaton))
        self._labels = spark.sparkContext.broadcast(labels)

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> "BpeTokenizer":
        """Load the tokenizer file `name` from `directory`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            spark, os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text as token ids, returning an empty array for null.

        Special tokens in the text are mapped to their own ids.
        """

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, returning an empty string for null.

        Null and unknown ids are skipped. If the file has no decoder, labels are joined with spaces.
        A byte-level decoder concatenates their bytes and replaces invalid UTF-8.
        """

        @F.arrow_udf("string")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._decoded, batches)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct (token_ids, decoded)."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                columns = [ids, self._decoded(ids)]
                yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return bpe_round_trip(text)

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        encoder = _ChunkEncoder(
            self._splitter, cloudpickle.loads(self._automaton.value)
        )
        split_fn = (
            split_words
            if self._splitter.drops_white_space()
            else _texts_as_single_words
        )
        return (
            encoder.encode(split_fn(texts))
            for texts in text_slices(batches, _SLICE_BYTES)
        )

    def _decoded(self, id_lists: pa.ListArray) -> pa.Array:
        labels = self._labels.value
        is_known = np.append(labels.is_valid().to_numpy(zero_copy_only=False), False)
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        unknown_indices = np.flatnonzero(~is_known[flat_ids.clip(-1, len(labels))])
        tokens = labels.take(np.delete(flat_ids, unknown_indices))
        grouped = pa.ListArray.from_arrays(
            offsets - unknown_indices.searchsorted(offsets), tokens
        )
        joined = pc.binary_join(grouped, b"" if self._emits_bytes else b" ").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def tokenize(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, decoded) for every row of `documents` (doc_id, text)."""
    tokenized = documents.select("doc_id", tokenizer.round_trip("text").alias("both"))
    n_tokens = F.size("both.token_ids").cast("long").alias("n_tokens")
    return tokenized.select("doc_id", "both.token_ids", n_tokens, "both.decoded")


def ids_sha256(ids: Column | str) -> Column:
    """Return the hex SHA-256 of the ids in token file format (little-endian 32-bit integers)."""
    reversed_hex = F.transform(
        F.reverse(ids), lambda token_id: F.lpad(F.hex(token_id), 8, "0")
    )
    # Spark can reverse strings but not binary, so decode as Latin-1 (one character per byte).
    characters = F.decode(F.unhex(F.array_join(reversed_hex, "")), "ISO-8859-1")
    return F.sha2(F.encode(F.reverse(characters), "ISO-8859-1"), 256)


class _ChunkEncoder:
    """Encodes each distinct text chunk once, caching results per task until the cache is full."""

    def __init__(self, splitter: PreTokenizer, automaton: TokenAutomaton):
        self._splitter = splitter
        self._automaton = automaton
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Words) -> pa.ListArray:
        distinct = texts.distinct.cast(pa.string())
        indices = pc.index_in(distinct, self._chunks).fill_null(-1).to_numpy().copy()
        uncached = distinct.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(uncached))
        spans = slice_bounds(pc.binary_length(uncached).to_numpy(), _BYTES_PER_STEP)
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_new(uncached.slice(*span)) for span in spans)]
        )
        if self._chunks.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, uncached]), ids
        id_lists = ids.take(indices[texts.codes])
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(texts.offsets), id_lists.values
        )

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        chunk_pieces = list(
            map(self._splitter.pieces, chunks.to_numpy(zero_copy_only=False))
        )
        pieces = list(itertools.chain.from_iterable(chunk_pieces))
        added_indices = np.flatnonzero([isinstance(piece, int) for piece in pieces])
        ids, offsets = self._automaton.encode(
            [p if isinstance(p, str) else "" for p in pieces]
        )
        ids = np.insert(ids, offsets[added_indices], [pieces[i] for i in added_indices])
        chunk_offsets = lengths_to_offsets(
            np.fromiter(map(len, chunk_pieces), np.int64, len(chunk_pieces))
        )
        bounds = offsets[chunk_offsets] + added_indices.searchsorted(chunk_offsets)
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int32))


def _texts_as_single_words(texts: pa.Array) -> Words:
    return Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))


def _arc_labels(
    vocabulary: dict[str, int], added_ids: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Build a lookup table from id to token, or to the token's raw bytes if `as_bytes` is set."""
    # Printable non-space Latin-1 bytes map to themselves; the rest map to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    labels = {
        token_id: (
            token.translate(to_latin1).encode("latin-1") if as_bytes else token.encode()
        )
        for token, token_id in vocabulary.items()
        if token not in added_ids
    }
    labels.update((token_id, token.encode()) for token, token_id in added_ids.items())
    return pa.array(
        [labels.get(token_id) for token_id in range(max(labels) + 1)], pa.binary()
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config.get("decoder") or {"type": "ByteLevel"}
    checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "no pre-tokenizer": not config.get("pre_tokenizer"),
        "a decoder other than ByteLevel": decoder["type"] != "ByteLevel",
        f"more than {MAX_VOCABULARY} tokens": len(model["vocab"]) > MAX_VOCABULARY,
        **{option: model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS},
        **{
            option: any(token[option] for token in added_tokens)
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(errors)}")
