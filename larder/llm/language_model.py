"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end token appended. Start
tokens pad the initial contexts. All out-of-vocabulary words share one token, whose probability
comes from the uniform distribution that the unigrams are interpolated with.

Training makes two passes over the corpus: one counts words, the other the highest-order n-grams.
Each lower order is derived from the distinct n-grams of the order above, in the same Spark job.
Scoring memory-maps the stored tables and requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.array_files import ArrayStore
from larder.llm.count_tables import (
    BLOCK_SCHEMA,
    CountTable,
    MappedTable,
    Records,
    to_block_batch,
    hash_keys,
    downcast,
    deserialize_block,
)
from larder.llm.ragged import lengths_to_offsets, owners, concat_ranges
from larder.llm.words import Words, hash_strings, split_words, text_slices
from larder.operators.partitioning import target_parallelism

ORDER = 3
SHARD_TOKENS = 2_000_000
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Out-of-vocabulary words have no entry, so they get id 0.
_START, _END, _FIRST_WORD = 1, 2, 3
_SLICE_BYTES = 4 << 20
# A high estimate of the records per text after map-side aggregation of word counts.
_WORD_RECORDS_PER_TEXT = 100


class _ShardSummary(NamedTuple):
    """Per-shard statistics: number of entries, total count and a histogram of counts."""

    entries: np.ndarray
    total: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    three_times: np.ndarray
    four_times: np.ndarray
    more_often: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Training words with counts and ids. `tokens` counts all words plus an end token per text."""

    table: MappedTable
    texts: int
    tokens: int

    @property
    def size(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return int(self.table.sizes.sum()) + (self.texts > 0)

    def encode(self, texts: pa.Array, padding: int) -> tuple[np.ndarray, ...]:
        """Encode texts as token ids, prefixing each text with `padding` start tokens.

        Return the ids, then the positions, training counts and per-text offsets of the
        non-padding tokens.
        """
        words = _words(texts)
        counts, word_ids = self.table.look_up(hash_keys([hash_strings(words.distinct)]))
        word_ids = downcast(word_ids)
        ends = words.offsets[1:]
        lengths = np.diff(words.offsets) + 1
        padded_offsets = lengths_to_offsets(lengths + padding)
        positions = concat_ranges(padded_offsets[:-1] + padding, lengths)
        ids = np.full(padded_offsets[-1], _START, word_ids.dtype)
        ids[positions] = np.insert(word_ids[words.codes], ends, _END)
        return (
            ids,
            positions,
            np.insert(counts[words.codes], ends, self.texts),
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted Kneser-Ney n-gram model.

    `tables[n - 1]` stores the n-grams, and `discounts[n - 1]` the discounts for counts 0, 1, 2
    and 3+. The highest order stores raw counts. Lower orders store continuation counts (the number
    of distinct preceding tokens), plus statistics on the n-gram's successors when it is a context:
    the sum of their counts, and how many have count 1, 2 and 3+. `root` stores the same statistics
    for the empty context.
    """

    vocabulary: Vocabulary
    tables: list[MappedTable]
    discounts: list[np.ndarray]
    root: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score a whole text, returning a struct (n_tokens, n_known, base_score, score).

        `score` is the text's log10 probability. `base_score` is its log10 probability under an
        add-one smoothed unigram model of the same corpus, and `n_known` counts the in-vocabulary
        tokens. A null text is treated as empty.
        """

        @F.arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double")
        def ngram_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            smoothed_total = self.vocabulary.tokens + self.vocabulary.size + 1
            for texts in text_slices(batches, _SLICE_BYTES):
                ids, positions, counts, offsets = self.vocabulary.encode(
                    texts, len(self.tables) - 1
                )
                text_indices = owners(offsets)
                columns = {
                    "n_tokens": np.diff(offsets),
                    "n_known": np.bincount(
                        text_indices[counts > 0], minlength=len(texts)
                    ),
                    "base_score": np.bincount(
                        text_indices, np.log10((counts + 1) / smoothed_total)
                    ),
                    "score": np.bincount(
                        text_indices, np.log10(self._probabilities(ids, positions))
                    ),
                }
                yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

        return ngram_score(text)

    def _probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Interpolate token probabilities from the uniform distribution up to the highest order.

        An unseen context keeps the lower-order probability.
        """
        probability = np.full(len(positions), 1 / (self.vocabulary.size + 1))
        total, *successor_counts = self.root
        for order, (table, discounts) in enumerate(zip(self.tables, self.discounts), 1):
            counters = table.look_up(hash_keys(_sliding_windows(ids, order)))
            count = counters[0][positions - order + 1]
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts[1:], successor_counts)
            )
            mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            if order < len(self.tables):
                total, *successor_counts = (
                    row[positions - order] for row in counters[1:]
                )
        return probability


def fit_language_model(
    documents: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Fit a model on all n-grams of the `text` column, in shards of up to about `shard_tokens`.

    Null texts are treated as empty, and duplicate rows are counted each time. An order with too
    little data to estimate its discounts uses `FALLBACK_DISCOUNTS`. A model fitted on empty input
    contains only the unknown token, which has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    store = ArrayStore(spark, "ngrams")
    texts = documents.select("text")
    vocabulary = _build_vocabulary(texts, shard_tokens)
    shard_bits = _shard_bits(
        max(vocabulary.tokens // shard_tokens + 1, target_parallelism(spark))
    )
    tables = [
        CountTable(store, f"{n}-grams", shard_bits, 32) for n in range(1, order + 1)
    ]

    def extract_ngrams(text_batch: pa.Array) -> Records:
        ids, positions, _, _ = vocabulary.encode(text_batch, order - 1)
        columns = [ids[positions - lag] for lag in reversed(range(order))]
        return Records(columns, [np.ones(len(positions), np.uint8)])

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = text_slices((batch["text"] for batch in batches), _SLICE_BYTES)
        yield from tables[-1].scatter(map(extract_ngrams, slices))

    def write_and_propagate_counts(
        shard: int, keys: np.ndarray, ngrams: Records
    ) -> Iterator[pa.RecordBatch]:
        ngram_order = len(ngrams.ids)
        tables[ngram_order - 1].write(shard, keys, ngrams.counters)
        yield to_block_batch(
            [-ngram_order], [_summarise_shard(shard, ngrams.counters[0])]
        )
        if ngram_order > 1:
            yield from tables[ngram_order - 2].scatter(
                _count_lower_order_ngrams(ngrams)
            )

    blocks = texts.mapInArrow(count_partition_ngrams, BLOCK_SCHEMA)
    for table in reversed(tables):
        blocks = table.gather(blocks, write_and_propagate_counts)
    summaries_by_order = _collect_summaries(blocks, shard_bits)
    store.publish(spark)

    summaries = [summaries_by_order[-n] for n in range(1, order + 1)]
    mapped_tables = [
        MappedTable(table, summary.entries, 1 if table is tables[-1] else 5)
        for table, summary in zip(tables, summaries)
    ]
    _, total, n1, n2, *n3_plus = (int(column.sum()) for column in summaries[0])
    root = np.array([total, n1, n2, sum(n3_plus)])
    return LanguageModel(
        vocabulary,
        mapped_tables,
        [_estimate_discounts(summary) for summary in summaries],
        root,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the fields of `LanguageModel.score` and `perplexity` for each row."""
    scored = documents.select("doc_id", model.score("text").alias("scores"))
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scored.select("doc_id", "scores.*").withColumn("perplexity", perplexity)


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _build_vocabulary(texts: DataFrame, shard_tokens: int) -> Vocabulary:
    spark = texts.sparkSession
    text_count = texts.count()
    estimated_records = _WORD_RECORDS_PER_TEXT * text_count
    shard_bits = _shard_bits(
        max(estimated_records // shard_tokens, target_parallelism(spark))
    )
    table = CountTable(ArrayStore(spark, "vocabulary"), "words", shard_bits, 64)

    def count_batch_words(text_batch: pa.Array) -> Records:
        words = _words(text_batch)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        return Records([hash_strings(words.distinct)], [counts]).take(counts > 0)

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = text_slices((batch["text"] for batch in batches), _SLICE_BYTES)
        yield from table.scatter(map(count_batch_words, slices))

    def write_shard(
        shard: int, keys: np.ndarray, words: Records
    ) -> Iterator[pa.RecordBatch]:
        """Assign word ids, interleaved across shards, and write the shard.

        The most frequent words get the smallest ids, which pack more compactly.
        """
        (counts,) = words.counters
        ranks = np.argsort(np.argsort(counts, kind="stable")[::-1])
        table.write(shard, keys, [counts, (ranks << shard_bits | shard) + _FIRST_WORD])
        yield to_block_batch([-1], [_summarise_shard(shard, counts)])

    summary = _collect_summaries(
        table.gather(
            texts.mapInArrow(count_partition_words, BLOCK_SCHEMA), write_shard
        ),
        shard_bits,
    )[-1]
    table.folder.publish(spark)
    token_count = int(summary.total.sum()) + text_count
    return Vocabulary(MappedTable(table, summary.entries, 2), text_count, token_count)


def _count_lower_order_ngrams(ngrams: Records) -> list[Records]:
    """Count each distinct n-gram as a continuation of its suffix and a successor of its prefix."""
    ngrams = ngrams.take(ngrams.counters[0] > 0)
    counts = ngrams.counters[0]
    zeros = np.zeros(len(counts), np.uint8)
    ones = np.ones(len(counts), np.uint8)
    count_indicators = [
        mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
    ]
    return [
        Records(ngrams.ids[1:], [ones, zeros, zeros, zeros, zeros]),
        Records(ngrams.ids[:-1], [zeros, counts, *count_indicators]),
    ]


def _summarise_shard(shard: int, counts: np.ndarray) -> Records:
    histogram = np.bincount(np.minimum(counts, 5).astype(np.intp), minlength=6)
    stats = [len(counts), int(counts.sum(dtype=np.int64)), *histogram[1:].tolist()]
    return Records([np.array([shard])], [np.array([stat]) for stat in stats])


def _collect_summaries(blocks: DataFrame, shard_bits: int) -> dict[int, _ShardSummary]:
    """Trigger the Spark job and collect the summaries, which are only seven numbers per shard."""
    num_fields = len(_ShardSummary._fields)
    summaries = defaultdict(
        lambda: _ShardSummary(*np.zeros((num_fields, 1 << shard_bits), np.int64))
    )
    for address, block in blocks.collect():
        (shards,), counters = deserialize_block(bytes(block))
        for column, values in zip(summaries[address], counters):
            column[shards] = values
    return summaries


def _estimate_discounts(summary: _ShardSummary) -> np.ndarray:
    """Estimate the modified Kneser-Ney discounts for counts 0, 1, 2 and 3+.

    D(0) = 0 and D(k) = k - (k + 1) Y n(k + 1) / n(k), where Y = n(1) / (n(1) + 2 n(2)).
    """
    n = np.sum(
        [summary.once, summary.twice, summary.three_times, summary.four_times], axis=1
    )
    if n.all():
        k = np.arange(1, 4)
        discounts = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _sliding_windows(ids: np.ndarray, width: int) -> list[np.ndarray]:
    return [ids[shift : len(ids) - width + 1 + shift] for shift in range(width)]


def _shard_bits(shards: int) -> int:
    return (shards - 1).bit_length()
