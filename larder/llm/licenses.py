"""Detect licence statements by matching templates on the Dice coefficient of word bigrams.

Texts are normalised to lower-cased words, ignoring comment markers, punctuation and line breaks.
The candidate passages are the whole text and each of its paragraphs, lines and sentences. To detect
licences in file headers, a template-length window is also extracted wherever the first bigram of
a long template occurs.

A passage of n distinct bigrams can reach a coefficient t only with a template of n t / (2 - t) to
n (2 - t) / t bigrams, so other templates are pruned. It must also contain t / (2 - t) of the
template's bigrams, so texts that fall below this bound for every template are not split at all.
The scan is a single projection of built-in functions, with no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.expressions import (
    extract_words,
    complex_literal,
    create_literal_df,
    defer_to_executors,
    let,
    build_membership_predicate,
    null_to_empty,
)
from larder.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

THRESHOLD = 0.8
MAX_TEMPLATE_CHARACTERS = 8_000_000

_PASSAGE_SPLIT_PATTERNS = (r"\R[^\p{L}\p{N}\r\n]*\R", r"\R", r"(?<=[.!?])\s+")
_LONG_TEMPLATE_WORDS = 30
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return (doc_id, license, dice, passage, licenses) for each row of `documents` (doc_id, text).

    A passage matches its most similar template if the similarity is at least `threshold`.
    `licenses` is the sorted list of all detected licences. `license`, `dice` and the normalised
    `passage` describe the best match; ties are broken by longest template, then by lowest id. They
    are null if nothing matches, for example when the text is null or has fewer than two words.

    Templates are inlined in the query plan and limited to `MAX_TEMPLATE_CHARACTERS` in total.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    matcher = _LicenseMatcher(documents.sparkSession, templates, threshold)
    texts = documents.select(
        "doc_id", defer_to_executors(null_to_empty("text")).alias("text")
    )
    matches = texts.select("doc_id", matcher.matches(F.col("text")).alias("matches"))
    best_match = F.array_min("matches")
    return matches.select(
        "doc_id",
        best_match.license.alias("license"),
        (-best_match.minus_dice).alias("dice"),
        best_match.passage.alias("passage"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
    )


def word_bigrams(words: Column) -> Column:
    """Hash each pair of adjacent `words`, preserving order."""
    next_words = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))


class _LicenseMatcher:
    """Builds column expressions that match texts against a bounded list of templates."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[LicenseTemplate],
        threshold: float,
    ):
        if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        records = [{"license": name, "text": text} for name, text in templates]
        templates_df = create_literal_df(spark, records, "license string, text string")
        hashed_templates = templates_df.select(
            "license", let(extract_words("text"), word_bigrams)
        ).collect()
        valid_templates = [
            (name, bigrams) for name, bigrams in hashed_templates if name and bigrams
        ]
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._ratio = self._threshold / (2 - self._threshold)
        self._is_known = build_membership_predicate(
            {bigram for _, bigrams in valid_templates for bigram in bigrams}
        )
        self._templates = complex_literal(
            [
                {"license": name, "bigrams": sorted(set(bigrams))}
                for name, bigrams in valid_templates
            ],
            "array<struct<license:string,bigrams:array<bigint>>>",
        )
        anchors = {
            (b[0], len(b) + 1)
            for _, b in valid_templates
            if len(b) + 1 >= _LONG_TEMPLATE_WORDS
        }
        self._openings = complex_literal(
            [
                {"bigram": bigram, "words": word_count}
                for bigram, word_count in sorted(anchors)
            ],
            "array<struct<bigram:bigint,words:int>>",
        )

    def matches(self, text: Column) -> Column:
        """Return the best match for each passage, omitting unmatched passages."""

        def find_matches(words: Column) -> Column:
            def match_passages(templates: Column) -> Column:
                passages = F.when(F.size(templates) > 0, self._passages(text, words))
                best_matches = F.transform(
                    passages, lambda passage: self._best(passage, templates)
                )
                return F.coalesce(F.array_compact(best_matches), F.array())

            known_bigrams = F.array_distinct(
                F.filter(word_bigrams(words), self._is_known)
            )
            return let(let(known_bigrams, self._mostly_among), match_passages)

        return let(extract_words(text), find_matches)

    def _mostly_among(self, bigrams: Column) -> Column:
        """Return the templates that meet the minimum bigram overlap with the whole text."""

        def has_min_overlap(template: Column) -> Column:
            min_overlap = F.size(template.bigrams) * self._ratio
            overlap = F.size(F.array_intersect(bigrams, template.bigrams))
            return (F.size(bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(self._templates, has_min_overlap)

    def _passages(self, text: Column, words: Column) -> Column:
        segments = F.array_distinct(
            F.concat(*(F.split(text, pattern) for pattern in _PASSAGE_SPLIT_PATTERNS))
        )

        def extract_windows(bigrams: Column, anchor: Column) -> Column:
            positions = F.transform(
                bigrams, lambda bigram, i: F.when(bigram == anchor.bigram, i + 1)
            )
            starts = F.array_compact(positions)
            return F.transform(
                starts, lambda start: F.slice(words, start, anchor.words)
            )

        windows = let(
            word_bigrams(words),
            lambda bigrams: F.transform(
                self._openings, lambda anchor: extract_windows(bigrams, anchor)
            ),
        )
        segment_words = F.transform(segments, lambda segment: extract_words(segment))
        return F.concat(F.array(words), segment_words, F.flatten(windows))

    def _best(self, words: Column, templates: Column) -> Column:
        """Return the best match as (minus_dice, minus_size, license, passage), or null if none.

        The coefficient and size are negated so that the best match sorts first.
        """

        def find_best_template(bigrams: Column) -> Column:
            size = F.size(bigrams)

            def is_within_size_bounds(template: Column) -> Column:
                return F.size(template.bigrams).between(
                    size * self._ratio, size / self._ratio
                )

            def score_template(template: Column) -> Column:
                overlap = F.size(F.array_intersect(bigrams, template.bigrams))
                return F.struct(
                    (-2 * overlap / (size + F.size(template.bigrams))).alias(
                        "minus_dice"
                    ),
                    (-F.size(template.bigrams)).alias("minus_size"),
                    template.license.alias("license"),
                )

            return F.array_min(
                F.transform(F.filter(templates, is_within_size_bounds), score_template)
            )

        def apply_threshold(best_template: Column) -> Column:
            match = best_template.withField("passage", F.array_join(words, " "))
            return F.when(-best_template.minus_dice >= self._threshold, match)

        return let(
            let(F.array_distinct(word_bigrams(words)), find_best_template),
            apply_threshold,
        )
