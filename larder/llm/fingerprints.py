"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) range, which excludes
stop words and typos. A text's primary signature is the hash of its sorted, distinct lexicon terms.
Each additional signature uses a random subset of the lexicon and is unaffected by edits outside
that subset. Subset sizes decrease geometrically to cover all text lengths and edit sizes.
The subsets form a few independent chains in which each is sampled from its predecessor, so the
many small subsets needed for long texts add very little cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import (
    extract_words,
    defer_to_executors,
    let,
    build_membership_predicate,
)
from larder.operators.joins import skew_safe_join
from larder.workspace import materialize

MAX_INLINE_TERMS = 200_000

_SEPARATOR = "-"
_NUM_CHAINS = 8


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for the IDF range and the randomised lexicons.

    IDF is ln(document count / document frequency). The default range keeps terms that occur in
    between 1 in 1,100 and 1 in 20 documents, so the lexicon does not grow with the corpus.
    Lexicon i (zero-based) samples each term with probability `shrinkage ** i`. Only lexicons with
    very few of a text's terms are unaffected by a large edit, so the last one should retain about
    one term of the longest text (1 in 6,000 by default). Fewer than `min_terms` lexicon terms
    cannot reliably identify a text, so its primary signature falls back to hashing all its terms.
    """

    min_idf: float = 3.0
    max_idf: float = 7.0
    lexicons: int = 40
    shrinkage: float = 0.8
    min_terms: int = 5

    def __post_init__(self) -> None:
        if self.lexicons < 1 or not 0 < self.shrinkage <= 1:
            raise ValueError(
                "there must be a lexicon, and a shrinkage above 0 and not above 1"
            )


DEFAULT_SETTINGS = IMatchSettings()


def build_lexicon(
    documents: DataFrame, settings: IMatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize the `term` hashes whose IDF over the `text` column is in the configured range.

    Terms are lower-cased runs of letters and digits. Null texts and duplicate rows also count as
    documents.
    """
    idf = F.log(F.lit(documents.count()) / F.col("count"))
    frequencies = (
        documents.select(F.explode(_hash_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    terms_in_range = frequencies.filter(idf.between(settings.min_idf, settings.max_idf))
    return materialize(terms_in_range.select("term"), "lexicon")


def fingerprint_texts(
    df: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    settings: IMatchSettings = DEFAULT_SETTINGS,
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of the full `text` for each row, including duplicates.

    A fingerprint is one hexadecimal signature per lexicon, joined by `-`; a signature is empty if
    the text has no terms in that lexicon. Identical texts have identical fingerprints. All texts
    without terms, including null, share one fingerprint.

    A lexicon of up to `max_inline_terms` is inlined in the query plan to avoid a shuffle. A larger
    one is joined with the texts' terms, which gives the same result.
    """
    hashed = df.select(
        F.struct(*keys).alias("key"),
        defer_to_executors(_hash_terms("text")).alias("terms"),
    )
    hashed = hashed.withColumn("all_terms", F.xxhash64(F.sort_array("terms")))
    lexicon_terms = [row.term for row in lexicon.limit(max_inline_terms + 1).collect()]
    if len(lexicon_terms) <= max_inline_terms:
        filtered = hashed.withColumn(
            "terms", F.filter("terms", build_membership_predicate(lexicon_terms))
        )
    else:
        filtered = _join_lexicon_terms(hashed, lexicon)
    signatures = let(
        F.sort_array("terms"), lambda terms: _compute_signatures(terms, settings)
    )
    return filtered.select(
        "key.*", F.array_join(signatures, _SEPARATOR).alias("fingerprint")
    )


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures over lexicons in which either text has a term.

    The result is 1 for identical fingerprints, near 0 for unrelated texts and null if either
    fingerprint is null.
    """

    def compare_signatures(left: Column, right: Column) -> Column:
        return F.when((left != "") | (right != ""), left == right)

    comparisons = F.zip_with(
        F.split(fingerprint, _SEPARATOR), F.split(other, _SEPARATOR), compare_signatures
    )
    return let(
        F.array_compact(comparisons),
        lambda matches: F.try_divide(
            F.array_size(F.array_remove(matches, False)), F.array_size(matches)
        ),
    )


def _hash_terms(text_col: str) -> Column:
    return F.array_distinct(
        F.transform(extract_words(text_col), lambda word: F.xxhash64(word))
    )


def _join_lexicon_terms(hashed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Filter `terms` to the lexicon with a join, building one result per distinct term set."""
    postings = hashed.select("all_terms", F.explode("terms").alias("term"))
    matched_postings = skew_safe_join(
        postings, lexicon.select("term"), "term", "left_semi"
    )
    term_sets = matched_postings.groupBy("all_terms").agg(
        F.collect_set("term").alias("terms")
    )
    joined = skew_safe_join(hashed.drop("terms"), term_sets, "all_terms", "left")
    return joined.withColumn("terms", F.coalesce("terms", F.array()))


def _compute_signatures(terms: Column, settings: IMatchSettings) -> Column:
    def to_hex(number: Column) -> Column:
        return F.lower(F.lpad(F.hex(number), 16, "0"))

    def compute_chain_signatures(
        parent_terms: Column, lexicon_indices: range
    ) -> Column:
        seed = F.lit(lexicon_indices[0] % _NUM_CHAINS)
        hash_threshold = (
            int(settings.shrinkage ** lexicon_indices[0] * (2**32 - 1)) - 2**31
        )

        def hash_subsets(sampled_terms: Column) -> Column:
            signatures = F.array(to_hex(F.xxhash64(sampled_terms)))
            if remaining_indices := lexicon_indices[1:]:
                signatures = F.concat(
                    signatures,
                    compute_chain_signatures(sampled_terms, remaining_indices),
                )
            empty_signatures = F.lit([""] * len(lexicon_indices))
            return F.when(F.size(sampled_terms) > 0, signatures).otherwise(
                empty_signatures
            )

        return let(
            F.filter(parent_terms, lambda term: F.hash(term, seed) <= hash_threshold),
            hash_subsets,
        )

    primary_hash = F.coalesce(
        F.when(F.size(terms) >= settings.min_terms, F.xxhash64(terms)), "all_terms"
    )
    subset_indices = range(1, settings.lexicons)
    chains = (
        subset_indices[start::_NUM_CHAINS]
        for start in range(min(_NUM_CHAINS, len(subset_indices)))
    )
    return F.concat(
        F.array(to_hex(primary_hash)),
        *(compute_chain_signatures(terms, chain) for chain in chains),
    )
