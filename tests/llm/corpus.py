"""Synthetic test documents and reference implementations of text similarity metrics."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted class_id identity document row node content items containment license "
    "matches size digest shard slot place offset terms term key fingerprint token_ids n_tokens "
    "decoded host path rule verdict match layout turns formatted count quality"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in rows.columns
    }
    return rows.withColumns(extra | {"odd.name": F.lit(None).cast("int")})


def random_words(dice: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{dice.randrange(vocab_size)}" for _ in range(count)]


def edited(dice: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in dice.sample(range(len(words)), n_edits):
        edited_words[index] = f"new{dice.randrange(10**9)}"
    return edited_words


def prose(dice: random.Random, sentences: int = 3) -> str:
    """Generate a single line of sentences built from random syllables."""
    syllables = ["the", "of", "an", "ri", "mo", "ten", "sal", "ing", "ver", "lo"]

    def make_sentence() -> str:
        lengths = dice.choices([1, 2, 3, 4], k=dice.randint(5, 14))
        return (
            " ".join(
                "".join(dice.choices(syllables, k=n)) for n in lengths
            ).capitalize()
            + "."
        )

    return " ".join(make_sentence() for _ in range(sentences))


def count_shingles(words: list[str], width: int = 5) -> Counter:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return Counter(tuple(words[start : start + width]) for start in starts)


def probability_jaccard(x: Counter, y: Counter) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    union = x.keys() | y.keys()
    pair_counts = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    return sum(
        n / sum(max(x[j] / xi, y[j] / yi) for j in union)
        for (xi, yi), n in pair_counts.items()
    )


def get_physical_plan(rows: DataFrame, capsys) -> str:
    rows.explain()
    return capsys.readouterr().out


def assert_native_plan(plan: str) -> None:
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "InArrow", "Cartesian")
    )
