"""Test the licence scan against brute-force template matching. Copyright holders are fictional."""

import itertools
import random
import textwrap

import pytest

from larder.llm.license_templates import FULL_TEXTS, LicenseTemplate
from larder.llm.licenses import scan_licenses
from larder.llm.queries import document_licenses
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)
    base_words = corpus.random_words(rng, 24, 40)
    template_words = {
        f"L{size:02d}": base_words[:size] for size in (2, 3, 4, 7, 10, 16, 24)
    }
    texts = [base_words[start:end] for start in (0, 1, 3) for end in range(start, 25)]
    texts += [
        corpus.edited(rng, base_words, 1) + corpus.random_words(rng, n)
        for n in range(30)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        doc_bigrams = set(itertools.pairwise(words))
        bigrams = {
            name: set(itertools.pairwise(text)) for name, text in template_words.items()
        }
        scores = [
            (2 * len(doc_bigrams & b) / (len(doc_bigrams) + len(b)), len(b), n)
            for n, b in bigrams.items()
        ]
        dice_score, _, name = max(scores)
        expected.append(
            (doc_id, *((name, dice_score) if dice_score >= threshold else (None,) * 2))
        )

    templates = [
        LicenseTemplate(name, " ".join(words)) for name, words in template_words.items()
    ]
    result_df = scan_licenses(
        corpus.documents(spark, map(" ".join, texts)), templates, threshold
    )
    assert_same_rows(result_df.select("doc_id", "license", "dice"), expected)


def test_detects_licenses_in_headers_sentences_and_at_end_of_long_texts(spark, capsys):
    rng = random.Random(2)
    code = "\n".join(f"value_{number} = {number}" for number in range(400))
    header = "# Copyright 2031 Nobody\n" + textwrap.indent(
        textwrap.fill(FULL_TEXTS["MIT"]), "# "
    )
    long_text = "\n".join(corpus.prose(rng) for _ in range(1500))
    cases = {
        None: [],
        "": [],
        "license": [],
        "We were licensed to fish under the bridge. All is well.": [],
        f"{header}\n{code}": ["MIT"],
        FULL_TEXTS["BSD-2-Clause"]: ["BSD-2-Clause"],
        FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder", "Nobody Inc"): [
            "BSD-3-Clause"
        ],
        "(c) Nobody. ALL RIGHTS RESERVED! Photos:\nlicensed under CC-BY-SA 4.0": [
            "All-Rights-Reserved",
            "CC-BY-SA-4.0",
        ],
        f"{long_text}\n// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
    }
    rows = [*enumerate(cases), (0, None), (None, "")]
    docs_df = corpus.with_clashing_columns(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    result_df = scan_licenses(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "licenses"),
        [(doc_id, cases[text]) for doc_id, text in rows],
    )
    plan = corpus.get_physical_plan(result_df, capsys)
    corpus.assert_native_plan(plan)
    assert "Join" not in plan and "Exchange" not in plan


def test_distinguishes_licenses_that_differ_by_one_word(spark):
    header = FULL_TEXTS["GPL-3.0"]
    notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    texts = {
        "GPL-3.0": header,
        "GPL-2.0": header.replace("version 3", "version 2"),
        "AGPL-3.0": header.replace("GNU", "GNU Affero"),
        "LGPL-3.0": header.replace("GNU", "GNU Lesser"),
        "CC-BY-4.0": notice.format("Attribution"),
        "CC-BY-ND-4.0": notice.format("Attribution-NoDerivatives"),
        "CC-BY-NC-ND-4.0": notice.format("Attribution-NonCommercial-NoDerivatives"),
        "CC-BY-NC-SA-4.0": notice.format("Attribution-NonCommercial-ShareAlike"),
    }
    result_df = scan_licenses(corpus.documents(spark, texts.values())).select(
        "doc_id", "licenses"
    )
    assert_same_rows(result_df, [(doc_id, [name]) for doc_id, name in enumerate(texts)])


def test_handles_ties_null_template_fields_and_empty_inputs(spark):
    docs_df = corpus.documents(spark, ["Free to use"])
    templates = [
        ("B", "free to use"),
        ("A", "Free, to use!"),
        ("C", None),
        (None, "free to use"),
    ]
    expected = [(0, "A", 1.0, "free to use", ["A"])]
    assert_same_rows(scan_licenses(docs_df, templates), expected)
    assert_same_rows(scan_licenses(docs_df, []), [(0, None, None, None, [])])
    assert scan_licenses(docs_df.limit(0), templates).collect() == []


def test_detects_all_sample_corpus_licenses_without_false_positives(spark, sample_dir):
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public",
        "MIT": "the MIT License",
    }
    expected = [
        (
            row["doc_id"],
            [name for name, marker in markers.items() if marker in row["text"]],
        )
        for row in read_table(sample_dir, "documents")
    ]
    assert_same_rows(
        document_licenses(spark, sample_dir).select("doc_id", "licenses"), expected
    )
