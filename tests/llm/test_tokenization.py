"""Test the BPE automaton against naive merging and the operator against the tokenizers library."""

import hashlib
import itertools
import json
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from larder.llm.bpe_automaton import TokenAutomaton
from larder.llm.queries import TOKENIZER_FILE, document_token_digests
from larder.llm.tokenization import BpeTokenizer, tokenize
from tests.builders import make_df, read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's THEY'LL don't ''s 'tis",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w> x</w>",
    "e\u0301 \u0301a İstanbul ΟΔΟΣ ẞ ǅ ½ ²3 ١٢ 漢字かな 👩‍👩‍👧 \U0001fae8",
    "a\u00a0b\u2003c\x1cd\x85e\u200bf\x00g\x0bh\r\n\ufeff",
    "a" * 20_001,
    "!?" * 3000 + " " + "ab" * 3000,
]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe_on_all_short_words(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = [
        "".join(word) for n in range(10) for word in itertools.product("ab", repeat=n)
    ]
    ids, offsets = automaton.encode(words)
    for word, (start, end) in zip(words, itertools.pairwise(offsets), strict=True):
        assert [tokens[token_id] for token_id in ids[start:end]] == reference_bpe_merge(
            word, merges
        )


def test_rejects_out_of_order_merges_and_unencodable_words():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton(vocabulary, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="cannot spell"):
        TokenAutomaton(vocabulary, [("a", "a"), ("aa", "a")]).encode(["aa", "aab"])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_case_and_random_texts(spark, name):
    rng, reference = random.Random(1), library(name)
    ranges = [(32, 127), (32, 33), (128, 0x800), (0x800, 0xD800), (0x10000, 0x20000)]
    range_samples = (rng.choices(ranges, [8, 2, 4, 2, 1], k=60) for _ in range(400))
    texts = EDGE_CASE_TEXTS + [
        "".join(chr(rng.randrange(*r)) for r in sample) for sample in range_samples
    ]
    texts.append(
        " ".join(token.removesuffix("</w>") for token in sorted(reference.get_vocab()))
    )
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        )

    tokenizer = BpeTokenizer.named(spark, name)
    docs_df = corpus.with_clashing_columns(
        make_df(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    assert_same_rows(tokenize(docs_df, tokenizer), expected)
    assert tokenize(docs_df.limit(0), tokenizer).collect() == []

    invalid_ids_df = make_df(
        spark, "ids array<int>", [(None,), ([64, None, 10**6, -1, 65],)]
    )
    decoded = [("",), (reference.decode([64, 65]),)]
    assert_same_rows(invalid_ids_df.select(tokenizer.decode("ids")), decoded)


def test_rejects_tokenizer_file_with_unsupported_options(spark, tmp_path):
    definition = json.loads(library(TOKENIZER_FILE).to_str())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer.named(spark, "random.json", str(tmp_path))


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    reference, expected = library(TOKENIZER_FILE), []
    for row in read_table(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = map(hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), decoded))
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert_same_rows(document_token_digests(spark, sample_dir), expected)
