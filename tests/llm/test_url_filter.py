"""Test URL filtering against brute-force rule matching. All hosts are fictional."""

import itertools
import random

import numpy as np
import pytest

from larder.llm.expected_sql import PAGE_URL_VERDICTS
from larder.llm.queries import URL_RULES, page_url_verdicts
from larder.llm.url_filter import drop_blocked, index_rules, apply_url_rules
from larder.llm.words import hash_strings
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import corpus

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


@pytest.mark.parametrize("digest_values", [2**63, 7])
def test_applies_longest_matching_rule_despite_hash_collisions(spark, digest_values):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("ab", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/é", "/y"]
    rule_keys = rng.sample(list(itertools.product(hosts, paths)), 30)
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rule_keys]
    url_parts = list(itertools.product([*hosts, "aa.b", "c"], [*paths, "/x/éz"]))
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        longest = max(
            matches, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None
        )
        outcome = (longest[0] + longest[1], longest[2]) if longest else (None, "allow")
        expected.append((page_id, host, path, *outcome))

    def digest(texts):
        return hash_strings(texts) % np.uint64(digest_values)

    index = index_rules(
        make_df(spark, RULES_SCHEMA, rules), rules_per_shard=8, digest=digest
    )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"https://{host}{path}?q=/x" for host, path in url_parts),
    )
    assert_same_rows(apply_url_rules(pages_df, index), expected)


def test_handles_edge_case_urls(spark, capsys):
    long_path = "/es/" + "a" * 1_000_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://WWW.É.Example.ORG/es/X#/y": (
            "www.É.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/": ("com", "/de/b://org/", "com/de/", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    }
    index = index_rules(make_df(spark, RULES_SCHEMA, URL_RULES))
    rows = [*enumerate(cases), (0, None), (None, "")]
    pages_df = corpus.with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    verdicts_df = apply_url_rules(pages_df, index)
    assert_same_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url in rows])
    assert "Exchange" not in corpus.get_physical_plan(verdicts_df, capsys)
    allowed_df = drop_blocked(pages_df, index)
    assert (allowed_df.columns, allowed_df.count()) == (pages_df.columns, len(rows) - 3)
    assert apply_url_rules(pages_df.limit(0), index).collect() == []


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        ("b.test", "x", "allow"),
    ]
    rules += [(None, "/", "block"), ("", "/", "block"), ("c.test", "/", None)]
    pages_df = make_df(
        spark, PAGES_SCHEMA, enumerate(f"x://{host}.test/x" for host in "abc")
    )
    verdicts_df = apply_url_rules(
        pages_df, index_rules(make_df(spark, RULES_SCHEMA, rules)), default="block"
    )
    expected = [(0, "a.test", "block"), (1, "b.test/x", "allow"), (2, None, "block")]
    assert_same_rows(verdicts_df.select("page_id", "rule", "verdict"), expected)
    assert (
        drop_blocked(pages_df, index_rules(make_df(spark, RULES_SCHEMA, []))).count()
        == 3
    )
    with pytest.raises(Exception, match="unknown verdict maybe"):
        index_rules(make_df(spark, RULES_SCHEMA, [("a.test", "/", "maybe")]))


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        page_url_verdicts(spark, sample_dir), PAGE_URL_VERDICTS, sample_dir
    )
