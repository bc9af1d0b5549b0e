"""Tests for token-indexed URL classification, checked against brute-force matching of every rule to every URL."""

import random
import re

from ringwatch.llm.urls import classify_urls, compile_pattern_rules, compile_site_rules
from ringwatch.runtime.literals import create_local_df
from tests.llm.corpora import (
    sort_rows,
    has_python_nodes,
    collect_sorted_tuples,
    with_extra_columns,
)

# All URLs in these tests are synthetic.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/en/1"),
    ("block", "example.net", None),
    (None, "com", "/"),
]


def pages(spark, rows):
    return with_extra_columns(
        create_local_df(spark, rows, "page_id long, url string"),
        "host",
        "token",
        "rule",
        "verdict",
    )


def create_rules_df(spark, sites=(), patterns=()):
    site_rules_df = compile_site_rules(
        create_local_df(spark, sites, "verdict string, host string, path string")
    )
    return site_rules_df.union(
        compile_pattern_rules(
            create_local_df(spark, patterns, "verdict string, pattern string")
        )
    )


def matches_pattern(pattern, url):
    regex = re.escape(pattern.removeprefix("||").removesuffix("|"))
    regex = regex.replace(r"\*", ".*").replace(r"\^", "(^|[^A-Za-z0-9]|$)")
    return re.search(
        r"^([^/?]*\.)?" * pattern.startswith("||")
        + regex
        + "$" * pattern.endswith("|"),
        url,
    )


def test_site_rules_handle_edge_case_urls(either):
    cases = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/en/1", "badexample.org", "/en/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "unknown"),
        ("http://example.org?/en/1", "example.org", "", None, "unknown"),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "unknown"),
        (
            "http://example.com/go.example.org/en/1",
            "example.com",
            "/go.example.org/en/1",
            None,
            "unknown",
        ),
        ("http://example.net#/", "example.net", "", "example.net", "block"),
        ("http://example.network/", "example.network", "/", None, "unknown"),
        ("x?to=ftp://É\n.org/a://b", "É\n.org", "/a://b", "org/", "allow"),
        ("://org/" + "a/" * 100_000, "org", "/" + "a/" * 100_000, "org/", "allow"),
        *[(url, "", "", None, "unknown") for url in ("example.org/en/1", "", None)],
    ]
    expected = [(page_id, *case) for page_id in (1, 1, None) for case in cases]
    classified_df = classify_urls(
        pages(either, [row[:2] for row in expected]),
        create_rules_df(either, SITE_RULES * 2),
        default="unknown",
    )
    assert collect_sorted_tuples(classified_df.drop("is_site")) == sort_rows(expected)
    assert not has_python_nodes(classified_df)


def test_pattern_rules_match_brute_force(either):
    rng = random.Random(0)
    tokens = ["ad", "ads", "bad", "x1", "shop"]

    def join_random_tokens(separators, count):
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(count)
        ) + rng.choice(tokens)

    urls = [
        f"{join_random_tokens('.-', 1)}.test/{join_random_tokens('/?=', 2)}"
        for _ in range(300)
    ]
    base_patterns = [
        rng.choice(["", "||", "^", "/"])
        + join_random_tokens(".-/*^?", rng.randint(1, 2))
        for _ in range(80)
    ]
    patterns = [
        (rng.choice(["allow", "block"]), pattern + rng.choice(["", "^", "|"]))
        for pattern in base_patterns
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (len(pattern), verdict, pattern)
            for verdict, pattern in patterns
            if matches_pattern(pattern, url)
        ]
        expected.append((page_id, *max(matches, default=(0, "allow", None))[1:]))
    pages_df = pages(either, enumerate(f"https://{url}" for url in urls))
    assert (
        collect_sorted_tuples(
            classify_urls(pages_df, create_rules_df(either, patterns=patterns)),
            "page_id",
            "verdict",
            "rule",
        )
        == expected
    )
    assert len({rule for *_, rule in expected}) > 20


def test_site_rule_overrides_longer_pattern_and_block_wins_ties(spark):
    patterns = [
        ("block", "^a-very-long-pattern^"),
        ("allow", "/tie^"),
        ("block", "/tie|"),
        ("block", None),
    ]
    pages_df = pages(
        spark, enumerate(["http://a-very-long-pattern.org/", "http://example.com/tie"])
    )
    assert collect_sorted_tuples(
        classify_urls(pages_df, create_rules_df(spark, SITE_RULES, patterns)),
        "page_id",
        "rule",
    ) == [(0, "org/"), (1, "/tie|")]


def test_empty_tables(spark):
    assert (
        classify_urls(pages(spark, []), create_rules_df(spark, SITE_RULES)).count() == 0
    )
    assert collect_sorted_tuples(
        classify_urls(
            pages(spark, [(1, "http://example.org/")]), create_rules_df(spark)
        ),
        "verdict",
    ) == [("allow",)]
