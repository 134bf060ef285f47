"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from molharbor.llm import judge_urls, queries, url_rules
from tests.llm.support import (
    assert_matches_statement,
    make_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/es/" + "x" * 100_000

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.ORG/es/a?b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://É.com/de/a\nb://c.org/": ("É.com", "/de/a\nb://c.org/", "com/de/", "block"),
    f"://example.org{LONG_PATH}": (
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    "file:///de/": ("", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def rules(spark):
    return url_rules(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)


def test_known_urls_return_expected_verdicts(spark, rules):
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, url) for url in CASES] * 2, PAGE_SCHEMA), "place", "HOST"
    )
    result_df = judge_urls(pages_df, rules)
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict", "place")
    ) == to_multiset([(url, *expected, "mine") for url, expected in CASES.items()] * 2)


@pytest.mark.usefixtures("as_if_large")
def test_applies_nested_rules_across_partitions(spark, settings):
    rng = random.Random(0)

    def generate_location():
        host = ".".join(
            rng.choices(["a", "b", "a-b", "\U0010ffff"], k=rng.randint(1, 3))
        )
        return host, "/" + "".join(rng.choices("a/\U0010ffff", k=rng.randrange(4)))

    rules = [
        (*generate_location(), rng.choice(["allow", "block"])) for _ in range(150)
    ] + [("a", "", "allow")]
    locations = [generate_location() for _ in range(600)] + [
        (f"{n}.b", "/") for n in range(300)
    ]

    def find_longest_match(host, path):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "unknown")

    pages_df = make_df(
        spark,
        [(n, f"x://{host}{path}") for n, (host, path) in enumerate(locations)],
        PAGE_SCHEMA,
    )
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("b", "/a/a", None)]
    with settings({"spark.sql.shuffle.partitions": "13"}):
        result_df = judge_urls(
            pages_df,
            make_df(spark, rules + invalid_rules, RULE_SCHEMA),
            default="unknown",
        )
        actual = to_multiset(result_df.select("page_id", "rule", "verdict"))
    assert actual == to_multiset(
        (n, *find_longest_match(*location)) for n, location in enumerate(locations)
    )
    assert not re.search(
        "EvalPython|Arrow|Broadcast|SinglePartition", get_physical_plan(result_df)
    )


def test_bare_hosts_ignores_userinfo_port_and_trailing_dot(spark):
    urls = ["x://me:pw@a.org/", "x://a.org:8080", "x://a.org./", "x://a.org@b.org/"]
    pages_df = make_df(spark, list(enumerate(urls)), PAGE_SCHEMA)
    result_df = judge_urls(pages_df, url_rules(spark, block=["A.org"]), bare_hosts=True)
    assert [row.verdict for row in sorted(result_df.collect())] == ["block"] * 3 + [
        "allow"
    ]


def test_handles_empty_pages_or_rules(spark, rules):
    assert judge_urls(make_df(spark, [], PAGE_SCHEMA).limit(0), rules).collect() == []
    result_df = judge_urls(
        make_df(spark, [(1, "x://a/")], PAGE_SCHEMA), url_rules(spark), "block"
    )
    assert result_df.collect() == [(1, "x://a/", "a", "/", None, "block")]


def test_url_filter_matches_reference_sql(spark, corpus_dir):
    result_df = queries.url_filter(spark, corpus_dir)
    assert_matches_statement(result_df, corpus_dir, "pages", queries.URL_VERDICTS_SQL)
