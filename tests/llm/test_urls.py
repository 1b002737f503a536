"""Test the URL filter against hand-computed cases, a SQL reference and brute-force rule matching."""

import random

from panelkit.llm import queries
from panelkit.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.llm.support import (
    assert_matches_statement,
    collect_sorted_by_id,
    with_conflicting_columns,
)


def collect_url_verdicts(spark, urls, rules=queries.URL_RULES, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [
        tuple(row)[2:]
        for row in collect_sorted_by_id(
            apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA), **options)
        )
    ]


def test_verdicts_match_hand_computed_cases(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?/": ("example.net", "", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.example.com/de/\n://b/": (
            "É.example.com",
            "/de/\n://b/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://net/" + "a" * 500_000: ("net", "/" + "a" * 500_000, "net/", "block"),
    }
    assert collect_url_verdicts(spark, cases) == list(cases.values())


def test_sample_page_verdicts_match_sql(spark, corpus_folder):
    assert_matches_statement(
        queries.url_verdicts(spark, corpus_folder),
        corpus_folder,
        "pages",
        "url_verdicts",
    )


def test_nested_rules_and_skewed_hosts_match_brute_force(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "é", "a!"], k=rng.randint(1, 4))
        )

    def random_path():
        return "/" + "".join(rng.choices("ab/", k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    requests = [
        ("b.a.a" if index % 3 == 0 else random_host(), random_path())
        for index in range(3000)
    ]

    def reference_verdict(url_host, url_path):
        matches = [
            (len(host + prefix), len(host), verdict, host + prefix)
            for host, prefix, verdict in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        return url_host, url_path, rule, verdict

    urls = [f"http://{host}{path}" for host, path in requests]
    assert collect_url_verdicts(spark, urls, rules, default="block") == [
        reference_verdict(*request) for request in requests
    ]


def test_rules_with_nulls_and_bare_hosts(spark):
    rules = [(None, "/", "block"), ("A.org", None, "block"), ("b.org", "/", None)]
    urls = ["http://user@a.org.:8080", "http://b.org/x", "http://c.org/"]
    assert [
        row[2:] for row in collect_url_verdicts(spark, urls, rules, bare_hosts=True)
    ] == [
        ("a.org", "block"),
        ("b.org/", "block"),
        (None, "allow"),
    ]


def test_duplicate_rows_conflicting_columns_and_empty_tables(spark):
    pages = spark.createDataFrame(
        [(None, "http://net/")] * 2, "page_id long, url string"
    )
    pages = with_conflicting_columns(
        pages, "key", "page", "range", "outcome", "host", "verdict"
    )
    rows = apply_url_rules(
        pages, spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    ).collect()
    assert (
        list(map(tuple, rows))
        == [(None, "http://net/", *["mine"] * 4, "net", "/", "net/", "block")] * 2
    )
    assert collect_url_verdicts(spark, []) == []
    assert collect_url_verdicts(spark, ["http://net/"], []) == [
        ("net", "/", None, "allow")
    ]
