"""Test the URL filter's range join against a brute-force check of every rule on every URL."""

import random
import re

from helpers import get_data_dir
from odd_corpus import (
    assert_job_matches_sql,
    ascii_lower,
    sort_rows,
    collect_sorted_tuples,
)

from tillhouse.llm.queries import url_verdicts
from tillhouse.llm.url_filter import RULE_SCHEMA, filter_urls


def run_url_filter(spark, pages, rules, **options):
    pages = spark.createDataFrame(pages, "page_id bigint, url string")
    pages = pages.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS key", "4 AS stack")
    return collect_sorted_tuples(
        filter_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA), **options)
    )


def reference_url_filter(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{ascii_lower(host)}".endswith(f".{domain}")
        and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return page_id, ascii_lower(host), path, rule, verdict


def test_nested_rules_match_brute_force_reference(spread_spark):
    rng = random.Random(2)

    def make_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (make_host(3), make_path(3) or "/", rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [
        ("deep", "/" + "p" * n, ("allow", "block")[n % 2]) for n in range(130)
    ] + [("a.b", "", "block")]
    pages = [
        (
            n,
            f"http://{make_host(4).upper()}{make_path(4)}{rng.choice(['', '?q=/x', '#/x'])}",
        )
        for n in range(500)
    ]
    pages += [(n, f"https://{make_host(4)}{make_path(4)}") for n in range(500)] + [
        (7, "http://a.b/x")
    ] * 500
    pages += [(n, "ftp://w.deep/" + "p" * n) for n in (0, 59, 60, 61, 129, 100_000)]
    pages += [
        (None, url) for url in (None, "", "a.b/x", "://", "x://a.b", "x://a.b:80/x")
    ]
    pages += [(8, "x://a.b./x"), (9, "?u=x://a.b/x")]
    assert run_url_filter(spread_spark, pages, rules) == sort_rows(
        reference_url_filter(*page, rules) for page in pages
    )


def test_edge_case_rules_and_tie_breaking(spark):
    rules = [
        ("EXAMPLE.org", None, "allow"),
        (None, "/", "allow"),
        ("", "/", "allow"),
        ("net", "/", None),
    ]
    rules += [("tie.com", "/", "allow"), ("tie.com", "/", "block")]
    pages = [
        (1, "http://example.org"),
        (2, "http://example.net/"),
        (3, "http://tie.com/"),
        (4, "http://myexample.org"),
    ]
    verdicts = [row[3:] for row in run_url_filter(spark, pages, rules, default="block")]
    assert verdicts == [
        ("example.org", "allow"),
        (None, "block"),
        ("tie.com/", "block"),
        (None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], [("org", "/", "block")]) == []
    assert run_url_filter(spark, [(1, "http://example.org/a")], []) == [
        (1, "example.org", "/a", None, "allow")
    ]


def test_job_matches_reference_sql(spark):
    assert_job_matches_sql(spark, url_verdicts, get_data_dir("sf0.01"), "pages")
