"""Tests for URL filtering. All pages and URLs are synthetic."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from playmart.llm import queries, url_filter
from playmart.llm.url_filter import Rule, classify_pages
from playmart.operators.frames import create_local_df
from tests.comparing import to_multiset, to_tuples
from tests.llm.corpus import uses_python_udf, stored_rows, add_conflicting_columns

RULES = [Rule("block", "bad.test"), Rule("allow", "good.test")]


def pages(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/x?q=/#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\nhttp://b.org/": (
            "É.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_pages(
        pages(spark, [(None, url, None) for url in cases] * 2), queries.URL_RULES
    )
    assert not uses_python_udf(classified_df)
    assert to_multiset(classified_df) == to_multiset(
        [(None, *expected, None) for expected in cases.values()] * 2
    )


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(spark, no_broadcast):
    canonical_chain = [
        (n, f"http://hop{n}.test/", make_canonical_link(f"https://HOP{n + 1}.test#top"))
        for n in range(100, 112)
    ]
    rows = [
        (1, "http://a.test/x", make_canonical_link("http://bad.test/1")),
        (2, "http://a.test/d/y", "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='../x'\">"),
        (3, "http://bad.test/2", make_canonical_link("//b.test/?p=1&amp;q=2")),
        (4, "http://b.test/?p=1&q=2", "x" * 1_000_000),
        (
            5,
            "http://b.test/?p=2",
            f"<!-- {make_canonical_link('http://bad.test/')} --><script>'{make_canonical_link('//bad.test/')}'",
        ),
        (6, "http://bad.test/3", "<link href=http://good.test/ rel=canonical>"),
        (7, "http://c.test/", make_canonical_link("http://bad.test/3")),
        (8, None, make_canonical_link("http://bad.test/")),
        (
            9,
            "http://d.test/",
            '<link rel="stylesheet" href="http://bad.test/canonical.css">',
        ),
    ]
    redirect_rows = [("http://hop112.test", "//bad.test/4"), (None, None)]
    redirects_df = create_local_df(spark, redirect_rows, "url string, location string")
    classified_df = classify_pages(
        pages(spark, rows + canonical_chain), RULES, redirects_df
    ).select("page_id", "verdict", "inherited_from")
    inherited_verdicts = [
        (n, "block", "bad.test/") for n in (1, 2, 4, *range(100, 112))
    ]
    direct_verdicts = [
        (3, "block", None),
        (6, "block", None),
        *((n, "allow", None) for n in (5, 8, 9)),
    ]
    assert to_multiset(classified_df) == to_multiset(
        [*inherited_verdicts, *direct_verdicts, (7, "allow", "good.test/")]
    )


def test_relative_url_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h.test/i",
        "?y",
        "g?y#s",
        "#s",
        "",
        ".",
        "..",
        "../g",
        "../../../g",
    ]
    rows = [
        (base, reference)
        for base in ("http://a.test/b/c/d?q", "http://a.test/")
        for reference in references
    ]
    resolved_url = url_filter._normalize_url(
        url_filter.resolve(F.col("base"), F.col("reference"))
    )
    actual = to_tuples(
        create_local_df(spark, rows, "base string, reference string").select(
            resolved_url.alias("address")
        )
    )
    assert actual == [
        (urljoin(*row).removeprefix("http").partition("#")[0],) for row in rows
    ]


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_pages(pages(spark, []), RULES).collect() == []
    assert (
        classify_pages(pages(spark, [(1, "http://bad.test/", "")]), []).first().verdict
        == "allow"
    )


def test_url_verdicts_query_matches_python_reference(spark, small_dir):
    expected = []
    for page_id, url in stored_rows(small_dir, "pages", "page_id", "url"):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page_id, host, path, *longest_match, None))
    assert to_multiset(queries.url_verdicts(spark, small_dir)) == to_multiset(expected)
