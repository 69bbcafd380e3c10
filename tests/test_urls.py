"""Tests for host and registered domain extraction, URL canonicalization and link resolution."""

from itertools import product

from pyspark.sql.functions import col

from crawlframe.functions.urls import (
    canonical_url,
    host_tld,
    registered_domain,
    resolve_links,
    url_host,
)
from tests import brute_force
from tests.odd_tables import SUFFIXES, URLS
from tests.support import evaluate_expression, create_df


def check(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_url_host(spark):
    cases = {
        "https://A.Example.COM:8080/x": "a.example.com",
        "HTTP://someone@else@a.example.com?to=b@c": "a.example.com",
        "https://a_b.example.com./a b|%%": "a_b.example.com.",
        "git+ssh://BÜCHER.example#x": "bücher.example",
        "//cdn.example.org/x": "cdn.example.org",
        "http://[::1]:80/": "::1",
    }
    urls_without_host = [
        "mailto:a@b.c",
        "http://[bad/",
        "http://bad]/",
        "http://:80/",
        "/x//y",
        " http://a.b/",
        "1x://a.b/",
        "",
        None,
    ]
    check(spark, url_host, cases | dict.fromkeys(urls_without_host, ""))


def test_host_tld(spark):
    cases = {
        "a.example.edu": "edu",
        "192.0.2.10": "10",
        "192.0.2.1": "",
        "a.edu.": "",
        "edu": "",
        "a.edu\n": "",
        "": "",
    }
    check(spark, host_tld, cases)


def test_registered_domain(spark):
    cases = {
        "www.a.example.edu": "a.example.edu",
        "x.y.school.example.edu.": "y.school.example.edu",
        "school.example.edu": "school.example.edu",
        "www.myschool.example.edu": "myschool.example.edu",
        "www.other.edu": "other.edu",
        "a.b.invalid": "b.invalid",
        "localhost": "localhost",
        "192.0.2.10.": "192.0.2.10",
        "::ffff:192.0.2.1": "::ffff:192.0.2.1",
        ".": ".",
    }
    check(spark, lambda host: registered_domain(host, SUFFIXES), cases)


def test_canonical_url(spark):
    cases = {
        "HTTP://Name@WWW.Example.EDU.:80": "http://Name@www.example.edu./",
        "https://a.edu:443?Q=/1#frag": "https://a.edu/?Q=/1",
        "https://a.edu:80//A/../b c%2f#x#y": "https://a.edu:80//A/../b c%2f",
        "http://[2001:DB8::1]:080/": "http://[2001:db8::1]:080/",
        "//a.edu/": None,
        "http:///x": None,
        "http://[a/": None,
    }
    check(spark, canonical_url, cases)
    canonical_urls = evaluate_expression(spark, canonical_url, URLS)
    assert evaluate_expression(spark, canonical_url, canonical_urls) == canonical_urls


def collect_resolved_links(spark, pages: list[tuple]) -> list:
    pages_df = create_df(spark, pages, "url string, hrefs array<string>")
    return [
        row[0]
        for row in pages_df.select(resolve_links(col("url"), col("hrefs"))).collect()
    ]


def test_resolve_links_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ";x": "http://a/b/c/;x",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/./x": "http://a/b/c/g#s/./x",
    }
    assert collect_resolved_links(spark, [("http://a/b/c/d;p?q", list(examples))]) == [
        list(examples.values())
    ]


def test_resolve_links_matches_brute_force(spark):
    paths = [
        "/".join(segments)
        for depth in (1, 2, 3, 4)
        for segments in product(["", ".", "..", "A", ".b"], repeat=depth)
    ]
    hrefs = [
        href
        for href in [
            *paths,
            *(path + "?x/../#y" for path in paths),
            "#",
            "//[::1]/..",
            *URLS,
        ]
        if href
    ]
    base_urls = [url for url in URLS if not (url or "").startswith("mailto")]
    assert collect_resolved_links(spark, [(base, hrefs) for base in base_urls]) == [
        brute_force.outlinks(base, hrefs) for base in base_urls
    ]
