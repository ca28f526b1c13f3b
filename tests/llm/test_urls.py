"""Tests for URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pytest

from meterhouse.llm.queries import URL_RULES, page_verdicts
from meterhouse.llm.statements import OWN_URL_RULE_SQL
from meterhouse.llm.urls import UrlRule, filter_urls, page_links
from tests.llm import support
from tests.llm.support import collect_sorted_by_id, make_df
from tests.support import collect_sorted_rows


def pages(spark, *rows):
    return make_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        support.SCHEMAS["pages"],
    )


def make_canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?y=/z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "x://É.org/fr/://net/": ("É.org", "/fr/://net/", "org/fr/", "allow"),
        "http://tied.test/": ("tied.test", "/", "tied.test/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        UrlRule("block", "tied.test", "/"),
        UrlRule("allow", "tied.test", "/"),
    ]
    input_df = support.with_conflicting_columns(
        pages(spark, *((url,) for url in expected)), "verdict"
    )
    rows = collect_sorted_by_id(filter_urls(input_df.union(input_df), rules))
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows[::2]] == list(
        expected.values()
    )
    assert rows[::2] == rows[1::2] and support.preserves_conflicting_columns(rows)


def test_link_resolution_matches_urljoin(spark):
    base_url = "https://site.test/a/b/page?q=1"
    links = [
        "http://other.test/x",
        "//other.test/y",
        "/top",
        "next",
        "./here/",
        "../up",
        "../../../far",
        "?p=2",
    ]
    links_df = page_links(
        pages(spark, *((base_url, make_canonical_link_html(link)) for link in links))
    )
    assert collect_sorted_rows(links_df) == sorted(
        (base_url, urljoin(base_url, link)) for link in links
    )


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    html = f"""<!-- {make_canonical_link_html("/commented")} --><script>write('{make_canonical_link_html("/scripted")}')</script>
        <link rel=stylesheet href=/style><LINK HREF='/one?a=1&amp;b=2'\nREL=Canonical>
        <meta content="0; URL='/two'" http-equiv="Refresh"><meta name="x" content="0;url=/no">{"<link " * 20_000}"""
    links_df = page_links(
        pages(spark, ("http://s.test/", html), ("http://s.test/empty", None))
    )
    assert collect_sorted_rows(links_df, "target") == [
        ("http://s.test/one?a=1&b=2",),
        ("http://s.test/two",),
    ]


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    chain = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)]
    chain.append(("http://hop.test/12", "http://bad.net/"))
    loop = [
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
    ]
    edge_cases = [
        (None, "http://bad.net/"),
        ("http://lone.test/", None),
        ("http://lone.test/", "http://lone.test/"),
    ]
    redirects_df = make_df(
        spark, [*chain, *chain, *loop, *edge_cases], "url STRING, target STRING"
    )
    cases = [
        ("http://HOP.test/0#part", None, "block", "net/"),
        (
            "http://mirror.test",
            make_canonical_link_html("http://hop.test/5"),
            "block",
            "net/",
        ),
        (
            "http://spam.net/1",
            make_canonical_link_html("http://origin.test/"),
            "block",
            None,
        ),
        ("http://origin.test/", None, "block", "net/"),
        (
            "http://example.net/en/ok",
            make_canonical_link_html("http://shared.test/"),
            "allow",
            None,
        ),
        (
            "http://spam.net/2",
            make_canonical_link_html("http://shared.test/"),
            "block",
            None,
        ),
        ("http://shared.test/", None, "allow", "example.net/en/"),
        ("http://loop.test/a", None, "allow", None),
        ("http://lone.test/", None, "allow", None),
        (None, make_canonical_link_html("http://bad.net/"), "allow", None),
        *(
            (
                f"http://fan.test/{n}",
                make_canonical_link_html("//bad.net/hub"),
                "block",
                "net/",
            )
            for n in range(300)
        ),
    ]
    rows = collect_sorted_by_id(
        filter_urls(
            pages(spark, *(case[:2] for case in cases)), URL_RULES, redirects_df
        )
    )
    assert [(row.verdict, row.alias_rule) for row in rows] == [
        case[2:] for case in cases
    ]


def test_url_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "net")


def test_sample_matches_reference_sql(spark, sample):
    verdicts_df = page_verdicts(spark, sample("sf0.01"))
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule"
    ) == support.query_duckdb(sample("sf0.01"), OWN_URL_RULE_SQL)
