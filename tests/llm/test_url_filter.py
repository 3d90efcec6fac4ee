"""Test URL rule matching and block propagation through redirects. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from strandloom.llm.queries import URL_RULES
from strandloom.llm.url_filter import judge_pages, create_rule_table
from strandloom.llm.urls import extract_alias_links, resolve_url
from tests.compare import assert_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def meta_refresh_html(url):
    return f"<META content='0; URL={url}' http-equiv=Refresh>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://a.example.com/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.WWW.Example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://net/es/\n://b", "net", "/es/\n://b", "net/es/", "block"),
        ("http://É.example.net:80/fr/", "É.example.net:80", "/fr/", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("file:///en/", "", "/en/", None, "allow"),
        (
            f"http://{'a.' * 30_000}net/fr/",
            f"{'a.' * 30_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")),
    ]
    rows = [(n or None, url, None) for n, (url, *_) in enumerate(cases)]
    conflicting_columns = {
        name: F.lit(1) for name in ("host", "path", "rule", "links", "row_id")
    }
    pages_df = spark.createDataFrame(rows * 2, PAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    rules = [*URL_RULES, ("block", "tie.test", "/"), ("allow", "TIE.test", "/")]
    result_df = judge_pages(pages_df, create_rule_table(spark, rules)).drop(
        "alias_group", "inherited_from"
    )
    assert_rows(result_df, [(n or None, *case[1:]) for n, case in enumerate(cases)] * 2)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    pages = [
        (1, "http://bad.test/x", "<p>", "block", None),
        (
            2,
            "http://mirror.test/a",
            canonical_link_html("https://www.bad.test/x/#top"),
            "block",
            "bad.test/",
        ),
        (
            3,
            "http://mirror.test/b/c",
            meta_refresh_html("../a?utm_source=feed"),
            "block",
            "bad.test/",
        ),
        (4, "https://www.mirror.test/a/", None, "block", "bad.test/"),
        (5, "http://good.test/", canonical_link_html("//mirror.test/a"), "allow", None),
        (6, "http://hop.test/0", None, "block", "bad.test/"),
        (
            7,
            "http://short.test/",
            meta_refresh_html("http://bad.test/never-crawled"),
            "block",
            "bad.test/",
        ),
        (8, "http://mirror.test/a?page=2", None, "allow", None),
        (9, "http://one.test/", canonical_link_html("http://two.test/"), "allow", None),
        (
            10,
            "http://two.test/",
            canonical_link_html("http://one.test/"),
            "allow",
            None,
        ),
        (11, None, canonical_link_html("http://bad.test/x"), "allow", None),
    ]
    hops = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)]
    redirects = [*hops, ("http://hop.test/12", "http://bad.test/x"), (None, None)]
    result_df = judge_pages(
        spark.createDataFrame([page[:3] for page in pages], PAGES_SCHEMA),
        create_rule_table(
            spark, [("block", "bad.test", "/"), ("allow", "good.test", "/")]
        ),
        spark.createDataFrame(redirects, "url STRING, target STRING"),
    )
    verdicts_df = result_df.select("page_id", "verdict", "inherited_from")
    assert_rows(verdicts_df, [(page[0], *page[3:]) for page in pages])


@pytest.mark.parametrize(
    ("html", "links"),
    [
        (
            "<LINK HREF=/a?x=1&amp;y=2 REL=Canonical>" + meta_refresh_html("b"),
            ["/a?x=1&y=2", "b"],
        ),
        (
            f"<!-- {canonical_link_html('a')} --><script>'{canonical_link_html('b')}'</script>",
            [],
        ),
        (
            '<link rel="stylesheet" href="a"><meta http-equiv="refresh" content="30">',
            [],
        ),
        ("<link " * 50_000 + "<!--" * 50_000, []),
    ],
    ids=["loose spelling", "comments and scripts", "other tags", "unclosed tags"],
)
def test_extracts_alias_links(spark, html, links):
    assert spark.range(1).select(extract_alias_links(F.lit(html))).first()[0] == links


def test_relative_url_resolution_matches_browsers(spark):
    expected_paths = {
        "c": "/a/c",
        "./c?x": "/a/c?x",
        "../../c": "/c",
        "/c/": "/c/",
        "?y": "/a/b?y",
    }
    links_df = spark.createDataFrame(
        [(link,) for link in expected_paths], "link STRING"
    )
    resolved_df = links_df.select(
        "link", resolve_url(F.col("link"), F.lit("https://h.test/a/b?q"))
    )
    assert_rows(
        resolved_df,
        [(link, f"https://h.test{path}") for link, path in expected_paths.items()],
    )


def test_empty_pages_and_rules(spark):
    assert_rows(
        judge_pages(
            spark.createDataFrame([], PAGES_SCHEMA), create_rule_table(spark, [])
        ),
        [],
    )
