"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import pytest

from tests.building import collect_dicts
from tests.llm.corpus import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tickerloom.llm import urls

RULES = [
    ("test", "/", "allow"),
    ("Site.test", "/es/", "block"),
    ("site.test", "/en/1", "block"),
    ("site.test", "/en/1", "allow"),
    ("a.site.test", "/", "allow"),
    ("bare.example", "", "block"),
    (None, "/", "block"),
    ("test", None, "block"),
]
EXPECTED = {
    "http://WWW.Site.TEST/es/X?q=/en/1#f": (
        "www.site.test",
        "/es/X",
        "site.test/es/",
        "block",
    ),
    "https://a.site.test/es/": ("a.site.test", "/es/", "site.test/es/", "block"),
    "https://a.site.test/ES/": ("a.site.test", "/ES/", "a.site.test/", "allow"),
    "https://site.test/en/12": ("site.test", "/en/12", "site.test/en/1", "block"),
    "https://website.test/es/": ("website.test", "/es/", "test/", "allow"),
    "ftp://test/a://b": ("test", "/a://b", "test/", "allow"),
    "http://site.test?x=/es/": ("site.test", "", None, "allow"),
    "http://site.test:80/es/": ("site.test:80", "/es/", None, "allow"),
    "http://É.bare.example#/": ("É.bare.example", "", "bare.example", "block"),
    "http://latest/\n"
    + "x" * 100_000: ("latest", "/\n" + "x" * 100_000, None, "allow"),
    "site.test/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def rules(spark, rows):
    return table(spark, "host string, path string, verdict string", rows)


def train_model(spark, rows):
    return urls.train_url_model(table(spark, "url string, blocked boolean", rows))


def pages(spark, page_urls):
    return table(spark, "url string", [(url,) for url in page_urls])


@pytest.mark.parametrize("broadcast_bytes", [urls.MAX_BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(
    cluster_like, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = with_conflicting_columns(pages(cluster_like, [*EXPECTED, *EXPECTED]))
    classified = collect_dicts(
        urls.classify_urls(
            pages_df, rules(cluster_like, RULES * 2), train_model(cluster_like, [])
        )
    )
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in classified
    } == EXPECTED
    assert len(classified) == 2 * len(EXPECTED) and preserves_conflicting_columns(
        classified, "rule", "score"
    )


def test_model_classifies_unseen_urls_unless_a_rule_matches(spark):
    templates = {
        "http://casino{}.example/a": True,
        "http://news{}.example/a": False,
        "http://b{}.example/jackpot": True,
    }
    labeled_urls = [
        (template.format(n), blocked)
        for template, blocked in templates.items()
        for n in range(30)
    ]
    model = train_model(
        spark, [*labeled_urls, *labeled_urls, (None, True), ("http://x", None)]
    )
    expected = {
        "https://my-casino.example/": "block",
        "https://news.example/today": "allow",
        "https://c.example/big/jackpot": "block",
        "https://casino1.test/jackpot": "allow",
    }
    classified_df = urls.classify_urls(
        pages(spark, expected), rules(spark, RULES), model
    )
    assert {row.url: row.verdict for row in classified_df.collect()} == expected


def test_handles_empty_inputs(spark):
    model = train_model(spark, [])
    assert urls.classify_urls(pages(spark, []), rules(spark, RULES), model).count() == 0
    classified_df = urls.classify_urls(
        pages(spark, ["a://b/c"]), rules(spark, []), model
    )
    assert tuple(classified_df.first()) == ("a://b/c", "b", "/c", None, "allow", 0.5)
