"""Test URL parsing, rule matching and the template tree. All hosts are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlens.llm import queries
from loanlens.llm.url_templates import classify_urls, contains_spam_words
from tests.folders import read_rows

PAGES_SCHEMA = "page_id long, url string, bad boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net",
    "http://net/?",
    "http://internet/",
    "http://example.net:80/",
    "http://É.example.com/de/\nnext",
    "http://a.org#/fr/",
    "http://a.org/fr/?to=http://b.net/",
    "http://a.com/" + "deep/" * 20_000 + "f" * 50_000,
]


def split_url(url: str | None) -> tuple[str, str, str | None]:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule.host + rule.path
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return host, path, max(matching_rules, key=len, default=None)


@pytest.fixture(scope="module")
def judged(cluttered):
    labelled = [
        (f"a.com/{section}/{n}.html", n == 0)
        for section in ("news", "blog")
        for n in range(20)
    ]
    labelled += [(f"a.com/go/{n}/out", n > 1) for n in range(20)]
    labelled += [(f"a.com/user/{name * 3}/links", True) for name in "ghijklmn"]
    labelled += [(f"a.com/user/{name * 3}/about", False) for name in "ghijklmn"]
    labelled += [
        (f"b.com/{x}/{y}/{n}", x == y) for x in "pq" for y in "pq" for n in range(10)
    ]
    labelled += [
        (f"c.com/file/{n}f0e4c2f-7a1b-4c3d-9e8f-0123456789ab", True) for n in range(8)
    ]
    labelled += [
        (f"e.com/{section}/{n}", section == "promo")
        for section in ("news", "blog", "promo")
        for n in range(30)
    ]
    labelled += [("a.com/go/999/out", None), ("c.com/new", None), ("d.com/once", True)]
    pages_df = cluttered(
        [
            (page_id, f"https://{url}", is_bad)
            for page_id, (url, is_bad) in enumerate(labelled)
        ],
        PAGES_SCHEMA,
    )
    return {
        row.host + row.path: row
        for row in classify_urls(pages_df, F.col("bad")).collect()
    }


@pytest.mark.parametrize(
    ("url", "template", "verdict"),
    [
        ("a.com/news/0.html", "/*/{n}.html", "allow"),
        ("a.com/go/0/out", "/go/{n}/out", "block"),
        ("a.com/go/999/out", "/go/{n}/out", "block"),
        ("a.com/user/ggg/links", "/user/*/links", "block"),
        ("a.com/user/ggg/about", "/user/*/about", "allow"),
        ("b.com/p/p/1", "/p/p/{n}", "block"),
        ("b.com/q/p/1", "/q/p/{n}", "allow"),
        ("c.com/file/1f0e4c2f-7a1b-4c3d-9e8f-0123456789ab", "/file/{id}", "block"),
        ("c.com/new", "/*", "block"),
        ("e.com/news/1", "/*/{n}", "allow"),
        ("e.com/promo/1", "/promo/{n}", "block"),
    ],
)
def test_assigns_template_and_verdict(judged, url, template, verdict):
    assert (judged[url].template, judged[url].verdict) == (template, verdict)


def test_purity_is_smoothed_with_host_and_corpus_priors(judged):
    host_prior = (1 + 5 * 87 / 215) / (1 + 5)
    assert judged["d.com/once"].purity == pytest.approx((1 + 5 * host_prior) / (1 + 5))
    assert judged["d.com/once"].verdict == "allow"


def test_rules_apply_to_unlabelled_edge_case_urls(cluttered):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (4, EDGE_CASE_URLS[4]),
        (None, EDGE_CASE_URLS[5]),
    ]
    actual = classify_urls(
        cluttered(rows, PAGES_SCHEMA), F.col("bad"), queries.URL_RULES, max_depth=2
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (page_id, *split_url(url)) for page_id, url in rows
    )
    assert all(
        (row.verdict == "block") == (row.rule in ("net/", "example.com/de/"))
        for row in actual
    )


def test_empty_input_returns_no_rows(cluttered):
    assert classify_urls(cluttered([], PAGES_SCHEMA), F.col("bad")).collect() == []


def test_spam_detection_matches_only_visible_whole_words(frame):
    pages_df = frame(
        [("<p>Best CASINO!</p>",), ('<div class="ads">roads</div>',), (None,)],
        "html string",
    )
    assert [row[0] for row in pages_df.select(contains_spam_words()).collect()] == [
        True,
        False,
        None,
    ]


def test_url_verdicts_on_crawl_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.url_verdicts(spark, data_dir).collect()
    expected = {
        row["page_id"]: split_url(row["url"]) for row in read_rows(data_dir, "pages")
    }
    assert {row.page_id: row[1:4] for row in rows} == expected
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        spam_match = re.search("casino|bets|pills|spam|ads|adult", row.host)
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if spam_match else "allow"
        )
