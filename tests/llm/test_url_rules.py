"""URL rules against a direct comparison of every rule with every URL."""

import re

from clinmorph.llm.url_rules import CRAWL_RULES, judge_urls

RULE_SCHEMA = "verdict string, host string, path string"


def _expected(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group().translate({c: c + 32 for c in range(65, 91)})
        path = re.match(r"[^/?#]*([^?#]*)", rest).group(1)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else "allow"


URLS = [
    "https://m.example.org/es/1", "https://EXAMPLE.org/en/12?x=1", "http://example.org/en/2#top", "http://example.org",
    "http://notexample.org/es/1", "http://a.b.example.org/es/", "http://shop.com/fr/1", "http://shop.com/de/x?y",
    "http://shop.com/es/", "no scheme", None, "", "http://", "http:///path", "x://a://b/c", "http://org/", "http://é.org/a",
    "http://com/de/\n1", "http://..org/es/", "http://example.org./es/", "http://" + "a." * 3000 + "org/" + "p" * 5000,
]
MORE_RULES = CRAWL_RULES + [("block", "a.example.org", "/"), ("allow", "b.example.org", "/es/"), ("block", "org", "/e"),
                            ("allow", "example.org", "/es/1/2"), ("block", "shop.com", "")]


def test_matches_direct_comparison(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    for rules in (CRAWL_RULES, MORE_RULES):
        got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA), sweeps=3).collect()}
        assert got == {i: _expected(u, rules) for i, u, _ in rows}


def test_repeated_null_and_missing_rows(spark):
    rules = spark.createDataFrame(CRAWL_RULES + [("block", None, "/"), ("block", "org", "/")], RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://org/")] * 3 + [(None, None)] * 2, "page_id long, url string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert got == [(1, "org", "/", "org/", "block")] * 3 + [(None, "", "", None, "allow")] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default_verdict="block").collect()} == {"block"}
