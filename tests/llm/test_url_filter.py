"""URL rules against regular expressions, on addresses made up for the tests."""

import itertools
import re

from tabflow.llm import url_filter
from tabflow.llm.url_filter import Rule, WildcardAutomaton

URLS = [
    "https://www.example.com/en/1", "http://blog.example.com/en/2?x=1", "http://example.com/en", "https://telecom/en/",
    "http://Com/", "http://a.net/es/9#top", "http://a.net/FR/9", "http://net/fr/", "http://a.org/://b.com/", "http://a.org?u=http://b.com/",
    "http://ads-track.example.org/en/7", "https://www.CHEAP-pills.example.org/x", "http://shop.example.org/a/login", "http://é.net/es/ü",
    "no address", "", None, "://", "http://", "http:///en/", "http://x.example.com\n/en/", "http://a.org/" + "long/" * 3000 + "login", "http://a.org/#com/",
]


def as_regex(glob):
    return re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob), re.S)


def test_automaton_equals_regular_expressions():
    texts = ["".join(t) for n in range(6) for t in itertools.product("ab#", repeat=n)] + ["a" * 200, "aé" * 70 + "b"]
    globs = ["a", "*a", "a*", "*ab*", "a*b", "?b", "*?", "a?*b*", "**a**b", "aab", "#*#", "*" + "a" * 70, "é?*b", "a" * 64 + "*", "*aé" + "?" * 60 + "*b"]
    found = WildcardAutomaton(globs).matches(texts)
    for t, row in zip(texts, found):
        assert row.tolist() == [bool(as_regex(g).fullmatch(t)) for g in globs], t


def test_longest_site_rule_then_wildcards(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:2])], "page_id int, url string, verdict string")
    rows = {r.page_id: r for r in url_filter.filter_urls(df).collect()}
    assert len(rows) == len(URLS) + 2 and rows[0][1:] == rows[len(URLS)][1:]
    for i, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = []
        for rule in url_filter.SITE_RULES:
            site, _, start = rule.pattern.partition("/")
            if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}"):
                fits.append(rule)
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        r = rows[i]
        assert (r.host, r.path, r.rule) == (host, path, best and best.pattern), url
        if best:
            assert r.verdict == best.verdict and r.wildcard is None
        else:
            known = any(as_regex(url_filter.glob_of(w.pattern)).fullmatch(f".{host}#{path}") for w in url_filter.WILDCARD_RULES)
            assert r.verdict == ("block" if known else "allow")
    assert [rows[i].verdict for i in (10, 12, 14, 21)] == ["block", "block", "allow", "block"]


def test_rules_of_ones_own_and_an_empty_table(spark):
    df = spark.createDataFrame([("http://b.org/x",), ("http://a.org/x",)], "url string")
    out = url_filter.filter_urls(df, site_rules=[Rule("?.org/", "block"), Rule("a.org/x", "allow")], wildcard_rules=[])
    assert [r.verdict for r in out.orderBy("url").collect()] == ["allow", "block"]
    assert url_filter.filter_urls(df.limit(0)).collect() == []
