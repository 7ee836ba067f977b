"""URL verdicts against plain string handling and a search through made-up links."""

from __future__ import annotations

import re

from parlor.llm import urls

SCHEMA = "page_id bigint, url string, html string, resource string, own int"


def plain(url):
    after = (url or "").partition("://")[2]
    host = re.split("[/?#]", after)[0]
    path = re.split("[?#]", after[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_match_plain_handling(spark, tables):
    odd = [None, "", "no scheme/de/", "http://", "HTTP://A.ORG", "x://É.Org/EN?a://b/c", "http://a.example.org/en/12#x", "http://com/de/",
           "http://xcom/de/", "a\nb://w.com/fr/\n?", "http://example.org/es/" + "y" * 30_000]
    found = urls.page_verdicts(spark, tables).collect()
    texts = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = [(i, u, None, "x", 1) for i, u in enumerate(odd)]
    for source, result in ((texts, found), (dict(enumerate(odd)), urls.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect())):
        assert len(result) >= len(source)
        for r in result:
            host, path, rule = plain(source[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
            assert r.verdict == (rule.verdict if rule else "allow")


def test_decisions_reach_aliases(spark):
    canonical = '<LINK href="%s" data-x=1 rel=canonical>'
    refresh = "<meta http-equiv='refresh' content='0; URL=%s'>"
    rows = [
        (1, "http://a.net/1", canonical % "https://b.net/2/"),
        (2, "http://b.net/2", refresh % "//w.com/de/x?a=1&amp;b=2"),  # its target is blocked by a rule
        (3, "http://w.com/de/x?a=1&b=2", None),
        (4, "http://c.net/4", canonical % "/5"),
        (5, "http://c.net/5", canonical % "http://w.com/de/y"),
        (6, "http://w.com/de/y#top", canonical % "http://x.org/"),  # blocked itself, and tied to an allowed page
        (7, "http://x.org/", ""),
        (8, "http://d.net/8", canonical % "relative"),
        (8, "http://d.net/8", canonical % "relative"),
    ]
    result = urls.judge_urls(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    assert result.columns == ["page_id", "url", "html", "resource", "own", "host", "path", "rule", "verdict"]
    found = sorted((r.page_id, r.verdict) for r in result.collect())
    assert found == [(1, "block"), (2, "block"), (3, "block"), (4, "allow"), (5, "allow"), (6, "block"), (7, "allow"), (8, "allow"), (8, "allow")]


def test_rules_hold_for_targets_that_are_no_pages(spark):
    link = '<link rel=canonical href="%s">'
    rows = [
        (1, "http://a.net/1", link % "http://w.com/de/x", "block"),
        (2, "http://example.org/es/2", link % "http://x.org/", "block"),  # its own rule comes first
        (3, "http://b.net/3", link % "http://w.com/de/z", "allow"),  # tied to an allowed target by the next page
        (4, "http://b.net/4", link % "http://w.com/de/z" + "<meta http-equiv=refresh content='0;url=http://x.org/4'>", "allow"),
        (5, "http://w.com/it/a/5", link % "../../de/./5?a=http://x.org/", "block"),
        (6, "http://w.com/6", link % "de/6", "block"),
        (7, "http://w.com", link % "de/7", "block"),
        (8, "http://w.com/de", link % "de/", "block"),  # the same resource but for the slash
        (9, "http://c.net/9", '<base href="//w.com/de/">' + link % "9", "block"),
        (10, "http://c.net/10", link % "mailto:someone@w.com/de/", "allow"),
        (11, "http://c.net/11", link % "#w.com/de/", "allow"),
        (12, "http://w.com/it/12", link % "../de/12/..", "block"),
    ]
    found = urls.judge_urls(spark.createDataFrame([(*r[:3], "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(r[0], r[3]) for r in rows]


def test_no_rows(spark):
    assert urls.judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
