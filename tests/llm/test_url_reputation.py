"""URL parts and rules against plain Python, and shrinkage of host reputations."""

import re

import pytest

from rankweave.llm import url_reputation

SCHEMA = "page_id long, url string, host string, share string"
URLS = [
    None, "", "no scheme", "http://", "HTTP://Www.Example.ORG/es/1?x=://y", "https://example.org/en/12#a", "https://example.org?q=/es/", "ftp://a.com/fr/", "http://notexample.org/es/",
    "http://com/de/x", "http://x.com/de", "http://ÄB.com/de/1", "http://b.net\n/p", "http://u@h.co.uk:80/p", "http://org/", "http://example.org/en/2", "x://y://z/fr/",
]


def plain(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in url_reputation.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], SCHEMA)
    got = {r["page_id"]: r for r in url_reputation.judge_urls(pages).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("a.bad.com", 1)] * 60 + [("b.bad.com", 1)] * 40 + [("a.good.com", 0)] * 80 + [("b.good.com", 0)] * 30
    rows += [("new.bad.com", 0), ("new.good.com", 1), ("none.bad.com", None), ("x.other.net", None), ("s1.co.uk", 1), ("s2.co.uk", 0)]
    share = {r["host"]: r["share"] for r in url_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert len(share) == len({h for h, _ in rows})
    assert share["a.bad.com"] > share["none.bad.com"] > share["new.bad.com"] > share["new.good.com"] > share["a.good.com"]
    assert share["s1.co.uk"] > share["s2.co.uk"]


@pytest.mark.parametrize("urls", [[], ["http://a.net/"]])
def test_no_outcomes(spark, urls):
    pages = spark.createDataFrame([(1, u, "x", "y") for u in urls], SCHEMA)
    assert [r["verdict"] for r in url_reputation.judge_urls(pages).collect()] == ["allow"] * len(urls)
