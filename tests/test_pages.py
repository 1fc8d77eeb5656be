"""HTML listing and link extraction on made-up pages, and crawl properties on the tables."""

from __future__ import annotations

import tracemalloc

import pandas as pd
import pyarrow as pa

from rankweave.functions.html import LISTING_TABLE, PROFILE_COLUMN, extract_items, scan
from rankweave.plans import pages as P

# A made-up listing page: a commented-out copy of the table, a script holding "<li>",
# a sidebar table, nested markup, entities, a padded relative href, and a later
# second listing table that must be ignored.
LISTING = """<html><head><script>var x = "<li><a href='/bad'>Bad</a></li>";</script></head><body>
<table class="col1_table"><tr><td><ul><li><a href="/about">About</a></li></ul></td></tr></table>
<!-- <table class="col2_table_listing"><li><a href="/old">Old</a></li></table> -->
<table class="col2_table_listing"><tr><td><ul>
<li> <a href="https://x.example/company/a-1">Alpha &amp; Co</a> </li>
<li>No link here</li>
<li> <a href="  /company/b-2 ">  Beta   <b>Labs</b> </a> <span>new</span></li>
</ul></td></tr></table>
<table class="col2_table_listing"><tr><td><ul><li><a href="/ads">Sponsored</a></li></ul></td></tr></table>
</body></html>"""

PROFILE = """<html><body><div id="col1"><a href="/api">API JSON docs</a></div>
<div id="col3"><h2>Alpha</h2><div><a href="/company/a-1.js">View JSON</a></div>
<a href="/company/a-1.js?pretty=1">JSON (pretty)</a> | <a href="/company/a-1/edit">json feed</a></div>
<a href="/elsewhere.js">JSON outside</a></body></html>"""


def test_listing_items():
    items = scan(LISTING, "https://x.example/companies?c=a&page=1", LISTING_TABLE, "li")
    assert items == [
        {"text": "Alpha & Co", "href": "https://x.example/company/a-1"},
        {"text": "Beta Labs new", "href": "https://x.example/company/b-2"},
    ]


def test_profile_links():
    links = scan(PROFILE, "https://x.example/company/a-1", PROFILE_COLUMN, "a")
    json_links = [link["href"] for link in links if "JSON" in link["text"]]
    assert json_links == ["https://x.example/company/a-1.js", "https://x.example/company/a-1.js?pretty=1"]


def test_no_container_gives_nothing():
    assert scan("<html><body><ul><li><a href='/x'>x</a></li></ul></body></html>", None, LISTING_TABLE, "li") == []
    assert scan(None, None, LISTING_TABLE, "li") == []


def test_page_queries_on_tables(spark, sf001):
    listed = P.company_list(spark, sf001).toPandas()
    assert len(listed) > 0 and listed.href.str.startswith("https://").all()
    assert not listed.name.str.contains("Sponsored").any()
    assert (listed.name == listed.name.str.strip()).all()
    pages = pd.read_parquet(f"{sf001}/directory_pages.parquet")
    stored = set(pages[pages.http_status == 200].url)
    unresolved = P.unresolved_profile_links(spark, sf001).toPandas()
    assert set(unresolved.href) == set(listed.href) - stored
    links = P.json_url_list(spark, sf001).toPandas()
    assert set(links.href) <= set(listed.href) & stored


def test_crawl_hops(spark, sf001):
    reached = P.crawl_reachability(spark, sf001).toPandas()
    seeds = reached[reached.hops == 0]
    assert (seeds.kind == "page").all() and seeds.url.str.contains("/companies\\?").all()
    assert reached.url.is_unique
    docs = reached[reached.kind == "doc"]
    assert len(docs) > 0 and (docs.hops >= 1).all()
    links = P.json_url_list(spark, sf001).toPandas()
    all_docs = set(pd.read_parquet(f"{sf001}/company_docs.parquet").url)
    assert set(links.json_url) & all_docs <= set(docs.url)


def test_funding_export_subset(spark, sf001):
    from rankweave.plans import companies as C

    export = {tuple(r) for r in P.funding_table_export(spark, sf001).collect()}
    everything = {tuple(r) for r in C.funding_rounds(spark, sf001).collect()}
    assert export and export <= everything
    linked = {r.json_url for r in P.json_url_list(spark, sf001).collect()}
    assert {r[0] for r in export} <= linked


def _regex_listing(html: str, base: str):
    """Independent extraction by regular expressions, for pages without nested tables."""
    import html as htmlmod
    import re
    from urllib.parse import urljoin

    body = re.sub(r"<!--.*?-->", "", html, flags=re.S)
    body = re.sub(r"<script\b.*?</script>", "", body, flags=re.S | re.I)
    m = re.search(r'<table\s+class="col2_table_listing"\s*>(.*?)</table>', body, flags=re.S)
    if not m:
        return []
    out = []
    for li in re.findall(r"<li\b[^>]*>(.*?)</li>", m.group(1), flags=re.S):
        a = re.search(r'<a\b[^>]*?href="([^"]*)"', li)
        if not a:
            continue
        text = htmlmod.unescape(re.sub(r"<[^>]+>", "", li))
        text = re.sub(r"[ \t\n\r\f]+", " ", text).strip(" ")
        href = htmlmod.unescape(a.group(1)).strip(" \t\n\r\f")
        if not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", href):
            href = urljoin(base, href)
        out.append((text, href))
    return out


def test_company_list_matches_regex_extraction(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        tables = f"{data_root}/{dataset}"
        pages = pd.read_parquet(f"{tables}/directory_pages.parquet")
        listing = pages[(pages.http_status == 200) & pages.url.str.contains("/companies?", regex=False)]
        expected = sorted(
            (r.page_id, i, name, href)
            for r in listing.itertuples()
            for i, (name, href) in enumerate(_regex_listing(r.html, r.url))
        )
        got = sorted(tuple(r) for r in P.company_list(spark, tables).collect())
        assert got == expected


def _regex_json_links(html: str, base: str):
    """Independent extraction of 'JSON' links inside the first id="col3" element."""
    import html as htmlmod
    import re
    from urllib.parse import urljoin

    body = re.sub(r"<!--.*?-->", "", html, flags=re.S)
    body = re.sub(r"<script\b.*?</script>", "", body, flags=re.S | re.I)
    m = re.search(r'<div\s+id="col3"\s*>(.*?)</div>', body, flags=re.S)
    if not m:
        return []
    out = []
    for href, text in re.findall(r'<a\b[^>]*?href="([^"]*)"[^>]*>(.*?)</a>', m.group(1), flags=re.S):
        if "JSON" not in htmlmod.unescape(re.sub(r"<[^>]+>", "", text)):
            continue
        href = htmlmod.unescape(href).strip(" \t\n\r\f")
        if not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", href):
            href = urljoin(base, href)
        out.append(href)
    return out


def test_json_url_list_matches_regex_extraction(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        tables = f"{data_root}/{dataset}"
        pages = pd.read_parquet(f"{tables}/directory_pages.parquet")
        ok = pages[pages.http_status == 200]
        by_url = {r.url: r.html for r in ok.itertuples()}
        listing = ok[ok.url.str.contains("/companies?", regex=False)]
        expected = []
        for r in listing.itertuples():
            for i, (name, href) in enumerate(_regex_listing(r.html, r.url)):
                if href in by_url:
                    for j, url in enumerate(_regex_json_links(by_url[href], href)):
                        expected.append((r.page_id, i, j, name, href, url))
        got = sorted(tuple(r) for r in P.json_url_list(spark, tables).collect())
        assert got == sorted(expected)


def test_crawl_matches_python_bfs(spark, data_root):
    import html as htmlmod
    import re
    from collections import deque
    from urllib.parse import urljoin

    for dataset in ("sf0.01", "odd"):
        tables = f"{data_root}/{dataset}"
        pages = pd.read_parquet(f"{tables}/directory_pages.parquet")
        pages = pages[pages.http_status == 200]
        docs = pd.read_parquet(f"{tables}/company_docs.parquet")
        kind = {u: "doc" for u in docs.url}
        kind.update({u: "page" for u in pages.url})
        links = {}
        for r in pages.itertuples():
            body = re.sub(r"<!--.*?-->", "", r.html, flags=re.S)
            body = re.sub(r"<script\b.*?</script>", "", body, flags=re.S | re.I)
            out = links.setdefault(r.url, set())
            for href in re.findall(r'<a\b[^>]*?href="([^"]*)"', body):
                h = htmlmod.unescape(href).strip(" \t\n\r\f")
                if not re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*:", h):
                    h = urljoin(r.url, h)
                if h in kind:
                    out.add(h)
        hops = {u: 0 for u, k in kind.items() if k == "page" and "/companies?" in u}
        queue = deque(hops)
        while queue:
            u = queue.popleft()
            for v in links.get(u, ()) if kind[u] == "page" else ():
                if v not in hops:
                    hops[v] = hops[u] + 1
                    queue.append(v)
        expected = sorted((u, kind[u], h) for u, h in hops.items())
        got = sorted(tuple(r) for r in P.crawl_reachability(spark, tables).collect())
        assert got == expected


def test_funding_export_writes_its_outputs(spark, sf001, scratch):
    from rankweave.plans import companies as C

    rows = P.funding_export(spark, sf001, scratch)
    reached = {r.url for r in rows.select("url").distinct().collect()}
    expected = sorted(r.line for r in C.funding_csv_lines(spark, sf001).collect() if r.url in reached)
    written = sorted(r.value for r in spark.read.text(f"{scratch}/funding_csv").collect())
    assert written == expected
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert all(r.reason in ("not_json", "missing_key", "bad_round") for r in rejects)
    unresolved = {r.href for r in spark.read.parquet(f"{scratch}/unresolved_profiles").collect()}
    assert unresolved == {r.href for r in P.unresolved_profile_links(spark, sf001).collect()}
    docs = {r.json_url for r in spark.read.parquet(f"{scratch}/unresolved_documents").collect()}
    assert docs == {r.json_url for r in P.unresolved_json_links(spark, sf001).collect()}


def test_nested_list_items_keep_their_whole_text():
    """A made-up listing whose items hold lists of their own, one of them never closed."""
    page = """<table class="col2_table_listing"><td><ul>
    <li>Group <a href="/g">G</a><ul><li><a href="/1">One</a><li>Two</li></ul> after</li>
    <li>Plain<ol><li><a href="/3">Three</a></li></ol>
    <li><a href="/4">Four</a></ul></td></table>"""
    items = scan(page, None, LISTING_TABLE, "li")
    assert [(i["text"], i["href"]) for i in items] == [
        ("Group GOneTwo after", "/g"), ("One", "/1"), ("PlainThree", "/3"), ("Three", "/3"), ("Four", "/4"),
    ]


def test_pages_are_not_shuffled_for_their_links(spark, sf001):
    plan = P.json_url_list(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffled and "html" not in "".join(shuffled)
    below = plan.split("Exchange")[1:]
    assert all("html" not in part.splitlines()[1] for part in below)


def test_items_of_many_pages_take_little_memory():
    """Only some of a batch's pages are Python objects at a time."""
    page = "<html>" + "".join(f'<a href="/made-up/{i}">made up {i}</a>' for i in range(50)) + "</html>"
    html, base = pa.array([page] * 2000), pa.array(["https://a.example/"] * 2000)
    tracemalloc.start()
    try:
        found = extract_items(None, "a").func(html, base)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 2000 and found[1999][49].as_py() == {"text": "made up 49", "href": "https://a.example/made-up/49"}
    assert peak < 8 << 20


def test_funding_export_stores_the_latest_documents_once(spark, sf001, scratch):
    rows = P.funding_export(spark, sf001, scratch)
    latest = spark.read.parquet(f"{scratch}/latest_documents")
    assert latest.count() == latest.select("url").distinct().count() > 0
    assert rows.join(latest, "url", "left_anti").isEmpty()
