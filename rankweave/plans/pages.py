"""Directory crawl over stored pages: listings, profile links, misses and reachability.

The crawl is re-aimed from live fetching to joins over tables of pages that were
already fetched: a listing item resolves to its profile page by an equi-join on
the url, and a profile's document link to the document the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.functions.csv import csv_line
from rankweave.functions.html import LISTING_TABLE, PROFILE_COLUMN, extract_items
from rankweave.operators.documents import FLAT_COLUMNS, flatten_funding, latest_successful
from rankweave.session import cut_lineage, job_dir
from rankweave.sources.sinks import replace_table, write_lines
from rankweave.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "directory_pages").where(F.col("http_status") == 200)


def listing_items(pages: DataFrame) -> DataFrame:
    """Items of each listing page's first ``col2_table_listing`` table that hold a link."""
    listing = pages.where(F.col("url").contains("/companies?") & F.col("html").contains("col2_table_listing"))
    items = extract_items(LISTING_TABLE, "li")(F.col("html"), F.col("url"))
    x = listing.select("page_id", F.posexplode(items).alias("item_index", "item"))
    return x.select(
        "page_id", F.col("item_index").cast("int"), F.col("item.text").alias("name"), F.col("item.href").alias("href")
    )


def document_links(items: DataFrame, pages: DataFrame, text_contains: str = "JSON") -> DataFrame:
    """For each listed item, the links in its profile page's ``col3`` whose text contains the marker.

    Each page is parsed once where it is read; only its short links are shuffled.
    """
    profiles = pages.where(F.col("html").contains("col3"))
    found = extract_items(PROFILE_COLUMN, "a")(F.col("html"), F.col("url"))
    matching = F.filter(found, lambda link: link["text"].contains(text_contains))
    links = profiles.select(F.col("url").alias("href"), F.posexplode(matching).alias("link_index", "link")).select(
        "href", F.col("link_index").cast("int"), F.col("link.href").alias("json_url")
    )
    return items.join(links, "href").select("page_id", "item_index", "link_index", "name", "href", "json_url")


def company_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names and profile links listed on stored directory listing pages."""
    return listing_items(_pages(spark, tables_dir))


def json_url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document links found on each listed company's stored profile page."""
    pages = _pages(spark, tables_dir)
    return document_links(listing_items(pages), pages)


def unresolved_profile_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed companies whose profile page was never stored or failed."""
    pages = _pages(spark, tables_dir)
    stored = pages.select(F.col("url").alias("href")).distinct()
    return listing_items(pages).join(stored, "href", "left_anti").select("page_id", "item_index", "name", "href")


def unresolved_json_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document links that match no successfully fetched document."""
    docs = read_table(spark, tables_dir, "company_docs").where(F.col("http_status") == 200)
    fetched = docs.select(F.col("url").alias("json_url")).distinct()
    links = json_url_list(spark, tables_dir)
    return links.join(fetched, "json_url", "left_anti").select("page_id", "item_index", "link_index", "name", "json_url")


def crawl_edges(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """(src, dst) for every link of a stored page that lands exactly on a node url."""
    links = extract_items(None, "a")(F.col("html"), F.col("url"))
    out = pages.select(F.col("url").alias("src"), F.explode(links).alias("link")).select(
        "src", F.col("link.href").alias("dst")
    )
    return out.join(nodes.select(F.col("url").alias("dst")), "dst").select("src", "dst").distinct()


def reachability(seeds: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Breadth-first search by repeated joins: least hop count of every reachable url.

    Each round joins only the newest frontier with the edge table and anti-joins the
    urls already reached; rounds stop when a frontier is empty, which must happen
    because every round adds new urls from a finite set. The driver loop runs once
    per hop of the graph's depth (``max_hops`` can stop it earlier). Every round writes
    only the urls that it adds.
    """
    frontier = cut_lineage(seeds.select("url").distinct().withColumn("hops", F.lit(0)))
    reached = frontier
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
        new = cut_lineage(step.join(reached, "url", "left_anti").withColumn("hops", F.lit(hop)))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new
    return reached


def crawl_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages and documents reached from the listing pages, with least link hops."""
    pages = _pages(spark, tables_dir)
    docs = read_table(spark, tables_dir, "company_docs")
    nodes = (
        pages.select("url", F.lit("page").alias("kind"))
        .unionByName(docs.select("url", F.lit("doc").alias("kind")))
        .groupBy("url")
        .agg(F.max("kind").alias("kind"))
    )
    nodes = cut_lineage(nodes)
    edges = cut_lineage(crawl_edges(pages, nodes))
    seeds = nodes.where((F.col("kind") == "page") & F.col("url").contains("/companies?"))
    reached = reachability(seeds, edges)
    return reached.join(nodes, "url").select("url", "kind", F.col("hops").cast("int"))


def funding_export(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Whole extraction job: listings -> profiles -> document links -> flat funding file.

    Writes under ``out_dir`` (replacing earlier runs): ``funding_csv`` (the 12 text
    columns as a headerless comma file, non-null fields quoted, nulls bare),
    ``rejects`` (rejected documents and skipped rounds with a reason),
    ``unresolved_profiles``, ``unresolved_documents`` and ``latest_documents`` (the reached
    documents that the rows come from). Returns the funding rows.
    """
    pages = _pages(spark, tables_dir)
    docs = read_table(spark, tables_dir, "company_docs")
    items = cut_lineage(listing_items(pages))
    links = cut_lineage(document_links(items, pages))
    doc_urls = docs.select("url").distinct()
    reached = links.select(F.col("json_url").alias("url")).distinct().join(doc_urls, "url", "left_semi")
    latest = latest_successful(docs.join(reached, "url", "left_semi"), ["body"])
    # Stored once, so that bodies are not sorted again for each of the outputs below.
    rounds, doc_rejects, round_rejects = flatten_funding(replace_table(latest, f"{out_dir}/latest_documents"))
    rounds = cut_lineage(rounds)
    write_lines(rounds.select(csv_line(FLAT_COLUMNS).alias("line")), "line", f"{out_dir}/funding_csv")
    replace_table(doc_rejects.unionByName(round_rejects), f"{out_dir}/rejects")
    stored = pages.select(F.col("url").alias("href")).distinct()
    replace_table(items.join(stored, "href", "left_anti"), f"{out_dir}/unresolved_profiles")
    fetched = docs.where(F.col("http_status") == 200).select(F.col("url").alias("json_url")).distinct()
    replace_table(links.join(fetched, "json_url", "left_anti"), f"{out_dir}/unresolved_documents")
    return rounds


def funding_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole extraction job into this session's workspace and return its rows."""
    return funding_export(spark, tables_dir, job_dir(spark, "funding_table_export", tables_dir))
