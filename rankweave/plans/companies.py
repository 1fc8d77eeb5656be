"""Company document jobs: parsed fetches, current-document upsert, funding-round tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.functions.csv import csv_line
from rankweave.operators.documents import (
    FLAT_COLUMNS,
    OFFICE_KEYS,
    first_office,
    flatten_funding,
    latest_successful,
    parse_documents,
)
from rankweave.operators.groups import group_by_shared_values
from rankweave.operators.latest import in_utc_date, latest_per_key
from rankweave.operators.ranking import prefix_sum
from rankweave.operators.series import with_previous
from rankweave.session import cut_lineage, job_dir
from rankweave.sources.delimited import COMMA, read_text_files, records, split_fields
from rankweave.sources.sinks import replace_table, write_lines
from rankweave.sources.tables import read_table

CURRENT_COLUMNS = [
    "url", "doc_id", "fetched_at", "parsed", "name", "homepage_url", "number_of_employees", "office_count", "round_count",
]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "company_docs")


def parse_company_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful fetch (rows stored twice once) parsed into typed top-level fields."""
    ok = _docs(spark, tables_dir).where(F.col("http_status") == 200).dropDuplicates(["doc_id"])
    p = parse_documents(ok.select("doc_id", "url", "fetched_at", "body"))
    return p.select(
        "doc_id", "url", "parsed", "name", "permalink", "profile_url", "homepage_url",
        "total_money_raised", "number_of_employees", "office_count", "round_count",
    )


def current_documents(batch: DataFrame) -> DataFrame:
    """Latest successful fetch per url in ``batch``, parsed to the current-record columns."""
    latest = latest_successful(batch, ["body"])
    return parse_documents(latest).select(*CURRENT_COLUMNS)


def upsert_current(spark: SparkSession, table_dir: str, batch: DataFrame, first: bool = False) -> DataFrame:
    """Upsert a batch of fetches into the one-row-per-url table at ``table_dir``.

    Only the batch's latest fetch per url is parsed; it replaces the stored row only
    when it is later (fetched_at, then doc_id), so an earlier fetch never wins and
    re-applying a batch changes nothing. The merged table is materialised before the
    rewrite, so the write never reads the files it replaces.
    """
    incoming = current_documents(batch)
    if first:
        merged = incoming
    else:
        existing = spark.read.parquet(table_dir).select(*CURRENT_COLUMNS)
        merged = latest_per_key(
            existing.unionByName(incoming), ["url"], ["fetched_at", "doc_id"],
            [c for c in CURRENT_COLUMNS if c not in ("url", "fetched_at", "doc_id")],
        )
    merged = cut_lineage(merged.select(*CURRENT_COLUMNS))
    return replace_table(merged, table_dir, order_by=["url"])


def company_docs_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per document url, built by upserting fetches in two arrivals.

    The fetches of the first half of the fetch period are upserted first, then all
    fetches (a replay that includes the first arrival again), which exercises both
    replacement by later fetches and idempotence.
    """
    docs = _docs(spark, tables_dir)
    table_dir = job_dir(spark, "company_docs_current", tables_dir, "table")
    bounds = docs.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds.lo is None:
        return upsert_current(spark, table_dir, docs, first=True)
    mid = bounds.lo + (bounds.hi - bounds.lo) / 2
    upsert_current(spark, table_dir, docs.where(F.col("fetched_at") <= F.lit(mid)), first=True)
    return upsert_current(spark, table_dir, docs)


def same_company_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the urls whose current documents describe one company, so that its funding counts once.

    Documents belong together when they share a homepage (without scheme, ``www.`` and
    closing slashes) or a name (in any case and spacing), directly or through others.
    """
    current = current_documents(_docs(spark, tables_dir)).where("parsed")
    trimmed = {c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")) for c in ("homepage_url", "name")}
    homepage = F.regexp_replace(F.regexp_replace(trimmed["homepage_url"], "^https?://", ""), r"^www\.", "")
    values = [F.nullif(F.regexp_replace(homepage, "/+$", ""), F.lit("")), F.nullif(F.regexp_replace(trimmed["name"], r"\s+", " "), F.lit(""))]
    keyed = cut_lineage(current.select("url", values[0].alias("homepage"), values[1].alias("name")))
    return group_by_shared_values(keyed, "url", [F.col("homepage"), F.col("name")], "company_url", "url_count")


def funding_rounds_of(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return flatten_funding(latest_successful(docs, ["body"]))


def funding_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's latest document flattened to one row per funding round."""
    return funding_rounds_of(_docs(spark, tables_dir))[0]


def company_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest documents and funding rounds that cannot be flattened, with a reason."""
    _, doc_rejects, round_rejects = funding_rounds_of(_docs(spark, tables_dir))
    return doc_rejects.unionByName(round_rejects)


def company_first_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, state and country of the first office, from each url's latest usable document.

    Usable: a successful fetch whose body is one JSON object with an ``offices``
    array; the latest such fetch per url (fetched_at, then doc_id) is used.
    """
    ok = _docs(spark, tables_dir).where(F.col("http_status") == 200)
    parsed = parse_documents(ok.select("doc_id", "url", "fetched_at", "body"))
    usable = parsed.where(F.col("parsed") & F.col("offices").isNotNull())
    offices = first_office(usable.select("url", "fetched_at", "doc_id", "offices"))
    return latest_per_key(offices, ["url"], ["fetched_at", "doc_id"], OFFICE_KEYS).select("url", *OFFICE_KEYS)


def _whole(c: str):
    return F.expr(f"try_cast({c} AS DECIMAL(38,0))")


def company_funding_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and currency: rounds, exact total raised, first and last funding year."""
    rounds = funding_rounds(spark, tables_dir)
    return rounds.groupBy("url", "raised_currency_code").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.sum(_whole("raised_amount")).cast("decimal(38,0)").alias("total_raised"),
        F.min(F.expr("try_cast(funded_year AS INT)")).alias("first_year"),
        F.max(F.expr("try_cast(funded_year AS INT)")).alias("last_year"),
    )


def funding_by_year_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding activity per funded year and currency across all companies."""
    rounds = funding_rounds(spark, tables_dir).withColumn("funded_year", F.expr("try_cast(funded_year AS INT)"))
    return rounds.groupBy("funded_year", "raised_currency_code").agg(
        F.count(F.lit(1)).alias("round_count"),
        F.count_distinct("url").alias("company_count"),
        F.sum(_whole("raised_amount")).cast("decimal(38,0)").alias("total_raised"),
    )


def round_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in a document's round count between its successive parsed fetches.

    The lag runs per (url, UTC day of fetch) slice with slice boundaries stitched,
    so one url fetched very often is not sorted in a single task.
    """
    ok = _docs(spark, tables_dir).where(F.col("http_status") == 200).dropDuplicates(["doc_id"])
    p = parse_documents(ok.select("doc_id", "url", "fetched_at", "body"))
    p = p.where(F.col("parsed") & F.col("round_count").isNotNull()).select(
        "url", "doc_id", "fetched_at", "round_count", F.struct("fetched_at", "doc_id").alias("_order")
    )
    x = with_previous(p, "url", "_order", "round_count", "prev_round_count", split=in_utc_date("fetched_at"))
    x = x.where(F.col("_has_prev"))
    return x.select(
        "url", "doc_id", "fetched_at", "round_count", "prev_round_count",
        (F.col("round_count") - F.col("prev_round_count")).alias("change"),
    )


PROFILE_COLUMNS = [
    "name", "permalink", "profile_url", "homepage_url", "total_money_raised", "number_of_employees", "office_count", "round_count",
]


def company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each company profile, from the fetch that first showed it.

    A version ends where a later fetch shows any profile field changed; values that come
    back make a new version. The comparison with the fetch before runs per (url, UTC day)
    slice and fetches are numbered by a distributed running total, so only a url's
    versions, never its fetches, meet in one task.
    """
    ok = _docs(spark, tables_dir).where(F.col("http_status") == 200).dropDuplicates(["doc_id"])
    parsed = parse_documents(ok.select("doc_id", "url", "fetched_at", "body")).where("parsed")
    fetches = prefix_sum(parsed.select("doc_id", "url", "fetched_at", *PROFILE_COLUMNS), [("fetched_at", False), ("doc_id", False)], "_n", by=["url"])
    x = fetches.withColumn("_profile", F.struct(*PROFILE_COLUMNS))
    x = with_previous(x, "url", "_n", "_profile", "_before", split=in_utc_date("fetched_at"))
    starts = x.where(~F.col("_has_prev") | ~F.col("_profile").eqNullSafe(F.col("_before")))
    last = fetches.groupBy("url").agg(F.max("_n").alias("_last"))
    versions = Window.partitionBy("url").orderBy("_n")
    return starts.join(last, "url").select(
        "url",
        F.row_number().over(versions).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(versions).alias("valid_to"),
        (F.coalesce(F.lead("_n").over(versions), F.col("_last") + 1) - F.col("_n")).alias("fetch_count"),
        *PROFILE_COLUMNS,
    )


def approx_distinct_companies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct document urls fetched successfully per UTC calendar month.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so a month's
    urls are never gathered in one place.
    """
    ok = _docs(spark, tables_dir).where(F.col("http_status") == 200)
    month = F.trunc(in_utc_date("fetched_at"), "month")
    return ok.groupBy(month.alias("month")).agg(F.approx_count_distinct("url", rsd=0.01).cast("long").alias("approx_urls"))


def funding_lines(rounds: DataFrame) -> DataFrame:
    """Funding rounds rendered as delimited lines: non-null fields quoted, nulls bare."""
    return rounds.select("url", "round_index", csv_line(FLAT_COLUMNS).alias("line"))


def funding_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each funding round as one delimited text line (no terminator)."""
    return funding_lines(funding_rounds(spark, tables_dir))


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write funding rounds as delimited files and read them back from those files.

    Each record carries url and round_index ahead of the twelve fields; quoted
    fields may hold line breaks, so the files are read back whole and split into
    records outside quotes. A null written bare reads back as ''.
    """
    rounds = funding_rounds(spark, tables_dir)
    path = job_dir(spark, "csv_round_trip", tables_dir, "lines")
    line = csv_line(["url", "round_index", *FLAT_COLUMNS])
    write_lines(rounds.select(line.alias("line")), "line", path)
    files = read_text_files(spark, path)
    recs = records(files, COMMA, keep=("path",))
    f = split_fields(F.col("record"), COMMA)
    names = ["url", "round_index", *FLAT_COLUMNS]
    parsed = recs.select(*[F.coalesce(F.get(f, i), F.lit("")).alias(n) for i, n in enumerate(names)])
    return parsed.withColumn("round_index", F.col("round_index").cast("int"))


__all__ = [
    "parse_company_docs", "company_docs_current", "funding_rounds", "company_doc_rejects", "company_first_office",
    "company_funding_totals", "funding_by_year_currency", "round_count_changes", "company_history", "same_company_groups",
    "approx_distinct_companies_by_month", "funding_csv_lines", "csv_round_trip", "funding_lines", "FLAT_COLUMNS",
]
