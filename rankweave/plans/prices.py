"""Quote-feed jobs: clean load with quarantine, in-place upsert, key audits, export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.functions.formats import format_columns
from rankweave.operators.latest import latest_per_key, utc_midnight_micros
from rankweave.operators.series import with_previous
from rankweave.plans.ranking import KEY, clean_prices
from rankweave.session import cut_lineage, job_dir
from rankweave.sources.sinks import replace_table, write_quoted_csv
from rankweave.sources.tables import EOD_PRICES, read_table

PRICE_COLUMNS = [KEY, "eod_date", "close", "adj_close", "volume", "loaded_at"]
MICROS_PER_DAY = 86_400_000_000
# Split point of the upsert example: rows loaded before it form the initial table.
UPSERT_SPLIT = dt.date(2012, 7, 1)


def reject_reason() -> Column:
    """Why a latest row is unusable; null when both prices are present and above zero."""
    return (
        F.when(F.col("close").isNull(), F.lit("close_null"))
        .when(F.col("adj_close").isNull(), F.lit("adj_close_null"))
        .when(F.col("close") <= 0, F.lit("close_not_positive"))
        .when(F.col("adj_close") <= 0, F.lit("adj_close_not_positive"))
    )


def load_clean_prices(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Load a raw quote feed into a table at ``out_dir``, clean and quarantined rows apart.

    The table is partitioned by ``status`` (``clean`` or ``quarantine``) and ``year``, so
    one pass writes both parts and readers of one never open the other; quarantined rows
    carry a ``reason``. The latest-loaded row of each (ticker, date) decides: if it is
    unusable the key has no clean row, and an older version is never used instead. A
    rerun replaces the table. Returns the clean rows.
    """
    latest = clean_prices(spark.read.schema(EOD_PRICES).parquet(source)).withColumn("reason", reject_reason())
    tagged = latest.withColumns(
        {"status": F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"), "year": F.year("eod_date")}
    )
    table = replace_table(tagged, out_dir, partition_by=["status", "year"], sort_by=[KEY, "eod_date"])
    return table.where(F.col("status") == "clean").select(*PRICE_COLUMNS)


def eod_price_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean daily price table, one row per ticker and date, unusable quotes quarantined."""
    source = f"{tables_dir.rstrip('/')}/eod_prices.parquet"
    return load_clean_prices(spark, source, job_dir(spark, "eod_price_load", tables_dir))


def merge_latest(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the month-partitioned price table at ``table_dir``, in place.

    Only the months the batch touches are read and rewritten (dynamic partition
    overwrite); their dates, one per month, pass through the driver so that the scan
    can skip all other partitions.
    Each key keeps the row with the latest ``loaded_at`` among table and batch, so
    an older row never replaces a newer one and applying a batch twice changes
    nothing. The merged months are materialised before the overwrite, so the write
    never reads the files it replaces.
    """
    batch = batch.withColumn("eod_month", F.trunc("eod_date", "month"))
    current = spark.read.schema(f"{EOD_PRICES}, eod_month DATE").parquet(table_dir)
    months = [r[0] for r in batch.select("eod_month").distinct().collect()]
    touched = current.where(F.col("eod_month").isin(months))
    merged = latest_per_key(
        touched.select(*PRICE_COLUMNS, "eod_month").unionByName(batch.select(*PRICE_COLUMNS, "eod_month")),
        [KEY, "eod_date"],
        ["loaded_at"],
        ["close", "adj_close", "volume", "eod_month"],
    )
    merged = cut_lineage(merged)
    (
        merged.repartitionByRange("eod_month", KEY, "eod_date")
        .sortWithinPartitions("eod_month", KEY, "eod_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("eod_month")
        .parquet(table_dir)
    )
    return spark.read.schema(f"{EOD_PRICES}, eod_month DATE").parquet(table_dir).select(*PRICE_COLUMNS)


def eod_price_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table from quotes loaded before the split, then merge the rest in place."""
    raw = read_table(spark, tables_dir, "eod_prices")
    split = F.unix_micros(F.col("loaded_at")) < F.lit(utc_midnight_micros_literal(UPSERT_SPLIT))
    table_dir = job_dir(spark, "eod_price_upsert", tables_dir, "prices")
    initial = clean_prices(raw.where(split)).withColumn("eod_month", F.trunc("eod_date", "month"))
    replace_table(initial, table_dir, partition_by=["eod_month"], sort_by=[KEY, "eod_date"])
    return merge_latest(spark, table_dir, raw.where(~split))


def utc_midnight_micros_literal(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY


def duplicate_price_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ticker, date) keys held by more than one raw quote, with their version span."""
    raw = read_table(spark, tables_dir, "eod_prices")
    agg = raw.groupBy(KEY, "eod_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("loaded_at").alias("version_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return agg.where(F.col("row_count") > 1)


def late_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quotes loaded at or after midnight UTC two days past their date.

    ``is_correction`` marks quotes with an earlier-loaded version of the same key.
    """
    raw = read_table(spark, tables_dir, "eod_prices")
    distinct = raw.select(KEY, "eod_date", "loaded_at").distinct()
    # First arrival per key by a partial aggregate joined back on the key, rather
    # than a window, so a key with very many versions is split by skew handling.
    first = distinct.groupBy(KEY, "eod_date").agg(F.min("loaded_at").alias("_first"))
    delay = F.floor((F.unix_micros("loaded_at") - utc_midnight_micros("eod_date")) / F.lit(MICROS_PER_DAY))
    late = distinct.where(F.unix_micros("loaded_at") >= utc_midnight_micros(F.date_add("eod_date", 2)))
    return late.join(first, [KEY, "eod_date"]).select(
        KEY,
        "eod_date",
        "loaded_at",
        delay.cast("int").alias("delay_days"),
        (F.col("_first") < F.col("loaded_at")).alias("is_correction"),
    )


def formatted_prices(clean: DataFrame) -> DataFrame:
    """Clean prices as export text (see ``functions.formats``)."""
    return format_columns(clean.select(*PRICE_COLUMNS))


def export_prices_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export clean prices as a quoted delimited file with a header; returns the text rows."""
    text = formatted_prices(clean_prices(read_table(spark, tables_dir, "eod_prices")))
    text = cut_lineage(text)
    write_quoted_csv(text, job_dir(spark, "export_prices_formatted", tables_dir, "csv"), header=True)
    return text


# Calendar days between consecutive quotes above which a gap is reported.
GAP_DAYS = 7


def price_gaps(spark: SparkSession, tables_dir: str, min_days: int = GAP_DAYS) -> DataFrame:
    """Holes in each ticker's clean price series, for feed monitoring.

    One row per pair of consecutive clean quotes of a ticker that are more than
    ``min_days`` calendar days apart: the last date before the hole, the first date
    after it, and the calendar days between them.
    """
    clean = clean_prices(read_table(spark, tables_dir, "eod_prices")).select(KEY, "eod_date")
    x = with_previous(clean, KEY, "eod_date", "eod_date", "gap_start", split=F.year("eod_date"))
    days = F.datediff(F.col("eod_date"), F.col("gap_start"))
    return x.where(F.col("_has_prev") & (days > min_days)).select(
        KEY, "gap_start", F.col("eod_date").alias("gap_end"), days.alias("gap_days")
    )


def adjustment_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns between quotes that were adjusted differently, beside an undistorted one.

    A history is re-sent with new adjustments, so neighbouring clean quotes can come from
    different loads. Where one load holds both days, the latest such load gives the change
    without the break. Within a load, two neighbouring clean days are neighbours too, so a
    lag per load finds the pairs; no load is joined with itself.
    """
    raw = read_table(spark, tables_dir, "eod_prices")
    clean = clean_prices(raw).select(KEY, "eod_date", F.struct("adj_close", "loaded_at").alias("own"))
    days = with_previous(clean, KEY, "eod_date", "own", "before", split=F.year("eod_date"), prev_order_col="previous_date")
    breaks = days.where(F.col("own.loaded_at") != F.col("before.loaded_at"))
    versions = raw.select(KEY, "loaded_at", "eod_date", "adj_close").distinct()
    pairs = with_previous(versions, [KEY, "loaded_at"], "eod_date", "adj_close", "load_before", prev_order_col="previous_date")
    pairs = pairs.where("_has_prev").withColumnRenamed("adj_close", "load_close")
    latest = latest_per_key(pairs, [KEY, "eod_date", "previous_date"], ["loaded_at"], ["load_close", "load_before"])

    def change(now: str, before: str) -> Column:
        return F.try_divide(F.col(now) - F.col(before), F.col(before))

    return breaks.join(latest, [KEY, "eod_date", "previous_date"]).select(
        KEY,
        "eod_date",
        "previous_date",
        change("own.adj_close", "before.adj_close").alias("day_change"),
        change("load_close", "load_before").alias("load_change"),
        F.col("loaded_at").alias("load_loaded_at"),
    )
