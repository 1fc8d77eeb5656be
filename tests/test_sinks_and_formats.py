"""Writers, export formats and series helpers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rankweave.functions.coerce import coerce
from rankweave.functions.formats import format_columns
from rankweave.operators.series import ordered_series, with_previous
from rankweave.plans import prices as P
from rankweave.sources.sinks import replace_table
from rankweave.sources.tables import EOD_PRICES

DAY = dt.date(2012, 3, 1)
LOADED = dt.datetime(2012, 3, 2)


def test_empty_results_read_back(spark, scratch):
    df = spark.createDataFrame([], "a long, b string, c date")
    got = replace_table(df, f"{scratch}/t", partition_by=["c"], sort_by=["a"])
    assert got.count() == 0 and got.dtypes == df.dtypes


def test_load_and_upsert_without_earlier_rows(spark, scratch):
    empty = spark.createDataFrame([], EOD_PRICES)
    empty.write.parquet(f"{scratch}/none.parquet")
    assert P.load_clean_prices(spark, f"{scratch}/none.parquet", f"{scratch}/clean").count() == 0
    table = f"{scratch}/upsert"
    replace_table(empty.withColumn("eod_month", F.trunc("eod_date", "month")), table, partition_by=["eod_month"])
    rows = [("A", DAY, 1.0, 1.0, 5, LOADED), ("A", dt.date(2012, 5, 2), 2.0, 2.0, 5, LOADED)]
    assert P.merge_latest(spark, table, spark.createDataFrame(rows, EOD_PRICES)).count() == 2


def test_rejected_quotes_are_kept_apart(spark, scratch):
    rows = [("A", DAY, 1.0, 1.0, 5, LOADED), ("B", DAY, None, 1.0, 5, LOADED), ("C", DAY, 1.0, 0.0, 5, LOADED)]
    spark.createDataFrame(rows, EOD_PRICES).write.parquet(f"{scratch}/feed")
    assert [r.ticker_symbol for r in P.load_clean_prices(spark, f"{scratch}/feed", f"{scratch}/out").collect()] == ["A"]
    held = spark.read.parquet(f"{scratch}/out").where("status = 'quarantine'")
    assert sorted((r.ticker_symbol, r.reason) for r in held.collect()) == [("B", "close_null"), ("C", "adj_close_not_positive")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_export_text_is_utc_in_a_daylight_saving_gap(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_seconds(1331433007) AS t, timestamp_ntz'2012-03-11 02:30:07' AS n, timestamp_seconds(-1) AS old")
        row = format_columns(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("11-Mar-2012 02:30:07", "11-Mar-2012 02:30:07", "31-Dec-1969 23:59:59")


def test_own_formatters_and_converters(spark):
    df = spark.createDataFrame([("7%", 0.5), ("x", 2.0)], "p string, d double")
    text = format_columns(df, {"d": lambda c: F.format_number(c, 2)})
    assert [r.d for r in text.collect()] == ["0.50", "2.00"]
    percent = lambda c: F.expr("try_cast(replace(p, '%', '') as double)") / 100
    good, bad = coerce(df, {"p": "double"}, {"p": percent}, ["d"])
    assert [tuple(r) for r in good.collect()] == [(0.07, 0.5)]
    assert [tuple(r) for r in bad.collect()] == [(2.0, "p", "x")]


def test_ordered_series(spark):
    rows = [("b", 2), ("a", 3), ("b", 1), ("a", 1)]
    got = ordered_series(spark.createDataFrame(rows, "k string, o int").repartition(3), "k", "o").collect()
    assert [tuple(r) for r in got] == sorted(rows)


def test_long_series_are_shuffled_once(spark):
    """No exchange lies between the lag within a slice and the join with the slice before."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(1000).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("o"), F.rand(1).alias("v"))
        df = df.where("v >= 0")
        plan = with_previous(df, "k", "o", "v", split=F.floor(F.col("o") / 100))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    join = next(i for i, line in enumerate(plan.splitlines()) if "SortMergeJoin" in line)
    left = []
    for line in plan.splitlines()[join + 1 :]:
        left.append(line)
        if "Window" in line:
            break
    assert not any("Exchange" in line for line in left)
