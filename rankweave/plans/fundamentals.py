"""Fundamentals load: four yearly tables into one validated long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.session import job_dir
from rankweave.sources.sinks import replace_table
from rankweave.sources.tables import read_table

# (table, value column, metric name) of each fundamentals series.
METRICS = [
    ("revenue", "revenue", "revenue"),
    ("fcf", "free_cash_flow", "free_cash_flow"),
    ("eps", "diluted_eps", "diluted_eps"),
    ("eps", "basic_eps", "basic_eps"),
    ("net_margin", "net_margin", "net_margin"),
]
VALID_PERIOD = "^([0-9]{4}|TTM)\\z"


def long_fundamentals(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Stack the series into (ticker_symbol, period, metric, value); split off bad periods.

    Identical rows count once per table. A period must be four digits or exactly
    'TTM'; other rows go to the quarantine with the table they came from.
    """
    parts = []
    for table, column, metric in METRICS:
        df = tables[table].distinct()
        parts.append(
            df.select(
                "ticker_symbol", "period", F.lit(metric).alias("metric"),
                F.col(column).cast("double").alias("value"), F.lit(table).alias("source"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    ok = F.coalesce(F.col("period").rlike(VALID_PERIOD), F.lit(False))
    good = stacked.where(ok).select("ticker_symbol", "period", "metric", "value")
    bad = stacked.where(~ok).withColumn("reason", F.lit("bad_period"))
    return good, bad


def fundamentals_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated long fundamentals table, written partitioned by metric; bad periods quarantined."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("revenue", "fcf", "eps", "net_margin")}
    good, bad = long_fundamentals(tables)
    out = job_dir(spark, "fundamentals_load", tables_dir)
    replace_table(bad, f"{out}/quarantine")
    return replace_table(good, f"{out}/long", partition_by=["metric"], sort_by=["ticker_symbol", "period"])
