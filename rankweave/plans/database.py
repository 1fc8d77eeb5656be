"""The four-factor ranking with inputs read from, and results written to, a JDBC database.

Reads are split into parallel range queries on ``eod_date`` for the price table,
so executors pull disjoint slices over their own connections; the small
fundamentals tables are read through one connection each. The result is written
back with batched inserts, replacing the target table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rankweave.plans.ranking import (
    PE_AS_OF,
    clean_prices,
    fcf_scores_of,
    four_factor_from_scores,
    return_scores_from_returns,
    returns_from_prices,
    revenue_scores_of,
)
from rankweave.operators.scores import price_to_earnings
from rankweave.sources.tables import read_jdbc


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Replace ``table`` in the database with ``df`` using batched inserts.

    ``column_types`` (for example ``"ticker_symbol VARCHAR(16)"``) overrides the
    database types Spark would create, so key columns can be compared and indexed.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def four_factor_ranking_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict | None = None,
    prices_table: str = "eod_prices",
    revenue_table: str = "revenue",
    fcf_table: str = "fcf",
    eps_table: str = "eps",
    result_table: str = "norm_ranks",
    first_date: dt.date = dt.date(2006, 1, 1),
    last_date: dt.date = dt.date(2013, 1, 1),
    partitions: int = 8,
) -> DataFrame:
    """Read the four inputs over JDBC, rank, write ``result_table`` back; return the result."""
    prices = read_jdbc(
        spark, url, prices_table, properties,
        partition_column="eod_date", lower_bound=str(first_date), upper_bound=str(last_date), num_partitions=partitions,
    )
    revenue = read_jdbc(spark, url, revenue_table, properties)
    fcf = read_jdbc(spark, url, fcf_table, properties)
    eps = read_jdbc(spark, url, eps_table, properties)
    clean = clean_prices(prices)
    result, _ = four_factor_from_scores(
        return_scores_from_returns(returns_from_prices(clean)),
        revenue_scores_of(revenue),
        fcf_scores_of(fcf),
        price_to_earnings(clean, eps, PE_AS_OF),
    )
    write_jdbc(result.orderBy("norm_rank", "ticker_symbol"), url, result_table, properties, column_types="ticker_symbol VARCHAR(64)")
    return read_jdbc(spark, url, result_table, properties)
