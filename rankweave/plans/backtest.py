"""How well the monthly rankings would have done: held portfolios and each factor's foresight."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.operators.asof import latest_at
from rankweave.operators.ranking import prefix_sum
from rankweave.plans.ranking import KEY, clean_prices, month_end_dates, monthly_ranking_rebalance
from rankweave.session import cut_lineage
from rankweave.sources.tables import read_table

FACTORS = ["sharpe_ratio_rank", "sharpe_revg_rank", "sharpe_fcfg_rank", "price_to_deps_rank", "norm_rank"]


def holding_returns(clean: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``as_of``, ticker and ``gain``: the change in its latest positive price from each date to the next."""
    values = latest_at(clean.where(F.col("adj_close") > 0), KEY, "eod_date", "adj_close", dates)
    later = F.lead("adj_close").over(Window.partitionBy(KEY).orderBy("as_of"))
    return values.select("as_of", KEY, (later / F.col("adj_close") - 1).alias("gain")).where("gain is not null")


def _periods(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """One row per date and the next one; at most twelve rows."""
    return spark.createDataFrame(list(zip(dates, dates[1:])), "as_of date, until date")


def best_ranked(spark: SparkSession, tables_dir: str, held: int) -> DataFrame:
    """``as_of`` and ticker of the ``held`` best of each monthly ranking."""
    place = F.row_number().over(Window.partitionBy("as_of").orderBy("norm_rank", KEY))
    return monthly_ranking_rebalance(spark, tables_dir).withColumn("_place", place).where(F.col("_place") <= held).select("as_of", KEY)


def ranking_backtest(spark: SparkSession, tables_dir: str, held: int = 10) -> DataFrame:
    """Hold the best tickers of each month end of 2012 until the next, beside the whole market.

    ``portfolio_value`` is what 1 invested at the first month end has become.
    """
    prices = read_table(spark, tables_dir, "eod_prices")
    dates = month_end_dates(prices)
    clean = clean_prices(prices)
    gains = cut_lineage(holding_returns(clean, dates))
    portfolio = best_ranked(spark, tables_dir, held).join(gains, ["as_of", KEY], "left").groupBy("as_of").agg(F.count("*").alias("held_count"), F.avg("gain").alias("portfolio_return"))
    traded = prices.where(F.col("eod_date").isin(dates)).select(F.col("eod_date").alias("as_of"), KEY).distinct()
    market = traded.join(gains, ["as_of", KEY]).groupBy("as_of").agg(F.avg("gain").alias("market_return"))
    months = _periods(spark, dates).join(portfolio, "as_of", "left").join(market, "as_of", "left")
    # At most eleven rows are left, so one task may order them.
    factors = F.collect_list(1 + F.coalesce("portfolio_return", F.lit(0.0))).over(Window.orderBy("as_of"))
    return months.select(
        "as_of",
        "until",
        F.coalesce("held_count", F.lit(0)).cast("int").alias("held_count"),
        "portfolio_return",
        "market_return",
        F.aggregate(factors, F.lit(1.0), lambda total, x: total * x).alias("portfolio_value"),
    )


def rank_correlations(values: DataFrame, by: list[str], x: str, y: str) -> DataFrame:
    """Spearman's rank correlation of ``x`` and ``y`` per group, with the number of rows as ``n``.

    Equal values share their mean rank. Ranks come from running totals over the distinct
    values, so neither a large group nor a common value is sorted in one task. The
    correlation is null for groups of one row or with one value only.
    """
    ranked = values.select(*by, x, y)
    for value in (x, y):
        counts = ranked.groupBy(*by, value).agg(F.count("*").alias("_n"))
        before = prefix_sum(counts, [(value, False)], "_before", weight=F.col("_n"), by=by, inclusive=False)
        mean = (F.col("_before") + (F.col("_n") + 1) / 2).alias(f"_rank_{value}")
        ranked = ranked.join(before.select(*by, value, mean), [*by, value])
    a, b = F.col(f"_rank_{x}"), F.col(f"_rank_{y}")
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return ranked.groupBy(*by).agg(F.count("*").alias("n"), F.when(varied, correlation).alias("correlation"))


def factor_forecast_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of each factor's ranks with the next month's returns, at each month end of 2012.

    1 means that better (lower) ranks always earned more.
    """
    prices = read_table(spark, tables_dir, "eod_prices")
    dates = month_end_dates(prices)
    gains = holding_returns(clean_prices(prices), dates)
    ranks = monthly_ranking_rebalance(spark, tables_dir).join(gains, ["as_of", KEY])
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("rank")) for f in FACTORS]))
    stacked = cut_lineage(ranks.select("as_of", "gain", each.alias("_f")).select("as_of", "_f.factor", "_f.rank", "gain"))
    found = rank_correlations(stacked, ["as_of", "factor"], "rank", "gain")
    rows = _periods(spark, dates).select("as_of", F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    return rows.join(found, ["as_of", "factor"], "left").select(
        "as_of", "factor", F.coalesce("n", F.lit(0)).cast("long").alias("ticker_count"), F.round(-F.col("correlation"), 9).alias("rank_correlation")
    )


def orders(picks: DataFrame, values: DataFrame, dates: list[dt.date], cash: float) -> DataFrame:
    """What to buy and sell at each of ``dates`` to hold that date's ``picks`` in equal parts.

    ``picks`` has ``as_of`` and ticker; ``values`` also the ``adj_close`` of each ticker at
    each date, and picks without one are not held. ``cash`` is invested at the first date.
    While nothing is held, its worth waits for the next date. Returns a row for each ticker
    held at a date or at the one before.
    """
    later = F.lead("adj_close").over(Window.partitionBy(KEY).orderBy("as_of"))
    held = cut_lineage(picks.join(values.select("as_of", KEY, (later / F.col("adj_close")).alias("_growth")), ["as_of", KEY]))
    held_at = held.groupBy("as_of").agg(F.count("*").alias("_n"), F.avg("_growth").alias("_mean"))
    # A row per date is left, so one task may order them.
    earlier = F.collect_list(F.coalesce("_mean", F.lit(1.0))).over(Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1))
    worth = F.aggregate(earlier, F.lit(float(cash)), lambda total, x: total * x)
    periods = picks.sparkSession.createDataFrame(list(zip(dates, [*dates[1:], None])), "as_of date, until date")
    parts = periods.join(held_at, "as_of", "left").select("as_of", "until", (worth / F.col("_n")).alias("_part"))
    owned = held.join(parts, "as_of")
    bought = owned.select("as_of", KEY, F.lit(0.0).alias("before"), F.col("_part").alias("after"))
    brought = owned.where("until is not null").select(F.col("until").alias("as_of"), KEY, (F.col("_part") * F.col("_growth")).alias("before"), F.lit(0.0).alias("after"))
    both = bought.unionByName(brought).groupBy("as_of", KEY).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return both.select(
        "as_of", KEY, F.round("before", 2).alias("value_before"), F.round("after", 2).alias("value_after"), F.round(F.col("after") - F.col("before"), 2).alias("order_value")
    )


def rebalance_orders(spark: SparkSession, tables_dir: str, held: int = 10, cash: float = 1_000_000) -> DataFrame:
    """Orders that keep ``cash`` in equal parts of the best tickers at each month end of 2012."""
    prices = read_table(spark, tables_dir, "eod_prices")
    dates = month_end_dates(prices)
    values = latest_at(clean_prices(prices).where(F.col("adj_close") > 0), KEY, "eod_date", "adj_close", dates)
    return orders(best_ranked(spark, tables_dir, held), values, dates, cash)
