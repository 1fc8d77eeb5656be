"""Price histories on one adjustment, and each ticker's risk against the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.operators.latest import latest_per_key
from rankweave.plans.prices import reject_reason
from rankweave.plans.ranking import KEY, clean_prices
from rankweave.sources.tables import read_table

#: Standard deviations below this are rounding noise; nothing is divided by them.
FLAT = 1e-12


def repaired_prices(quotes: DataFrame) -> DataFrame:
    """Each ticker's usable quotes with ``repaired_adj_close``, and ``change`` since the quote before.

    A history is re-sent with new adjustments, so neighbouring quotes can stem from loads
    that were adjusted differently. The adjustment between two neighbours (how
    ``adj_close / close`` moves) is taken from the latest load that holds both, and only
    without such a load from the quotes themselves. Going back from the last adjusted
    close, these steps and the corrected closes give one consistent history.

    Windows hold one row per calendar day of a ticker, or of one of its loads, however
    often the rows were sent.
    """
    clean = clean_prices(quotes).where(reject_reason().isNull())
    ratio = F.col("adj_close") / F.col("close")
    series = Window.partitionBy(KEY).orderBy("eod_date")
    days = clean.select(
        KEY,
        "eod_date",
        "close",
        "adj_close",
        F.lag("eod_date").over(series).alias("previous_date"),
        (F.col("close") / F.lag("close").over(series)).alias("close_step"),
        (ratio / F.lag(ratio).over(series)).alias("own_step"),
    )
    # Dates without a usable quote are left out first, so neighbours in the series are neighbours in each load.
    sent = quotes.where((F.col("close") > 0) & (F.col("adj_close") > 0)).select(KEY, "loaded_at", "eod_date", ratio.alias("ratio")).distinct()
    sent = sent.join(clean.select(KEY, "eod_date"), [KEY, "eod_date"], "left_semi")
    load = Window.partitionBy(KEY, "loaded_at").orderBy("eod_date")
    steps = sent.select(
        KEY, "eod_date", "loaded_at", F.lag("eod_date").over(load).alias("previous_date"), (F.col("ratio") / F.lag("ratio").over(load)).alias("load_step")
    ).where("previous_date is not null")
    latest = latest_per_key(steps, [KEY, "eod_date", "previous_date"], ["loaded_at"], ["load_step"]).drop("loaded_at")
    moved = days.join(latest, [KEY, "eod_date", "previous_date"], "left").withColumn("_growth", F.col("close_step") * F.coalesce("load_step", "own_step"))

    back = Window.partitionBy(KEY).orderBy(F.desc("eod_date"))
    since = F.coalesce(F.product("_growth").over(back.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    repaired = F.first("adj_close").over(back) / since
    return moved.select(KEY, "eod_date", "close", "adj_close", repaired.alias("repaired_adj_close"), (F.col("_growth") - 1).alias("change"))


def repaired_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's adjusted closes, free of jumps where its history was re-sent."""
    return repaired_prices(read_table(spark, tables_dir, "eod_prices")).drop("change")


def risk_measures(prices: DataFrame) -> DataFrame:
    """Deviation, market sensitivity and deepest fall per ticker, from :func:`repaired_prices`.

    The market's change on a date is the mean change of all tickers that have one.
    ``max_drawdown`` is the greatest fall from a price to a later one as a share of the
    earlier, 0 for a ticker that never falls.
    """
    so_far = Window.partitionBy(KEY).orderBy("eod_date")
    price = F.col("repaired_adj_close")
    top = F.max(F.struct(price.alias("price"), F.col("eod_date").alias("date"))).over(so_far)
    falls = prices.select(KEY, "eod_date", "change", price.alias("price"), top.alias("top"))
    fall = 1 - F.col("price") / F.col("top.price")
    market = prices.groupBy("eod_date").agg(F.avg("change").alias("market"))
    x, y = F.col("change"), F.when(F.col("change").isNotNull(), F.col("market"))
    sums = falls.join(market, "eod_date").groupBy(KEY).agg(
        F.count("change").alias("change_count"),
        F.stddev_pop(x).alias("deviation"),
        F.stddev_pop(y).alias("_market"),
        F.covar_pop(x, y).alias("_both"),
        F.max(F.struct(fall.alias("fall"), F.col("top.date").alias("peak"), F.col("eod_date").alias("low"))).alias("_worst"),
    )

    def over(divisor: Column, *deviations: str) -> Column:
        usable = [F.col(d) >= FLAT for d in deviations]
        return F.round(F.when(usable[0] & usable[-1], F.col("_both") / divisor), 9)

    fell = F.col("_worst.fall") > 0
    return sums.select(
        KEY,
        "change_count",
        F.round("deviation", 9).alias("deviation"),
        over(F.col("_market") * F.col("_market"), "_market").alias("beta"),
        over(F.col("_market") * F.col("deviation"), "_market", "deviation").alias("market_correlation"),
        F.round(F.greatest(F.col("_worst.fall"), F.lit(0.0)), 9).alias("max_drawdown"),
        F.when(fell, F.col("_worst.peak")).alias("peak_date"),
        F.when(fell, F.col("_worst.low")).alias("low_date"),
    )


def ticker_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each ticker moves with the market, and how deep it has fallen."""
    return risk_measures(repaired_prices(read_table(spark, tables_dir, "eod_prices")))
