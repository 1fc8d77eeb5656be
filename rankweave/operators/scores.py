"""Per-key stability scores, the two-score screen and price-to-earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stability_score(
    df: DataFrame,
    key: str,
    value: str,
    mean_col: str,
    score_col: str,
    min_rows: int | None = None,
    method: str = "stddev",
) -> DataFrame:
    """Mean of ``value`` per key and the mean-to-deviation score ("Sharpe", no risk-free rate).

    Nulls in ``value`` are ignored by both statistics. ``method="stddev"`` divides by
    ``stddev_pop`` (a numerically stable one-pass aggregate with map-side partials);
    ``method="moments"`` uses ``mean(x*x) - mean(x)^2`` and gives null when that
    variance is not above zero. A zero deviation gives a null score, never an error.
    ``min_rows`` keeps keys with at least that many rows, null values included.
    """
    x = F.col(value)
    aggs = [F.avg(x).alias(mean_col), F.count(F.lit(1)).alias("_rows")]
    if method == "stddev":
        aggs.append(F.stddev_pop(x).alias("_dev"))
    elif method == "moments":
        aggs.append(F.avg(x * x).alias("_m2"))
    else:
        raise ValueError(f"unknown method {method!r}")
    out = df.groupBy(key).agg(*aggs)
    if min_rows is not None:
        out = out.where(F.col("_rows") >= min_rows)
    if method == "stddev":
        score = F.when(F.col("_dev") != 0, F.try_divide(F.col(mean_col), F.col("_dev")))
    else:
        var = F.col("_m2") - F.col(mean_col) * F.col(mean_col)
        score = F.when(var > 0, F.col(mean_col) / F.sqrt(var))
    return out.select(key, mean_col, score.alias(score_col))


def screen_positive(left: DataFrame, right: DataFrame, key: str, left_score: str, right_score: str) -> DataFrame:
    """Keys present in both score tables with both scores > 0 (a null score fails)."""
    return (
        left.select(key, left_score)
        .join(right.select(key, right_score), key, "inner")
        .where((F.col(left_score) > 0) & (F.col(right_score) > 0))
    )


def price_to_earnings(
    prices: DataFrame,
    eps: DataFrame,
    as_of,
    key: str = "ticker_symbol",
    period: str = "TTM",
) -> DataFrame:
    """``close / diluted_eps`` on one exact date for keys whose ``period`` EPS is > 0.

    Both filters are plain comparisons on raw columns, so they reach the scans; no
    earlier date is used when a key has no quote on ``as_of``.
    """
    px = prices.where(F.col("eod_date") == F.lit(as_of)).select(key, "close")
    e = eps.where((F.col("period") == period) & (F.col("diluted_eps") > 0)).select(key, "diluted_eps").distinct()
    return px.join(e, key, "inner").select(key, (F.col("close") / F.col("diluted_eps")).alias("price_to_deps"))
