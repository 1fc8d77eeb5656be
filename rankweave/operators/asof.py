"""The value that was current at each of some dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_at(df: DataFrame, key: str, date: str, value: str, dates: Sequence[dt.date], out: str = "as_of") -> DataFrame:
    """For each key and each of ``dates``: the ``value`` of its latest row on or before that date.

    A row belongs to one date only, the first on or after its own, so the history is
    aggregated once, map-side, and never copied per date. The latest value of each date is
    then carried on to the dates after it that have none. Keys without a row by a date have
    no row for it. ``df`` has at most one row per key and date.
    """
    dates = sorted(set(dates))
    if not dates:
        return df.select(key, F.col(date).alias(out), value).limit(0)
    points = F.array(*[F.lit(d) for d in dates])
    own = F.size(F.filter(points, lambda d: d < F.col(date)))
    latest = df.where(F.col(date) <= F.lit(dates[-1])).groupBy(key, own.alias("_from")).agg(F.max_by(value, date).alias(value))
    following = F.lead("_from", 1, len(dates)).over(Window.partitionBy(key).orderBy("_from"))
    spans = latest.withColumn("_to", following - 1)
    each = spans.select(key, value, F.explode(F.sequence("_from", "_to")).alias("_at"))
    return each.select(key, F.get(points, F.col("_at")).alias(out), value)
