"""Keep the latest version of each key: the core dedup of every feed in this package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    An aggregate with a map-side partial step: re-sent copies and superseded versions
    are collapsed before the shuffle, so a key that was re-sent many times costs one
    row per map task, not one row per copy. With one order column and fixed-width
    values it is ``max(order)`` plus ``max_by(value, order)`` per column, which run in
    the hash aggregate; otherwise ``max(struct(order..., values...))``, which Spark
    runs as a sort aggregate. Ties on ``order`` must be exact copies (as the feeds
    promise), so every column comes from the same version.
    """
    keys = list(keys)
    order = list(order)
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = order + [v for v in values if v not in order]
    if len(order) == 1 and all(isinstance(types[c], _FIXED_WIDTH) for c in fields):
        o = order[0]
        aggs = [F.max(o).alias(o)] + [F.max_by(v, o).alias(v) for v in fields if v != o]
        return df.groupBy(*keys).agg(*aggs).select(*keys, *fields)
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_latest")[c].alias(c) for c in fields])


def in_utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(date_col: Column | str) -> Column:
    """Microseconds since the epoch at midnight UTC starting ``date_col``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)
