"""Ordered-series operators: predecessor lookup, growth and a gap-free global ordinal.

"Previous" always means the previous row of the same key in the given order, not
the previous calendar period: gaps are bridged.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankweave.operators.ranking import prefix_sum


def with_previous(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    prev_col: str = "prev",
    split: Column | None = None,
    prev_order_col: str | None = None,
) -> DataFrame:
    """Add ``prev_col`` (``value`` of the key's previous row) and ``_has_prev``.

    With ``prev_order_col`` the previous row's ``order`` value is added as well.

    ``_has_prev`` is false only on each key's first row, so a null ``value`` in the
    previous row still counts as a predecessor.

    Without ``split`` this is ``lag`` over ``Window.partitionBy(key)``: one key's whole
    series sorts in one task. For long series pass ``split`` (for example the year of
    the order column, which must be monotone in ``order``): the lag then runs per
    (key, split) slice, and the first row of each slice takes the last row of the
    key's previous non-empty slice from a small per-slice table. The big input is
    shuffled once, on (key, split), and joined with the slice table as it lies; the
    slice table is one row per slice. Rows with a null key belong to no series and are
    left out.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if split is None:
        w = Window.partitionBy(*keys).orderBy(order)
        out = df.withColumn(prev_col, F.lag(value).over(w)).withColumn("_has_prev", F.row_number().over(w) > 1)
        if prev_order_col is not None:
            out = out.withColumn(prev_order_col, F.lag(order).over(w))
        return out

    # The filter sits on the shared input: the join below infers it for both sides, and
    # they stay identical and share one exchange.
    sliced = df.where(functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).withColumn("_slice", split)
    sliced = sliced.where(F.col("_slice").isNotNull())
    w = Window.partitionBy(*keys, "_slice").orderBy(order)
    inner = (
        sliced.withColumn("_lag", F.lag(value).over(w))
        .withColumn("_lag_order", F.lag(order).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    # One row per (key, slice): its last row. It is aggregated from the windowed rows
    # (the struct carries `_first`, so the window stays in this branch), which are
    # already clustered on (key, _slice): the aggregate reuses the window's shuffle.
    last = inner.groupBy(*keys, "_slice").agg(
        F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"), F.col("_first").alias("f"))).alias("_last")
    )
    carry = last.select(
        *[F.col(k).alias(f"_carry_{i}") for i, k in enumerate(keys)],
        F.col("_slice").alias("_carry_slice"),
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_carry"),
    )
    cond = [inner[k] == carry[f"_carry_{i}"] for i, k in enumerate(keys)]
    cond.append(inner["_slice"] == carry["_carry_slice"])
    joined = inner.join(carry, cond, "left")
    extra = []
    if prev_order_col is not None:
        extra.append(F.when(F.col("_first"), F.col("_carry.o")).otherwise(F.col("_lag_order")).alias(prev_order_col))
    return joined.select(
        *df.columns,
        F.when(F.col("_first"), F.col("_carry.v")).otherwise(F.col("_lag")).alias(prev_col),
        F.when(F.col("_first"), F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
        *extra,
    )


def growth(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    out: str,
    positive_base: bool,
    split: Column | None = None,
) -> DataFrame:
    """Period-over-period change ``(value - prev) / prev`` of each row but the key's first.

    With ``positive_base`` only rows whose previous value is > 0 are kept (a null or
    non-positive base drops the row; a negative current value is kept). Without it
    every row but the first stays, and a zero or null base gives a null change.
    """
    x = with_previous(df, key, order, value, "_prev", split)
    x = x.where(F.col("_has_prev"))
    if positive_base:
        x = x.where(F.col("_prev") > 0)
    change = F.try_divide(F.col(value) - F.col("_prev"), F.col("_prev"))
    return x.select(*df.columns, change.alias(out))


def global_ordinal(df: DataFrame, key: str, order: str, out: str = "idx") -> DataFrame:
    """Gap-free 1-based ordinal over all rows in (key, order) order.

    A distributed row number: a key with very many rows is split over several tasks.
    """
    return prefix_sum(df, [(key, False), (order, False)], out)


def ordered_series(df: DataFrame, key: str, order: Sequence[str] | str) -> DataFrame:
    """Sort by key, then the series order (a distributed range-partitioned sort)."""
    order = [order] if isinstance(order, str) else list(order)
    return df.orderBy(key, *order)
