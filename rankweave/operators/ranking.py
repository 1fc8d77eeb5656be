"""Distributed global ranks and running totals, rank combination and leaderboards.

A global ``row_number()`` with no ``partitionBy`` runs in a single task, so
``prefix_sum`` (and ``rank_by`` on top of it) never uses one:

1. the rows are range-partitioned on the whole sort key and written once, with the
   number of their partition;
2. the running total is computed within each partition;
3. the totals of the partitions before, one row each, are added.

The plan is the same at every size; only the number of partitions follows the data.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankweave.session import cut_lineage

# An order spec is (column name, descending); nulls always sort last.
OrderSpec = tuple[str, bool]


def _sort_exprs(order: Sequence[OrderSpec]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def prefix_sum(
    df: DataFrame,
    order: Sequence[OrderSpec],
    out: str,
    weight: Column | None = None,
    by: Sequence[str] = (),
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Running total of ``weight`` (default 1, giving a row number) in ``order`` within ``by``.

    ``inclusive=False`` gives the total of the rows strictly before each row. ``df`` is
    computed once. ``partitions`` defaults to the session's number of shuffle partitions,
    which adaptive execution lowers for small inputs.
    """
    x = df.withColumn("_w", F.lit(1).cast("long") if weight is None else weight.cast("long"))
    # The order includes the tie-breaking key, so even a huge group of ties is split.
    sort = _sort_exprs([(b, False) for b in by] + list(order))
    ranged = x.repartitionByRange(*sort) if partitions is None else x.repartitionByRange(partitions, *sort)
    # Range bounds come from a sample, so the partition numbers only hold once written.
    parts = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_part", *by).orderBy(*_sort_exprs(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part", *by).agg(F.sum("_w").alias("_t"))
    offsets = totals.select("_part", *by, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = parts.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0))).alias("x")
    same = functools.reduce(
        lambda a, b: a & b, [F.col(f"x.{c}").eqNullSafe(F.col(f"o.{c}")) for c in by], F.col("x._part") == F.col("o._part")
    )
    total = (F.col("_off") + F.col("_local")).cast("long")
    return local.join(offsets.alias("o"), same).select(*[F.col(f"x.{c}") for c in df.columns], total.alias(out))


def rank_by(
    df: DataFrame,
    score: str,
    key: str,
    rank_col: str,
    descending: bool = True,
    by: Sequence[str] = (),
    digits: int = 9,
    partitions: int | None = None,
) -> DataFrame:
    """Rank 1..n by ``score`` (best first when ``descending``), null scores last.

    Ties are broken by the score rounded to ``digits`` places and then by ``key``
    ascending, so ranks are distinct, consecutive and independent of input order
    and partitioning.
    """
    x = df.withColumn("_score_r", F.round(F.col(score), digits))
    ranked = prefix_sum(
        x,
        [("_score_r", descending), (key, False)],
        rank_col,
        by=by,
        partitions=partitions,
    )
    return ranked.drop("_score_r")


def rank_norm(rank_cols: Sequence[str], root: bool) -> Column:
    """Combine ranks into one distance: the sum of squares, rooted or not, as double.

    Ranks are squared as ``long`` so large populations cannot overflow ``int``.
    """
    total = functools.reduce(
        lambda a, b: a + b, [F.col(c).cast("long") * F.col(c).cast("long") for c in rank_cols]
    )
    total = total.cast("double")
    return F.sqrt(total) if root else total


def join_ranks(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join rank tables on ``key``: a ticker must be ranked in every table.

    Each table holds one row per ticker; the joins are shuffle joins on the key
    unless adaptive execution sees a side small enough to broadcast at run time.
    """
    return functools.reduce(lambda a, b: a.join(b, key, "inner"), tables)


def composite_ranking(
    factors: Sequence[tuple[DataFrame, str, str, bool]],
    key: str,
    root: bool,
    out: str = "norm_rank",
) -> DataFrame:
    """Rank each factor in its own population, keep keys ranked in all, combine ranks.

    ``factors`` holds ``(scores, score column, rank column, descending)``; each
    scores table has one row per key. The result has the key, every rank column and
    ``out``: the Euclidean length of the rank vector (``root``) or the plain sum of
    squared ranks.
    """
    ranked = [rank_by(df.select(key, score), score, key, rank_col, descending).select(key, rank_col) for df, score, rank_col, descending in factors]
    rank_cols = [rank_col for _, _, rank_col, _ in factors]
    return join_ranks(ranked, key).select(key, *rank_cols, rank_norm(rank_cols, root).alias(out))


def leaderboard(df: DataFrame, score: str, key: str, n: int | None = None, position: str = "position") -> DataFrame:
    """Rows ordered by ``score`` ascending, then ``key``; the first ``n`` with a 1-based position.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (``TakeOrderedAndProject``):
    each task keeps its best ``n`` rows and only those reach the final merge.
    """
    ordered = df.orderBy(F.col(score).asc_nulls_last(), F.col(key).asc())
    if n is not None:
        ordered = ordered.limit(n)
    w = Window.orderBy(F.col(score).asc_nulls_last(), F.col(key).asc())
    if n is None:
        return prefix_sum(df, [(score, False), (key, False)], position).withColumn(
            position, F.col(position).cast("int")
        )
    return ordered.withColumn(position, F.row_number().over(w).cast("int"))
