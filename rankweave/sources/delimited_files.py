"""Delimited files of any size, each read in pieces by many tasks.

A quoted field may span lines, so whether a line starts a record depends on every quote
before it in the file. Each line is therefore read as a map from the state at its start
(outside or inside a quoted field) to that at its end. Such maps combine: a running total
within each piece, then one over the pieces of a file, a row each, give every line its
state. Pieces are those in which Spark reads the file (``spark.sql.files.maxPartitionBytes``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.sources.delimited import COMMA, Dialect, is_well_formed, parse_lines, split_fields

_PIECE = ["path", "_piece"]


def _closes(line: Column, dialect: Dialect) -> Column:
    """True when ``line``, begun inside a quoted field, ends outside of any."""
    s, q, field = re.escape(dialect.sep), re.escape(dialect.quote), dialect.field_pattern()
    return line.rlike(f"^{dialect._body(False)}{q}[^{s}]*(?:{s}{field})*\\z")


def _state(start: Column | int, turns: str = "_turns", anchor: str = "_anchor") -> Column:
    """1 inside a quoted field, else 0: the last state that no start can change, or ``start``, turned since."""
    return (F.coalesce(F.col(anchor), F.lit(start) if isinstance(start, int) else start) + F.col(turns)) % 2


def _run(df: DataFrame, window, turns: Column, fixed: Column) -> DataFrame:
    """Running ``_turns`` and ``_anchor``: maps that swap both states, and the last that ends in one state (``fixed``)."""
    df = df.withColumn("_fixed", fixed).withColumn("_turns", F.sum(turns).over(window))
    anchor = F.last((F.col("_fixed") + F.col("_turns")) % 2, ignorenulls=True)
    return df.withColumn("_anchor", anchor.over(window)).drop("_fixed")


def split_lines(spark: SparkSession, path: str, dialect: Dialect = COMMA) -> DataFrame:
    """One row per physical line of the files under ``path``, with its place in lines and records.

    Columns: ``path``; ``line_no`` (from 1); ``line`` without its ``\\n``; ``record_no``
    (from 0) of the record that the line belongs to; ``starts`` and ``ends``, whether that
    record starts and ends with it; ``unclosed``, whether the record's last quote is never
    closed, which makes all lines to the end of the file part of it. An empty file has no lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    text = F.regexp_replace("line", "\\r\\z", "")
    opened = F.lit(0) if dialect.quote is None else (~is_well_formed(text, dialect)).cast("int")
    held = F.lit(0) if dialect.quote is None else (~_closes(text, dialect)).cast("int")
    lines = lines.withColumns({"_opened": opened, "_held": held})

    inside = Window.partitionBy(*_PIECE).orderBy("_at")
    turns = (F.col("_opened") > F.col("_held")).cast("int")
    x = _run(lines, inside, turns, F.when(F.col("_opened") == F.col("_held"), F.col("_opened")))
    # Whether each line starts a record, and how many have started, for both states the piece may begin in.
    x = x.withColumn("_n", F.row_number().over(inside))
    x = x.withColumns({f"_starts{s}": F.lag(1 - _state(s), 1, 1 - s).over(inside) for s in (0, 1)})
    x = x.withColumns({f"_started{s}": F.sum(f"_starts{s}").over(inside) for s in (0, 1)})

    last = ["_n", "_turns", "_anchor", "_started0", "_started1"]
    pieces = x.groupBy(*_PIECE).agg(*[F.max_by(c, "_at").alias(c) for c in last])
    in_file = Window.partitionBy("path").orderBy("_piece")
    before, whole = in_file.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("path")
    pieces = _run(pieces, in_file, F.when(F.col("_anchor").isNull(), F.col("_turns") % 2).otherwise(0), _state(F.lit(None)))
    pieces = pieces.withColumn("_end", _state(0)).withColumn("_begin", F.lag("_end", 1, 0).over(in_file))
    pieces = pieces.withColumn("_records", F.when(F.col("_begin") == 0, F.col("_started0")).otherwise(F.col("_started1")))
    pieces = pieces.select(
        *_PIECE,
        "_begin",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"),
        F.coalesce(F.sum("_records").over(before), F.lit(0)).alias("_records_before"),
        F.when(F.max_by("_end", "_piece").over(whole) == 1, F.sum("_records").over(whole) - 1).alias("_open_record"),
    )

    def begun(name: str) -> Column:
        return F.when(F.col("_begin") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))

    number = F.col("_records_before") + begun("_started") - 1
    return x.join(pieces, _PIECE).select(
        "path",
        (F.col("_lines_before") + F.col("_n")).alias("line_no"),
        "line",
        number.alias("record_no"),
        (begun("_starts") == 1).alias("starts"),
        (_state(F.col("_begin")) == 0).alias("ends"),
        F.coalesce(number == F.col("_open_record"), F.lit(False)).alias("unclosed"),
    )


def split_records(lines: DataFrame) -> DataFrame:
    """The records of :func:`split_lines`: ``path, record_no, line_no`` of the first line, and ``record``.

    Only records of several lines are shuffled to put their lines together. Line ends inside
    quotes are kept; an unclosed record, which may be most of a file, is left out.
    """
    closed = lines.where(~F.col("unclosed"))
    alone = F.col("starts") & F.col("ends")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = closed.where(~alone).groupBy("path", "record_no").agg(
        F.min("line_no").alias("line_no"), F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")
    )
    both = closed.where(alone).select("path", "record_no", "line_no", "line").unionByName(joined)
    return both.select("path", "record_no", "line_no", F.regexp_replace("line", "\\r\\z", "").alias("record"))


def unclosed_starts(lines: DataFrame) -> DataFrame:
    """Where the unclosed record of each file starts: ``path, record_no, line_no, line``."""
    return lines.where("unclosed and starts").select("path", "record_no", "line_no", "line")


def read_delimited(
    spark: SparkSession,
    path: str,
    names: list[str],
    dialect: Dialect = COMMA,
    strict: bool = False,
    skip_lines: int = 0,
    multiline: bool = False,
    header: bool = False,
) -> DataFrame:
    """Load delimited files from ``path`` into named text columns.

    One record per physical line after ``skip_lines`` lines, or, with ``multiline``,
    records whose quoted fields may span lines. ``header`` drops each file's first
    record. Adds ``path`` and the 1-based ``line_no`` (or the 0-based ``record_no`` for
    multi-line records). Many tasks share a large file.
    """
    lines = split_lines(spark, path, dialect)
    if multiline:
        recs = split_records(lines).where(F.col("record_no") >= int(header))
        f = split_fields(F.col("record"), dialect, strict)
        return recs.select("path", "record_no", *[F.get(f, i).alias(n) for i, n in enumerate(names)])
    lines = lines.where(F.col("line_no") > skip_lines + int(header))
    return parse_lines(lines.select("path", "line_no", F.regexp_replace("line", "\\r\\z", "").alias("line")), names, dialect, strict)
