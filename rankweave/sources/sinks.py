"""Table sinks: idempotent rebuilds and delimited-text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the Parquet table at ``path`` from ``df`` and return a scan of it.

    A rerun overwrites the earlier output, so the write is idempotent. ``partition_by``
    lays files out for partition pruning; ``sort_by`` sorts inside each output file so
    Parquet min/max statistics can skip row groups (the file-layout stand-in for an
    index). With both, rows are range-partitioned on (partition columns, sort
    columns), so a partition value holding a large share of the rows is split over
    several tasks instead of landing in one. ``order_by`` sorts globally
    (range-partitioned, distributed), for result tables whose file order matters to
    their readers.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    elif sort_by:
        out = out.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The known schema reads back an empty result too, which leaves no file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(df: DataFrame, line_col: str, path: str, header: str | None = None, line_end: str = "\n") -> None:
    """Write one text line per row, each ended by ``line_end``, replacing ``path``.

    ``header`` is a line to start every file with; a folder without rows has no file.
    """
    lines = df.select(F.col(line_col).alias("value"))
    if header is not None:
        # Ids count up from zero in the low 33 bits within each task, and a task writes one file.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        lines = lines.select(F.when(first, F.concat(F.lit(header + line_end), "value")).otherwise(F.col("value")).alias("value"))
    lines.write.mode("overwrite").option("lineSep", line_end).text(path)


def write_quoted_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write every field in double quotes with inner quotes doubled, nulls as ``""``.

    This is Spark's CSV writer with ``quoteAll``; it is used where an empty field and
    a null need not be told apart. Use ``functions.csv.csv_line`` with ``write_lines``
    when nulls must stay bare.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )
