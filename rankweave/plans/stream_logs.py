"""Upkeep of compacted streaming logs: which folders nobody needs any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.sources.tables import read_table


def removable_folders(folders: DataFrame, readers: DataFrame) -> DataFrame:
    """Folders that the latest finished compaction of their log has made superfluous.

    A compacted folder holds all rows up to its batch, so every folder up to that batch
    may go, except the compaction itself and finished batches that some reader has yet
    to read. Unfinished attempts go whatever the readers need; a log without a finished
    compaction keeps everything. Both limits are one row per log, whatever its size.
    """
    finished = F.col("committed_at").isNotNull()
    compacted = folders.where(finished & (F.col("kind") == "compacted")).groupBy("log").agg(F.max("batch_id").alias("_upto"))
    unread = readers.groupBy("log").agg(F.min("next_batch").alias("_unread"))
    x = folders.join(compacted.join(unread, "log", "left"), "log").where(F.col("batch_id") <= F.col("_upto"))
    kept = finished & F.when(F.col("kind") == "compacted", F.col("batch_id") == F.col("_upto")).otherwise(
        F.coalesce(F.col("_unread") <= F.col("batch_id"), F.lit(False))
    )
    return x.where(~kept).select("folder_id", "log", "batch_id", "path", "bytes", F.col("owner").alias("removable_by"))


def stream_log_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders of streaming logs that may be removed, and by which account. Removes nothing."""
    return removable_folders(*(read_table(spark, tables_dir, t) for t in ("stream_log_folders", "stream_log_readers")))
