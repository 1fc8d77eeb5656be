"""Key/value jobs: batch lookups and primary-key checks, as set-based Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.session import job_dir
from rankweave.sources.sinks import replace_table
from rankweave.sources.tables import read_table


def lookup(probes: DataFrame, table: DataFrame, on: str, value: str) -> DataFrame:
    """Values for a batch of keys in one pass: a left join instead of a point-query loop.

    Identical table rows count once. Keys compare exactly (no trimming or case
    folding); a probe with no match or a null key keeps one row with a null value.
    A hot key is split by adaptive skew-join handling at run time.
    """
    distinct = table.select(on, value).where(F.col(on).isNotNull()).distinct()
    return probes.join(distinct, on, "left")


def duplicate_keys(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that break a primary key: more than one row, or a null key (all nulls one group)."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(value).alias("value_count"),
    )
    return agg.where((F.col("row_count") > 1) | F.col(key).isNull())


def check_keys(df: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Split distinct (key, value) rows into accepted (unique non-null key) and rejected.

    Every row of a repeated key is rejected; none wins. The accepted side needs no
    join: a key with exactly one distinct row is that row, so ``count`` and ``max``
    per key (both partial aggregates) rebuild it. Only the rejected side joins the
    rows back to their repeated keys; null keys are rejected without any grouping,
    so a flood of nulls never lands in one task.
    """
    distinct = df.select(key, value).distinct()
    nonnull = distinct.where(F.col(key).isNotNull())
    per_key = nonnull.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias("_v"))
    accepted = per_key.where(F.col("_n") == 1).select(key, F.col("_v").alias(value))
    repeated = per_key.where(F.col("_n") > 1).select(key)
    rejected = nonnull.join(repeated, key, "left_semi").withColumn("reason", F.lit("repeated_key")).unionByName(
        distinct.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    )
    return accepted, rejected


def kv_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every probe's name in the key/value table in one pass."""
    probes = read_table(spark, tables_dir, "kv_probes")
    pairs = read_table(spark, tables_dir, "kv_pairs")
    return lookup(probes, pairs, "name", "i").select("probe_id", "name", "i")


def duplicate_kv_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that break the key/value table's primary key, null names included."""
    return duplicate_keys(read_table(spark, tables_dir, "kv_pairs"), "name", "i").select(
        "name", "row_count", "value_count"
    )


def kv_load_with_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the key/value sample keyed by name; rows that would break the key are rejected.

    Accepted rows are written range-partitioned and sorted by name, so a lookup by
    name reads one file's row groups; rejects go to a side table with the reason.
    """
    pairs = read_table(spark, tables_dir, "kv_pairs").select("name", "i")
    accepted, rejected = check_keys(pairs, "name", "i")
    out = job_dir(spark, "kv_load_with_key_check", tables_dir)
    replace_table(rejected, f"{out}/rejects")
    return replace_table(accepted, f"{out}/table", order_by=["name"])
