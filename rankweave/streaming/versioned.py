"""Upsert logs: the sink layout used by the streaming jobs.

Each micro-batch writes its rows under ``<table>/batch_id=<n>`` with overwrite
mode. A replayed batch (after a stop or a lost executor) rewrites the same folder
with the same rows, so it never duplicates anything, and Structured Streaming's
checkpoint guarantees each batch id is committed in order.

Readers resolve the log by key:

* ``read_latest_rows``: per key, the row with the greatest ordering columns (an
  upsert by key, for example the latest-loaded quote);
* ``read_latest_groups``: per group, all rows written by the last batch that
  rewrote that group (a replace-by-group, for example one ticker's returns).

Compaction (``compact_latest_rows``, ``compact_latest_groups``) writes the log
resolved up to a batch as a snapshot beside it, ``<table>.snapshots/upto=<n>``.
Readers then take the newest snapshot plus only the batches after it, so read cost
stays bounded as batches accumulate. Nothing is deleted: older batch folders stay
in place and are skipped by a partition filter on ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rankweave.operators.latest import latest_per_key

BATCH = "batch_id"
BUCKET = "bucket"
# How many buckets the writer of a row dealt its keys to.
BUCKETS = "buckets"
UPTO = "upto"
SNAPSHOTS = ".snapshots"


def bucket_of(key: str, buckets: int) -> Column:
    """Hash bucket of a key column, the partition column of bucketed logs."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, bucket_key: str | None = None, buckets: int = 64) -> None:
    """Write one batch's rows; a replay of the same batch id replaces them.

    With ``bucket_key`` the rows are partitioned by a hash bucket of that key, so a
    later reader that needs only some keys lists and reads only their buckets. The
    number of buckets is stored beside them and may differ from batch to batch.
    """
    if bucket_key is None:
        df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH}={batch_id}")
        return
    _in_buckets(df, bucket_key, buckets).write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(f"{table_dir}/{BATCH}={batch_id}")


def _in_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows laid out by bucket; the range partitioning splits a bucket with very many rows."""
    placed = df.withColumns({BUCKETS: F.lit(buckets), BUCKET: bucket_of(key, buckets)})
    return placed.repartitionByRange(BUCKET, F.xxhash64(*df.columns))


def _extra(bucketed: bool) -> str:
    return f", {BATCH} BIGINT" + (f", {BUCKETS} INT, {BUCKET} INT" if bucketed else "")


def latest_snapshot(
    spark: SparkSession, table_dir: str, schema: str, bucketed: bool = False, before: int | None = None
) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of a log and the last batch it covers (-1 if none).

    ``before`` ignores snapshots covering that batch or later (a compaction never
    reads the snapshot it is about to replace).
    """
    path = table_dir + SNAPSHOTS
    try:
        snaps = spark.read.option("basePath", path).schema(schema + _extra(bucketed) + f", {UPTO} BIGINT").parquet(path)
        if before is not None:
            snaps = snaps.where(F.col(UPTO) < before)
        upto = snaps.agg(F.max(UPTO)).first()[0]
    except AnalysisException:
        return None, -1
    if upto is None:
        return None, -1
    return snaps.where(F.col(UPTO) == upto).drop(UPTO), int(upto)


def read_log(
    spark: SparkSession, table_dir: str, schema: str | None = None, bucketed: bool = False, before: int | None = None
) -> DataFrame | None:
    """All rows of a log (with ``batch_id``, and ``bucket`` when bucketed), or None if empty.

    With a ``schema``, the newest snapshot (older than batch ``before``, if given) is
    used for the batches it covers and only later batch folders are read.
    """
    snapshot, upto = (None, -1) if schema is None else latest_snapshot(spark, table_dir, schema, bucketed, before)
    try:
        reader = spark.read.option("basePath", table_dir)
        if schema is not None:
            reader = reader.schema(schema + _extra(bucketed))
        log = reader.parquet(table_dir)
    except AnalysisException:
        log = None
    if log is not None and upto >= 0:
        log = log.where(F.col(BATCH) > upto)
    if snapshot is None:
        return log
    return snapshot if log is None else snapshot.unionByName(log)


def write_snapshot(df: DataFrame, table_dir: str, upto: int, bucket_key: str | None = None, buckets: int = 64) -> None:
    """Write a resolved log (rows keep their ``batch_id``) as the snapshot up to ``upto``."""
    path = f"{table_dir}{SNAPSHOTS}/{UPTO}={upto}"
    if bucket_key is None:
        df.write.mode("overwrite").parquet(path)
    else:
        rows = df.drop(BUCKETS, BUCKET)
        _in_buckets(rows, bucket_key, buckets).write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(path)


def compact_latest_rows(
    spark: SparkSession, table_dir: str, keys: Sequence[str], order: Sequence[str], schema: str, upto: int, bucket_key: str | None = None, buckets: int = 64
) -> None:
    """Snapshot of the latest row per key over batches up to ``upto``."""
    log = read_log(spark, table_dir, schema, bucket_key is not None, before=upto)
    if log is None:
        return
    log = log.where(F.col(BATCH) <= upto)
    values = [c for c in log.columns if c not in keys and c not in order]
    write_snapshot(latest_per_key(log, keys, order, values).select(*log.columns), table_dir, upto, bucket_key, buckets)


def compact_latest_groups(spark: SparkSession, table_dir: str, group: Sequence[str], schema: str, upto: int) -> None:
    """Snapshot of each group's rows from its last batch up to ``upto``."""
    log = read_log(spark, table_dir, schema, before=upto)
    if log is None:
        return
    log = log.where(F.col(BATCH) <= upto)
    last = log.groupBy(*group).agg(F.max(BATCH).alias(BATCH))
    write_snapshot(log.join(last, [*group, BATCH], "left_semi").select(*log.columns), table_dir, upto)


def read_latest_rows(
    spark: SparkSession,
    table_dir: str,
    keys: Sequence[str],
    order: Sequence[str],
    schema: str | None = None,
    bucketed: bool = False,
    hit: tuple[int, list[int]] | None = None,
    keep_order: bool = False,
    before: int | None = None,
) -> DataFrame | None:
    """Per key, the row with the greatest ``order`` over every batch of the log.

    ``order`` may name ``batch_id`` (the last batch that wrote the key wins).
    ``hit`` (for a bucketed log) names a number of buckets and those of them to read;
    rows written with another number of buckets are all read. The filter is on the
    partition columns, so other buckets' files are never read. ``before`` ignores
    snapshots that cover that batch or later: a batch must not read its own, which a
    stopped attempt may have left half written.
    """
    log = read_log(spark, table_dir, schema, bucketed, before)
    if log is None:
        return None
    if hit is not None:
        log = log.where((F.col(BUCKETS) != hit[0]) | F.col(BUCKET).isin(hit[1]))
    data = [c for c in log.columns if c not in (BATCH, BUCKETS, BUCKET)]
    values = [c for c in data if c not in keys and c not in order]
    out = latest_per_key(log, keys, order, values)
    return out.select(*data) if not keep_order else out.select(*data, *[o for o in order if o not in data])


def read_latest_groups(spark: SparkSession, table_dir: str, group: Sequence[str], schema: str | None = None) -> DataFrame | None:
    """Rows of each group from the last batch that wrote the group."""
    log = read_log(spark, table_dir, schema)
    if log is None:
        return None
    last = log.groupBy(*group).agg(F.max(BATCH).alias(BATCH))
    return log.join(last, [*group, BATCH], "left_semi").drop(BATCH)

