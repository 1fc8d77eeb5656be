"""Structured Streaming over the quote feed: clean-table ingest, returns and scores.

The feed is read as a file stream with a declared schema; no watermark is set, so
no row is ever dropped for being late. Each micro-batch is handled in
``foreachBatch`` with ordinary DataFrame code:

1. the batch's latest version of each (ticker, date) is appended to the clean
   upsert log (resolved by latest ``loaded_at`` on read);
2. for returns and scores, only the tickers the batch touched are recomputed from
   the resolved clean rows; the returns written are those whose own day or
   previous day arrived in the batch (a late row or a correction also revises the
   following day's return), and each touched ticker's score is replaced.

Progress lives in the checkpoint folder: a restart resumes after the last
committed batch, and a replayed batch rewrites its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.latest import latest_per_key
from rankweave.operators.series import with_previous
from rankweave.plans.ranking import KEY, return_scores_from_returns
from rankweave.sources.tables import EOD_PRICES
from rankweave.streaming.versioned import (
    BATCH,
    bucket_of,
    compact_latest_groups,
    compact_latest_rows,
    read_latest_groups,
    read_latest_rows,
    write_batch,
)

PRICE_COLUMNS = [KEY, "eod_date", "close", "adj_close", "volume", "loaded_at"]
RETURNS_SCHEMA = "ticker_symbol STRING, eod_date DATE, adj_close DOUBLE, day_change DOUBLE"
SCORES_SCHEMA = "ticker_symbol STRING, avg_return DOUBLE, sharpe_ratio DOUBLE"
# Default number of batches between compactions of the logs.
COMPACT_EVERY = 16


def quote_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The quote feed as a stream of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(EOD_PRICES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


# Default number of hash buckets of the clean log; a batch re-reads only the
# buckets of its tickers. Raise it with the number of tickers (and files) per batch.
BUCKETS = 16


def _append_clean(batch: DataFrame, out_dir: str, batch_id: int, buckets: int) -> DataFrame:
    latest = latest_per_key(batch, [KEY, "eod_date"], ["loaded_at"], ["close", "adj_close", "volume"])
    write_batch(latest.select(*PRICE_COLUMNS), f"{out_dir}/clean_log", batch_id, bucket_key=KEY, buckets=buckets)
    return latest


def resolved_clean(spark: SparkSession, out_dir: str, hit: tuple[int, list[int]] | None = None, before: int | None = None) -> DataFrame | None:
    """The clean table: latest-loaded row per (ticker, date) over the whole log.

    ``hit`` and ``before`` limit what is read, as in ``read_latest_rows``.
    """
    return read_latest_rows(spark, f"{out_dir}/clean_log", [KEY, "eod_date"], ["loaded_at"], EOD_PRICES, True, hit, before=before)


def compact(spark: SparkSession, out_dir: str, upto: int, with_returns: bool, with_scores: bool, buckets: int = BUCKETS) -> None:
    """Snapshot the logs resolved up to batch ``upto`` (readers then skip older batches)."""
    compact_latest_rows(spark, f"{out_dir}/clean_log", [KEY, "eod_date"], ["loaded_at"], EOD_PRICES, upto, KEY, buckets)
    if with_returns:
        compact_latest_rows(spark, f"{out_dir}/returns_log", [KEY, "eod_date"], [BATCH], RETURNS_SCHEMA, upto)
    if with_scores:
        compact_latest_groups(spark, f"{out_dir}/scores_log", [KEY], SCORES_SCHEMA, upto)


def _refresh_returns(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int, with_returns: bool, with_scores: bool, buckets: int) -> None:
    touched = batch.select(KEY).distinct()
    # At most `buckets` small ints reach the driver: the buckets to re-read.
    hit = sorted(r[0] for r in touched.select(bucket_of(KEY, buckets)).distinct().collect())
    clean = resolved_clean(spark, out_dir, (buckets, hit), before=batch_id).join(touched, KEY, "left_semi")
    returns = changed_returns(clean).persist()
    try:
        if with_returns:
            # Only returns whose day or previous day arrived in this batch change.
            keys = batch.select(KEY, F.col("eod_date").alias("_changed")).distinct()
            own = returns.join(keys, (returns[KEY] == keys[KEY]) & (returns["eod_date"] == keys["_changed"]), "left_semi")
            after = returns.join(keys, (returns[KEY] == keys[KEY]) & (returns["_prev_date"] == keys["_changed"]), "left_semi")
            write_batch(own.unionByName(after).distinct().drop("_prev_date"), f"{out_dir}/returns_log", batch_id)
        if with_scores:
            write_batch(return_scores_from_returns(returns.drop("_prev_date")), f"{out_dir}/scores_log", batch_id)
    finally:
        returns.unpersist()


def _process(out_dir: str, with_returns: bool, with_scores: bool, buckets: int, compact_every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _append_clean(batch, out_dir, batch_id, buckets)
            if with_returns or with_scores:
                _refresh_returns(spark, batch, out_dir, batch_id, with_returns, with_scores, buckets)
        finally:
            batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, out_dir, batch_id, with_returns, with_scores, buckets)

    return handle


def changed_returns(clean: DataFrame) -> DataFrame:
    """Daily returns of ``clean`` with each row's previous date (``_prev_date``)."""
    x = with_previous(
        clean.select(KEY, "eod_date", "adj_close"), KEY, "eod_date", "adj_close", "_prev",
        split=F.year("eod_date"), prev_order_col="_prev_date",
    ).where(F.col("_has_prev"))
    change = F.try_divide(F.col("adj_close") - F.col("_prev"), F.col("_prev"))
    return x.select(KEY, "eod_date", "adj_close", change.alias("day_change"), "_prev_date")


def run_quote_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    with_returns: bool = False,
    with_scores: bool = False,
    max_files_per_trigger: int = 1,
    buckets: int = BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every file available in ``landing_dir`` and stop (``availableNow``).

    Run it again after more files land, with the same folders, to continue where
    the previous run stopped.
    """
    query = (
        quote_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_process(out_dir, with_returns, with_scores, buckets, compact_every))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_clean_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean price table kept by the stream: latest-loaded row per (ticker, date)."""
    return resolved_clean(spark, out_dir).select(*PRICE_COLUMNS)


def streamed_returns(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily returns: per (ticker, date), the row from the last batch that changed it.

    A return row never disappears once written (quotes are only ever added or
    replaced), so an upsert by (ticker, date) keeps the table exact.
    """
    out = read_latest_rows(spark, f"{out_dir}/returns_log", [KEY, "eod_date"], [BATCH], RETURNS_SCHEMA, keep_order=True)
    return out.select(KEY, "eod_date", "adj_close", "day_change")


def streamed_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return scores, each ticker taken from the last batch that recomputed it."""
    out = read_latest_groups(spark, f"{out_dir}/scores_log", [KEY], SCORES_SCHEMA)
    return out.select(KEY, "avg_return", "sharpe_ratio")
