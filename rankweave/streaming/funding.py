"""Structured Streaming over fetched company documents: the funding-round table.

Each micro-batch registers its latest successful fetch per url (url, fetched_at,
doc_id) in a registry log and appends the flattened rounds of those fetches to a
rounds log. Reading keeps, per url, only the rounds of the registry's latest fetch,
so rounds of superseded fetches disappear, including rounds a newer fetch no
longer lists and all rounds when the newer fetch cannot be parsed. The result does
not depend on how fetches were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.documents import FLAT_COLUMNS, flatten_funding, latest_successful
from rankweave.sources.tables import COMPANY_DOCS
from rankweave.streaming.versioned import BATCH, compact_latest_rows, read_latest_rows, read_log, write_batch, write_snapshot

REGISTRY_SCHEMA = "url STRING, fetched_at TIMESTAMP, doc_id BIGINT"
ROUNDS_SCHEMA = "url STRING, doc_id BIGINT, round_index INT, " + ", ".join(f"{c} STRING" for c in FLAT_COLUMNS)


def document_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(COMPANY_DOCS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


# Default number of batches between compactions of the logs.
COMPACT_EVERY = 16


def compact(spark: SparkSession, out_dir: str, upto: int) -> None:
    """Snapshot the registry and the current rounds as of batch ``upto``."""
    registry = f"{out_dir}/registry_log"
    compact_latest_rows(spark, registry, ["url"], ["fetched_at", "doc_id"], REGISTRY_SCHEMA, upto)
    winners = read_latest_rows(spark, registry, ["url"], ["fetched_at", "doc_id"], REGISTRY_SCHEMA, before=upto)
    rounds = read_log(spark, f"{out_dir}/rounds_log", ROUNDS_SCHEMA, before=upto)
    if rounds is None:
        return
    current = (
        rounds.where(F.col(BATCH) <= upto)
        .join(winners.select("url", "doc_id"), ["url", "doc_id"], "left_semi")
        .dropDuplicates(["url", "doc_id", "round_index"])
    )
    write_snapshot(current, f"{out_dir}/rounds_log", upto)


def _process(out_dir: str, compact_every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_successful(batch, ["body"]).persist()
        try:
            write_batch(latest.select("url", "fetched_at", "doc_id"), f"{out_dir}/registry_log", batch_id)
            flat, _, _ = flatten_funding(latest)
            with_doc = flat.join(latest.select("url", "doc_id"), "url")
            write_batch(with_doc.select("url", "doc_id", "round_index", *FLAT_COLUMNS), f"{out_dir}/rounds_log", batch_id)
        finally:
            latest.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out_dir, batch_id)

    return handle


def run_document_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every document file available in ``landing_dir`` and stop."""
    query = (
        document_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(_process(out_dir, compact_every))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_funding_rounds(spark: SparkSession, out_dir: str) -> DataFrame:
    """Funding rounds of each url's latest registered fetch."""
    winners = read_latest_rows(spark, f"{out_dir}/registry_log", ["url"], ["fetched_at", "doc_id"], REGISTRY_SCHEMA)
    rounds = read_log(spark, f"{out_dir}/rounds_log", ROUNDS_SCHEMA)
    current = rounds.join(winners.select("url", "doc_id"), ["url", "doc_id"], "left_semi")
    # A fetch stored twice may arrive in two batches; its rounds are then logged
    # twice with identical values, so keep one row per (url, doc_id, round_index).
    current = current.dropDuplicates(["url", "doc_id", "round_index"])
    return current.select("url", "round_index", *FLAT_COLUMNS)
