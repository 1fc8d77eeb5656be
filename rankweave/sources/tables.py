"""Declared schemas and scans for the input tables.

Every scan passes an explicit schema, so a file with a drifted schema fails at
analysis instead of silently changing types, and Parquet only decodes the columns a
plan needs (column pruning shows up as ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw end-of-day quote feed, one row per received quote (re-sends and corrections included).
EOD_PRICES = (
    "ticker_symbol STRING, eod_date DATE, close DOUBLE, adj_close DOUBLE, "
    "volume BIGINT, loaded_at TIMESTAMP"
)
REVENUE = "ticker_symbol STRING, period STRING, revenue DOUBLE"
FCF = "ticker_symbol STRING, period STRING, free_cash_flow DOUBLE"
EPS = "ticker_symbol STRING, period STRING, diluted_eps DOUBLE, basic_eps DOUBLE"
NET_MARGIN = "ticker_symbol STRING, period STRING, net_margin DOUBLE"
COMPANY_DOCS = "doc_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
DIRECTORY_PAGES = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
DELIMITED_FILES = "file_id BIGINT, path STRING, content STRING"
KV_PAIRS = "i BIGINT, name STRING"
KV_PROBES = "probe_id BIGINT, name STRING"
STREAM_LOG_FOLDERS = (
    "folder_id BIGINT, log STRING, batch_id BIGINT, kind STRING, path STRING, owner STRING, "
    "committed_at TIMESTAMP, bytes BIGINT"
)
STREAM_LOG_READERS = "reader_id BIGINT, log STRING, next_batch BIGINT"

SCHEMAS = {
    "eod_prices": EOD_PRICES,
    "revenue": REVENUE,
    "fcf": FCF,
    "eps": EPS,
    "net_margin": NET_MARGIN,
    "company_docs": COMPANY_DOCS,
    "directory_pages": DIRECTORY_PAGES,
    "delimited_files": DELIMITED_FILES,
    "kv_pairs": KV_PAIRS,
    "kv_probes": KV_PROBES,
    "stream_log_folders": STREAM_LOG_FOLDERS,
    "stream_log_readers": STREAM_LOG_READERS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a relational table over JDBC.

    With ``partition_column`` and bounds the scan is split into ``num_partitions``
    range queries that run in parallel on the executors; without them the whole
    table comes through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
