"""Quote-feed and key/value queries agree with reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from rankweave.plans import keys as K
from rankweave.plans import keys_sql as KS
from rankweave.plans import prices as P
from rankweave.plans import prices_sql as PS
from rankweave.plans import stream_logs as L
from rankweave.plans import stream_logs_sql as LS
from tests.compare import assert_same_rows

CASES = [
    (P.eod_price_load, PS.EOD_PRICE_LOAD, ["ticker_symbol", "eod_date"]),
    (P.eod_price_upsert, PS.LATEST_PRICES, ["ticker_symbol", "eod_date"]),
    (P.duplicate_price_keys, PS.DUPLICATE_PRICE_KEYS, ["ticker_symbol", "eod_date"]),
    (P.late_price_rows, PS.LATE_PRICE_ROWS, ["ticker_symbol", "eod_date", "loaded_at"]),
    (P.price_gaps, PS.PRICE_GAPS, ["ticker_symbol", "gap_start"]),
    (P.adjustment_breaks, PS.ADJUSTMENT_BREAKS, ["ticker_symbol", "eod_date"]),
    (L.stream_log_retention, LS.STREAM_LOG_RETENTION, ["folder_id"]),
    (K.kv_lookup, KS.KV_LOOKUP, None),
    (K.duplicate_kv_names, KS.DUPLICATE_KV_NAMES, ["name"]),
    (K.kv_load_with_key_check, KS.KV_LOAD_WITH_KEY_CHECK, ["name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, fn, sql, key, dataset):
    tables = f"{data_root}/{dataset}"
    assert_same_rows(fn(spark, tables), tables, sql, key=key)


def test_upsert_is_idempotent(spark, sf001):
    from rankweave.session import job_dir
    from rankweave.sources.tables import read_table

    first = sorted(map(tuple, P.eod_price_upsert(spark, sf001).collect()))
    raw = read_table(spark, sf001, "eod_prices")
    again = P.merge_latest(spark, job_dir(spark, "eod_price_upsert", sf001, "prices"), raw)
    assert sorted(map(tuple, again.collect())) == first
    # Re-applying only the older rows never replaces the newer ones.
    older = raw.where(raw.loaded_at < "2012-07-01")
    after_old = P.merge_latest(spark, job_dir(spark, "eod_price_upsert", sf001, "prices"), older)
    assert sorted(map(tuple, after_old.collect())) == first


def _plain(x: float) -> str:
    """Shortest round-trip digits of ``x`` in plain notation, at least one decimal."""
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_export_formats(spark, sf001):
    import datetime as dt

    import pandas as pd

    rows = P.export_prices_formatted(spark, sf001).collect()
    raw = pd.read_parquet(f"{sf001}/eod_prices.parquet")
    latest = raw.sort_values("loaded_at").groupby(["ticker_symbol", "eod_date"]).tail(1)
    expected = {}
    for r in latest.itertuples():
        ts = r.loaded_at.tz_convert("UTC") if r.loaded_at.tzinfo else r.loaded_at
        expected[(r.ticker_symbol, r.eod_date.strftime("%d-%b-%Y"))] = (
            "" if pd.isna(r.close) else _plain(float(r.close)),
            "" if pd.isna(r.adj_close) else _plain(float(r.adj_close)),
            "" if pd.isna(r.volume) else str(int(r.volume)),
            ts.strftime("%d-%b-%Y %H:%M:%S"),
        )
    assert len(rows) == len(expected)
    for r in rows:
        assert (r.close, r.adj_close, r.volume, r.loaded_at) == expected[(r.ticker_symbol, r.eod_date)]
    assert dt.date(2012, 3, 8).strftime("%d-%b-%Y") == "08-Mar-2012"


def test_export_file_is_quoted_with_header(spark, sf001):
    from rankweave.session import job_dir

    P.export_prices_formatted(spark, sf001)
    text = spark.read.text(job_dir(spark, "export_prices_formatted", sf001, "csv")).collect()
    lines = [r.value for r in text]
    assert lines[0] == '"ticker_symbol","eod_date","close","adj_close","volume","loaded_at"'
    assert all(line.startswith('"') and line.endswith('"') for line in lines)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from rankweave.plans import companies as C

    fns = [P.late_price_rows, P.export_prices_formatted, C.approx_distinct_companies_by_month]
    runs = []
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            runs.append([sorted(map(tuple, f(spark, sf001).collect()), key=repr) for f in fns])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs[0] == runs[1] == runs[2]


def test_short_date_literals(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from rankweave.functions.formats import parse_short_date

    df = spark.createDataFrame([("01-JAN-11",), ("08-mar-12",), ("bad",), (None,)], "t string")
    got = [r.d for r in df.select(parse_short_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2011, 1, 1), dt.date(2012, 3, 8), None, None]
