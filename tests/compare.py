"""Compare a Spark result with a reference SQL result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "eod_prices", "revenue", "fcf", "eps", "net_margin", "company_docs", "directory_pages",
    "delimited_files", "kv_pairs", "kv_probes", "stream_log_folders", "stream_log_readers",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, key: list[str] | None = None):
    cols, ref = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(ref), f"row count {len(got)} != reference {len(ref)}"
    if key:
        idx = [got_cols.index(k) for k in key]

        def kf(r):
            return tuple((r[i] is None, str(_norm(r[i]))) for i in idx)
    else:
        kf = _sort_key
    got_s = sorted(got, key=kf)
    ref_s = sorted(ref, key=kf)
    for g, r in zip(got_s, ref_s):
        assert all(_close(a, b, rel) for a, b in zip(g, r)), f"\n spark: {g}\n   ref: {r}"
