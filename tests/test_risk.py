"""Repaired price histories and ticker risk: reference SQL, and small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest

from rankweave.plans import risk, risk_sql
from rankweave.sources.tables import EOD_PRICES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    assert_same_rows(risk.repaired_price_history(spark, tables), tables, risk_sql.REPAIRED_PRICE_HISTORY, key=["ticker_symbol", "eod_date"])
    measures = risk.ticker_risk(spark, tables).drop("peak_date", "low_date")
    assert_same_rows(measures, tables, risk_sql.TICKER_RISK, rel=1e-7, key=["ticker_symbol"])


def _history(spark, loads):
    """Made-up quotes: per load of a ticker, the day it came and ``{day: (close, adj_close)}``."""
    day = lambda d: dt.date(2012, 3, d)
    rows = [(t, day(d), c, a, 1, dt.datetime(2012, 4, n)) for t, n, quotes in loads for d, (c, a) in quotes.items()]
    return spark.createDataFrame(rows + rows[:2], EOD_PRICES)


def test_resent_part_of_a_history_leaves_no_jump(spark):
    """Days 3 to 5 are sent again with all adjustments halved, and a corrected close on day 4."""
    first = {d: (10.0 + d, 10.0 + d) for d in range(1, 8)} | {6: (16.0, None)}
    again = {3: (13.0, 6.5), 4: (20.0, 10.0), 5: (15.0, 7.5)}
    rows = risk.repaired_prices(_history(spark, [("A", 1, first), ("A", 2, again), ("B", 1, {1: (4.0, 2.0)}), ("B", 2, {2: (4.0, 1.0)})])).collect()
    got = {(r.ticker_symbol, r.eod_date.day): r.repaired_adj_close for r in rows}
    assert got == pytest.approx({("A", 1): 11, ("A", 2): 12, ("A", 3): 13, ("A", 4): 20, ("A", 5): 15, ("A", 7): 17, ("B", 1): 2, ("B", 2): 1})


def test_deepest_fall_and_tickers_without_changes(spark):
    prices = {"fall": [5, 8, 6, 9, 3, 4], "rise": [1, 2, 3, 4, 5, 6], "flat": [7] * 6, "one": [1]}
    loads = [(t, 1, {d: (float(p), float(p)) for d, p in enumerate(ps, 1)}) for t, ps in prices.items()]
    got = {r.ticker_symbol: r for r in risk.risk_measures(risk.repaired_prices(_history(spark, loads))).collect()}
    fall = got["fall"]
    assert (fall.max_drawdown, fall.peak_date.day, fall.low_date.day) == (pytest.approx(2 / 3), 4, 5)
    assert got["rise"].max_drawdown == 0 and got["rise"].peak_date is None and got["rise"].beta is not None
    assert (got["flat"].deviation, got["flat"].beta, got["flat"].market_correlation) == (0, 0, None)
    assert (got["one"].change_count, got["one"].deviation, got["one"].beta, got["one"].max_drawdown) == (0, None, None, 0)
