"""Backtest queries against reference SQL, and their building blocks on small rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from rankweave.operators.asof import latest_at
from rankweave.plans import backtest, backtest_sql
from tests.compare import assert_same_rows

CASES = [
    (backtest.ranking_backtest, backtest_sql.RANKING_BACKTEST, ["as_of"]),
    (backtest.factor_forecast_power, backtest_sql.FACTOR_FORECAST_POWER, ["as_of", "factor"]),
    (backtest.rebalance_orders, backtest_sql.REBALANCE_ORDERS, ["as_of", "ticker_symbol"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, fn, sql, key, dataset):
    tables = f"{data_root}/{dataset}"
    assert_same_rows(fn(spark, tables), tables, sql, key=key)


def test_latest_value_at_each_date(spark):
    day = [dt.date(2020, 1, d) for d in range(1, 10)]
    rows = [("a", day[0], 1.0), ("a", day[1], 2.0), ("a", day[5], 3.0), ("b", day[4], 4.0), ("c", day[8], 5.0)]
    points = [day[7], day[1], day[2], day[4]]
    got = latest_at(spark.createDataFrame(rows, "k string, d date, v double"), "k", "d", "v", points).collect()
    want = []
    for k in "abc":
        for p in points:
            earlier = [(d, v) for key, d, v in rows if key == k and d <= p]
            want += [(k, p, max(earlier)[1])] if earlier else []
    assert sorted(map(tuple, got)) == sorted(want)
    assert latest_at(spark.createDataFrame(rows, "k string, d date, v double"), "k", "d", "v", []).count() == 0


def test_rank_correlation_with_ties_and_constants(spark):
    rows = [("ties", x, y) for x, y in [(1, 2), (1, 2), (2, 9), (3, 1), (3, 4), (3, 4), (7, 7)]]
    rows += [("constant", 1, y) for y in range(4)] + [("single", 1, 1)] + [("turned", x, -(x**3)) for x in range(9)]
    frame = pd.DataFrame(rows, columns=["g", "x", "y"])
    got = backtest.rank_correlations(spark.createDataFrame(frame.astype({"x": float, "y": float})), ["g"], "x", "y").collect()
    assert {r.g: r.n for r in got} == frame.groupby("g").size().to_dict()
    found = {r.g: r.correlation for r in got}
    ties = frame[frame.g == "ties"]
    assert found["ties"] == pytest.approx(ties.x.rank().corr(ties.y.rank()))
    assert found["turned"] == pytest.approx(-1)
    assert found["constant"] is None and found["single"] is None


def test_orders_keep_equal_parts_and_wait_in_cash(spark):
    """Made-up prices over four dates; nothing is picked at the third, and "c" has no price at the first."""
    day = [dt.date(2020, m, 1) for m in range(1, 5)]
    prices = {"a": [1.0, 2.0, 2.0, 2.0], "b": [4.0, 4.0, 2.0, 1.0], "c": [None, 5.0, 10.0, 10.0]}
    values = [(d, k, p) for k, ps in prices.items() for d, p in zip(day, ps) if p]
    picks = [(day[0], k) for k in "abc"] + [(day[1], k) for k in "bc"] + [(day[3], "a")]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    got = backtest.orders(frame(picks, "as_of date, ticker_symbol string"), frame(values, "as_of date, ticker_symbol string, adj_close double"), day, 100)
    assert sorted((r[0].month, *r[1:]) for r in got.collect()) == [
        (1, "a", 0, 50, 50), (1, "b", 0, 50, 50),
        (2, "a", 100, 0, -100), (2, "b", 50, 75, 25), (2, "c", 0, 75, 75),
        (3, "b", 37.5, 0, -37.5), (3, "c", 150, 0, -150),
        (4, "a", 0, 187.5, 187.5),
    ]
