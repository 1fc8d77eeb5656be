"""The quote stream's clean log under changing numbers of buckets."""

from __future__ import annotations

import datetime as dt

from rankweave.plans import ranking as R
from rankweave.sources.tables import EOD_PRICES
from rankweave.streaming import prices as Q


def _quotes(spark, first, days):
    """Made-up quotes of 40 tickers, one price a day."""
    rows = [
        (f"T{i:02d}", dt.date(2012, 1, 2) + dt.timedelta(days=d), 1.0 + i + d, 1.0 + i + d * (i % 3 + 1), 1, dt.datetime(2012, 1, 3) + dt.timedelta(days=d))
        for i in range(40)
        for d in range(first, first + days)
    ]
    return spark.createDataFrame(rows, EOD_PRICES)


def test_readers_and_restarts_with_another_number_of_buckets(spark, scratch):
    parts = [_quotes(spark, 0, 3), _quotes(spark, 3, 2), _quotes(spark, 2, 4)]
    for part, buckets in zip(parts, (64, 16, 5)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        Q.run_quote_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", True, True, buckets=buckets, compact_every=2)
    quotes = parts[0].union(parts[1]).union(parts[2])
    clean = R.clean_prices(quotes)
    same = lambda got, want: sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert same(Q.streamed_clean_prices(spark, f"{scratch}/out").select(*clean.columns), clean)
    returns = R.returns_from_prices(clean)
    assert same(Q.streamed_returns(spark, f"{scratch}/out").select(*returns.columns), returns)
    got = {r.ticker_symbol: r.avg_return for r in Q.streamed_scores(spark, f"{scratch}/out").collect()}
    want = {r.ticker_symbol: r.avg_return for r in R.return_scores_from_returns(returns).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
