"""Reference SQL for repaired price histories and ticker risk (DuckDB dialect)."""

from rankweave.plans.ranking_sql import CLEAN_PRICES_CTE

_REPAIRED = "WITH " + CLEAN_PRICES_CTE + """,
usable AS (
  SELECT *, lag(eod_date) OVER w AS p_date, lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj
  FROM clean WHERE close > 0 AND adj_close > 0 WINDOW w AS (PARTITION BY ticker_symbol ORDER BY eod_date)
),
sent AS (SELECT DISTINCT ticker_symbol, eod_date, loaded_at, adj_close / close AS ratio FROM eod_prices WHERE close > 0 AND adj_close > 0),
steps AS (
  SELECT u.ticker_symbol, u.eod_date, max_by(d.ratio / p.ratio, d.loaded_at) AS step
  FROM usable u
  JOIN sent d ON d.ticker_symbol = u.ticker_symbol AND d.eod_date = u.eod_date
  JOIN sent p ON p.ticker_symbol = u.ticker_symbol AND p.eod_date = u.p_date AND p.loaded_at = d.loaded_at
  GROUP BY ALL
),
moved AS (
  SELECT u.*, close / p_close * coalesce(step, (adj_close / close) / (p_adj / p_close)) AS growth
  FROM usable u LEFT JOIN steps USING (ticker_symbol, eod_date)
),
repaired AS (
  SELECT ticker_symbol, eod_date, close, adj_close,
         last_value(adj_close) OVER (PARTITION BY ticker_symbol ORDER BY eod_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           / exp(coalesce(sum(ln(growth)) OVER (PARTITION BY ticker_symbol ORDER BY eod_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0))
           AS repaired_adj_close
  FROM moved
)"""

REPAIRED_PRICE_HISTORY = _REPAIRED + "\nSELECT * FROM repaired"

# The dates of the fall are left out: equal falls may name any of theirs.
TICKER_RISK = _REPAIRED + """,
changes AS (
  SELECT *, repaired_adj_close / lag(repaired_adj_close) OVER w - 1 AS change, max(repaired_adj_close) OVER w AS top
  FROM repaired WINDOW w AS (PARTITION BY ticker_symbol ORDER BY eod_date)
),
both_changes AS (SELECT *, CASE WHEN change IS NOT NULL THEN avg(change) OVER (PARTITION BY eod_date) END AS market FROM changes)
SELECT ticker_symbol, count(change) AS change_count, round(stddev_pop(change), 9) AS deviation,
       CASE WHEN stddev_pop(market) >= 1e-12 THEN round(covar_pop(change, market) / var_pop(market), 9) END AS beta,
       CASE WHEN stddev_pop(market) >= 1e-12 AND stddev_pop(change) >= 1e-12
            THEN round(covar_pop(change, market) / stddev_pop(change) / stddev_pop(market), 9) END AS market_correlation,
       round(max(1 - repaired_adj_close / top), 9) AS max_drawdown
FROM both_changes GROUP BY ticker_symbol"""
