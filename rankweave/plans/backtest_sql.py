"""Reference SQL for the backtest queries (DuckDB dialect)."""

from rankweave.plans.ranking_sql import CLEAN_PRICES_CTE, MONTH_ENDS_CTE, MONTHLY_RANKING_REBALANCE

_GAINS = "WITH ranking AS (" + MONTHLY_RANKING_REBALANCE + "),\n" + CLEAN_PRICES_CTE + ",\n" + MONTH_ENDS_CTE + """,
periods AS (
  SELECT * FROM (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS until FROM month_ends) WHERE until IS NOT NULL
),
priced AS (SELECT * FROM clean WHERE adj_close > 0),
opened AS (
  SELECT p.as_of, p.until, c.ticker_symbol, max_by(c.adj_close, c.eod_date) AS opening
  FROM periods p JOIN priced c ON c.eod_date <= p.as_of GROUP BY ALL
),
gains AS (
  SELECT o.as_of, o.ticker_symbol, max_by(c.adj_close, c.eod_date) / any_value(o.opening) - 1 AS gain
  FROM opened o JOIN priced c ON c.ticker_symbol = o.ticker_symbol AND c.eod_date <= o.until GROUP BY ALL
)"""

RANKING_BACKTEST = _GAINS + """,
held AS (
  SELECT as_of, ticker_symbol FROM ranking
  QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY norm_rank, ticker_symbol) <= 10
),
portfolio AS (
  SELECT as_of, count(*) AS held_count, avg(gain) AS portfolio_return
  FROM held LEFT JOIN gains USING (as_of, ticker_symbol) GROUP BY as_of
),
market AS (
  SELECT g.as_of, avg(gain) AS market_return
  FROM gains g JOIN clean c ON c.eod_date = g.as_of AND c.ticker_symbol = g.ticker_symbol GROUP BY g.as_of
)
SELECT as_of, until, CAST(coalesce(held_count, 0) AS INTEGER) AS held_count, portfolio_return, market_return,
       product(1 + coalesce(portfolio_return, 0)) OVER (ORDER BY as_of) AS portfolio_value
FROM periods LEFT JOIN portfolio USING (as_of) LEFT JOIN market USING (as_of)"""

FACTOR_FORECAST_POWER = _GAINS + """,
stacked AS (
  SELECT as_of, gain, unnest(['sharpe_ratio_rank', 'sharpe_revg_rank', 'sharpe_fcfg_rank', 'price_to_deps_rank', 'norm_rank']) AS factor,
         unnest([sharpe_ratio_rank, sharpe_revg_rank, sharpe_fcfg_rank, price_to_deps_rank, norm_rank]) AS value
  FROM ranking JOIN gains USING (as_of, ticker_symbol)
),
ranks AS (
  SELECT as_of, factor,
         rank() OVER (PARTITION BY as_of, factor ORDER BY value) + count(*) OVER (PARTITION BY as_of, factor, value) / 2 AS x,
         rank() OVER (PARTITION BY as_of, factor ORDER BY gain) + count(*) OVER (PARTITION BY as_of, factor, gain) / 2 AS y
  FROM stacked
),
found AS (
  SELECT as_of, factor, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(-corr(x, y), 9) END AS c
  FROM ranks GROUP BY as_of, factor
)
SELECT p.as_of, f.factor, coalesce(n, 0) AS ticker_count, c AS rank_correlation
FROM periods p
CROSS JOIN (SELECT unnest(['sharpe_ratio_rank', 'sharpe_revg_rank', 'sharpe_fcfg_rank', 'price_to_deps_rank', 'norm_rank']) AS factor) f
LEFT JOIN found d ON d.as_of = p.as_of AND d.factor = f.factor"""

REBALANCE_ORDERS = "WITH ranking AS (" + MONTHLY_RANKING_REBALANCE + "),\n" + CLEAN_PRICES_CTE + ",\n" + MONTH_ENDS_CTE + """,
periods AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS until FROM month_ends),
priced AS (
  SELECT p.as_of, c.ticker_symbol, max_by(c.adj_close, c.eod_date) AS price
  FROM periods p JOIN clean c ON c.eod_date <= p.as_of AND c.adj_close > 0 GROUP BY ALL
),
picked AS (
  SELECT as_of, ticker_symbol FROM ranking
  QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY norm_rank, ticker_symbol) <= 10
),
held AS (
  SELECT k.as_of, p.until, k.ticker_symbol, b.price / a.price AS growth
  FROM picked k JOIN periods p USING (as_of) JOIN priced a USING (as_of, ticker_symbol)
  LEFT JOIN priced b ON b.as_of = p.until AND b.ticker_symbol = k.ticker_symbol
),
worths AS (
  SELECT p.as_of, n, 1000000 * coalesce(product(coalesce(mean, 1)) OVER (ORDER BY p.as_of ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS worth
  FROM periods p LEFT JOIN (SELECT as_of, count(*) AS n, avg(growth) AS mean FROM held GROUP BY as_of) h ON h.as_of = p.as_of
),
parts AS (SELECT h.*, worth / n AS part FROM held h JOIN worths USING (as_of))
SELECT coalesce(a.as_of, b.until) AS as_of, coalesce(a.ticker_symbol, b.ticker_symbol) AS ticker_symbol,
       round(coalesce(b.part * b.growth, 0), 2) AS value_before, round(coalesce(a.part, 0), 2) AS value_after,
       round(coalesce(a.part, 0) - coalesce(b.part * b.growth, 0), 2) AS order_value
FROM parts a FULL JOIN (SELECT * FROM parts WHERE until IS NOT NULL) b ON a.as_of = b.until AND a.ticker_symbol = b.ticker_symbol"""
