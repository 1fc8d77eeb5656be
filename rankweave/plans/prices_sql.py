"""Reference SQL for the quote-feed queries (DuckDB dialect, views named after tables)."""

from rankweave.plans.ranking_sql import CLEAN_PRICES_CTE

LATEST_PRICES = "WITH " + CLEAN_PRICES_CTE + "\nSELECT * FROM clean"

EOD_PRICE_LOAD = "WITH " + CLEAN_PRICES_CTE + """
SELECT * FROM clean WHERE close > 0 AND adj_close > 0"""

DUPLICATE_PRICE_KEYS = """
SELECT ticker_symbol, eod_date, count(*) AS row_count, count(DISTINCT loaded_at) AS version_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM eod_prices GROUP BY ticker_symbol, eod_date HAVING count(*) > 1"""

LATE_PRICE_ROWS = """
WITH d AS (SELECT DISTINCT * FROM eod_prices),
f AS (SELECT *, min(loaded_at) OVER (PARTITION BY ticker_symbol, eod_date) AS first_loaded FROM d)
SELECT ticker_symbol, eod_date, loaded_at,
       CAST(floor(epoch_us(loaded_at) / 86400000000.0 - (eod_date - DATE '1970-01-01')) AS INTEGER) AS delay_days,
       first_loaded < loaded_at AS is_correction
FROM f WHERE loaded_at >= timezone('UTC', CAST(eod_date + 2 AS TIMESTAMP))"""

PRICE_GAPS = "WITH " + CLEAN_PRICES_CTE + """,
numbered AS (
  SELECT ticker_symbol, eod_date, lag(eod_date) OVER (PARTITION BY ticker_symbol ORDER BY eod_date) AS gap_start
  FROM clean
)
SELECT ticker_symbol, gap_start, eod_date AS gap_end, CAST(eod_date - gap_start AS INTEGER) AS gap_days
FROM numbered WHERE gap_start IS NOT NULL AND eod_date - gap_start > 7"""


ADJUSTMENT_BREAKS = "WITH " + CLEAN_PRICES_CTE + """,
r AS (
  SELECT ticker_symbol, eod_date, adj_close, loaded_at,
         lag(eod_date) OVER w AS previous_date, lag(adj_close) OVER w AS previous_close, lag(loaded_at) OVER w AS previous_load
  FROM clean WINDOW w AS (PARTITION BY ticker_symbol ORDER BY eod_date)
), shared AS (
  SELECT r.*, a.loaded_at AS load_loaded_at, a.adj_close AS load_close, b.adj_close AS load_previous,
         row_number() OVER (PARTITION BY r.ticker_symbol, r.eod_date ORDER BY a.loaded_at DESC) AS n
  FROM r JOIN (SELECT DISTINCT * FROM eod_prices) a ON a.ticker_symbol = r.ticker_symbol AND a.eod_date = r.eod_date
  JOIN (SELECT DISTINCT * FROM eod_prices) b
    ON b.ticker_symbol = r.ticker_symbol AND b.eod_date = r.previous_date AND b.loaded_at = a.loaded_at
  WHERE r.loaded_at <> r.previous_load
)
SELECT ticker_symbol, eod_date, previous_date,
       (adj_close - previous_close) / nullif(previous_close, 0) AS day_change,
       (load_close - load_previous) / nullif(load_previous, 0) AS load_change, load_loaded_at
FROM shared WHERE n = 1"""
