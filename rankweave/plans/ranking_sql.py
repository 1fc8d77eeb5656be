"""Reference SQL for the ranking queries, written independently of the DataFrame code.

Each constant is one standalone query over views named after the input tables
(``eod_prices``, ``revenue``, ``fcf``, ``eps``, ``net_margin``) in a SQL engine with
window functions and ``QUALIFY`` (DuckDB). Growth is spelled as the ordinal
self-join the original scripts used, so it checks the ``lag`` implementation
independently. Tests run these and compare results with the Spark queries.
"""

CLEAN_PRICES_CTE = """clean AS (
  SELECT ticker_symbol, eod_date, close, adj_close, volume, loaded_at FROM eod_prices
  QUALIFY row_number() OVER (PARTITION BY ticker_symbol, eod_date ORDER BY loaded_at DESC) = 1
)"""

DAILY_RETURNS_CTE = CLEAN_PRICES_CTE + """,
numbered AS (
  SELECT ticker_symbol, eod_date, adj_close,
         row_number() OVER (PARTITION BY ticker_symbol ORDER BY eod_date) AS idx
  FROM clean
),
returns AS (
  SELECT c.ticker_symbol, c.eod_date, c.adj_close,
         CASE WHEN p.adj_close = 0 THEN NULL
              ELSE (c.adj_close - p.adj_close) / p.adj_close END AS day_change
  FROM numbered c JOIN numbered p ON c.ticker_symbol = p.ticker_symbol AND c.idx = p.idx + 1
)"""

DAILY_RETURNS = "WITH " + DAILY_RETURNS_CTE + "\nSELECT * FROM returns"

RETURN_SCORES_CTE = DAILY_RETURNS_CTE + """,
return_scores AS (
  SELECT ticker_symbol, avg(day_change) AS avg_return,
         CASE WHEN stddev_pop(day_change) = 0 THEN NULL
              ELSE avg(day_change) / stddev_pop(day_change) END AS sharpe_ratio
  FROM returns GROUP BY ticker_symbol
)"""

RETURN_SCORES = "WITH " + RETURN_SCORES_CTE + "\nSELECT * FROM return_scores"

RETURN_SCORES_MOMENTS = "WITH " + DAILY_RETURNS_CTE + """
SELECT ticker_symbol, avg(day_change) AS avg_return,
       CASE WHEN avg(day_change * day_change) - avg(day_change) * avg(day_change) > 0
            THEN avg(day_change) / sqrt(avg(day_change * day_change) - avg(day_change) * avg(day_change))
       END AS sharpe_ratio
FROM returns GROUP BY ticker_symbol"""


def _growth_cte(name: str, table: str, value: str, out: str) -> str:
    return f"""{name}_rows AS (SELECT DISTINCT ticker_symbol, period, {value} FROM {table}),
{name}_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker_symbol ORDER BY period) AS idx FROM {name}_rows
),
{name} AS (
  SELECT c.ticker_symbol, c.period, c.{value}, (c.{value} - p.{value}) / p.{value} AS {out}
  FROM {name}_numbered c JOIN {name}_numbered p
    ON c.ticker_symbol = p.ticker_symbol AND c.idx = p.idx + 1
  WHERE p.{value} > 0
)"""


def _score_cte(name: str, source: str, value: str, mean: str, score: str, annual: bool) -> str:
    where = "WHERE period <> 'TTM'" if annual else ""
    having = "HAVING count(*) >= 2" if annual else ""
    return f"""{name} AS (
  SELECT ticker_symbol, avg({value}) AS {mean},
         CASE WHEN stddev_pop({value}) = 0 THEN NULL ELSE avg({value}) / stddev_pop({value}) END AS {score}
  FROM {source} {where} GROUP BY ticker_symbol {having}
)"""


REVENUE_GROWTH_CTE = _growth_cte("revenue_growth", "revenue", "revenue", "rev_growth")
REVENUE_GROWTH = "WITH " + REVENUE_GROWTH_CTE + "\nSELECT * FROM revenue_growth"
REVENUE_SCORES_CTE = REVENUE_GROWTH_CTE + ",\n" + _score_cte(
    "revenue_scores", "revenue_growth", "rev_growth", "avg_rev_growth", "sharpe_rev_growth", annual=False
)
REVENUE_SCORES = "WITH " + REVENUE_SCORES_CTE + "\nSELECT * FROM revenue_scores"

FCF_GROWTH_CTE = _growth_cte("fcf_growth", "fcf", "free_cash_flow", "fcf_growth")
FCF_GROWTH = "WITH " + FCF_GROWTH_CTE + "\nSELECT * FROM fcf_growth"
FCF_SCORES_CTE = FCF_GROWTH_CTE + ",\n" + _score_cte(
    "fcf_scores", "fcf_growth", "fcf_growth", "avg_fcfg", "sharpe_fcfg", annual=True
)
FCF_SCORES = "WITH " + FCF_SCORES_CTE + "\nSELECT * FROM fcf_scores"

NET_MARGIN_SCORES_CTE = _growth_cte("nm_growth", "net_margin", "net_margin", "nm_growth") + ",\n" + _score_cte(
    "net_margin_scores", "nm_growth", "nm_growth", "avg_nmg", "sharpe_nmg", annual=True
)
NET_MARGIN_SCORES = "WITH " + NET_MARGIN_SCORES_CTE + "\nSELECT * FROM net_margin_scores"

EPS_GROWTH_SCORES_CTE = _growth_cte("deps_growth", "eps", "diluted_eps", "deps_growth") + ",\n" + _score_cte(
    "eps_growth_scores", "deps_growth", "deps_growth", "avg_depsg", "sharpe_depsg", annual=True
)
EPS_GROWTH_SCORES = "WITH " + EPS_GROWTH_SCORES_CTE + "\nSELECT * FROM eps_growth_scores"

SCREENED_CTE = RETURN_SCORES_CTE + ",\n" + REVENUE_SCORES_CTE + """,
screened AS (
  SELECT r.ticker_symbol, r.sharpe_ratio, v.sharpe_rev_growth
  FROM return_scores r JOIN revenue_scores v ON r.ticker_symbol = v.ticker_symbol
  WHERE r.sharpe_ratio > 0 AND v.sharpe_rev_growth > 0
)"""
SCREENED_SCORES = "WITH " + SCREENED_CTE + "\nSELECT * FROM screened"


def _rank(score: str, desc: bool = True) -> str:
    direction = "DESC" if desc else "ASC"
    return (
        f"CAST(row_number() OVER (ORDER BY round({score}, 9) {direction} NULLS LAST, ticker_symbol) AS BIGINT)"
    )


RETURN_SCORE_RANKS = "WITH " + SCREENED_CTE + f"""
SELECT ticker_symbol, sharpe_ratio, {_rank('sharpe_ratio')} AS sharpe_ratio_rank FROM screened"""

REVENUE_SCORE_RANKS = "WITH " + SCREENED_CTE + f"""
SELECT ticker_symbol, sharpe_rev_growth, {_rank('sharpe_rev_growth')} AS sharpe_revg_rank FROM screened"""

FCF_SCORE_RANKS = "WITH " + FCF_SCORES_CTE + f"""
SELECT ticker_symbol, sharpe_fcfg, {_rank('sharpe_fcfg')} AS sharpe_fcfg_rank FROM fcf_scores"""

PE_CTE = CLEAN_PRICES_CTE + """,
pe AS (
  SELECT c.ticker_symbol, c.close / e.diluted_eps AS price_to_deps
  FROM clean c
  JOIN (SELECT DISTINCT ticker_symbol, diluted_eps FROM eps WHERE period = 'TTM' AND diluted_eps > 0) e
    ON c.ticker_symbol = e.ticker_symbol
  WHERE c.eod_date = DATE '2012-03-08'
)"""
PRICE_TO_EARNINGS = "WITH " + PE_CTE + "\nSELECT * FROM pe"
PRICE_TO_EARNINGS_RANKS = "WITH " + PE_CTE + f"""
SELECT ticker_symbol, price_to_deps, {_rank('price_to_deps', desc=False)} AS price_to_deps_rank FROM pe"""

FOUR_FACTOR_CTE = (
    "WITH "
    + SCREENED_CTE
    + ",\n"
    + FCF_SCORES_CTE
    + ",\n"
    + PE_CTE.replace("clean AS (", "clean_pe AS (", 1).replace("FROM clean c", "FROM clean_pe c")
    + f""",
r1 AS (SELECT ticker_symbol, {_rank('sharpe_ratio')} AS sharpe_ratio_rank FROM screened),
r2 AS (SELECT ticker_symbol, {_rank('sharpe_rev_growth')} AS sharpe_revg_rank FROM screened),
r3 AS (SELECT ticker_symbol, {_rank('sharpe_fcfg')} AS sharpe_fcfg_rank FROM fcf_scores),
r4 AS (SELECT ticker_symbol, {_rank('price_to_deps', desc=False)} AS price_to_deps_rank FROM pe),
four AS (
  SELECT r1.ticker_symbol, sharpe_ratio_rank, sharpe_revg_rank, sharpe_fcfg_rank, price_to_deps_rank,
         CAST(sharpe_ratio_rank * sharpe_ratio_rank + sharpe_revg_rank * sharpe_revg_rank
              + sharpe_fcfg_rank * sharpe_fcfg_rank + price_to_deps_rank * price_to_deps_rank AS DOUBLE) AS norm_rank
  FROM r1 JOIN r2 USING (ticker_symbol) JOIN r3 USING (ticker_symbol) JOIN r4 USING (ticker_symbol)
)"""
)
FOUR_FACTOR_RANKING = FOUR_FACTOR_CTE + "\nSELECT * FROM four"

RANKING_LEADERBOARD = FOUR_FACTOR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY norm_rank, ticker_symbol) AS INTEGER) AS position, ticker_symbol, norm_rank
FROM four ORDER BY norm_rank, ticker_symbol LIMIT 10"""

SIX_FACTOR_RANKING = (
    FOUR_FACTOR_CTE
    + ",\n"
    + NET_MARGIN_SCORES_CTE
    + ",\n"
    + EPS_GROWTH_SCORES_CTE
    + f""",
r5 AS (SELECT ticker_symbol, {_rank('sharpe_nmg')} AS sharpe_nm_rank FROM net_margin_scores),
r6 AS (SELECT ticker_symbol, {_rank('sharpe_depsg')} AS sharpe_deps_rank FROM eps_growth_scores)
SELECT ticker_symbol, sharpe_ratio_rank, sharpe_revg_rank, sharpe_fcfg_rank, price_to_deps_rank,
       sharpe_nm_rank, sharpe_deps_rank,
       CAST(norm_rank + sharpe_nm_rank * sharpe_nm_rank + sharpe_deps_rank * sharpe_deps_rank AS DOUBLE) AS norm_rank
FROM four JOIN r5 USING (ticker_symbol) JOIN r6 USING (ticker_symbol)"""
)

TWO_FACTOR_RANKING = (
    "WITH "
    + RETURN_SCORES_CTE.replace("FROM eod_prices", "FROM eod_prices WHERE eod_date > DATE '2011-01-01'", 1)
    + ",\n"
    + REVENUE_SCORES_CTE
    + f""",
screened AS (
  SELECT r.ticker_symbol, r.sharpe_ratio, v.sharpe_rev_growth
  FROM return_scores r JOIN revenue_scores v ON r.ticker_symbol = v.ticker_symbol
  WHERE r.sharpe_ratio > 0 AND v.sharpe_rev_growth > 0
),
ranked AS (
  SELECT ticker_symbol, {_rank('sharpe_ratio')} AS r1, {_rank('sharpe_rev_growth')} AS r2 FROM screened
)
SELECT ticker_symbol, sqrt(CAST(r1 * r1 + r2 * r2 AS DOUBLE)) AS norm_rank FROM ranked"""
)

PRICES_SINCE = "WITH " + CLEAN_PRICES_CTE + """
SELECT ticker_symbol, eod_date, close, adj_close FROM clean WHERE eod_date > DATE '2011-01-01'"""

PRICES_ON_DATE = "WITH " + CLEAN_PRICES_CTE + """
SELECT ticker_symbol, close, adj_close, volume, loaded_at FROM clean WHERE eod_date = DATE '2012-03-08'"""

EPS_TTM_SNAPSHOT = "SELECT DISTINCT ticker_symbol, diluted_eps, basic_eps FROM eps WHERE period = 'TTM'"

SERIES_ORDINAL = "WITH " + CLEAN_PRICES_CTE + """
SELECT ticker_symbol, eod_date, CAST(row_number() OVER (ORDER BY ticker_symbol, eod_date) AS BIGINT) AS idx FROM clean"""

FACTOR_SCORE_PANEL = (
    "WITH "
    + RETURN_SCORES_CTE
    + ",\n"
    + REVENUE_SCORES_CTE
    + ",\n"
    + FCF_SCORES_CTE
    + ",\n"
    + NET_MARGIN_SCORES_CTE
    + ",\n"
    + EPS_GROWTH_SCORES_CTE
    + ",\n"
    + PE_CTE.replace("clean AS (", "clean_pe AS (", 1).replace("FROM clean c", "FROM clean_pe c")
    + """,
tickers AS (
  SELECT ticker_symbol FROM return_scores UNION SELECT ticker_symbol FROM revenue_scores
  UNION SELECT ticker_symbol FROM fcf_scores UNION SELECT ticker_symbol FROM net_margin_scores
  UNION SELECT ticker_symbol FROM eps_growth_scores UNION SELECT ticker_symbol FROM pe
)
SELECT t.ticker_symbol, a.sharpe_ratio, b.sharpe_rev_growth, c.sharpe_fcfg, d.sharpe_nmg, e.sharpe_depsg,
       f.price_to_deps
FROM tickers t
LEFT JOIN return_scores a USING (ticker_symbol) LEFT JOIN revenue_scores b USING (ticker_symbol)
LEFT JOIN fcf_scores c USING (ticker_symbol) LEFT JOIN net_margin_scores d USING (ticker_symbol)
LEFT JOIN eps_growth_scores e USING (ticker_symbol) LEFT JOIN pe f USING (ticker_symbol)"""
)

FUNDAMENTALS_LOAD = """
SELECT ticker_symbol, period, metric, value FROM (
  SELECT DISTINCT ticker_symbol, period, 'revenue' AS metric, revenue AS value FROM revenue
  UNION ALL SELECT DISTINCT ticker_symbol, period, 'free_cash_flow', free_cash_flow FROM fcf
  UNION ALL SELECT DISTINCT ticker_symbol, period, 'diluted_eps', diluted_eps FROM eps
  UNION ALL SELECT DISTINCT ticker_symbol, period, 'basic_eps', basic_eps FROM eps
  UNION ALL SELECT DISTINCT ticker_symbol, period, 'net_margin', net_margin FROM net_margin
) WHERE regexp_full_match(period, '[0-9]{4}|TTM')"""

MONTH_ENDS_CTE = """month_ends AS (
  SELECT max(eod_date) AS as_of FROM clean
  WHERE eod_date BETWEEN DATE '2012-01-01' AND DATE '2012-12-31'
  GROUP BY month(eod_date)
)"""

PE_RANK_HISTORY = "WITH " + CLEAN_PRICES_CTE + ",\n" + MONTH_ENDS_CTE + """,
pe AS (
  SELECT m.as_of, c.ticker_symbol, c.close / e.diluted_eps AS price_to_deps
  FROM month_ends m JOIN clean c ON c.eod_date = m.as_of
  JOIN (SELECT DISTINCT ticker_symbol, diluted_eps FROM eps WHERE period = 'TTM' AND diluted_eps > 0) e
    ON c.ticker_symbol = e.ticker_symbol
)
SELECT as_of, ticker_symbol, price_to_deps,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY round(price_to_deps, 9) ASC NULLS LAST, ticker_symbol)
            AS BIGINT) AS price_to_deps_rank
FROM pe"""

RANKING_BY_CUTOFF_YEAR = "WITH " + CLEAN_PRICES_CTE + ",\n" + REVENUE_SCORES_CTE + """,
cutoffs AS (SELECT make_date(y, 1, 1) AS cutoff FROM range(2006, 2013) t(y)),
tagged AS (SELECT k.cutoff, c.* FROM cutoffs k JOIN clean c ON c.eod_date > k.cutoff),
numbered AS (
  SELECT cutoff, ticker_symbol, eod_date, adj_close,
         row_number() OVER (PARTITION BY cutoff, ticker_symbol ORDER BY eod_date) AS idx
  FROM tagged
),
returns AS (
  SELECT c.cutoff, c.ticker_symbol,
         CASE WHEN p.adj_close = 0 THEN NULL ELSE (c.adj_close - p.adj_close) / p.adj_close END AS day_change
  FROM numbered c JOIN numbered p
    ON c.cutoff = p.cutoff AND c.ticker_symbol = p.ticker_symbol AND c.idx = p.idx + 1
),
scores AS (
  SELECT cutoff, ticker_symbol,
         CASE WHEN stddev_pop(day_change) = 0 THEN NULL ELSE avg(day_change) / stddev_pop(day_change) END AS sharpe_ratio
  FROM returns GROUP BY cutoff, ticker_symbol
),
screened AS (
  SELECT s.cutoff, s.ticker_symbol, s.sharpe_ratio, v.sharpe_rev_growth
  FROM scores s JOIN revenue_scores v ON s.ticker_symbol = v.ticker_symbol
  WHERE s.sharpe_ratio > 0 AND v.sharpe_rev_growth > 0
),
ranked AS (
  SELECT cutoff, ticker_symbol,
         row_number() OVER (PARTITION BY cutoff ORDER BY round(sharpe_ratio, 9) DESC NULLS LAST, ticker_symbol) AS r1,
         row_number() OVER (PARTITION BY cutoff ORDER BY round(sharpe_rev_growth, 9) DESC NULLS LAST, ticker_symbol) AS r2
  FROM screened
)
SELECT cutoff, ticker_symbol, sqrt(CAST(r1 * r1 + r2 * r2 AS DOUBLE)) AS norm_rank FROM ranked"""

MONTHLY_RANKING_REBALANCE = "WITH " + CLEAN_PRICES_CTE + ",\n" + MONTH_ENDS_CTE + ",\n" + REVENUE_SCORES_CTE + ",\n" + FCF_SCORES_CTE + """,
visible AS (
  SELECT m.as_of, p.* FROM month_ends m JOIN eod_prices p
    ON p.eod_date <= m.as_of AND p.loaded_at < timezone('UTC', CAST(m.as_of + 1 AS TIMESTAMP))
),
pit AS (
  SELECT * FROM visible
  QUALIFY row_number() OVER (PARTITION BY as_of, ticker_symbol, eod_date ORDER BY loaded_at DESC) = 1
),
numbered AS (
  SELECT as_of, ticker_symbol, eod_date, adj_close,
         row_number() OVER (PARTITION BY as_of, ticker_symbol ORDER BY eod_date) AS idx
  FROM pit
),
returns AS (
  SELECT c.as_of, c.ticker_symbol,
         CASE WHEN p.adj_close = 0 THEN NULL ELSE (c.adj_close - p.adj_close) / p.adj_close END AS day_change
  FROM numbered c JOIN numbered p ON c.as_of = p.as_of AND c.ticker_symbol = p.ticker_symbol AND c.idx = p.idx + 1
),
scores AS (
  SELECT as_of, ticker_symbol,
         CASE WHEN stddev_pop(day_change) = 0 THEN NULL ELSE avg(day_change) / stddev_pop(day_change) END AS sharpe_ratio
  FROM returns GROUP BY as_of, ticker_symbol
),
screened AS (
  SELECT s.as_of, s.ticker_symbol, s.sharpe_ratio, v.sharpe_rev_growth
  FROM scores s JOIN revenue_scores v ON s.ticker_symbol = v.ticker_symbol
  WHERE s.sharpe_ratio > 0 AND v.sharpe_rev_growth > 0
),
pe AS (
  SELECT p.as_of, p.ticker_symbol, p.close / e.diluted_eps AS price_to_deps
  FROM pit p JOIN (SELECT DISTINCT ticker_symbol, diluted_eps FROM eps WHERE period = 'TTM' AND diluted_eps > 0) e
    ON p.ticker_symbol = e.ticker_symbol
  WHERE p.eod_date = p.as_of
),
r1 AS (SELECT as_of, ticker_symbol, row_number() OVER (PARTITION BY as_of ORDER BY round(sharpe_ratio, 9) DESC NULLS LAST, ticker_symbol) AS sharpe_ratio_rank FROM screened),
r2 AS (SELECT as_of, ticker_symbol, row_number() OVER (PARTITION BY as_of ORDER BY round(sharpe_rev_growth, 9) DESC NULLS LAST, ticker_symbol) AS sharpe_revg_rank FROM screened),
r3 AS (SELECT ticker_symbol, row_number() OVER (ORDER BY round(sharpe_fcfg, 9) DESC NULLS LAST, ticker_symbol) AS sharpe_fcfg_rank FROM fcf_scores),
r4 AS (SELECT as_of, ticker_symbol, row_number() OVER (PARTITION BY as_of ORDER BY round(price_to_deps, 9) ASC NULLS LAST, ticker_symbol) AS price_to_deps_rank FROM pe)
SELECT r1.as_of, r1.ticker_symbol,
       CAST(sharpe_ratio_rank AS BIGINT) AS sharpe_ratio_rank, CAST(sharpe_revg_rank AS BIGINT) AS sharpe_revg_rank,
       CAST(sharpe_fcfg_rank AS BIGINT) AS sharpe_fcfg_rank, CAST(price_to_deps_rank AS BIGINT) AS price_to_deps_rank,
       CAST(sharpe_ratio_rank * sharpe_ratio_rank + sharpe_revg_rank * sharpe_revg_rank
            + sharpe_fcfg_rank * sharpe_fcfg_rank + price_to_deps_rank * price_to_deps_rank AS DOUBLE) AS norm_rank
FROM r1 JOIN r2 USING (as_of, ticker_symbol) JOIN r3 USING (ticker_symbol) JOIN r4 USING (as_of, ticker_symbol)"""
