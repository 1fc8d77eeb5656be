"""Multi-factor ranking: growth series, stability scores, per-factor ranks, composites.

Pure functions take DataFrames; the ``*_job``-free functions at the bottom of the
module take ``(spark, tables_dir)`` and read the input tables themselves.

Pipeline shape (one lazy plan per result):

    raw quotes --latest per (ticker, date)--> clean prices --lag per ticker--> daily returns
    fundamentals --distinct--> growth from a positive base --> per-ticker score
    scores --screen--> per-factor rank (each factor in its own population) --> join --> norm

Every factor is ranked in its own population *before* the final join, so ranks can
have gaps in the result and exceed its row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.latest import latest_per_key, utc_midnight_micros
from rankweave.operators.ranking import join_ranks, leaderboard, rank_by, rank_norm
from rankweave.operators.scores import price_to_earnings as pe_on_date
from rankweave.operators.scores import screen_positive, stability_score
from rankweave.operators.series import global_ordinal, growth, with_previous
from rankweave.session import cut_lineage, job_dir, run_concurrently
from rankweave.sources.sinks import replace_table
from rankweave.sources.tables import read_table

KEY = "ticker_symbol"
TTM = "TTM"
# Dates the ranking scripts were run with: the two-factor price cutoff and the P/E date.
TWO_FACTOR_CUTOFF = dt.date(2011, 1, 1)
PE_AS_OF = dt.date(2012, 3, 8)


# ----------------------------------------------------------------------------- prices


def clean_prices(eod: DataFrame) -> DataFrame:
    """Latest-loaded row per (ticker_symbol, eod_date); nulls are kept."""
    return latest_per_key(eod, [KEY, "eod_date"], ["loaded_at"], ["close", "adj_close", "volume"]).select(
        KEY, "eod_date", "close", "adj_close", "volume", "loaded_at"
    )


def returns_from_prices(prices: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Day-over-day change in ``adj_close`` per ticker; each ticker's first row is dropped.

    No base guard: a zero or null base gives a null change and the row stays. The
    lag runs per (ticker, year) slice with the year boundaries stitched, so one
    ticker's history is not sorted in a single task.
    """
    keys = [*extra_keys, KEY]
    x = prices.select(*keys, "eod_date", "adj_close")
    return growth(x, keys, "eod_date", "adj_close", "day_change", positive_base=False, split=F.year("eod_date"))


def return_scores_from_returns(returns: DataFrame, method: str = "stddev", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    keys = [*extra_keys, KEY]
    return _score(returns, keys, "day_change", "avg_return", "sharpe_ratio", method=method)


def _score(df, keys, value, mean_col, score_col, min_rows=None, method="stddev"):
    if len(keys) == 1:
        return stability_score(df, keys[0], value, mean_col, score_col, min_rows, method)
    packed = df.withColumn("_k", F.struct(*keys))
    out = stability_score(packed, "_k", value, mean_col, score_col, min_rows, method)
    return out.select(*[F.col("_k")[k].alias(k) for k in keys], mean_col, score_col)


# ----------------------------------------------------------------------- fundamentals


def revenue_growth_of(revenue: DataFrame) -> DataFrame:
    rev = revenue.select(KEY, "period", "revenue").distinct()
    return growth(rev, KEY, "period", "revenue", "rev_growth", positive_base=True)


def revenue_scores_of(revenue: DataFrame) -> DataFrame:
    """Revenue growth score; the step into TTM is included."""
    return stability_score(revenue_growth_of(revenue), KEY, "rev_growth", "avg_rev_growth", "sharpe_rev_growth")


def fcf_growth_of(fcf: DataFrame) -> DataFrame:
    x = fcf.select(KEY, "period", "free_cash_flow").distinct()
    return growth(x, KEY, "period", "free_cash_flow", "fcf_growth", positive_base=True)


def _annual_growth_scores(df: DataFrame, value: str, mean_col: str, score_col: str) -> DataFrame:
    """Growth from a positive base, TTM step excluded, at least two growth rows."""
    x = df.select(KEY, "period", value).distinct()
    g = growth(x, KEY, "period", value, "_g", positive_base=True).where(F.col("period") != TTM)
    return stability_score(g, KEY, "_g", mean_col, score_col, min_rows=2)


def fcf_scores_of(fcf: DataFrame) -> DataFrame:
    return _annual_growth_scores(fcf, "free_cash_flow", "avg_fcfg", "sharpe_fcfg")


def net_margin_scores_of(net_margin: DataFrame) -> DataFrame:
    return _annual_growth_scores(net_margin, "net_margin", "avg_nmg", "sharpe_nmg")


def eps_growth_scores_of(eps: DataFrame) -> DataFrame:
    return _annual_growth_scores(eps, "diluted_eps", "avg_depsg", "sharpe_depsg")


# --------------------------------------------------------------------------- rankings


def screened_scores_of(return_scores: DataFrame, revenue_scores: DataFrame) -> DataFrame:
    return screen_positive(return_scores, revenue_scores, KEY, "sharpe_ratio", "sharpe_rev_growth")


def _ranked(df: DataFrame, score: str, rank_col: str, descending: bool = True, by=()) -> DataFrame:
    cols = [*by, KEY, score]
    return rank_by(df.select(*cols), score, KEY, rank_col, descending=descending, by=by).select(*cols, rank_col)


def four_factor_from_scores(
    return_scores: DataFrame,
    revenue_scores: DataFrame,
    fcf_scores: DataFrame,
    pe: DataFrame,
    keep: Callable[[DataFrame, str], DataFrame] | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The four per-factor rank tables and their combination (sum of squared ranks).

    ``keep(df, name)`` materialises each score and rank table (default: a reliable
    checkpoint); a job passes a writer so the tables double as side outputs.
    """
    keep = keep or (lambda df, name: cut_lineage(df))
    rs, rv, fs, ps = run_concurrently([
        lambda: keep(return_scores, "return_scores"),
        lambda: keep(revenue_scores, "revenue_scores"),
        lambda: keep(fcf_scores, "fcf_scores"),
        lambda: keep(pe, "price_to_earnings"),
    ])
    screened = keep(screened_scores_of(rs, rv), "screened_scores")
    specs = [
        ("return_score_ranks", screened, "sharpe_ratio", "sharpe_ratio_rank", True),
        ("revenue_score_ranks", screened, "sharpe_rev_growth", "sharpe_revg_rank", True),
        ("fcf_score_ranks", fs, "sharpe_fcfg", "sharpe_fcfg_rank", True),
        ("price_to_earnings_ranks", ps, "price_to_deps", "price_to_deps_rank", False),
    ]
    tables = run_concurrently([
        (lambda n=n, df=df, sc=sc, rc=rc, d=d: keep(_ranked(df, sc, rc, descending=d), n)) for n, df, sc, rc, d in specs
    ])
    ranks = dict(zip([s[0] for s in specs], tables))
    rank_cols = ["sharpe_ratio_rank", "sharpe_revg_rank", "sharpe_fcfg_rank", "price_to_deps_rank"]
    joined = join_ranks([r.select(KEY, c) for r, c in zip(ranks.values(), rank_cols)], KEY)
    result = joined.select(KEY, *rank_cols, rank_norm(rank_cols, root=False).alias("norm_rank"))
    return result, ranks


def two_factor_from_inputs(prices: DataFrame, revenue: DataFrame, cutoff=TWO_FACTOR_CUTOFF) -> DataFrame:
    """Rooted two-factor distance over tickers screened on both scores, from raw quotes.

    Only tickers with a positive revenue score can pass the screen, so the price
    series of the others is never deduplicated or lagged.
    """
    rev = cut_lineage(revenue_scores_of(revenue))
    passing = rev.where(F.col("sharpe_rev_growth") > 0).select(KEY)
    since = prices.where(F.col("eod_date") > F.lit(cutoff)).join(passing, KEY, "left_semi")
    rs = return_scores_from_returns(returns_from_prices(clean_prices(since)))
    screened = cut_lineage(screened_scores_of(rs, rev))
    r1 = _ranked(screened, "sharpe_ratio", "_r1")
    r2 = _ranked(screened, "sharpe_rev_growth", "_r2")
    return r1.select(KEY, "_r1").join(r2.select(KEY, "_r2"), KEY).select(
        KEY, rank_norm(["_r1", "_r2"], root=True).alias("norm_rank")
    )


# ------------------------------------------------------------------- table-level entry points


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, tables_dir, "eod_prices"))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change in adjusted close for each ticker's clean trading days."""
    return returns_from_prices(_clean(spark, tables_dir))


def return_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily return and its mean-to-deviation stability score per ticker."""
    return return_scores_from_returns(daily_returns(spark, tables_dir))


def return_scores_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The return stability score from raw moments (mean of x and of x squared)."""
    return return_scores_from_returns(daily_returns(spark, tables_dir), method="moments")


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period-over-period revenue growth from a positive base."""
    return revenue_growth_of(read_table(spark, tables_dir, "revenue"))


def revenue_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue growth and its stability score, TTM step included."""
    return revenue_scores_of(read_table(spark, tables_dir, "revenue"))


def fcf_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period-over-period free-cash-flow growth from a positive base."""
    return fcf_growth_of(read_table(spark, tables_dir, "fcf"))


def fcf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-cash-flow growth score: TTM step excluded, two growth rows required."""
    return fcf_scores_of(read_table(spark, tables_dir, "fcf"))


def net_margin_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-margin growth score, the fifth factor."""
    return net_margin_scores_of(read_table(spark, tables_dir, "net_margin"))


def eps_growth_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diluted-EPS growth score, the sixth factor."""
    return eps_growth_scores_of(read_table(spark, tables_dir, "eps"))


def screened_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose return and revenue-growth scores are both positive."""
    rev = read_table(spark, tables_dir, "revenue")
    return screened_scores_of(return_scores(spark, tables_dir), revenue_scores_of(rev))


def return_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened tickers ranked by return stability, best first."""
    return _ranked(cut_lineage(screened_scores(spark, tables_dir)), "sharpe_ratio", "sharpe_ratio_rank")


def revenue_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened tickers ranked by revenue-growth stability, best first."""
    return _ranked(cut_lineage(screened_scores(spark, tables_dir)), "sharpe_rev_growth", "sharpe_revg_rank")


def fcf_score_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cash-flow-scored ticker ranked by cash-flow-growth stability, unscreened."""
    return _ranked(cut_lineage(fcf_scores(spark, tables_dir)), "sharpe_fcfg", "sharpe_fcfg_rank")


def price_to_earnings(spark: SparkSession, tables_dir: str, as_of=PE_AS_OF) -> DataFrame:
    """Close over TTM diluted EPS on ``as_of`` for tickers with positive EPS."""
    return pe_on_date(_clean(spark, tables_dir), read_table(spark, tables_dir, "eps"), as_of)


def price_to_earnings_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ranked by price to trailing earnings, cheapest first."""
    pe = cut_lineage(price_to_earnings(spark, tables_dir))
    return _ranked(pe, "price_to_deps", "price_to_deps_rank", descending=False)


def four_factor_ranking_of(prices: DataFrame, revenue: DataFrame, fcf: DataFrame, eps: DataFrame, keep=None, as_of=PE_AS_OF) -> DataFrame:
    """Four-factor ranking over raw quotes and fundamentals (see ``four_factor_from_scores``)."""
    clean = clean_prices(prices)
    result, _ = four_factor_from_scores(
        return_scores_from_returns(returns_from_prices(clean)),
        revenue_scores_of(revenue),
        fcf_scores_of(fcf),
        pe_on_date(clean, eps, as_of),
        keep,
    )
    return result


def run_four_factor_ranking(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The ranking job: score and rank tables as side outputs, result ordered by norm_rank.

    Every table is rewritten under ``out_dir`` (``<name>/``, result in ``norm_ranks/``),
    replacing an earlier run; the written side outputs are also the lineage cuts the
    ranking reads back, so a rerun after a stop rebuilds the same tables.
    """
    prices, revenue, fcf, eps = _inputs(spark, tables_dir, "eod_prices", "revenue", "fcf", "eps")
    result = four_factor_ranking_of(prices, revenue, fcf, eps, keep=lambda df, name: replace_table(df, f"{out_dir}/{name}"))
    return replace_table(result, f"{out_dir}/norm_ranks", order_by=["norm_rank", KEY])


def four_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, revenue and cash-flow stability ranks plus cheapest-P/E rank, combined."""
    return run_four_factor_ranking(spark, tables_dir, job_dir(spark, "four_factor_ranking", tables_dir))


def six_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-factor ranks plus net-margin and EPS growth ranks, by sum of squares."""
    net_margin, eps = _inputs(spark, tables_dir, "net_margin", "eps")
    four, nm, de = run_concurrently([
        lambda: cut_lineage(four_factor_ranking_of(*_inputs(spark, tables_dir, "eod_prices", "revenue", "fcf", "eps"))),
        lambda: cut_lineage(_ranked(cut_lineage(net_margin_scores_of(net_margin)), "sharpe_nmg", "sharpe_nm_rank")),
        lambda: cut_lineage(_ranked(cut_lineage(eps_growth_scores_of(eps)), "sharpe_depsg", "sharpe_deps_rank")),
    ])
    cols = ["sharpe_ratio_rank", "sharpe_revg_rank", "sharpe_fcfg_rank", "price_to_deps_rank", "sharpe_nm_rank", "sharpe_deps_rank"]
    joined = join_ranks([four.drop("norm_rank"), nm.select(KEY, "sharpe_nm_rank"), de.select(KEY, "sharpe_deps_rank")], KEY)
    return joined.select(KEY, *cols, rank_norm(cols, root=False).alias("norm_rank"))


def two_factor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stability since 2011 and revenue-growth stability, as a Euclidean distance.

    The result is written ordered by norm_rank under the session workspace,
    replacing an earlier run, and read back.
    """
    prices, revenue = _inputs(spark, tables_dir, "eod_prices", "revenue")
    result = two_factor_from_inputs(prices, revenue)
    return replace_table(result, job_dir(spark, "two_factor_ranking", tables_dir, "norm_ranks"), order_by=["norm_rank", KEY])


def ranking_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best tickers of the four-factor ranking, in order."""
    inputs = _inputs(spark, tables_dir, "eod_prices", "revenue", "fcf", "eps")
    board = leaderboard(four_factor_ranking_of(*inputs), "norm_rank", KEY, n=10)
    return board.select("position", KEY, "norm_rank")


def factor_score_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six factor scores side by side, one row per ticker with any of them.

    The six score tables are stacked as (ticker, factor, value) and pivoted by one
    grouped aggregate (one shuffle with map-side partials) instead of a chain of
    full outer joins, each of which would reshuffle on the coalesced key.
    """
    prices, revenue, fcf, eps, nm = _inputs(spark, tables_dir, "eod_prices", "revenue", "fcf", "eps", "net_margin")
    clean = clean_prices(prices)
    parts = {
        "sharpe_ratio": return_scores_from_returns(returns_from_prices(clean)),
        "sharpe_rev_growth": revenue_scores_of(revenue),
        "sharpe_fcfg": fcf_scores_of(fcf),
        "sharpe_nmg": net_margin_scores_of(nm),
        "sharpe_depsg": eps_growth_scores_of(eps),
        "price_to_deps": pe_on_date(clean, eps, PE_AS_OF),
    }
    stacked = None
    for name, df in parts.items():
        part = df.select(KEY, F.lit(name).alias("_factor"), F.col(name).alias("_value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy(KEY).agg(
        *[F.max(F.when(F.col("_factor") == name, F.col("_value"))).alias(name) for name in parts]
    )


def ranking_by_cutoff_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-factor ranking for each start-of-year cutoff 2006..2012, in one pass.

    A cutoff keeps the prices strictly after it, so its series is a suffix of the
    full series: its returns are the full-series returns whose previous date is
    also after the cutoff. The series is therefore deduplicated and lagged once;
    each return row is then tagged with the cutoffs it belongs to (at most seven)
    just before the per-(cutoff, ticker) aggregate, which combines map-side.
    """
    prices, revenue = _inputs(spark, tables_dir, "eod_prices", "revenue")
    cutoffs = [dt.date(y, 1, 1) for y in range(2006, 2013)]
    rev = cut_lineage(revenue_scores_of(revenue))
    passing = rev.where(F.col("sharpe_rev_growth") > 0).select(KEY)
    clean = clean_prices(prices.join(passing, KEY, "left_semi")).select(KEY, "eod_date", "adj_close")
    lagged = with_previous(clean, KEY, "eod_date", "adj_close", "_prev", split=F.year("eod_date"), prev_order_col="_prev_date")
    returns = lagged.where(F.col("_has_prev")).select(
        KEY, "_prev_date", F.try_divide(F.col("adj_close") - F.col("_prev"), F.col("_prev")).alias("day_change")
    )
    tagged = returns.withColumn(
        "cutoff",
        F.explode(F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: c < F.col("_prev_date"))),
    )
    rs = return_scores_from_returns(tagged, extra_keys=("cutoff",))
    screened = cut_lineage(
        rs.join(rev, KEY).where((F.col("sharpe_ratio") > 0) & (F.col("sharpe_rev_growth") > 0))
        .select("cutoff", KEY, "sharpe_ratio", "sharpe_rev_growth")
    )
    r1, r2 = run_concurrently([
        lambda: cut_lineage(_ranked(screened, "sharpe_ratio", "_r1", by=("cutoff",))),
        lambda: cut_lineage(_ranked(screened, "sharpe_rev_growth", "_r2", by=("cutoff",))),
    ])
    joined = r1.select("cutoff", KEY, "_r1").join(r2.select("cutoff", KEY, "_r2"), ["cutoff", KEY])
    return joined.select("cutoff", KEY, rank_norm(["_r1", "_r2"], root=True).alias("norm_rank"))


def month_end_dates(prices: DataFrame, year: int = 2012) -> list[dt.date]:
    """Latest trading date with a quote in each month of ``year`` (at most 12 dates).

    Every raw (ticker, date) key has a clean row, so the raw quotes give the same
    dates as the clean table without deduplicating; the year filter reaches the
    scan. The (at most 12) dates come back to the driver and are used as literals.
    """
    x = prices.where((F.col("eod_date") >= F.lit(dt.date(year, 1, 1))) & (F.col("eod_date") <= F.lit(dt.date(year, 12, 31))))
    rows = x.groupBy(F.month("eod_date").alias("_m")).agg(F.max("eod_date").alias("as_of")).collect()
    return sorted(r.as_of for r in rows)


def pe_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-to-earnings ranks at every month end of 2012."""
    prices, eps = _inputs(spark, tables_dir, "eod_prices", "eps")
    dates = month_end_dates(prices)
    clean = clean_prices(prices.where(F.col("eod_date").isin(dates)))
    px = clean.select(F.col("eod_date").alias("as_of"), KEY, "close")
    e = eps.where((F.col("period") == TTM) & (F.col("diluted_eps") > 0)).select(KEY, "diluted_eps").distinct()
    pe = px.join(e, KEY).select("as_of", KEY, (F.col("close") / F.col("diluted_eps")).alias("price_to_deps"))
    return _ranked(cut_lineage(pe), "price_to_deps", "price_to_deps_rank", descending=False, by=("as_of",))


def monthly_ranking_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time four-factor ranking at each 2012 month end.

    For month end D only quotes with eod_date <= D that had arrived before midnight
    UTC ending D count; the latest of those per (ticker, date) wins. Every raw quote
    is tagged with the month ends it is visible at (at most 12 literal dates, so no
    join is needed), and the whole ranking is keyed by (as_of, ticker), so all
    twelve runs share one plan.
    """
    prices, revenue, fcf, eps = _inputs(spark, tables_dir, "eod_prices", "revenue", "fcf", "eps")
    dates = month_end_dates(prices)
    rev = cut_lineage(revenue_scores_of(revenue))
    # Return ranks only cover tickers that pass the revenue screen, which does not
    # depend on the month end, so other tickers' quotes are never replicated.
    passing = rev.where(F.col("sharpe_rev_growth") > 0).select(KEY)
    # Month ends at which a quote is visible: on or after its date, and on or after
    # the UTC day it arrived (it must have arrived before midnight ending that day).
    visible = prices.join(passing, KEY, "left_semi").withColumn(
        "as_of",
        F.explode(
            F.filter(
                F.array(*[F.lit(d) for d in dates]).cast("array<date>"),
                lambda d: (d >= F.col("eod_date")) & (F.unix_micros(F.col("loaded_at")) < utc_midnight_micros(F.date_add(d, 1))),
            )
        ),
    )
    clean = latest_per_key(visible, ["as_of", KEY, "eod_date"], ["loaded_at"], ["adj_close"])
    rs = return_scores_from_returns(returns_from_prices(clean, ("as_of",)), extra_keys=("as_of",))
    screened_plan = (
        rs.join(rev, KEY).where((F.col("sharpe_ratio") > 0) & (F.col("sharpe_rev_growth") > 0))
        .select("as_of", KEY, "sharpe_ratio", "sharpe_rev_growth")
    )
    # P/E needs only each month end's own quote: the latest version of (ticker, D)
    # that arrived before midnight ending D. The date filter reaches the scan.
    on_dates = prices.where(
        F.col("eod_date").isin(dates)
        & (F.unix_micros(F.col("loaded_at")) < utc_midnight_micros(F.date_add(F.col("eod_date"), 1)))
    )
    closes = latest_per_key(on_dates, [KEY, "eod_date"], ["loaded_at"], ["close"])
    e = eps.where((F.col("period") == TTM) & (F.col("diluted_eps") > 0)).select(KEY, "diluted_eps").distinct()
    pe_plan = closes.join(e, KEY).select(
        F.col("eod_date").alias("as_of"), KEY, (F.col("close") / F.col("diluted_eps")).alias("price_to_deps")
    )
    screened, pe, fcf_pop = run_concurrently([
        lambda: cut_lineage(screened_plan),
        lambda: cut_lineage(pe_plan),
        lambda: cut_lineage(fcf_scores_of(fcf)),
    ])
    by = ("as_of",)
    r1, r2, r4, fcf_ranks = run_concurrently([
        lambda: cut_lineage(_ranked(screened, "sharpe_ratio", "sharpe_ratio_rank", by=by)),
        lambda: cut_lineage(_ranked(screened, "sharpe_rev_growth", "sharpe_revg_rank", by=by)),
        lambda: cut_lineage(_ranked(pe, "price_to_deps", "price_to_deps_rank", descending=False, by=by)),
        lambda: cut_lineage(_ranked(fcf_pop, "sharpe_fcfg", "sharpe_fcfg_rank")),
    ])
    joined = (
        r1.select("as_of", KEY, "sharpe_ratio_rank")
        .join(r2.select("as_of", KEY, "sharpe_revg_rank"), ["as_of", KEY])
        .join(fcf_ranks.select(KEY, "sharpe_fcfg_rank"), KEY)
        .join(r4.select("as_of", KEY, "price_to_deps_rank"), ["as_of", KEY])
    )
    cols = ["sharpe_ratio_rank", "sharpe_revg_rank", "sharpe_fcfg_rank", "price_to_deps_rank"]
    return joined.select("as_of", KEY, *cols, rank_norm(cols, root=False).alias("norm_rank"))


# ------------------------------------------------------------------ price snapshots


def prices_since(spark: SparkSession, tables_dir: str, cutoff=TWO_FACTOR_CUTOFF) -> DataFrame:
    """Clean price rows strictly after ``cutoff`` (the filter reaches the Parquet scan)."""
    clean = _clean(spark, tables_dir).where(F.col("eod_date") > F.lit(cutoff))
    return clean.select(KEY, "eod_date", "close", "adj_close")


def prices_on_date(spark: SparkSession, tables_dir: str, as_of=PE_AS_OF) -> DataFrame:
    """Every ticker's clean quote on one trading date."""
    clean = _clean(spark, tables_dir).where(F.col("eod_date") == F.lit(as_of))
    return clean.select(KEY, "close", "adj_close", "volume", "loaded_at")


def eps_ttm_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's trailing-twelve-month EPS row, non-positive values kept."""
    eps = read_table(spark, tables_dir, "eps")
    return eps.where(F.col("period") == TTM).select(KEY, "diluted_eps", "basic_eps").distinct()


def series_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free global ordinal of clean price rows in (ticker, date) order."""
    clean = _clean(spark, tables_dir).select(KEY, "eod_date")
    return global_ordinal(clean, KEY, "eod_date", "idx")


# ------------------------------------------------------------------ approximate stats


def approx_score_cutpoints(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile cut points of the return stability score across tickers."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    scores = return_scores(spark, tables_dir).where(F.col("sharpe_ratio").isNotNull())
    agg = scores.agg(F.percentile_approx("sharpe_ratio", qs, accuracy).alias("v"))
    values = F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(qs)))
    zipped = agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), values.alias("x"))).alias("z"))
    return zipped.select(F.col("z.q").cast("double").alias("quantile"), F.col("z.x").cast("double").alias("value"))


def approx_return_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th percentile and median of each ticker's daily returns.

    ``percentile_approx`` keeps a bounded sketch per group with map-side merging, so
    a ticker with a huge history never gathers its raw values in one place.
    """
    r = daily_returns(spark, tables_dir).where(F.col("day_change").isNotNull())
    agg = r.groupBy(KEY).agg(
        F.count("day_change").alias("n"),
        F.percentile_approx("day_change", [0.05, 0.5], accuracy).alias("p"),
    )
    return agg.select(KEY, F.col("n").cast("long"), F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"))
