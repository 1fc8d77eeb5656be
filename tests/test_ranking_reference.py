"""Ranking queries agree with independently written reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from rankweave.plans import ranking as R
from rankweave.plans import ranking_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("daily_returns", S.DAILY_RETURNS, ["ticker_symbol", "eod_date"]),
    ("return_scores", S.RETURN_SCORES, ["ticker_symbol"]),
    ("return_scores_moments", S.RETURN_SCORES_MOMENTS, ["ticker_symbol"]),
    ("revenue_growth", S.REVENUE_GROWTH, ["ticker_symbol", "period"]),
    ("revenue_scores", S.REVENUE_SCORES, ["ticker_symbol"]),
    ("fcf_growth", S.FCF_GROWTH, ["ticker_symbol", "period"]),
    ("fcf_scores", S.FCF_SCORES, ["ticker_symbol"]),
    ("net_margin_scores", S.NET_MARGIN_SCORES, ["ticker_symbol"]),
    ("eps_growth_scores", S.EPS_GROWTH_SCORES, ["ticker_symbol"]),
    ("screened_scores", S.SCREENED_SCORES, ["ticker_symbol"]),
    ("return_score_ranks", S.RETURN_SCORE_RANKS, ["ticker_symbol"]),
    ("revenue_score_ranks", S.REVENUE_SCORE_RANKS, ["ticker_symbol"]),
    ("fcf_score_ranks", S.FCF_SCORE_RANKS, ["ticker_symbol"]),
    ("price_to_earnings", S.PRICE_TO_EARNINGS, ["ticker_symbol"]),
    ("price_to_earnings_ranks", S.PRICE_TO_EARNINGS_RANKS, ["ticker_symbol"]),
    ("four_factor_ranking", S.FOUR_FACTOR_RANKING, ["ticker_symbol"]),
    ("six_factor_ranking", S.SIX_FACTOR_RANKING, ["ticker_symbol"]),
    ("two_factor_ranking", S.TWO_FACTOR_RANKING, ["ticker_symbol"]),
    ("ranking_leaderboard", S.RANKING_LEADERBOARD, ["position"]),
    ("factor_score_panel", S.FACTOR_SCORE_PANEL, ["ticker_symbol"]),
    ("prices_since", S.PRICES_SINCE, ["ticker_symbol", "eod_date"]),
    ("prices_on_date", S.PRICES_ON_DATE, ["ticker_symbol"]),
    ("eps_ttm_snapshot", S.EPS_TTM_SNAPSHOT, ["ticker_symbol"]),
    ("series_ordinal", S.SERIES_ORDINAL, ["ticker_symbol", "eod_date"]),
    ("pe_rank_history", S.PE_RANK_HISTORY, ["as_of", "ticker_symbol"]),
    ("ranking_by_cutoff_year", S.RANKING_BY_CUTOFF_YEAR, ["cutoff", "ticker_symbol"]),
    ("monthly_ranking_rebalance", S.MONTHLY_RANKING_REBALANCE, ["as_of", "ticker_symbol"]),
]
FUNDAMENTALS = [("fundamentals_load", S.FUNDAMENTALS_LOAD, ["ticker_symbol", "period", "metric"])]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, sql, key, dataset):
    tables = f"{data_root}/{dataset}"
    assert_same_rows(getattr(R, name)(spark, tables), tables, sql, key=key)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fundamentals_load(spark, data_root, dataset):
    from rankweave.plans import fundamentals

    tables = f"{data_root}/{dataset}"
    name, sql, key = FUNDAMENTALS[0]
    assert_same_rows(fundamentals.fundamentals_load(spark, tables), tables, sql, key=key)
