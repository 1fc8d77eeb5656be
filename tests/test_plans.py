"""Physical-plan checks: pushed filters, pruned columns, no Python outside HTML parsing."""

from __future__ import annotations

import pytest

from rankweave.plans import keys, pages, ranking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(ranking.prices_on_date(spark, sf001))
    assert "PushedFilters: [IsNotNull(eod_date), EqualTo(eod_date" in plan
    plan = _plan(ranking.prices_since(spark, sf001))
    assert "GreaterThan(eod_date" in plan


def test_returns_read_only_needed_columns(spark, sf001):
    plan = _plan(ranking.daily_returns(spark, sf001))
    assert "ReadSchema: struct<ticker_symbol:string,eod_date:date,adj_close:double,loaded_at:timestamp>" in plan
    # Previous-row lookup is a window, not a self-join of the price series.
    assert "SortMergeJoin" not in plan


def test_dedup_is_a_hash_aggregate(spark, sf001):
    plan = _plan(ranking.daily_returns(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan.split("Window")[-1]


def test_html_parsing_is_arrow_batched(spark, sf001):
    plan = _plan(pages.company_list(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
