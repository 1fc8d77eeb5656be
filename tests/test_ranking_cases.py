"""Hand-worked ranking cases and properties of the distributed rank paths."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rankweave.operators.ranking import prefix_sum, rank_by, rank_norm
from rankweave.operators.series import global_ordinal, growth
from rankweave.plans import ranking as R

D0 = dt.date(2012, 1, 2)


def _prices(spark, rows):
    data = [(t, D0 + dt.timedelta(days=i), float(p), float(p)) for t, series in rows.items() for i, p in enumerate(series)]
    return spark.createDataFrame(data, "ticker_symbol string, eod_date date, close double, adj_close double")


def _scores(spark, rows):
    return {r.ticker_symbol: r for r in R.return_scores_from_returns(R.returns_from_prices(_prices(spark, rows))).collect()}


def test_score_zero_variance_one_row_zero_base(spark):
    s = _scores(spark, {"A": [100, 110, 143], "B": [100, 200, 400], "C": [100], "D": [0, 10]})
    assert s["A"].avg_return == pytest.approx(0.2)
    assert s["A"].sharpe_ratio == pytest.approx(2.0)
    assert s["B"].sharpe_ratio is None
    assert "C" not in s
    assert s["D"].avg_return is None and s["D"].sharpe_ratio is None


def test_returns_bridge_gaps_and_keep_null_rows(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2012, 1, 2), 10.0), ("A", dt.date(2012, 1, 9), None), ("A", dt.date(2012, 2, 1), 12.0)],
        "ticker_symbol string, eod_date date, adj_close double",
    )
    rows = sorted(R.returns_from_prices(df).collect())
    assert [r.day_change for r in rows] == [None, None]


def test_year_split_lag_matches_plain_lag(spark):
    random.seed(3)
    data = []
    for t in ["A", "B", "C"]:
        d = dt.date(2009, 12, 20)
        for _ in range(60):
            d += dt.timedelta(days=random.choice([1, 3, 40, 200]))
            data.append((t, d, random.choice([None, 0.0, random.uniform(1, 9)])))
    df = spark.createDataFrame(data, "k string, d date, v double")
    split = growth(df, "k", "d", "v", "g", positive_base=False, split=F.year("d"))
    plain = growth(df, "k", "d", "v", "g", positive_base=False)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    from rankweave.operators.series import with_previous

    a = with_previous(df, "k", "d", "v", "p", split=F.year("d"), prev_order_col="pd")
    b = with_previous(df, "k", "d", "v", "p", prev_order_col="pd")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_base_guard_and_ttm(spark):
    rev = spark.createDataFrame(
        [("X", "2008", 100.0), ("X", "2009", -50.0), ("X", "2010", 20.0), ("X", "2011", 30.0)],
        "ticker_symbol string, period string, revenue double",
    )
    g = sorted((r.period, r.rev_growth) for r in R.revenue_growth_of(rev).collect())
    assert g == [("2009", pytest.approx(-1.5)), ("2011", pytest.approx(0.5))]
    rows = [("X", "2009", 100.0), ("X", "2010", 110.0), ("X", "2011", 143.0), ("X", "TTM", 286.0)]
    rev = spark.createDataFrame(rows, "ticker_symbol string, period string, revenue double")
    fcf = spark.createDataFrame(rows, "ticker_symbol string, period string, free_cash_flow double")
    r = R.revenue_scores_of(rev).first()
    assert r.avg_rev_growth == pytest.approx((0.1 + 0.3 + 1.0) / 3)
    f = R.fcf_scores_of(fcf).first()
    assert f.avg_fcfg == pytest.approx(0.2) and f.sharpe_fcfg == pytest.approx(2.0)
    short = spark.createDataFrame(rows[1:], "ticker_symbol string, period string, free_cash_flow double")
    assert R.fcf_scores_of(short).count() == 0


def test_rank_population_is_per_factor(spark):
    # The best cash-flow ticker (Z) fails the screen, so no output row has cash-flow rank 1.
    screened = spark.createDataFrame([("A", 0.5, 1.0), ("B", 0.4, 2.0)], "ticker_symbol string, sharpe_ratio double, sharpe_rev_growth double")
    rs = screened.select("ticker_symbol", F.lit(0.0).alias("avg_return"), "sharpe_ratio")
    rv = screened.select("ticker_symbol", F.lit(0.0).alias("avg_rev_growth"), "sharpe_rev_growth")
    fcf = spark.createDataFrame([("Z", 0.0, 9.0), ("A", 0.0, 1.0), ("B", 0.0, 2.0)], "ticker_symbol string, avg_fcfg double, sharpe_fcfg double")
    pe = spark.createDataFrame([("A", 5.0), ("B", 3.0), ("Z", 1.0)], "ticker_symbol string, price_to_deps double")
    result, _ = R.four_factor_from_scores(rs, rv, fcf, pe)
    rows = {r.ticker_symbol: r for r in result.collect()}
    assert set(rows) == {"A", "B"}
    assert min(r.sharpe_fcfg_rank for r in rows.values()) == 2
    assert rows["B"].price_to_deps_rank == 2 and rows["A"].price_to_deps_rank == 3


def test_composite_norms(spark):
    df = spark.createDataFrame([(3, 4, 1, 1)], "a long, b long, c long, d long")
    r = df.select(rank_norm(["a", "b"], root=True).alias("x"), rank_norm(["a", "b", "c", "d"], root=False).alias("y")).first()
    assert r.x == 5.0 and r.y == 27.0
    big = spark.createDataFrame([(46341,)], "a int").select(rank_norm(["a"], root=False).alias("x")).first()
    assert big.x == 46341.0 * 46341.0


def test_ties_rank_in_key_order(spark):
    df = spark.createDataFrame([("B", 1.0), ("A", 1.0), ("C", None), ("D", 2.0)], "k string, s double")
    ranks = {r.k: r.r for r in rank_by(df, "s", "k", "r").collect()}
    assert ranks == {"D": 1, "A": 2, "B": 3, "C": 4}


@pytest.mark.parametrize("descending", [True, False])
def test_ranks_do_not_depend_on_partitions(spark, descending):
    random.seed(11)
    rows = [(f"K{i:04d}", random.choice([None, 1.0, 2.5, random.random()]), random.choice(["x", "y", None])) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, s double, g string").repartition(5)
    single = rank_by(df, "s", "k", "r", descending=descending, partitions=1)
    split = rank_by(df, "s", "k", "r", descending=descending, partitions=40)
    assert sorted(map(tuple, single.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    assert sorted(r.r for r in split.collect()) == list(range(1, 701))
    ordered = sorted(rows, key=lambda r: (r[1] is None, (-1 if descending else 1) * round(r[1] or 0, 9), r[0]))
    assert {r.k: r.r for r in single.collect()} == {k: i for i, (k, *_) in enumerate(ordered, 1)}
    by_single = rank_by(df, "s", "k", "r", by=("g",), partitions=1)
    by_split = rank_by(df, "s", "k", "r", by=("g",), partitions=40)
    assert sorted(map(tuple, by_single.collect()), key=repr) == sorted(map(tuple, by_split.collect()), key=repr)


def test_ranks_over_thousands_of_partitions(spark):
    df = spark.range(9_000).select(F.col("id").cast("string").alias("k"), F.hash("id").cast("double").alias("s"))
    ranks = [r.r for r in rank_by(df, "s", "k", "r", partitions=3_000).select("r").collect()]
    assert sorted(ranks) == list(range(1, 9_001))


def test_prefix_sum_weighted_and_ordinal(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 1)], "k string, n long")
    got = {r.k: r.o for r in prefix_sum(df, [("k", False)], "o", weight=F.col("n"), inclusive=False, partitions=3).collect()}
    assert got == {"a": 0, "b": 3, "c": 5}
    s = spark.createDataFrame([("b", dt.date(2012, 1, 2)), ("a", dt.date(2012, 1, 3)), ("a", dt.date(2012, 1, 2))], "k string, d date")
    assert sorted((r.k, r.idx) for r in global_ordinal(s, "k", "d").collect()) == [("a", 1), ("a", 2), ("b", 3)]


def test_ranking_is_order_and_partition_independent(spark, sf001):
    base = sorted(map(tuple, R.four_factor_ranking(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, R.four_factor_ranking(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_quantile_bounds(spark, sf001):
    cut = R.approx_score_cutpoints(spark, sf001).collect()
    assert [round(r.quantile, 1) for r in cut] == [round(0.1 * i, 1) for i in range(1, 10)]
    scores = sorted(r.sharpe_ratio for r in R.return_scores(spark, sf001).collect() if r.sharpe_ratio is not None)
    n = len(scores)
    vals = [r.value for r in cut]
    assert vals == sorted(vals)
    for q, v in zip([0.1 * i for i in range(1, 10)], vals):
        below = sum(1 for x in scores if x < v)
        at_or_below = sum(1 for x in scores if x <= v)
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
    rets = R.daily_returns(spark, sf001).toPandas().dropna(subset=["day_change"])
    for r in R.approx_return_quantiles(spark, sf001).collect():
        xs = rets[rets.ticker_symbol == r.ticker_symbol].day_change
        assert r.n == len(xs) and r.p05 <= r.p50
        for q, v in ((0.05, r.p05), (0.5, r.p50)):
            assert (xs < v).sum() <= q * r.n + 0.01 * r.n and (xs <= v).sum() >= q * r.n - 0.01 * r.n


def test_composite_ranking_reproduces_two_factor(spark, sf001):
    from rankweave.operators.ranking import composite_ranking

    prices = R.clean_prices(R.read_table(spark, sf001, "eod_prices")).where(F.col("eod_date") > F.lit(R.TWO_FACTOR_CUTOFF))
    rs = R.return_scores_from_returns(R.returns_from_prices(prices))
    screened = R.screened_scores_of(rs, R.revenue_scores_of(R.read_table(spark, sf001, "revenue")))
    combined = composite_ranking(
        [(screened, "sharpe_ratio", "r1", True), (screened, "sharpe_rev_growth", "r2", True)], "ticker_symbol", root=True
    )
    got = sorted((r.ticker_symbol, r.norm_rank) for r in combined.collect())
    expected = sorted((r.ticker_symbol, r.norm_rank) for r in R.two_factor_ranking(spark, sf001).collect())
    assert got == expected


def test_four_factor_job_writes_side_outputs(spark, sf001, scratch):
    result = R.run_four_factor_ranking(spark, sf001, scratch)
    first = sorted(map(tuple, result.collect()))
    for name in [
        "return_scores", "revenue_scores", "screened_scores", "fcf_scores", "price_to_earnings",
        "return_score_ranks", "revenue_score_ranks", "fcf_score_ranks", "price_to_earnings_ranks",
    ]:
        assert spark.read.parquet(f"{scratch}/{name}").count() > 0, name
    ordered = [r.norm_rank for r in spark.read.parquet(f"{scratch}/norm_ranks").collect()]
    assert ordered == sorted(ordered) and len(ordered) == len(first)
    # A rerun replaces the tables with the same content.
    again = R.run_four_factor_ranking(spark, sf001, scratch)
    assert sorted(map(tuple, again.collect())) == first


def test_input_partitioning_changes_nothing(spark, sf001):
    from rankweave.plans.companies import funding_rounds_of

    prices = R.read_table(spark, sf001, "eod_prices")
    a = R.returns_from_prices(R.clean_prices(prices.repartition(1)))
    b = R.returns_from_prices(R.clean_prices(prices.repartition(7, "loaded_at")))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    docs = R.read_table(spark, sf001, "company_docs")
    x = funding_rounds_of(docs.repartition(1))[0]
    y = funding_rounds_of(docs.repartition(5, "doc_id"))[0]
    assert sorted(map(tuple, x.collect()), key=repr) == sorted(map(tuple, y.collect()), key=repr)
