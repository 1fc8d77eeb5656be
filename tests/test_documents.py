"""Company-document queries against a brute-force Python reference over the same rows."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from rankweave.operators.documents import first_office, parse_documents
from rankweave.plans import companies as C

REQUIRED = ["name", "profile_url", "homepage_url", "funding_rounds", "total_money_raised", "number_of_employees", "offices"]
OFFICE = ["city", "state_code", "country_code"]
ROUND = ["raised_amount", "raised_currency_code", "funded_year", "funded_month", "funded_day"]


def _obj(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _latest(docs: pd.DataFrame) -> pd.DataFrame:
    ok = docs[docs.http_status == 200].drop_duplicates("doc_id")
    ok = ok.sort_values(["url", "fetched_at", "doc_id"])
    return ok.groupby("url").tail(1)


def reference_rounds(docs: pd.DataFrame):
    rows, rejects = [], []
    for r in _latest(docs).itertuples():
        o = _obj(r.body)
        if o is None:
            rejects.append((r.url, r.doc_id, None, "not_json", None))
            continue
        missing = [k for k in REQUIRED if k not in o]
        offices = o.get("offices")
        if not missing and isinstance(offices, list) and offices:
            first = offices[0] if isinstance(offices[0], dict) else {}
            missing = [k for k in OFFICE if k not in first]
        if missing:
            rejects.append((r.url, r.doc_id, None, "missing_key", missing[0]))
            continue
        if offices:
            office = [_text(offices[0].get(k)) for k in OFFICE]
        else:
            office = ["", "", ""]
        for i, rnd in enumerate(o.get("funding_rounds") or []):
            if not isinstance(rnd, dict):
                rejects.append((r.url, r.doc_id, i, "bad_round", None))
                continue
            miss = [k for k in ROUND if k not in rnd]
            if miss:
                rejects.append((r.url, r.doc_id, i, "bad_round", miss[0]))
                continue
            rows.append((
                r.url, i, _text(o["name"]), *office, _text(o["profile_url"]), _text(o["homepage_url"]),
                _text(o["total_money_raised"]), *[_text(rnd[k]) for k in ROUND],
            ))
    return rows, rejects


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _docs(tables):
    return pd.read_parquet(f"{tables}/company_docs.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funding_rounds(spark, tables):
    expected, _ = reference_rounds(_docs(tables))
    assert _rows(C.funding_rounds(spark, tables)) == sorted(expected, key=repr)


def test_company_doc_rejects(spark, tables):
    _, expected = reference_rounds(_docs(tables))
    assert _rows(C.company_doc_rejects(spark, tables)) == sorted(expected, key=repr)


def test_parse_company_docs(spark, tables):
    docs = _docs(tables)
    ok = docs[docs.http_status == 200].drop_duplicates("doc_id")
    expected = []
    for r in ok.itertuples():
        o = _obj(r.body)
        if o is None:
            expected.append((r.doc_id, r.url, False) + (None,) * 8)
            continue
        offices, rounds = o.get("offices"), o.get("funding_rounds")
        emp = o.get("number_of_employees")
        expected.append((
            r.doc_id, r.url, True, *[_text(o.get(k)) for k in ["name", "permalink", "profile_url", "homepage_url", "total_money_raised"]],
            emp if isinstance(emp, int) else None,
            len(offices) if isinstance(offices, list) else None,
            len(rounds) if isinstance(rounds, list) else None,
        ))
    assert _rows(C.parse_company_docs(spark, tables)) == sorted(expected, key=repr)


def test_company_docs_current(spark, tables):
    got = {r.url: r for r in C.company_docs_current(spark, tables).collect()}
    latest = _latest(_docs(tables))
    assert set(got) == set(latest.url)
    for r in latest.itertuples():
        g = got[r.url]
        assert g.doc_id == r.doc_id
        o = _obj(r.body)
        assert g.parsed == (o is not None)
        if o is not None:
            assert g.name == _text(o.get("name"))
            assert g.round_count == (len(o["funding_rounds"]) if isinstance(o.get("funding_rounds"), list) else None)


def test_funding_totals_consistent(spark, tables):
    rounds = C.funding_rounds(spark, tables).toPandas()
    totals = C.company_funding_totals(spark, tables).toPandas()
    assert totals.round_count.sum() == len(rounds)
    by_year = C.funding_by_year_currency(spark, tables).toPandas()
    assert by_year.round_count.sum() == len(rounds)
    amounts = pd.to_numeric(rounds.raised_amount, errors="coerce").dropna()
    assert int(sum(int(x) for x in totals.total_raised.dropna())) == int(amounts.sum())


def test_round_count_changes(spark, tables):
    docs = _docs(tables)
    ok = docs[docs.http_status == 200].drop_duplicates("doc_id").sort_values(["url", "fetched_at", "doc_id"])
    expected = []
    for url, g in ok.groupby("url"):
        prev = None
        for r in g.itertuples():
            o = _obj(r.body)
            if o is None or not isinstance(o.get("funding_rounds"), list):
                continue
            n = len(o["funding_rounds"])
            if prev is not None:
                expected.append((url, r.doc_id, n, prev, n - prev))
            prev = n
    got = [(r.url, r.doc_id, r.round_count, r.prev_round_count, r.change) for r in C.round_count_changes(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_csv_lines_round_trip(spark, tables):
    rounds = {(r.url, r.round_index): r for r in C.funding_rounds(spark, tables).collect()}
    back = C.csv_round_trip(spark, tables).collect()
    assert len(back) == len(rounds)
    for b in back:
        orig = rounds[(b.url, b.round_index)]
        for c in C.FLAT_COLUMNS:
            assert getattr(b, c) == (getattr(orig, c) or "")


def test_approx_distinct_within_tolerance(spark, tables):
    docs = _docs(tables)
    ok = docs[docs.http_status == 200].copy()
    ok["month"] = pd.to_datetime(ok.fetched_at, utc=True).dt.strftime("%Y-%m-01")
    exact = ok.groupby("month").url.nunique().to_dict()
    got = {str(r.month): r.approx_urls for r in C.approx_distinct_companies_by_month(spark, tables).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_hand_built_documents(spark):
    import datetime as dt

    from rankweave.plans.companies import funding_rounds_of

    t0 = dt.datetime(2012, 1, 1)
    good = {
        "name": "Acme, \"Inc\"", "profile_url": "p", "homepage_url": None, "number_of_employees": None,
        "total_money_raised": "$1M", "offices": [{"city": "X", "state_code": None, "country_code": "USA"}, {"city": "Y"}],
        "funding_rounds": [
            {"raised_amount": 100, "raised_currency_code": "USD", "funded_year": 2010, "funded_month": None, "funded_day": 3},
            3,
            {"raised_amount": 5, "funded_year": 2011, "funded_month": 1, "funded_day": 1},
            {"raised_amount": None, "raised_currency_code": "éUR", "funded_year": 2012, "funded_month": 2, "funded_day": 2},
        ],
    }
    no_office = dict(good, offices=[], name="Solo")
    missing_emp = {k: v for k, v in good.items() if k != "number_of_employees"}
    bad_office = dict(good, offices=[{"city": "Z", "country_code": "DEU"}])
    # Made-up fetches: an older fetch superseded by a newer one, a truncated body,
    # a failed fetch, and documents with missing keys.
    rows = [
        (1, "u1", t0, 200, json.dumps(dict(good, name="old"))),
        (2, "u1", t0 + dt.timedelta(days=1), 200, json.dumps(good)),
        (3, "u2", t0, 200, json.dumps(no_office)),
        (4, "u3", t0, 200, json.dumps(missing_emp)),
        (5, "u4", t0, 200, json.dumps(bad_office)),
        (6, "u5", t0, 200, json.dumps(good)[:40]),
        (7, "u6", t0, 500, json.dumps(good)),
        (8, "u7", t0, 200, "[1, 2]"),
        (9, "u7", t0, 200, None),
        (9, "u7", t0, 200, None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, url string, fetched_at timestamp, http_status int, body string")
    flat, doc_rejects, round_rejects = funding_rounds_of(df)
    expected_rows, expected_rejects = reference_rounds(df.toPandas())
    assert sorted(map(tuple, flat.collect()), key=repr) == sorted(expected_rows, key=repr)
    got_rejects = [tuple(r) for r in doc_rejects.unionByName(round_rejects).collect()]
    assert sorted(got_rejects, key=repr) == sorted(expected_rejects, key=repr)
    reasons = {(r[0], r[3], r[4]) for r in got_rejects}
    assert ("u3", "missing_key", "number_of_employees") in reasons
    assert ("u4", "missing_key", "state_code") in reasons
    assert ("u5", "not_json", None) in reasons
    assert ("u1", "bad_round", None) in reasons and ("u1", "bad_round", "raised_currency_code") in reasons
    solo = [r for r in flat.collect() if r.url == "u2"]
    assert solo and all((r.city, r.state_code, r.country_code) == ("", "", "") for r in solo)


def test_only_whole_objects_with_arrays_are_flattened(spark):
    """Made-up bodies at the edge of what counts as one JSON object with its arrays."""
    import datetime as dt

    from rankweave.plans.companies import funding_rounds_of

    entry = {"raised_amount": 1, "raised_currency_code": "USD", "funded_year": 2010, "funded_month": 1, "funded_day": 3}
    doc = {
        "name": "A", "profile_url": "p", "homepage_url": "h", "number_of_employees": 1, "total_money_raised": "$1",
        "offices": [], "funding_rounds": [json.dumps(entry), entry],
    }
    body = json.dumps(doc)
    bodies = {
        "line break": f" {body}\n", "two objects": body + body, "two elements": f"{body},{body}", "text after": body + ' "}',
        "closed early": body + '],"mark":0} {"body":[{}', "null offices": json.dumps(doc | {"offices": None}),
        "object offices": json.dumps(doc | {"offices": {}}), "text rounds": json.dumps(doc | {"funding_rounds": "[]"}),
    }
    rows = [(i, u, dt.datetime(2012, 1, 1), 200, b) for i, (u, b) in enumerate(bodies.items())]
    docs = spark.createDataFrame(rows, "doc_id long, url string, fetched_at timestamp, http_status int, body string")
    flat, doc_rejects, round_rejects = funding_rounds_of(docs)
    assert [(r.url, r.round_index) for r in flat.collect()] == [("line break", 1)]
    assert [(r.url, r.round_index, r.missing_key) for r in round_rejects.collect()] == [("line break", 0, None)]
    assert {r.url for r in doc_rejects.collect()} == {"two objects", "two elements", "text after", "closed early"}


def test_each_body_is_parsed_once(spark, tables):
    for query in (C.parse_company_docs, C.funding_rounds):
        plan = query(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_repeated_keys_and_long_numbers(spark):
    """Of a repeated key the last value counts, at every level; whole numbers keep all their digits."""
    digits = "123456789012345678901234567890123456789012"
    bodies = [
        '{"name": "a", "offices": [{"city": "x", "city": "y"}], "name": "b", "total_money_raised": ' + digits + "}",
        '{"name": "c", "total_money_raised": 12.5}',
    ]
    parsed = parse_documents(spark.createDataFrame([(b,) for b in bodies], "body string"))
    got = first_office(parsed).select("parsed", "name", "total_money_raised", "city").collect()
    assert sorted(map(tuple, got)) == [(True, "b", digits, "y"), (True, "c", "12.5", None)]
