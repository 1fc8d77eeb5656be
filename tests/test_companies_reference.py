"""Company-document queries agree with reference SQL (DuckDB JSON functions)."""

from __future__ import annotations

import pytest

from rankweave.plans import companies as C
from rankweave.plans import companies_sql as S
from tests.compare import assert_same_rows

CASES = [
    (C.funding_rounds, S.FUNDING_ROUNDS, ["url", "round_index"]),
    (C.company_doc_rejects, S.COMPANY_DOC_REJECTS, None),
    (C.funding_csv_lines, S.FUNDING_CSV_LINES, ["url", "round_index"]),
    (C.company_funding_totals, S.COMPANY_FUNDING_TOTALS, ["url", "raised_currency_code"]),
    (C.funding_by_year_currency, S.FUNDING_BY_YEAR_CURRENCY, ["funded_year", "raised_currency_code"]),
    (C.company_docs_current, S.COMPANY_DOCS_CURRENT, ["url"]),
    (C.parse_company_docs, S.PARSE_COMPANY_DOCS, ["doc_id"]),
    (C.company_first_office, S.COMPANY_FIRST_OFFICE, ["url"]),
    (C.round_count_changes, S.ROUND_COUNT_CHANGES, ["doc_id"]),
    (C.company_history, S.COMPANY_HISTORY, ["url", "version"]),
    (C.csv_round_trip, S.CSV_ROUND_TRIP, ["url", "round_index"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, fn, sql, key, dataset):
    tables = f"{data_root}/{dataset}"
    assert_same_rows(fn(spark, tables), tables, sql, key=key)
