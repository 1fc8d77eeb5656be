"""The feed of funding changes against plain Python, and as a way to rebuild the funding table."""

from __future__ import annotations

import pandas as pd
import pytest

from rankweave.operators.documents import FLAT_COLUMNS
from rankweave.plans import companies, funding_feed
from rankweave.session import job_dir
from rankweave.sources.tables import read_table
from tests.test_documents import reference_rounds


def plain_changes(docs: pd.DataFrame) -> list[tuple]:
    ok = docs[docs.http_status == 200].drop_duplicates("doc_id").sort_values(["url", "fetched_at", "doc_id"])
    out, before, url = [], {}, None
    for i in range(len(ok)):
        fetch = ok.iloc[i : i + 1]
        if fetch.url.item() != url:
            before, url = {}, fetch.url.item()
        now = {r[1]: r[2:] for r in reference_rounds(fetch)[0]}
        for k in sorted(now.keys() | before.keys()):
            if now.get(k) != before.get(k):
                change = "insert" if k not in before else "update" if k in now else "delete"
                out.append((url, fetch.doc_id.item(), k, change, *now.get(k, (None,) * 12)))
        before = now
    return sorted(out, key=repr)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_feed(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    rows = lambda df: sorted((tuple(r) for r in df.drop("fetched_at").collect()), key=repr)
    feed = funding_feed.funding_change_feed(spark, tables)
    found = rows(feed)
    assert found == plain_changes(pd.read_parquet(f"{tables}/company_docs.parquet"))
    # Applied in order, the changes rebuild the table.
    table = {}
    for r in sorted(feed.collect(), key=lambda r: (r.fetched_at, r.doc_id)):
        table[r.url, r.round_index] = None if r.change == "delete" else tuple(r[c] for c in FLAT_COLUMNS)
    assert {k: v for k, v in table.items() if v} == {(r.url, r.round_index): tuple(r)[2:] for r in companies.funding_rounds(spark, tables).collect()}
    # Another run over the same fetches adds nothing.
    docs = read_table(spark, tables, "company_docs")
    assert rows(funding_feed.publish_changes(spark, job_dir(spark, "funding_change_feed", tables), docs)) == found
