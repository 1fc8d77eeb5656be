"""Groups over shared values: long chains, values that very many share, and all company documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankweave.operators.groups import group_by_shared_values
from rankweave.plans import companies


def plain_groups(rows):
    """Least key and size of each key's group; rows hold a key and its values."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x] = parent[parent[x]]
        return x

    for key, *values in rows:
        for place, value in enumerate(values):
            a, b = root((0, key)), root((1 + place, value)) if value is not None else root((0, key))
            parent[max(a, b)] = min(a, b)
    groups = {key: root((0, key))[1] for key, *_ in rows}
    sizes = Counter(groups.values())
    return sorted((k, g, sizes[g]) for k, g in groups.items())


def test_chain_and_odd_values(spark):
    rows = [(f"u{i:04}", f"h{i // 2}", f"n{(i + 1) // 2}") for i in range(1000)]
    rows += [("z1", None, None), ("z2", "n1x", None), ("z3", None, "n1x"), ("z4", None, "both"), ("a5", None, "both")]
    got = group_by_shared_values(spark.createDataFrame(rows, "k string, h string, n string").repartition(7), "k", [F.col("h"), F.col("n")], "g", "c")
    assert sorted(map(tuple, got.collect())) == plain_groups(rows)


def test_name_shared_by_very_many(spark):
    rows = spark.range(100_000).select(F.format_string("u%06d", "id").alias("k"), F.lit("same").alias("n"))
    got = group_by_shared_values(rows, "k", [F.col("n")], "g", "c")
    assert got.groupBy("g", "c").count().collect() == [("u000000", 100_000, 100_000)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_company_documents(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    rows = []
    for r in companies.company_docs_current(spark, tables).where("parsed").collect():
        home = re.sub(r"/+$", "", re.sub(r"^www\.", "", re.sub(r"^https?://", "", (r.homepage_url or "").strip().lower())))
        rows.append((r.url, home or None, " ".join((r.name or "").lower().split()) or None))
    want = plain_groups(rows)
    assert len({g for _, g, _ in want}) < len(want)
    assert sorted(map(tuple, companies.same_company_groups(spark, tables).collect())) == want
