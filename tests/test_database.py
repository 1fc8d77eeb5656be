"""JDBC round trip of the four-factor ranking against an in-process, in-memory database.

The embedded Derby engine shipped with Spark runs inside the test's own JVM, so no
server is started and no port is opened.
"""

from __future__ import annotations

import uuid

from rankweave.plans import ranking as R
from rankweave.plans.database import four_factor_ranking_jdbc, write_jdbc
from rankweave.sources.tables import read_table


def test_ranking_over_jdbc(spark, sf001):
    url = f"jdbc:derby:memory:rw{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ["eod_prices", "revenue", "fcf", "eps"]:
        types = "ticker_symbol VARCHAR(64)" + (", period VARCHAR(16)" if name != "eod_prices" else "")
        write_jdbc(read_table(spark, sf001, name), url, name, props, column_types=types)
    got = sorted(tuple(r) for r in four_factor_ranking_jdbc(spark, url, props).collect())
    expected = sorted(tuple(r) for r in R.four_factor_ranking(spark, sf001).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[1:5] for g in got] == [e[1:5] for e in expected]
