"""rankweave: multi-factor equity ranking and semi-structured data loading on Spark.

The package is a set of composable ``DataFrame -> DataFrame`` functions built on the
public PySpark API:

* ``sources``   declared-schema table scans, delimited-text dialects, table sinks
* ``functions`` column expressions (growth, rank norms, CSV quoting, export formats)
* ``operators`` relational building blocks (latest-row dedup, lag/growth, stability
  scores, distributed global ranks, key checks, JSON and HTML extraction)
* ``plans``     end-to-end jobs that read a folder of tables and return or write results
* ``streaming`` Structured Streaming ingest that keeps the clean tables current
"""

__version__ = "0.1.0"
