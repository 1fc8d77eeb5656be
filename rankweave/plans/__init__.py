"""End-to-end jobs over a folder of tables; each public function takes ``(spark, tables_dir)``.

Modules: ``ranking`` (factor scores, ranks and composites), ``prices`` (quote-feed
loads, upserts, audits, export), ``keys`` (key/value lookups and checks),
``fundamentals`` (long fundamentals table), ``companies`` (company documents and
funding rounds), ``pages`` (directory crawl and the funding export job),
``delimited`` (exported files by dialect) and ``database`` (the ranking over JDBC).
The ``*_sql`` modules hold reference SQL used by the tests.
"""
