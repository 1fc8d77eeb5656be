"""Reference SQL for the key/value queries (DuckDB dialect)."""

KV_LOOKUP = """
SELECT p.probe_id, p.name, k.i
FROM kv_probes p LEFT JOIN (SELECT DISTINCT name, i FROM kv_pairs) k ON p.name = k.name"""

DUPLICATE_KV_NAMES = """
SELECT name, count(*) AS row_count, count(DISTINCT i) AS value_count
FROM kv_pairs GROUP BY name HAVING count(*) > 1 OR name IS NULL"""

KV_LOAD_WITH_KEY_CHECK = """
WITH d AS (SELECT DISTINCT name, i FROM kv_pairs)
SELECT name, i FROM d WHERE name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY name) = 1"""
