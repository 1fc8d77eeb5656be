"""Scans and sinks: declared-schema tables, JDBC, delimited dialects, table and text writers."""
