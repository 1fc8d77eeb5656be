"""Column-level helpers: CSV quoting and lines, text coercion, export formats, HTML extraction UDFs."""
