"""Delimited-text expressions: quoting fields and building lines on the JVM side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed before a text-to-number conversion: space, tab, line breaks,
# form feed and the other ASCII control characters (Java ``String.trim`` semantics).
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing ASCII white space and control characters."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def quote_field(c: Column, quote: str = '"', escape: str | None = None) -> Column:
    """Wrap a non-null value in ``quote``; inner quotes are doubled (or escaped with ``escape``).

    An escape character in the value is escaped as well, so that it reads back as itself.

    A null stays null, so ``csv_line`` can leave it bare.
    """
    esc = quote if escape is None else escape
    inner = c.cast("string")
    if esc != quote:
        inner = F.replace(inner, F.lit(esc), F.lit(esc + esc))
    inner = F.replace(inner, F.lit(quote), F.lit(esc + quote))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(F.lit(quote), inner, F.lit(quote)))


def csv_line(cols: Sequence[Column | str], sep: str = ",", quote: str | None = '"', escape: str | None = None) -> Column:
    """One delimited line: every non-null field quoted, a null field empty and bare.

    ``quote=None`` writes fields as they are. The empty string is written as two
    quotes, so it stays distinct from null.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    if quote is None:
        parts = [F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    else:
        parts = [F.coalesce(quote_field(f, quote, escape), F.lit("")) for f in fields]
    return F.concat_ws(sep, *parts)
