"""Render typed columns as export text (JVM-side expressions, no Python per row).

Formats follow the export conventions of the original tooling:

* dates ``dd-MMM-yyyy`` with English month abbreviations (``08-Mar-2012``);
* timestamps ``dd-MMM-yyyy HH:mm:ss`` in UTC;
* doubles as the shortest decimal that reads back to the same value, in plain
  notation with at least one digit after the point (``100.0``, ``0.0001``);
* integers as decimal digits, booleans ``true``/``false`` (a null boolean is
  ``false``), strings as they are, and null as empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "dd-MMM-yyyy"


def plain_decimal(x: Column) -> Column:
    """Double as shortest round-trip text in plain (never scientific) notation.

    Spark's double-to-string cast gives the shortest digits but switches to
    ``1.0E7`` style outside [1e-3, 1e7); the exponent form is re-spelled here by
    moving the decimal point with string functions.
    """
    s = x.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    frac = F.regexp_extract(s, pat, 3)
    digits = F.concat(F.regexp_extract(s, pat, 2), F.when(frac == "0", F.lit("")).otherwise(frac))
    exp = F.regexp_extract(s, pat, 4).cast("int")
    point = exp + 1  # digits before the decimal point
    n = F.length(digits)
    big = F.when(
        n <= point,
        F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")),
    ).otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    spelled = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    is_sci = s.rlike("E")
    return F.when(x.isNull(), F.lit(None)).when(F.isnan(x) | (F.abs(x) == float("inf")), s).when(is_sci, spelled).otherwise(s)


def utc_text(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as ``dd-MMM-yyyy HH:mm:ss``, whatever the session time zone.

    Works on the seconds since the epoch: a time zone with daylight saving has no name
    for some UTC times, so none may pass through one.
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day, rest = F.floor(seconds / F.lit(86_400)), F.pmod(seconds, F.lit(86_400))
    clock = [F.lpad(F.floor(part).cast("string"), 2, "0") for part in (rest / 3600, F.pmod(rest / 60, F.lit(60)), F.pmod(rest, F.lit(60)))]
    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), DATE_FORMAT), F.lit(" "), F.concat_ws(":", *clock))


def default_format(field: T.StructField) -> Callable[[Column], Column]:
    t = field.dataType
    if isinstance(t, T.DateType):
        return lambda c: F.date_format(c, DATE_FORMAT)
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(t, T.TimestampNTZType):
            return lambda c: F.concat(F.date_format(c.cast("date"), DATE_FORMAT), F.lit(" "), F.substring(c.cast("string"), 12, 8))
        return lambda c: utc_text(c)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return lambda c: plain_decimal(c.cast("double"))
    if isinstance(t, T.BooleanType):
        return lambda c: F.when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.StringType)):
        return lambda c: c.cast("string")
    if isinstance(t, T.BinaryType):
        return lambda c: F.lit("")
    return lambda c: F.lit("")


def format_columns(df: DataFrame, formatters: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Every column rendered as text; null becomes empty text (a null boolean ``false``).

    ``formatters`` maps a column name to a ``Column -> Column`` callable that
    replaces the default rendering for that column.
    """
    formatters = formatters or {}
    out = []
    for field in df.schema.fields:
        fmt = formatters.get(field.name, default_format(field))
        out.append(F.coalesce(fmt(F.col(field.name)), F.lit("")).alias(field.name))
    return df.select(*out)


def parse_short_date(text: Column) -> Column:
    """Date from ``dd-MMM-yy`` text such as ``01-JAN-11`` (month name in any case).

    Two-digit years map to 2000..2099 under Spark's parser; text that does not
    parse gives null instead of failing the query.
    """
    return F.try_to_date(F.initcap(F.lower(text)), "dd-MMM-yy")
