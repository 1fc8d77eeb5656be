"""Text-to-type conversion with per-field rejects (the typed-record mapping step)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.functions.csv import trim_ws

# Whole numbers: an optional sign and decimal digits.
WHOLE = "^[+-]?[0-9]+\\z"
_INTEGRAL = ("tinyint", "smallint", "int", "bigint", "byte", "short", "long", "integer")


def default_converter(target: str) -> Callable[[Column], Column]:
    """Trim white space (tabs and line breaks too), empty text to null, then cast.

    Integral and whole-decimal targets must be an optional sign and digits; other
    targets use ``try_cast``. A value that does not convert gives null.
    """
    t = target.lower().replace(" ", "")
    whole = t in _INTEGRAL or (t.startswith("decimal") and t.endswith(",0)"))

    def convert(c: Column) -> Column:
        trimmed = trim_ws(c)
        ok = trimmed.rlike(WHOLE) if whole else F.lit(True)
        return F.when(trimmed == "", F.lit(None).cast(target)).otherwise(F.when(ok, trimmed.try_cast(target)))

    return convert


def coerce(
    df: DataFrame,
    types: dict[str, str],
    converters: dict[str, Callable[[Column], Column]] | None = None,
    keys: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert text columns to ``types``; returns (typed rows, rejects).

    String targets keep their text untrimmed. A row is rejected when any non-empty
    value fails to convert; the rejects table holds ``keys``, the first failing
    ``column`` (in ``types`` order) and its ``value``. ``converters`` maps a column to
    a ``Column -> Column`` callable that replaces the default conversion (it may be a
    ``pandas_udf``); it must return null for values it cannot convert.
    """
    converters = converters or {}
    keys = keys or []
    x = df
    checks = []
    for c, t in types.items():
        if t.lower() == "string" and c not in converters:
            continue
        conv = converters.get(c, default_converter(t))
        value = conv(F.col(c))
        bad = F.col(c).isNotNull() & (trim_ws(F.col(c)) != "") & value.isNull()
        x = x.withColumn(f"_v_{c}", value).withColumn(f"_bad_{c}", bad)
        checks.append((c, F.when(F.col(f"_bad_{c}"), F.lit(c))))
    if not checks:
        return df, df.limit(0).select(*keys, F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"))
    x = x.withColumn("_failing", F.coalesce(*[e for _, e in checks]))
    converted = [c for c, _ in checks]
    good = x.where(F.col("_failing").isNull()).select(
        *[F.col(f"_v_{c}").alias(c) if c in converted else F.col(c) for c in df.columns]
    )
    bad = x.where(F.col("_failing").isNotNull()).select(
        *keys, F.col("_failing").alias("column"),
        F.coalesce(*[F.when(F.col("_failing") == c, F.col(c)) for c in converted]).alias("value"),
    )
    return good, bad
