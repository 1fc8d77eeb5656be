"""Company profile documents: JSON parsing, key checks and funding-round flattening.

All parsing is JVM-side and happens once: a body becomes one ``VARIANT`` value, from
which a document's keys and values are read as a map. A map tells a key that is present
with a null value from one that is missing, and its values keep their JSON types, so
text that merely looks like an object is not taken for one. Every array element is
checked on its own, and one bad funding round does not poison its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankweave.operators.latest import latest_per_key

_OBJECT, _ARRAY = "map<string,variant>", "array<variant>"
TEXT_FIELDS = ["name", "permalink", "profile_url", "homepage_url", "total_money_raised"]
# Keys a document must carry to be flattened, in the order a missing one is reported.
REQUIRED_KEYS = [
    "name", "profile_url", "homepage_url", "funding_rounds", "total_money_raised", "number_of_employees", "offices",
]
OFFICE_KEYS = ["city", "state_code", "country_code"]
ROUND_KEYS = ["raised_amount", "raised_currency_code", "funded_year", "funded_month", "funded_day"]

# The twelve flat columns of a funding-round row, in file order.
FLAT_COLUMNS = [
    "name", "city", "state_code", "country_code", "profile_url", "homepage_url",
    "total_money_raised", "raised_amount", "raised_currency_code", "funded_year", "funded_month", "funded_day",
]


def _as(value: Column, kind: str) -> Column:
    """A variant as ``kind``; null for JSON null and for values of another type."""
    return F.try_variant_get(value, "$", kind)


def _field(document: Column, key: str, kind: str = "string") -> Column:
    return _as(F.try_element_at(document, F.lit(key)), kind)


def _missing(required: list[str], document: Column) -> Column:
    """The first of the ``required`` keys that an object lacks; null if it has them all."""
    return F.coalesce(*[F.when(~F.map_contains_key(document, k), F.lit(k)) for k in required])


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``parsed`` (the body is one JSON object), ``_document`` and the typed top-level fields.

    White space around the object is fine; any other text beside it is not. Of a repeated
    key the last value counts, for which the session's JSON parser is told to accept them.
    Fields are null when the body is not parsed, and arrays also when the value is of
    another type.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser stops after the first value, so the body is parsed as the only element
    # of an array, followed by a mark that the body cannot contain.
    mark = F.xxhash64(body)
    whole = F.concat(F.lit('{"body":['), body, F.lit('],"mark":'), mark.cast("string"), F.lit("}"))
    # A generated column is computed once: the optimizer can copy no expression through it.
    x = docs.withColumn("_json", F.explode(F.array(F.try_parse_json(whole))))
    elements = F.try_variant_get("_json", "$.body", _ARRAY)
    alone = (F.size(elements) == 1) & (F.try_variant_get("_json", "$.mark", "bigint") == mark)
    x = x.withColumn("_document", F.explode(F.array(F.when(alone, F.try_variant_get("_json", "$.body[0]", _OBJECT)))))
    document = F.col("_document")
    x = x.select(
        *docs.columns,
        document.isNotNull().alias("parsed"),
        "_document",
        *[_field(document, k).alias(k) for k in TEXT_FIELDS],
        _field(document, "number_of_employees", "bigint").alias("number_of_employees"),
        _field(document, "offices", _ARRAY).alias("offices"),
        _field(document, "funding_rounds", _ARRAY).alias("funding_rounds"),
    )
    # The parser rounds whole numbers of more than 38 digits; their text has all of them.
    raw = F.get_json_object(body, "$.total_money_raised")
    rounded = F.col("total_money_raised").rlike(r"^-?[0-9.]+E[0-9]+$") & raw.rlike("^-?[0-9]{39,}$")
    x = x.withColumn("total_money_raised", F.when(rounded, raw).otherwise(F.col("total_money_raised")))
    counts = {"office_count": "offices", "round_count": "funding_rounds"}
    return x.withColumns({n: F.when(F.col(c).isNotNull(), F.size(c)) for n, c in counts.items()})


def latest_successful(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per url, the latest ``http_status == 200`` fetch (greatest fetched_at, then doc_id)."""
    ok = docs.where(F.col("http_status") == 200)
    values = columns if columns is not None else [c for c in docs.columns if c not in ("url", "fetched_at", "doc_id")]
    return latest_per_key(ok, ["url"], ["fetched_at", "doc_id"], values)


def document_checks(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` ('not_json', 'missing_key' or null) and ``missing_key``."""
    office = _as(F.get("offices", F.lit(0)), _OBJECT)
    office_missing = F.when(F.col("office_count") > 0, _missing(OFFICE_KEYS, F.coalesce(office, F.create_map().cast(_OBJECT))))
    missing = F.coalesce(_missing(REQUIRED_KEYS, F.col("_document")), office_missing)
    return parsed.withColumn("missing_key", F.when(F.col("parsed"), missing)).withColumn(
        "reason", F.when(~F.col("parsed"), F.lit("not_json")).when(F.col("missing_key").isNotNull(), F.lit("missing_key"))
    )


def first_office(parsed: DataFrame) -> DataFrame:
    """City, state and country of ``offices[0]`` as text; '' each when there is no office."""
    x = parsed.withColumn("_office", _as(F.get("offices", F.lit(0)), _OBJECT))
    empty = F.size("offices") == 0
    return x.select(*parsed.columns, *[F.when(empty, F.lit("")).otherwise(_field(F.col("_office"), k)).alias(k) for k in OFFICE_KEYS])


def explode_rounds(accepted: DataFrame) -> DataFrame:
    """One row per funding-round element with its position, key check and parsed fields.

    ``posexplode`` (not the outer form) drops documents without rounds; each element
    keeps its array position as ``round_index``.
    """
    x = accepted.select("*", F.posexplode("funding_rounds").alias("round_index", "_element"))
    x = x.withColumn("_round", _as(F.col("_element"), _OBJECT))
    funding = F.col("_round")
    return x.select(
        *accepted.columns,
        F.col("round_index").cast("int"),
        funding.isNotNull().alias("_round_is_object"),
        _missing(ROUND_KEYS, funding).alias("_round_missing"),
        *[_field(funding, k).alias(k) for k in ROUND_KEYS],
    )


def flatten_funding(latest: DataFrame, keys: tuple[str, ...] = ("url",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flatten latest documents into funding rounds, which carry the ``keys`` of their document.

    Returns (rounds, document rejects, round rejects). A document is rejected when
    it is not one JSON object or lacks a required key; a round is skipped when it is
    not an object or lacks a round key, and only that round is lost. A document whose
    ``offices`` or ``funding_rounds`` is no array has nothing to flatten: it gives no
    rounds and no reject.
    """
    checked = document_checks(parse_documents(latest))
    doc_rejects = checked.where(F.col("reason").isNotNull())
    arrays = F.col("offices").isNotNull() & F.col("funding_rounds").isNotNull()
    accepted = first_office(checked.where(F.col("reason").isNull() & arrays))
    rounds = explode_rounds(accepted)
    good = F.col("_round_is_object") & F.col("_round_missing").isNull()
    round_rejects = rounds.where(~good).select(
        "url", "doc_id", "round_index", F.lit("bad_round").alias("reason"), F.col("_round_missing").alias("missing_key")
    )
    flat = rounds.where(good).select(*keys, "round_index", *FLAT_COLUMNS)
    return flat, doc_rejects.select(
        "url", "doc_id", F.lit(None).cast("int").alias("round_index"), "reason", "missing_key"
    ), round_rejects
