"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table

SPACE = r"[\x20\x09-\x0D]+"


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 5-word window that occurs at least twice in the text."""
    hashed = df.withColumn(
        "_windows",
        F.expr(
            "if(size(_words) < 5, array(), transform(sequence(0, size(_words) - 5), "
            "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], _words[i + 4])))"
        ),
    ).withColumn("_repeats", F.expr("size(array_distinct(_windows)) < size(_windows)"))
    placed = hashed.withColumn(
        "_placed",
        F.expr("if(_repeats, sort_array(transform(_windows, (h, i) -> struct(h as h, i as at))), array())"),
    ).withColumn(
        "_twice",
        F.expr(
            "if(_repeats, sort_array(transform(filter(_placed, (x, i) -> (i > 0 and x.h = get(_placed, i - 1).h) "
            "or (i + 1 < size(_placed) and x.h = get(_placed, i + 1).h)), x -> x.at)), array())"
        ),
    )
    covered = F.expr(
        "aggregate(_twice, struct(-5 as last, 0L as words), "
        "(a, at) -> struct(at as last, a.words + least(5, at - a.last) as words), a -> a.words)"
    )
    return placed.withColumn("n_repeat_words", covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 5-word windows found twice or more). A null text
    counts as empty, and its counts are zero.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, SPACE), ""),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        }
    )
    counted = _with_repeats(split).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    kept = [c for c in docs.columns if c != "text"]
    return counted.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measures() -> dict[str, tuple[Column, float]]:
    """The densities that get adaptive limits, each with the least spread it is granted.

    The spread floor keeps a source whose documents hardly vary from rejecting
    ordinary ones.
    """
    words = F.nullif("n_words", F.lit(0))
    return {
        "symbols": (F.col("n_symbols") / words, 0.1),
        "dup_lines": (F.col("n_dup_lines") / words, 0.05),
        "word_length": (F.col("word_chars") / words, 1.5),
    }


def _limits(names: dict[str, tuple[Column, float]], fence: float) -> list[Column]:
    """Upper fences from the quartiles of each sketch: q3 + fence * max(q3 - q1, floor)."""
    out = []
    for name, (_, floor) in names.items():
        q1, q3 = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        out.append(F.when(F.kll_sketch_get_n_bigint(name) > 0, q3 + fence * F.greatest(q3 - q1, F.lit(floor))).alias(f"{name}_limit"))
    return out


def adaptive_limits(stats: DataFrame, fence: float = 3.0, prior_rows: int = 20) -> DataFrame:
    """Upper limits per ``lang`` and ``source`` of the densities in a statistics table.

    Every pair of language and source gets mergeable quantile sketches. Its limits are a
    mean of its own, weighted by its documents, and those of its language, weighted as
    ``prior_rows`` documents; a language leans on all documents in the same way. So limits
    move little by little as a source grows. Null is a language and a source of its own.
    """
    measures = _measures()
    sketches = materialise(
        stats.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(m) for m, (c, _) in measures.items())
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in measures)]
    limits = _limits(measures, fence)
    whole = sketches.agg(*merged).select(*limits).first()
    names = [f"{m}_limit" for m in measures]

    def leaning(own: str, wider: Column) -> Column:
        """The limit ``own`` of ``n`` documents, drawn towards the ``wider`` one; either alone if the other is null."""
        return F.coalesce((F.col("n") * F.col(own) + prior_rows * wider) / (F.col("n") + prior_rows), own, wider)

    langs = sketches.groupBy("lang").agg(*merged).select("lang", "n", *limits)
    langs = langs.select(F.col("lang").alias("_lang"), *(leaning(x, F.lit(whole[x]).cast("double")).alias(f"_{x}") for x in names))
    pairs = sketches.select("lang", "source", "n", *limits).join(langs, F.col("lang").eqNullSafe(F.col("_lang")))
    return pairs.select("lang", "source", *(leaning(x, F.col(f"_{x}")).alias(x) for x in names))


def judge_quality(docs: DataFrame, least_words: int = 10, repeat_percent: int = 20, fence: float = 3.0) -> DataFrame:
    """Statistics and verdict for every document.

    Takes ``doc_id, text, lang, source``. ``base_failed`` marks texts with fewer than
    ``least_words`` words or with more than ``repeat_percent`` percent of their words
    in repeated windows. ``kept`` is false for those and for documents with a density
    above the limit of their language and source (see :func:`adaptive_limits`, which
    learns from the documents that pass the base rules).

    Returns one row per input row, repeated ones included; null and blank texts have
    zero counts and fail the base rules. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    stats = text_statistics(docs.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string")))
    stats = materialise(stats.withColumn("base_failed", failed), "quality-statistics")
    limits = adaptive_limits(stats.where("not base_failed"), fence).alias("l")
    same = F.col("s.lang").eqNullSafe(F.col("l.lang")) & F.col("s.source").eqNullSafe(F.col("l.source"))
    within = F.lit(True)
    for name, (value, _) in _measures().items():
        within &= F.coalesce(value <= F.col(f"{name}_limit"), F.lit(True))
    return stats.alias("s").join(limits, same, "left").select("s.*", (~F.col("base_failed") & within).alias("kept"))


def without_poor_documents(docs: DataFrame, **rules: float) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps.

    Rows that share a doc_id stay or go together: one poor text rejects them all.
    Rows without a doc_id stay.
    """
    poor = judge_quality(docs, **rules).where("not kept").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdicts over ``documents``."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judge_quality(table(spark, tables_dir, "documents")).select(*columns)
