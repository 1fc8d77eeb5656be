"""Mix sources to target weights with a time-varying curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import WORD, materialise, table
from rankweave.llm.prefix import running_totals

#: Weights dealt to the sources in code point order, null last, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
#: How each source's weight moves over the run, dealt alike: from 1 - tilt to 1 + tilt times its mean.
TILTS = (-0.5, 0.0, 0.5)


def _dealt(values: Sequence[float], ordinal: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(ordinal) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Word targets per source: ``source, source_size, target, tilt`` and ``start``.

    ``sizes`` has ``source`` and ``size``. The sources share ``share`` times all words
    by weight; a target stops at ``most`` times its source's words, and what it leaves
    goes to the others by weight until no target is above its stop. ``start`` is the
    number of words of all sources that come before.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).cast("long").alias("one"))
    sources = running_totals(sources, ["source_size", "one"], [F.asc_nulls_last("source")], "mix-sources")
    sources = materialise(sources.withColumn("weight", _dealt(weights, "one_before")).withColumn("tilt", _dealt(TILTS, "one_before")), "mix-weights")
    stop, level = F.col("source_size") * most, 0.0
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        # Each round stops more sources, so the level only rises; it is final when none is added.
        full = stop <= level * F.col("weight")
        spent, free = sources.agg(F.sum(F.when(full, stop)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (spent or 0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(stop, F.lit(level) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "tilt", F.col("source_size_before").alias("start"))


def _position(demand: Column, tilt: Column) -> Column:
    """The time, 0 to 1, at which a source has delivered the share ``demand`` of its target.

    Its weight at time t is 1 + tilt * (2t - 1) times its mean; the integral up to t is
    (1 - tilt) * t + tilt * t^2, and this is the inverse.
    """
    low = 1 - tilt
    return F.coalesce(2 * demand / F.nullif(low + F.sqrt(low * low + 4 * tilt * demand), F.lit(0.0)), F.lit(0.0))


def mix(docs: DataFrame, **targets: object) -> DataFrame:
    """Decide how often, how much and when each document is trained on.

    Takes ``doc_id, text, source``. Every source lines up its documents in a fixed
    pseudo-random order, twice over, and the mix takes words from the front until the
    source's target is met: so a document is taken wholly, wholly and again in part, or
    not at all, and only the one at the cut is taken in part.

    Returns per row ``doc_id, size, source_size, target, taken`` (words, repeats
    counted), ``first_words`` and ``again_words`` (its parts), and ``position`` and
    ``again_position``: training times from 0 to 1, null if not taken. Null texts have
    size 0 and take nothing; null is a source of its own; repeated rows count each.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
    lined = running_totals(
        sizes.withColumn("shuffle_key", F.xxhash64("doc_id")),
        ["size"],
        [F.asc_nulls_last("source"), F.col("shuffle_key"), F.col("doc_id"), F.col("size")],
        "mix-order",
    )
    sources = source_targets(sizes=lined.select("source", "size"), **targets).alias("s")
    both = lined.alias("d").join(sources, F.col("d.source").eqNullSafe(F.col("s.source")))
    goal, before = F.round("target").cast("long"), F.col("size_before") - F.col("start")

    def words(start: Column) -> Column:
        return F.greatest(F.lit(0), F.least("size", goal - start))

    def when(start: Column, taken: str) -> Column:
        return F.when(F.col(taken) > 0, _position(start / F.col("target"), F.col("tilt")))

    again = before + F.col("source_size")
    return (
        both.withColumns({"first_words": words(before), "again_words": words(again)})
        .withColumns({"taken": F.col("first_words") + F.col("again_words"), "position": when(before, "first_words"), "again_position": when(again, "again_words")})
        .select("doc_id", "size", "source_size", "target", "taken", "first_words", "again_words", "position", "again_position")
    )


def mixed_documents(docs: DataFrame, **targets: object) -> DataFrame:
    """The rows of ``docs`` in training order, repeated as :func:`mix` decides.

    Texts stay whole: the one document at a source's cut comes if at least half of it
    is taken. Rows that share a doc_id share the place of the first of them.
    """
    places = F.array(
        F.struct(F.col("position").alias("at"), F.col("first_words").alias("words")),
        F.struct(F.col("again_position").alias("at"), F.col("again_words").alias("words")),
    )
    plan = mix(docs, **targets).groupBy(F.col("doc_id").alias("_id")).agg(F.min(F.struct("position", "size", places.alias("places"))).alias("p"))
    taken = plan.select("_id", F.explode("p.places").alias("x"), "p.size").where("x.words > 0 and 2 * x.words >= size").select("_id", F.col("x.at").alias("_at"))
    placed = docs.alias("d").join(taken.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t._id")))
    order = [F.col("t._at"), F.col("t._id")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("d.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all ``documents``, in training order; documents that are not taken come last."""
    order = [F.asc_nulls_last("position"), F.col("doc_id")]
    return mix(table(spark, tables_dir, "documents")).repartitionByRange(*order).sortWithinPartitions(*order).drop("first_words", "again_words")
