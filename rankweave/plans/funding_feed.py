"""A feed of changes to the funding-round table, so that copies of it can follow without reloading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.operators.documents import FLAT_COLUMNS, flatten_funding
from rankweave.operators.ranking import prefix_sum
from rankweave.session import cut_lineage, job_dir
from rankweave.sources.tables import read_table

FEED = "url string, doc_id bigint, fetched_at timestamp, round_index int, change string, " + ", ".join(f"{c} string" for c in FLAT_COLUMNS)


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The changes published so far."""
    return spark.read.schema(FEED).parquet(feed_dir).where("change is not null")


def publish_changes(spark: SparkSession, feed_dir: str, docs: DataFrame, first: bool = False) -> DataFrame:
    """Append to the feed what the fetches in ``docs`` that it does not know yet have changed.

    ``docs`` holds all fetches so far. Each url's successful fetches are compared in turn,
    by ``fetched_at`` and ``doc_id``: a round that only the later one has is an 'insert',
    one that only the earlier one has a 'delete' without values, and one that differs an
    'update'. A document that cannot be flattened has no rounds.

    Each run also appends a row without ``change`` for the last fetch of every url it has
    seen, in the same write. The next run starts from there; a run without newer fetches
    adds nothing. Fetches that arrive after a later one of their url was published are
    left out. ``first`` starts a new feed.
    """
    order = F.struct("fetched_at", "doc_id")
    fetches = docs.where("http_status = 200").dropDuplicates(["doc_id"]).select("url", "doc_id", "fetched_at", "body")
    if first:
        fetches = fetches.withColumn("_known", F.lit(False))
    else:
        seen = spark.read.schema(FEED).parquet(feed_dir).where("change is null").groupBy("url").agg(F.max(order).alias("_seen"))
        fetches = fetches.join(seen, "url", "left").where(F.col("_seen").isNull() | (order >= F.col("_seen")))
        fetches = fetches.withColumn("_known", F.coalesce(order == F.col("_seen"), F.lit(False))).drop("_seen")
        fetches = fetches.join(fetches.where("not _known").select("url").distinct(), "url", "left_semi")
    turns = cut_lineage(prefix_sum(fetches.drop("body"), [("fetched_at", False), ("doc_id", False)], "_n", by=["url"]))

    numbered = fetches.select("doc_id", "body").join(turns.select("url", "doc_id", "_n"), "doc_id")
    rounds = flatten_funding(numbered, ("url", "_n"))[0]
    # Each round meets its successor: it is new at its own fetch, and old at the next.
    values = F.struct(*FLAT_COLUMNS)
    none = F.when(F.lit(False), values)
    both = F.explode(F.array(F.struct(F.col("_n"), values.alias("new"), none.alias("old")), F.struct((F.col("_n") + 1).alias("_n"), none.alias("new"), values.alias("old"))))
    pairs = rounds.select("url", "round_index", both.alias("_x")).select("url", "round_index", "_x.*")
    pairs = pairs.groupBy("url", "_n", "round_index").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changes = pairs.where(~F.col("new").eqNullSafe(F.col("old"))).join(turns.where("not _known"), ["url", "_n"])
    changes = changes.select("url", "doc_id", "fetched_at", "round_index", change.alias("change"), "new.*")
    last = turns.where("not _known").groupBy("url").agg(F.max(order).alias("_last")).select("url", "_last.doc_id", "_last.fetched_at")
    changes.unionByName(last, allowMissingColumns=True).write.mode("overwrite" if first else "append").parquet(feed_dir)
    return read_feed(spark, feed_dir)


def funding_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the funding table, published in two runs: half of the fetch period, then all."""
    docs = read_table(spark, tables_dir, "company_docs")
    feed_dir = job_dir(spark, "funding_change_feed", tables_dir)
    bounds = docs.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds.lo is None:
        return publish_changes(spark, feed_dir, docs, first=True)
    publish_changes(spark, feed_dir, docs.where(F.col("fetched_at") <= F.lit(bounds.lo + (bounds.hi - bounds.lo) / 2)), first=True)
    return publish_changes(spark, feed_dir, docs)
