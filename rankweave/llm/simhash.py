"""Near-duplicate detection with SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table, words_of
from rankweave.llm.components import connected_components

#: Shingles hashed at a time, so that a very long text needs bounded memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; zero without words.

    A bit is set if more than half of the shingles' hashes have it. Repeated
    shingles count each time; a text shorter than one shingle is one shingle.
    """
    words = words_of(text)
    if not words:
        return 0
    n = min(shingle_words, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, len(words) - n + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of ``text`` as a signed long ``fp``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, fp long")


def _segment(fp: Column | str, part: int) -> Column:
    """The low (0) or high (1) 32 bits of a fingerprint."""
    fp = F.col(fp) if isinstance(fp, str) else fp
    return F.shiftrightunsigned(fp, 32) if part else fp.bitwiseAND(F.lit(0xFFFFFFFF))


def _segment_tables(nodes: DataFrame) -> DataFrame:
    """One row per fingerprint and segment: the two lookup tables, keyed by segment value."""
    return nodes.select("fp", "node", F.explode(F.array(_segment("fp", 0), _segment("fp", 1) + F.lit(1 << 32))).alias("key"))


def _probes(nodes: DataFrame) -> DataFrame:
    """The segment values to look up for each fingerprint: itself and its neighbours at one bit.

    Of two segments that differ in one bit, one has a zero there, so it is enough
    that every fingerprint looks up the neighbours that set one of its zero bits.
    """
    keys = F.expr(
        "concat(array(key), transform(filter(sequence(0, 31), i -> (shiftright(key, i) & 1L) = 0L), i -> key | shiftleft(1L, i)))"
    )
    return _segment_tables(nodes).select("fp", "node", keys.alias("keys")).select("fp", "node", F.explode("keys").alias("key"))


def links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``u, v`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``nodes`` has one row per fingerprint: ``fp`` and a long ``node``. Two
    fingerprints at three bits or fewer differ in at most one bit of their low or
    of their high half, so looking up a Hamming ball of radius one in either half
    finds every pair; the whole distance is checked on each match.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of radius one cover distances of 0 to 3 bits")
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node"))
    near &= F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return _probes(nodes).alias("a").join(_segment_tables(nodes).alias("b"), near).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints link up.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per row,
    ``doc_id``, ``fp`` (signed long) and ``component_id``: the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits.

    Exact copies share a fingerprint and meet once, as one node. Null and blank
    texts have fingerprint zero and link like any other. Rows without a doc_id
    belong to the component of their fingerprint, which is null if no row with
    that fingerprint has an id. An empty table gives an empty result.
    """
    prints = materialise(with_fingerprint(docs, shingle_words), "fingerprints")
    nodes = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    groups = connected_components(links(nodes.where("node is not null"), max_bits))
    labels = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The document with the smallest doc_id stays. Rows that share a doc_id are one
    document and stay or go together; rows without a doc_id stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``documents``."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
