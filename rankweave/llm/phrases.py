"""Collocations: phrases whose words keep company more often than their parts would.

Phrases are found by mining shards of the corpus on their own. With a fixed number of
shards, a phrase that occurs n times must occur n / shards times in one of them, so only
phrases that do are counted exactly. Longer phrases are looked for only where all their
word pairs came up. What came up is remembered as a bit table of fixed size: two phrases
that share a bit cost work but never change a count.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table

#: Words that a task numbers and counts together.
BLOCK_WORDS = 1 << 21
#: Shards that are mined on their own; the fewer, the fewer phrases come up that are rare elsewhere.
SHARDS = 3
#: Most words of a phrase.
LONGEST = 4
#: Bits of a phrase's code that choose its place in the table of phrases that came up.
TABLE_BITS = 27

#: The mark between pieces, and all characters that stand for one.
_BREAK = b","
_PIECES = bytes.maketrans(b".;:!?\n\x0b\x0c\r", _BREAK * 9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Block:
    """The texts of one language as numbers of their words; breaks between pieces are number 0."""

    def __init__(self) -> None:
        self.texts: list[np.ndarray] = []
        self.number: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        self.number[_BREAK]

    def add(self, text: bytes) -> int:
        tokens = text.lower().translate(_PIECES).replace(_BREAK, b" , ").split()
        tokens.append(_BREAK)
        self.texts.append(np.fromiter(map(self.number.__getitem__, tokens), np.int64, len(tokens)))
        return len(tokens)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Per language and stretch of a task's texts: the language, its words, and the texts as word numbers."""
    blocks, size = defaultdict(_Block), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            size += blocks[lang].add(text.as_py() or b"")
            if size >= BLOCK_WORDS:
                yield from ((k, list(b.number), np.concatenate(b.texts)) for k, b in blocks.items())
                blocks, size = defaultdict(_Block), 0
    yield from ((k, list(b.number), np.concatenate(b.texts)) for k, b in blocks.items())


def _phrase_starts(lang: str, words: list[bytes], text: np.ndarray, known: np.ndarray | None, known_length: int):
    """For each length: the codes of all stretches of so many words, and which of them may be frequent phrases.

    ``known`` is the table of phrases of up to ``known_length`` words that came up.
    """
    seed = xxhash.xxh32_intdigest(lang)
    own = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))[text]
    codes, inside = own, text != 0
    for length in range(2, LONGEST + 1):
        codes, inside = codes[:-1] * _STEP + own[length - 1 :], inside[:-1] & inside[1:]
        if length <= known_length:
            at = np.flatnonzero(inside)
            place = codes[at] >> np.uint64(64 - TABLE_BITS)
            inside[at] = known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
        yield length, codes, inside


def _came_up(docs: DataFrame, least: int, lengths: tuple[int, ...], known: np.ndarray | None) -> np.ndarray:
    """Mine every shard for phrases of these lengths and add those frequent in one to the table ``known``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for block in _blocks(batches):
            for length, codes, inside in _phrase_starts(*block, known, min(lengths) - 1):
                if length in lengths:
                    found, n = np.unique(codes[inside], return_counts=True)
                    columns = [pa.array(np.full(len(found), shard, np.int8)), pa.array(found.view(np.int64)), pa.array(n.astype(np.int32))]
                    yield from pa.Table.from_arrays(columns, names=["shard", "code", "n"]).to_batches(1 << 17)
                if length == max(lengths):
                    break

    mined = docs.mapInArrow(scan, "shard byte, code long, n int").groupBy("shard", "code").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("code", 64 - TABLE_BITS)
    bit = F.expr("shiftleft(1L, int(place & 63))")
    bits = mined.where(F.col("n") * SHARDS >= least).select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << TABLE_BITS - 6, np.uint64) if known is None else known.copy()
    out[bits["word"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts per language of all words and of all phrases that occur ``least`` times or more.

    Takes ``lang`` and ``text``; returns ``lang, phrase, length, n``. Rarer phrases can be
    among the result, with counts below ``least``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
    pairs = _came_up(texts, least, (2,), None)
    known = _came_up(texts, least, tuple(range(3, LONGEST + 1)), pairs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in _blocks(batches):
            n = np.bincount(text, minlength=len(words))
            yield from rows(lang, 1, words[1:], n[1:])
            number = text.copy()
            for length, _, inside in _phrase_starts(lang, words, text, known, LONGEST):
                # Equal phrases have equal numbers: that of all words but the last, then the last.
                at = np.flatnonzero(inside)
                _, first, same, n = np.unique(number[at] << 32 | text[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
                number[at] = same
                parts = ([words[w] for w in text[at[first] + i].tolist()] for i in range(length))
                yield from rows(lang, length, [b" ".join(p) for p in zip(*parts)], n)

    def rows(lang: str, length: int, phrases: list[bytes], n: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(n), length, np.int32)), pa.array(n, pa.int64())]
        yield from pa.Table.from_arrays(columns, names=["lang", "phrase", "length", "n"]).to_batches(1 << 16)

    found = texts.mapInArrow(scan, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80) -> DataFrame:
    """Phrases of two to four words that occur ``least`` times or more in their language, scored.

    Takes ``lang`` (null: ``und``) and ``text``; phrases lie between punctuation marks and
    line ends, and A-Z count as lower case. A phrase is cut in two where its score,
    floor(2,000,000 * a / (l + r)), is lowest (of equal scores: the first cut), with ``a``
    the phrase's count and ``l`` and ``r`` those of the two parts. A phrase is left out if a
    longer one that contains it occurs ``covered_percent`` percent as often or more.

    Returns ``lang, phrase, a, l, r, n, score``, with ``n`` the words of the language. Null,
    empty and blank texts have no words; repeated rows count each; an empty table gives an
    empty result.
    """
    counts = materialise(phrase_counts(docs, least), "phrase-counts")
    words = counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least)
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(cut)

    inner = F.expr("""flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1),
        i -> array_join(slice(split(phrase, ' '), i, k), ' '))))""")
    longer = phrases.where("length > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {covered_percent}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    return kept.join(words, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each language by score, then count, then spelling, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's phrases are first thinned out in parts, so that no task sorts them all.
    parts = phrases.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    parts = parts.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("_rank") <= most)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of ``documents``."""
    return best_phrases(collocations(table(spark, tables_dir, "documents")))
