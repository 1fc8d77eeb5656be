"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.boosting import BoostedTrees, Isotonic, _sigmoid
from rankweave.llm.common import table

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    w.encode()
    for w in "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split()
)
#: Characters that stand in for letters in disguised words, and the letters meant.
DISGUISES = ("0134578@$!", "oieastbasi")

_PUNCTUATION = string.punctuation.encode()
_UPPER = string.ascii_uppercase.encode()
_LOWER = bytes(range(256)).lower()
_PLAIN = bytes(32 if c in _PUNCTUATION else c for c in _LOWER)
_UNMASKED = bytes.maketrans(*(s.encode() for s in DISGUISES))
_MASKED = re.compile(rb"[A-Za-z]+[0-9@$!]+[A-Za-z][A-Za-z0-9@$!]*")
#: Lengths in bytes of the word beginnings that a lexicon holds, so that it covers inflected forms.
STEMS = (4, 5, 6)
#: Words whose lexicon lookup a task remembers.
CACHED_WORDS = 600_000
#: How near to a second-person word an insult counts as addressed to someone.
NEAR = 6


class Lexicon(dict):
    """Maps a word to whether it begins with one of the lexicon's stems."""

    def __init__(self, stems: frozenset[bytes]) -> None:
        super().__init__()
        self.stems = stems

    def __missing__(self, word: bytes) -> bool:
        if len(self) >= CACHED_WORDS:
            self.clear()
        return self.setdefault(word, any(word[:n] in self.stems for n in STEMS))

    def __reduce__(self) -> tuple:
        return Lexicon, (self.stems,)


def _features(text: str | None, insults: Lexicon) -> list[float]:
    """Dense features of a whole text; all zero for null and empty ones."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_PLAIN).split()
    n, size = max(len(words), 1), max(len(raw), 1)
    hits = list(compress(range(len(words)), map(insults.__getitem__, words)))
    found = {words[i] for i in hits}
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    masked = [m.group() for m in _MASKED.finditer(raw)]
    disguised = sum(insults[m.translate(_UNMASKED).lower()] for m in masked)
    upper = size - len(raw.translate(None, _UPPER)) if raw else 0
    marks = size - len(raw.translate(None, _PUNCTUATION)) if raw else 0
    return [
        len(hits) / n,
        min(len(hits), 50),
        len(found),
        addressed / n,
        min(addressed, 50),
        upper / size,
        marks / size,
        (raw.count(b"!") + raw.count(b"?")) / size,
        len(masked) / n,
        disguised / n,
        np.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    """A mined lexicon, the trees over its features and their calibration."""

    insults: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic, 0 to 1, for each text."""
        x = np.array([_features(t, self.insults) for t in texts]).reshape(len(texts), -1)
        raw = self.trees.decision(x)
        # A trace of the raw score keeps the order inside a flat step of the calibration.
        return np.clip(0.999 * self.calibration(raw) + 0.001 * _sigmoid(raw), 0, 1)


def _mine_lexicon(sample: DataFrame, size: int) -> Lexicon:
    """Word beginnings that are far more frequent in toxic than in other documents of the sample.

    Counts documents, not occurrences. A stem needs three in a hundred toxic documents, and
    four at least, so that groups of copies don't add their ordinary words. Ranks stems by
    the standardised excess over the toxic documents expected and keeps at most ``size``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set((text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split())
                seen[toxic].update({w[:n] for n in STEMS for w in words if len(w) >= STEMS[0]})
        for toxic, words in enumerate(seen):
            keys = list(words)
            for at in range(0, len(keys), 50_000):
                part = keys[at : at + 50_000]
                n = pa.array([words[w] for w in part], pa.int64())
                none = pa.array(np.zeros(len(part), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), *((none, n) if toxic else (n, none))], names=["word", "clean", "toxic"])

    totals = sample.groupBy("toxic").count().collect()
    docs = {int(r["toxic"]): r["count"] for r in totals}
    if len(docs) < 2:
        return Lexicon(frozenset())
    words = sample.select("text", "toxic").mapInArrow(count, "word binary, clean long, toxic long")
    words = words.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= max(4, docs[1] * 0.03))
    share = docs[1] / (docs[0] + docs[1])
    expected = (F.col("toxic") + F.col("clean")) * share
    excess = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share))
    top = words.where(F.col("toxic") > 3 * expected).select("word", excess.alias("excess"))
    top = top.where("excess > 6").orderBy(F.desc("excess"), "word").limit(size)
    return Lexicon(frozenset(bytes(r["word"]) for r in top.collect()))


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, lexicon_size: int = 500) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    About ``max_rows`` rows, those with the smallest hash of their doc_id, take part;
    rows with a null label or doc_id take none. The lexicon is mined on one half of them
    and the trees are fitted on the other, so that a word's chance hits in the documents
    it was mined from teach nothing. Each of two folds of the second half is scored by
    trees fitted on the other fold, and the calibration learns from those scores.
    Without both classes the model gives every text the same score.
    """
    rows = labelled.where("toxic in (0, 1) and doc_id is not null")
    n = rows.count()
    sample = rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("h"))
    if n > max_rows:
        # Hashes are spread evenly, so their range is cut in the proportion of the rows wanted.
        sample = sample.where(F.col("h") < (max_rows << 64) // n - (1 << 63))
    insults = _mine_lexicon(sample.where("pmod(h, 2) = 0"), lexicon_size)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [_features(t, insults) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), *batch.columns[1:]], names=["x", "toxic", "h"])

    got = sample.where("pmod(h, 2) = 1").select("text", "toxic", "h").mapInArrow(featurise, "x array<double>, toxic int, h long").orderBy("h").toArrow()
    x = np.array(got["x"].to_pylist()).reshape(got.num_rows, len(_features(None, insults)))
    y, fold = got["toxic"].to_numpy().astype(float), np.arange(got.num_rows) % 2
    held = np.zeros(len(y))
    for k in (0, 1):
        held[fold == k] = BoostedTrees().fit(x[fold != k], y[fold != k]).decision(x[fold == k])
    return ToxicityModel(insults, BoostedTrees().fit(x, y), Isotonic.fit(held, y))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, null and empty texts included."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, score double")


def held_out() -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model from the labelled documents outside the held-out quarter."""
    docs, labels = (table(spark, tables_dir, t) for t in ("documents", "labels"))
    known = labels.where(~held_out()).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every row of ``documents``; ``predicted`` is 1 from ``threshold`` on."""
    scored = with_toxicity(table(spark, tables_dir, "documents"), fit_on_tables(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``.

    Rows that share a doc_id stay or go together; rows without a doc_id stay.
    """
    toxic = with_toxicity(docs, model).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
