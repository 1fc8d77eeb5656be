"""Periodic runs of words, found with an enhanced suffix array, and texts without their repeats.

A run is a stretch that repeats its first words over and over: menus, log lines and text
that a generator got stuck in. Many texts share one suffix array, in which no text's
words equal another's.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose texts are searched together.
BATCH_WORDS = 1 << 19


class SuffixArray:
    """Suffixes of many texts in order, made by doubling the length they are compared by.

    ``levels[j][i]`` is equal for two places exactly if the 2**j words from there on are.
    ``order`` lists the places by suffix, ``inverse`` has each place's position in it.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        """``words`` numbers equal words alike; ``text`` has the rising number of each word's text."""
        n = len(words)
        key = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
        self.order = np.argsort(key, kind="stable")
        last = np.searchsorted(text, text, side="right")
        at, key, rank = np.arange(n), key[self.order], np.empty(n + 1, np.int64)
        rank[n] = -1
        self.levels: list[np.ndarray] = []
        while True:
            # A group of equal places is named by its first position in the order.
            first = np.concatenate([[True], key[1:] != key[:-1]])
            rank = rank.copy()
            rank[self.order[at]] = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
            tied = ~(first & np.concatenate([first[1:], [True]]))
            at = at[tied]
            if not len(at):
                break
            self.levels.append(rank)
            step = 1 << len(self.levels) - 1
            places = self.order[at]
            after = np.where(places + step < last[places], rank[np.minimum(places + step, n)], -1)
            key = rank[places] * (n + 1) + after + 1
            sort = np.argsort(key)
            self.order[at], key = places[sort], key[sort]
        self.inverse = rank

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words are equal from places ``a`` and ``b`` on or, with ``back``, right before them."""
        length = np.zeros(len(a), np.int64)
        for j in reversed(range(len(self.levels))):
            x, y = (a - length - (1 << j), b - length - (1 << j)) if back else (a + length, b + length)
            equal = (self.levels[j][x] == self.levels[j][y]) & (np.minimum(x, y) >= 0)
            length += equal.astype(np.int64) << j
        return length


def _intervals(lcp: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest positions before and after each ``at`` whose ``lcp`` is smaller."""
    depth, zero = lcp[at], np.flatnonzero(lcp == 0)
    longest = int(np.diff(np.append(zero, len(lcp))).max())
    least = [lcp]
    while 1 << len(least) <= longest:
        half, step = least[-1], 1 << len(least) - 1
        least.append(np.minimum(half, np.concatenate([half[step:], np.zeros(step, half.dtype)])))
    left, right = at.copy(), at.copy()
    for j in reversed(range(len(least))):
        before = left - (1 << j)
        left = np.where((before >= 0) & (least[j][before] >= depth), before, left)
        right = np.where((right < len(lcp)) & (least[j][np.minimum(right, len(lcp) - 1)] >= depth), right + (1 << j), right)
    return left - 1, right


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all stretches that stand twice in a row and do not go on so.

    Two suffixes of one LCP interval whose places lie the interval's depth apart start
    such a square if they part right after that depth, that is, if they lie in different
    children of the interval. One of them is outside the largest child, so only the
    smaller children's suffixes look for their partner, before and after them.
    """
    order, inverse = suffixes.order, suffixes.inverse
    lcp = np.zeros(len(order), np.int64)
    near = 1 + np.flatnonzero(suffixes.levels[0][order[1:]] == suffixes.levels[0][order[:-1]]) if suffixes.levels else np.zeros(0, np.int64)
    if not len(near):
        return near, near
    lcp[near] = suffixes.common(order[near - 1], order[near])
    left, right = _intervals(lcp, near)
    # Positions with the same depth and bounds split one interval into its children.
    sort = np.lexsort((near, lcp[near], left))
    near, left, right = near[sort], left[sort], right[sort]
    depth = lcp[near]
    opens = np.concatenate([[True], (left[1:] != left[:-1]) | (depth[1:] != depth[:-1])])
    closes = np.concatenate([opens[1:], [True]])
    heads = np.flatnonzero(opens)
    interval = np.concatenate([np.cumsum(opens) - 1, np.arange(len(heads))])
    starts = np.concatenate([near, left[heads]])
    ends = np.concatenate([np.where(closes, right, np.append(near[1:], 0)), near[heads]])
    of = np.concatenate([np.arange(len(near)), heads])
    # All children but the largest of each interval.
    sort = np.lexsort((ends - starts, interval))
    small = np.concatenate([interval[sort][1:] == interval[sort][:-1], [False]])
    starts, ends, of = (x[sort][small] for x in (starts, ends, of))
    size = ends - starts
    child = np.repeat(np.arange(len(size)), size)
    place = order[np.arange(len(child)) - (np.cumsum(size) - size)[child] + starts[child]]
    of, period = of[child], depth[of[child]]
    found = []
    for partner, start in ((place + period, place), (place - period, place - period)):
        position = np.where((partner >= 0) & (partner < len(order)), inverse[np.clip(partner, 0, len(order))], -1)
        inside = (position >= left[of]) & (position < right[of])
        inside &= (position < starts[child]) | (position >= ends[child])
        found.append(np.stack([start[inside], period[inside]]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def find_runs(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs of at least ``least`` words, by start, then period."""
    if not len(words):
        return words, words, words
    suffixes = SuffixArray(words, text)
    start, period = branching_squares(suffixes)
    # A square turned back word by word, as long as it stays one, covers its run.
    back = suffixes.common(start, start + period, back=True)
    start, length = start - back, 2 * period + back
    long = length >= least
    start, length, period = start[long], length[long], period[long]
    # Multiples of a run's period find the same run again.
    sort = np.lexsort((period, length, start))
    start, length, period = start[sort], length[sort], period[sort]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    sort = np.lexsort((period, start))
    return start[sort], length[sort], period[sort]


_FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(ids: list[int | None], texts: list[list[bytes]], least: int) -> pa.RecordBatch:
    """The runs of some texts, given as lists of words."""
    sizes = np.array([len(t) for t in texts])
    starts = sizes.cumsum() - sizes
    number: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    words = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(texts)), np.int64, sizes.sum())
    start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes), least)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = change.cumsum()[:-1] == 0
    at = np.searchsorted(start, np.append(starts, len(words)))
    of = np.searchsorted(starts, start, side="right") - 1
    collapsed = []
    for i, text in enumerate(texts):
        if at[i] < at[i + 1]:
            text = itertools.compress(text, kept[starts[i] : starts[i] + sizes[i]].tolist())
        collapsed.append(b" ".join(text))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - starts[of], length, period)], fields=list(_RUN))
    columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find every periodic run of words in each text, and the text without the repeats.

    A run is a stretch of words with smallest period q, at least ``least`` and 2 * q words
    long, that cannot grow without losing the period. Takes ``doc_id`` and ``text`` (other
    columns are ignored); returns, per row, ``doc_id``, ``n_words``, ``runs`` (word number
    of the start, length, period; by start, then period) and ``collapsed``: the words
    joined by one space, without those that a run contains after its first period.

    A null or blank text has no words, no runs and an empty ``collapsed``. Repeated rows
    are searched each; an empty table gives an empty result. A text is searched whole,
    however long, in one task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield _search(ids, texts, least)
                    ids, texts, size = [], [], 0
        if ids:
            yield _search(ids, texts, least)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, _FOUND)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the text without repeats.

    Of several longest runs the first counts, then that with the smallest period.
    ``exponent_milli`` says how often the run holds its period, in thousandths.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("top.start")).alias("start"),
        "top.length",
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
