"""Pack whole documents into sequences by filling each gap with lengths that add up to it.

Only lengths matter for packing, and there are no more of them than a sequence is long.
So the packing is planned over the number of pieces of each length, however many pieces
there are, and every task then looks up the places of its own pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table
from rankweave.llm.packing import END_ID, default_tokenizer, text_chunks, worker_tokenizer

#: Most lengths that are looked up together to fill a gap exactly.
MOST_PARTS = 3


class _Stock:
    """Pieces left of each length, and which sums of one, two or three lengths they can give."""

    def __init__(self, counts: Mapping[int, int], size: int) -> None:
        self.left = [0] * (size + 1)
        for length, n in counts.items():
            self.left[length] = n
        self.size = self.longest = size
        self.index_sums()

    def index_sums(self) -> None:
        """``sums[k][s]`` is "1" if k lengths add up to s. Stays true or turns too hopeful as pieces go."""
        lengths = [n for n, count in enumerate(self.left) if count]
        masks, within = [1], (2 << self.size) - 1
        for _ in range(MOST_PARTS):
            sums = 0
            for n in lengths:
                sums |= masks[-1] << n
            masks.append(sums & within)
        self.sums = [f"{m:0{self.size + 1}b}"[::-1] for m in masks]

    def largest(self, most: int) -> int:
        """The longest piece of at most ``most`` tokens; 0 if there is none."""
        while self.longest and not self.left[self.longest]:
            self.longest -= 1
        return next((n for n in range(min(most, self.longest), 0, -1) if self.left[n]), 0)

    def _parts(self, gap: int, k: int, most: int) -> list[int] | None:
        """``k`` lengths of at most ``most`` that add up to ``gap``, the largest possible first."""
        if k == 0:
            return []
        for n in range(min(most, gap - k + 1), (gap - 1) // k, -1):
            if self.left[n] and self.sums[k - 1][gap - n] == "1":
                self.left[n] -= 1
                rest = self._parts(gap - n, k - 1, n)
                self.left[n] += 1
                if rest is not None:
                    return [n, *rest]
        return None

    def complement(self, gap: int) -> list[int] | None:
        """The fewest lengths, three at most, that fill ``gap`` exactly."""
        for k in range(1, MOST_PARTS + 1):
            if self.sums[k][gap] == "1":
                found = self._parts(gap, k, gap)
                if found:
                    return found
                self.index_sums()
        return None


def plan_sequences(counts: Mapping[int, int], size: int) -> Iterator[tuple[int, Counter[int]]]:
    """Numbers of sequences that are filled alike, each with its pieces of every length.

    A sequence begins with the longest piece left. Its gap is filled exactly by one, two or
    three lengths if any add up to it, else the longest piece that fits goes in first. Each
    filling is repeated until one of its lengths runs out.
    """
    stock = _Stock(counts, size)
    while longest := stock.largest(size):
        pieces, gap = Counter(), size
        while longest:
            # Gaps too wide for an exact filling take several of the longest pieces at once.
            several = min(stock.left[longest], max(1, (gap - MOST_PARTS * longest) // longest))
            pieces[longest] += several
            stock.left[longest] -= several
            gap -= several * longest
            exact = stock.complement(gap) if gap else []
            if exact is not None:
                for n in exact:
                    pieces[n] += 1
                    stock.left[n] -= 1
                break
            longest = stock.largest(gap)
        again = min(stock.left[n] // m for n, m in pieces.items())
        for n, m in pieces.items():
            stock.left[n] -= again * m
        yield again + 1, pieces


class _Places:
    """Where the pieces of each length go, in runs of pieces that are numbered one after the other."""

    def __init__(self, counts: Mapping[int, int], size: int) -> None:
        runs, used, sequence = [], Counter(), 0
        for n, pieces in plan_sequences(counts, size):
            offset = 0
            for length, each in sorted(pieces.items(), reverse=True):
                runs.append((length << 48 | used[length], each, sequence, offset))
                used[length] += n * each
                offset += each * length
            sequence += n
        self.first, self.each, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers among all of their length."""
        key = length << 48 | number
        run = np.searchsorted(self.first, key, side="right") - 1
        later, place = np.divmod(key - self.first[run], self.each[run])
        return self.sequence[run] + later, self.offset[run] + place * length


_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, number long"


def _cut_documents(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Tokenize, cut what is longer than a sequence, and number the pieces of each length within their task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, part = worker_tokenizer(tokenizer_path), Counter(), TaskContext.get().partitionId()
        end, width = np.array([end_id], model.dtype).tobytes(), model.dtype.itemsize
        names = [f.split()[0] for f in _PIECES.split(", ")]
        for batch in batches:
            at = 0
            for run in text_chunks(batch.column(1)):
                rows = []
                for doc_id, ids in zip(batch.column(0).slice(at, len(run)).to_pylist(), model.encode(run)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // width, size)):
                        own = ids[start * width : (start + size) * width]
                        length = len(own) // width
                        rows.append((doc_id, piece, start, length, own, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                at += len(run)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, _PIECES)


def pack_whole(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Pack documents into as few sequences of at most ``size`` tokens as exact fillings give.

    Takes ``doc_id`` and ``text`` and returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (ids of the document before it), ``length``, ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Only documents of
    more than ``size`` ids, the end id included, are cut: into pieces of ``size`` and a rest.

    A null or empty text is one end id. Repeated rows are documents of their own; an empty
    table gives no sequence.
    """
    stored = worker_tokenizer(tokenizer_path).dtype
    pieces = materialise(_cut_documents(docs, tokenizer_path, size, end_id), "pieces")
    of_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = materialise(of_part.select("length", "part", "n", before.alias("before")), "piece-counts")
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _Places(counts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            ids = pa.array([np.frombuffer(x.as_py(), stored).astype("<u4").tobytes() for x in batch.column("ids")], pa.binary())
            columns = [*batch.columns[:4], pa.array(sequence), pa.array(offset), ids]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    own = pieces.join(numbered.drop("n"), ["length", "part"])
    own = own.select("doc_id", "piece", "start", "length", "ids", (F.col("number") + F.col("before")).alias("number"))
    return own.mapInArrow(place, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of all ``documents`` go, with a checksum in place of their ids."""
    pieces = pack_whole(table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
