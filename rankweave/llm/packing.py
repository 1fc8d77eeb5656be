"""Concatenate tokenized documents and cut them into sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, table
from rankweave.llm.prefix import add_part_offsets

TOKENIZER_FILE = "word_bpe_49k.json"
#: The id that ends each document.
END_ID = 1
#: Words and word parts whose ids a worker remembers, and bytes of text that it tokenizes at a time.
CACHED_WORDS, CACHED_PARTS, CHUNK_BYTES = 300_000, 500_000, 1 << 21
#: Letters that lower-casing maps one to one, then marks that never join a token with letters.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|]*)")
#: The number that Spark gives to a file it writes: that of the partition.
_FILE_NUMBER = re.compile(r"part-(\d+)")


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For lower-casing tokenizers that drop white space and never join tokens across it or
    from letters to marks, so a text's ids are those of its words, and a word's those of
    its letters and its trailing marks. Letters go straight to the tokenizer's model;
    there is nothing to normalise or to split in them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # How the model spells the bytes of the letters beyond ASCII.
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _letters(self, text: str) -> bytes:
        if text not in self.parts:
            spelled = text if text.isascii() else text.translate(self.spelling)
            self.parts[text] = np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.dtype).tobytes()
        return self.parts[text]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Store the ids of new words."""
        if len(self.parts) > CACHED_PARTS:
            self.parts = {}
        for word in words:
            text = word.decode()
            plain = _PLAIN.fullmatch(text)
            if plain is None:
                self.words[word] = self._whole(text)
            else:
                letters, marks = plain.groups()
                if marks and marks not in self.parts:
                    self.parts[marks] = self._whole(marks)
                self.words[word] = self._letters(letters.lower()) + (self.parts[marks] if marks else b"")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as little-endian integers of ``dtype``."""
        split = [t.split() for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        new: set[bytes] = set()
        for words in split:
            new.update(filterfalse(self.words.__contains__, words))
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps its words from task to task."""
    return WordTokenizer(path)


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Runs of texts of about CHUNK_BYTES; null counts as empty."""
    run, size = [], 0
    for text in texts.cast(pa.binary()):
        run.append(text.as_py() or b"")
        size += len(run[-1])
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def _stored_runs(files: list[str], rows: np.ndarray, last: tuple[str, int, str]) -> list[tuple[str, int, str]]:
    """Per row: its file, its place there, and the run of successive rows that it belongs to.

    Runs are named so that they sort as the files were written and as rows stand in them.
    """
    out = []
    for file, row in zip(files, rows.tolist()):
        run = last[2]
        if (file, row) != (last[0], last[1] + 1):
            number = _FILE_NUMBER.match(file)
            run = f"{int(number[1]) if number else 0:020d} {file} {row:020d}"
        last = file, row, run
        out.append(last)
    return out


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, stored_order: bool = False) -> DataFrame:
    """First pass: write each document's ids and its place within its part of the table.

    Columns ``doc_id, ids`` (binary, 2 or 4 bytes an id), ``tokens``, ``tokens_before``
    (of the part's earlier documents) and ``_part``: a partition or, in ``stored_order``,
    a run of successive rows of one file.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, before = worker_tokenizer(tokenizer_path), 0
        last = ("", -2, f"{TaskContext.get().partitionId():020d}")
        end = np.array([end_id], model.dtype).tobytes()
        for batch in batches:
            at = 0
            for run in text_chunks(batch.column(1)):
                ids = [x + end for x in model.encode(run)]
                n = np.array([len(x) // model.dtype.itemsize for x in ids], np.int64)
                parts, places = [last[2]] * len(run), n.cumsum() - n + before
                before += int(n.sum())
                if stored_order:
                    files, rows = (batch.column(c).slice(at, len(run)) for c in (2, 3))
                    found = _stored_runs(files.to_pylist(), rows.to_numpy(), last)
                    # A new run counts its tokens from zero.
                    for i, (own, earlier) in enumerate(zip(found, [last, *found])):
                        if own[2] != earlier[2]:
                            before -= int(places[i])
                            places[i:] -= places[i]
                    parts, last = [x[2] for x in found], found[-1]
                columns = [batch.column(0).slice(at, len(run)), pa.array(ids, pa.binary()), pa.array(n), pa.array(places), pa.array(parts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "tokens", "tokens_before", "_part"])
                at += len(run)

    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")] if stored_order else []
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *place)
    return materialise(columns.mapInArrow(scan, "doc_id long, ids binary, tokens long, tokens_before long, _part string"), "token-ids")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = END_ID, stored_order: bool = False) -> DataFrame:
    """Lay all documents end to end and cut the line every ``length`` tokens.

    Takes ``doc_id`` and ``text`` and returns one row per piece: ``doc_id``, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens`` (of the whole
    document, with the end id), ``sequence_id``, ``offset`` in the sequence, and ``ids``
    as little-endian unsigned 32-bit integers. Only the last sequence can be short.

    A null or empty text is one end id. Repeated rows are documents of their own; an
    empty table gives no sequence. A text longer than a sequence spans several.

    Spark reads large files first. With ``stored_order``, for which ``docs`` must be a
    scan of Parquet files, documents follow each other as they were written.
    """
    from tokenizers import Tokenizer

    stored = "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
    placed = add_part_offsets(tokenized(docs, tokenizer_path, end_id, stored_order), ["tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids, n, first in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "tokens", "tokens_before"))):
                wide = np.frombuffer(ids, stored).astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(first + start, length)
                    size = min(length - offset, n - start)
                    rows.append((doc, start, size, n, sequence, offset, wide[start : start + size].tobytes()))
                    start += size
                if len(rows) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    kinds = [pa.int64()] * 6 + [pa.binary()]
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.select("doc_id", "ids", "tokens", "tokens_before").mapInArrow(cut, schema)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all ``documents``, with a checksum in place of their ids."""
    pieces = pack(table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
