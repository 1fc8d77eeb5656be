"""Packed sequences against the tokenizer's own ids for whole texts."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankweave.llm import packing

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(packing.default_tokenizer())


def test_word_by_word_equals_whole_texts(tokenizer):
    model = packing.WordTokenizer(packing.default_tokenizer())
    odd = st.text(st.sampled_from("aZé'sI1 \n\t\x0b\x1c\x85 ́̌JΣ<|endoftext|>日😀"), max_size=60)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(odd, st.text(max_size=40)), min_size=1, max_size=4))
    def check(texts):
        texts = [t.encode("utf-8", "ignore").decode() for t in texts]
        got = model.encode([t.encode() for t in texts])
        assert [np.frombuffer(g, model.dtype).tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]

    check()
    assert model.encode([b"a <|endoftext|> b"]) == [np.array(tokenizer.encode("a <|endoftext|> b", add_special_tokens=False).ids, model.dtype).tobytes()]


def test_pieces_rebuild_documents_and_fill_sequences(spark, tokenizer):
    texts = ["Hello, world!", None, "", "a b " * 100, "It's 2024. " * 30, "x"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = packing.pack(docs, packing.default_tokenizer(), length=32).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        by_doc[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i])
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, ids, _ in pieces for x in ids] == whole
        assert {n for *_, n in pieces} == {len(whole)}
    sizes = []
    for number in range(len(by_sequence)):
        at = 0
        for offset, length in sorted(by_sequence[number]):
            assert offset == at
            at += length
        sizes.append(at)
    assert set(sizes[:-1]) == {32} and sizes[-1] <= 32


def test_stored_order_survives_files_of_unequal_size(spark, tokenizer, scratch):
    """Spark reads the largest file first; the sequences still follow the written order."""
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('w', id, ' '), if(id < 1000, 1, if(id < 3000, 5, 40)))").alias("text"))
    rows.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    assert [r[0] for r in docs.select("doc_id").collect()] != list(range(4000))
    for tasks in ("1", "8"):  # one task that reads all files, and one for each
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        got = packing.pack(docs, packing.default_tokenizer(), length=64, stored_order=True).select("doc_id", "start", "length", (F.col("sequence_id") * 64 + F.col("offset")).alias("at"))
        pieces = got.orderBy("at").collect()
        assert [r["doc_id"] for r in pieces if r["start"] == 0] == list(range(4000))
        assert all(r["at"] + r["length"] == after["at"] for r, after in zip(pieces, pieces[1:]))
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_empty_table(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0
