"""Packing of whole documents: every piece placed once, few sequences, ids of the tokenizer."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import complement_packing, packing

SCHEMA = "doc_id long, text string, piece string, number string"


def best_fit(counts, size):
    """Number of sequences when the longest pieces first go where they leave the least room."""
    gaps = []
    for n in sorted(Counter(counts).elements(), reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else size) - n)
    return len(gaps)


@settings(max_examples=300, deadline=None)
@given(st.sampled_from([8, 30, 100]).flatmap(lambda size: st.tuples(st.just(size), st.dictionaries(st.integers(1, size), st.integers(1, 9), max_size=12))))
def test_plans_use_every_piece_once(case):
    size, counts = case
    used, sequences = Counter(), 0
    for n, pieces in complement_packing.plan_sequences(counts, size):
        assert n > 0 and sum(k * v for k, v in pieces.items()) <= size
        used.update({k: n * v for k, v in pieces.items()})
        sequences += n
    assert used == Counter(counts)
    assert sequences <= best_fit(counts, size) * 1.25 + 1


def test_exact_fillings_beat_best_fit():
    """Best fit puts 5 with 4; three lengths fill the gap instead."""
    counts = {5: 2, 4: 1, 3: 1, 2: 1, 1: 1}
    assert sum(n for n, _ in complement_packing.plan_sequences(counts, 10)) == 2


def test_pieces_rebuild_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = [None, "", " ", "x", "Hello, world! É 日本", *(f"word {i} " * (i % 9) for i in range(80)), "a b c " * 400]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    got = complement_packing.pack_whole(spark.createDataFrame(rows, SCHEMA).repartition(5), packing.default_tokenizer(), size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(by_doc[i]) == [(k, s, len(whole[s : s + 64]), whole[s : s + 64]) for k, s in enumerate(range(0, len(whole), 64))]
    for places in by_sequence.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    total = sum(r["length"] for r in got)
    assert len(by_sequence) <= -(-total // 64) + 1
    assert complement_packing.pack_whole(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0


def test_repeated_rows_are_packed_each(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(7, "same text", None, None)] * 30 + [(None, "no id", None, None)]
    got = complement_packing.pack_whole(spark.createDataFrame(rows, SCHEMA).repartition(4), packing.default_tokenizer(), size=8).collect()
    assert len(got) == 31 and len({(r["sequence_id"], r["offset"]) for r in got}) == 31
