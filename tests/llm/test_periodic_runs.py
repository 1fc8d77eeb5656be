"""Periodic runs against a search that tries every period at every word."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rankweave.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, n_words string"


def all_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


parts = st.tuples(st.lists(st.sampled_from("abc"), max_size=8), st.integers(1, 6)).map(lambda x: x[0] * x[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(parts, max_size=5).map(lambda x: sum(x, [])), min_size=1, max_size=4), st.sampled_from([2, 5, 12]))
def test_all_texts_of_a_batch_against_every_period(texts, least):
    got = periodic_runs._search(list(range(len(texts))), [[w.encode() for w in t] for t in texts], least).to_pylist()
    for words, row in zip(texts, got):
        want = all_runs(words, least)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == want
        assert row["collapsed"] == without_repeats(words, want)


def test_one_word_a_million_times():
    words = np.zeros(1_000_000, np.int64)
    assert [x.tolist() for x in periodic_runs.find_runs(words, words, 12)] == [[0], [1_000_000], [1]]


def test_rows_and_summaries(spark):
    """Null, blank, odd spacing, repeated rows, no id, and columns named like those of the result."""
    texts = [None, "", " \n", "a\tb  c\n" * 7 + "É É", "x " * 12 + "y " * 11, "No run here", "a b c " * 7 + "É É"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, "z " * 20, "x", "y")]
    got = periodic_runs.run_summaries(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = all_runs(words, 12)
        start, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digests = ["".join(f"{s},{n},{q}\n" for s, n, q in runs), without_repeats(words, runs)]
        want.append((i, len(runs), start, n, q, n and 1000 * n // q, *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
