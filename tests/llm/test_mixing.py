"""Targets, taken words and training order of the source mix."""

import random
from collections import defaultdict

from rankweave.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, position string"


def plain_targets(sizes, weights=(3, 1, 2)):
    """Hand out by weight, stop at twice the source, and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_taken_words(spark):
    r = random.Random(4)
    rows = [(i, "w " * r.choice([1, 5, 40]), r.choice(["b", "a", "Z", "é", None, "b", "b"]), "x", "y") for i in range(400)]
    rows += [(1000, None, "void", "x", "y"), (1001, " ", "a", "x", "y"), (3, rows[3][1], rows[3][2], "x", "y"), (None, "w w", "a", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix(docs).collect()
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    target, taken, source_of = plain_targets(sizes), defaultdict(int), {row[0]: row[2] for row in rows}
    for row in got:
        source = source_of[row["doc_id"]]
        assert abs(row["target"] - target[source]) < 1e-6 and row["source_size"] == sizes[source]
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert (row["position"] is None) == (row["taken"] == 0)
        taken[source] += row["taken"]
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_documents_come_in_order_and_repeat(spark):
    rows = [(i, f"w{i} " * 10, s, "x", "y") for i, s in enumerate("aaaaaaaabbbbbbbb")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = defaultdict(int)
    for row in mixed.collect():
        counts[row["doc_id"]] += 1
    # 240 words at 3 : 1, the first source stopped at twice its 80 words.
    assert sum(counts[i] for i in range(8)) == 16 and sum(counts[i] for i in range(8, 16)) == 8


def test_weights_move_over_time(spark):
    """A source whose weight falls delivers most of its words early, one whose weight rises late."""
    rows = [(i, "w " * 10, "abc"[i % 3], "x", "y") for i in range(900)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA), weights=(1.0, 1.0, 1.0), share=1.0).collect()
    early = [sum(r["position"] < 0.5 for r in got if r["doc_id"] % 3 == k) for k in range(3)]
    assert [round(x / 300, 2) for x in early] == [0.63, 0.5, 0.38]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
