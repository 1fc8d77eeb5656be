"""Near-duplicates against a direct comparison of all fingerprints."""

import random

import pytest
import xxhash

from rankweave.llm import simhash
from rankweave.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string, component string"


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    own = dict(zip(range(len(ids)), range(len(ids))))

    def top(i):
        while own[i] != i:
            i = own[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                own[top(i)] = top(j)
    least = {}
    for i, x in enumerate(ids):
        least[top(i)] = min(least.get(top(i), x), x)
    return [least[top(i)] for i in range(len(ids))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, small edits, and odd cases."""
    r = random.Random(3)
    out = [None, "", "  \n", "One", "one", "Two words", "\x0bÉté À", "été À"]
    for _ in range(25):
        words = ["".join(r.choices("abcde", k=4)) for _ in range(r.choice([5, 60, 300]))]
        for _ in range(r.choice([1, 2, 6])):
            edited = list(words)
            if r.random() < 0.7:
                edited[r.randrange(len(edited))] = "x"
            out.append(" ".join(edited))
    return out


def test_components_match_all_pairs(spark, texts):
    ids = list(range(100, 100 + len(texts)))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], SCHEMA)
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {i: (p, c) for i, p, c in zip(ids, prints, plain_components(ids, prints))}


def test_links_at_each_distance(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 40, 3, 1 | 1 << 63, 7 << 31, 1 | 3 << 40, 15, 15 << 60, 3 | 3 << 40]
    nodes = [((base ^ f) - (2**64 if base ^ f >= 2**63 else 0), i) for i, f in enumerate(flips)]
    got = {tuple(sorted(r)) for r in simhash.links(spark.createDataFrame(nodes, "fp long, node long")).collect()}
    assert got == {(i, j) for j in range(len(flips)) for i in range(j) if (flips[i] ^ flips[j]).bit_count() <= 3}
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame(nodes, "fp long, node long"), max_bits=4)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d", "p", "q"), (1, "A b c d", "p", "q"), (1, "A b c d", "p", "q"), (None, "a b c d", "p", "q"), (9, "other words here now", None, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp", "component"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 1, 9]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (300, 299), (299, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)} | {300: 299}
    assert got == want
