"""Held-out accuracy of the toxicity scores, calibration and odd inputs."""

import random

import numpy as np

from rankweave.llm import toxicity
from rankweave.llm.boosting import BoostedTrees, Isotonic

SCHEMA = "doc_id long, text string, toxic int, score string"


def made_up_text(r, toxic):
    """Invented words; the toxic ones are invented insults with varying endings."""
    words = ["".join(r.choices("aeioulmnrst", k=r.randint(2, 8))) for _ in range(r.randint(5, 120))]
    if toxic:
        for _ in range(r.randint(1, 4)):
            words.insert(r.randrange(len(words)), r.choice(["zorkel", "vextug", "blargu"]) + r.choice(["", "s", "ing", "."]))
    return " ".join(words)


def test_finds_unseen_toxic_texts(spark):
    r = random.Random(2)
    rows = [(i, made_up_text(r, i % 5 == 0), int(i % 5 == 0), "x") for i in range(1200)]
    rows += [(None, "x", 1, "x"), (5000, None, 0, "x"), (5001, "", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit_toxicity(docs.where("doc_id < 800 or doc_id >= 5000 or doc_id is null"))
    got = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, model).collect()}
    right = [(got[i] >= 0.3) == (i % 5 == 0) for i in range(800, 1200)]
    assert np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and got[5000] == got[5001] < 0.3
    kept = toxicity.without_toxic_documents(docs, model)
    assert kept.columns == docs.columns and {5000, None} <= {r["doc_id"] for r in kept.collect()}


def test_learns_from_a_very_small_share_of_the_rows(spark):
    """A sample of less than a thousandth of all labelled rows still has both classes."""
    rows = spark.range(3_000_000).selectExpr("id as doc_id", "if(id % 5 = 0, concat('you zorkel ', id), concat('a fine day ', id)) as text", "int(id % 5 = 0) as toxic")
    model = toxicity.fit_toxicity(rows, max_rows=2000)
    assert model.insults.stems
    low, high = model.score(["a fine day", "you zorkel"])
    assert low < 0.3 <= high


def test_fit_without_labels_or_classes(spark):
    for rows in ([], [(1, "a", 1, "x"), (2, "b", 1, "x")], [(1, "a", None, "x")]):
        docs = spark.createDataFrame(rows, SCHEMA)
        scores = [r["score"] for r in toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs)).collect()]
        assert len(scores) == len(rows) and len(set(scores)) <= 1


def test_boosting_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees(trees=40, depth=3).fit(x[:3000], y[:3000])
    assert np.mean((model.decision(x[3000:]) > 0) == y[3000:]) > 0.95


def test_isotonic_is_monotone_and_close():
    rng = np.random.default_rng(1)
    score = rng.random(20_000)
    fit = Isotonic.fit(score, (rng.random(20_000) < score**2).astype(float))
    grid = np.linspace(0, 1, 101)
    assert (np.diff(fit(grid)) >= 0).all() and np.abs(fit(grid) - grid**2).max() < 0.08
