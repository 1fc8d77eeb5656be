"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

from rankweave.llm import phrases

SCHEMA = "lang string, text string, phrase string, n string"


def best(rows, least, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found, covered = [], set()
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in frequent:
            for k in range(2, len(p)):
                covered.update(q for i in range(len(p) - k + 1) if 100 * f[p] >= 80 * f[q := p[i : i + k]])
        for p in set(frequent) - covered:
            score, _, left, right = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up_rows():
    """Random words with set phrases, odd spacing and marks, in three languages, one of them null."""
    pick = random.Random(5)
    words = [*"abcdefgh", "É", "日本", "x-y", "<|>", "THE", " ", "\x1c"]
    fixed = ["new york city hall", "New York", "a a a a", "été \x85 b"]
    rows = [(None, None), ("en", None), ("en", ""), ("de", " \n\t,"), ("und", "new york")]
    for _ in range(400):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else pick.choice(words) for _ in range(pick.randrange(60))]
        rows.append((pick.choice(["en", "en", "de", None]), "".join(p + pick.choice([" ", " ", "  ", "\t", ", ", "\r\n", "!"]) for p in parts)))
    return rows + rows[-20:]


def test_against_plain_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(13)
    for least, most in ((30, 2000), (4, 50)):
        want = best(rows, least, most)
        assert len(want) > 15
        assert sorted(map(tuple, phrases.best_phrases(phrases.collocations(docs, least), most).collect())) == want


def test_all_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    want = best(rows, 30, 2000)
    assert want and sorted(map(tuple, phrases.document_phrases(spark, sf001).collect())) == want


def test_counts_past_64_bits(spark):
    """Scores stay exact for counts whose products need more than 64 bits."""
    a, b = 10**17, 3 * 10**17 + 7
    got = spark.createDataFrame([(a, b, b)], "a long, l long, r long").selectExpr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").first()[0]
    assert got == 2000000 * a // (2 * b)


def test_empty_table(spark):
    assert phrases.best_phrases(phrases.collocations(spark.createDataFrame([], SCHEMA))).count() == 0
