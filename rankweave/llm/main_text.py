"""Main text of web pages: boosted trees over block elements and a consistent decoding."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.boosting import BoostedTrees
from rankweave.llm.common import table
from rankweave.llm.html_nodes import Pages

#: Bytes of html that a task parses at a time.
CHUNK_BYTES = 4 << 20

#: Parts of practice pages that are not main text: elements, names, and whether they hold
#: links, short lines, sentences, a form, or comments by readers.
PARTS = (
    ("nav div ul", "menu|main-nav|navbar|breadcrumbs|site-navigation|top-links|pagination|", "links"),
    ("header div", "site-header|masthead|banner|top|header|", "lines"),
    ("footer div", "footer|site-footer|bottom|copyright|legal|", "lines"),
    ("aside div", "sidebar|right-rail|widget|related|popular-posts|more-stories|", "links"),
    ("div aside section", "ad|advert|ads-box|sponsored|promo|advertisement", "sentences"),
    ("div section dialog", "cookie-notice|consent-banner|notice|popup|gdpr|modal|alert", "sentences"),
    ("form div", "newsletter|search-form|login|subscribe|signup|", "form"),
    ("section div ol", "comments|comment-list|responses|discussion|replies", "comments"),
    ("div ul p", "share|social|tags|author-meta|byline", "links"),
)
MAIN = ("article main div section", "content|post-body|entry-content|article|story|article-text|main|")


class _Practice:
    """Writes invented pages of many layouts; elements of main text carry ``data-main``."""

    def __init__(self, seed: int) -> None:
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        return " ".join("".join(r.choices("etaoinshrdlu", k=r.randint(2, 9))) for _ in range(r.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(f"{self.words(4, 22).capitalize()}{self.r.choice('...?,')}" for _ in range(self.r.randint(low, high)))

    def element(self, tags: str, names: str, inner: str, mark: str = "") -> str:
        name = self.r.choice(names.split("|"))
        named = f' {self.r.choice(["class", "class", "id"])}="{name}"' if name else ""
        tag = self.r.choice(tags.split())
        return f"<{tag}{named}{mark}>{inner}</{tag}>"

    def part(self, kind: int | None = None) -> str:
        r = self.r
        tags, names, holds = PARTS[r.randrange(len(PARTS)) if kind is None else kind]
        if holds == "links":
            inner = "".join(f'<li><a href="#">{self.words(1, 5)}</a></li>' for _ in range(r.randint(1, 12)))
            inner = inner if r.random() < 0.5 else f"<ul>{inner}</ul>"
        elif holds == "form":
            inner = f"<p>{self.words(2, 12)}</p><label>{self.words(1, 3)}</label><input>"
            inner = inner if "form" in tags and r.random() < 0.5 else f"<form>{inner}</form>"
        elif holds == "comments":
            inner = "".join(f"<div><p>{self.words(1, 3)}</p><p>{self.sentences(1, 4)}</p></div>" for _ in range(r.randint(1, 6)))
        elif holds == "sentences":
            inner = self.sentences(1, 3)
            inner = inner if r.random() < 0.5 else f"<p>{inner}</p>"
        else:
            inner = r.choice([self.words(1, 10), f"<p>{self.words(2, 20)}</p>", f"&copy; {self.words(2, 4)} &middot; {self.sentences(1, 2)}"])
        return self.element(tags, names, inner)

    def article(self) -> str:
        r, mark = self.r, " data-main"
        blocks = [f"<h1{mark}>{self.words(2, 14)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 13])):
            text = self.sentences(1, 9) if r.random() < 0.8 else self.words(1, 9)
            text = text if r.random() < 0.8 else f"<b>{text}<br>"
            text = text if r.random() < 0.8 else f'{text} <a href="#">{self.words(1, 4)}</a>.'
            kind = r.random()
            if kind < 0.8:
                blocks.append(f"<p{mark}>{text}" + r.choice(["</p>", "</p>", ""]))
            elif kind < 0.86:
                blocks.append(f"<h2{mark}>{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                blocks.append(f"<ul{mark}>" + "".join(f"<li{mark}>{self.sentences(1, 2)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.96:
                blocks.append(f"<blockquote{mark}><p{mark}>{text}</p></blockquote>")
            else:
                cells = "".join(f"<tr{mark}><td{mark}>{self.words(1, 4)}</td><td{mark}>{self.words(1, 4)}</td></tr>" for _ in range(r.randint(2, 5)))
                blocks.append(f"<table{mark}>{cells}</table>")
        for _ in range(r.choice([0, 0, 1, 2])):
            blocks.insert(r.randint(1, len(blocks)), self.part(r.choice([4, 4, 6, 7, 8, 3])))
        return self.element(*MAIN, "".join(blocks), mark)

    def page(self) -> str:
        r = self.r
        before = [self.part(k) for k in (1, 0, 4, 5, 6, 3) if r.random() < 0.45]
        after = [self.part(k) for k in (7, 3, 4, 6, 5, 2) if r.random() < 0.45]
        parts = "".join([*before, self.article() if r.random() < 0.97 else "", *after])
        for _ in range(r.choice([0, 0, 1, 2])):
            parts = self.element("div section div", "wrapper|container|page|row|layout|content|", parts)
        return f"<html><head><title>{self.words(1, 5)}</title></head><body>{parts}</body></html>"


def fit_page_model(pages: int = 700, seed: int = 11) -> BoostedTrees:
    """Trees that tell main text apart, fitted on ``pages`` invented pages.

    Stored pages carry no marks of their main text, so the model learns from layouts
    whose parts are known.
    """
    practice, made = _Practice(seed), Pages()
    for _ in range(pages):
        made.add(practice.page())
    return BoostedTrees(trees=70, depth=4).fit(made.features(), np.array(made.labels, float))


def decode(parent: np.ndarray, depth: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The most probable consistent choice of main-text nodes.

    A node is around the main text, in it, or apart from it. What lies in the main text
    can be apart again, such as an advert in an article, but nothing below a node that
    is apart returns to the main text. Sums the log probabilities of the nodes' choices
    upwards, then picks states downwards.
    """
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    score = np.stack([no, yes, no], axis=1)  # around, in, apart
    levels = [np.flatnonzero(depth == d) for d in range(int(depth.max(initial=0)) + 1)]
    for at in reversed(levels[1:]):
        around, inside, apart = score[at].T
        best = np.stack([np.maximum(np.maximum(around, inside), apart), np.maximum(inside, apart), apart], axis=1)
        np.add.at(score, parent[at], best)
    state = np.zeros(len(parent), np.int64)
    for at in levels:
        allowed = np.where(np.arange(3) >= state[np.maximum(parent[at], 0)][:, None], score[at], -np.inf)
        state[at] = allowed.argmax(axis=1)
    return state == 1


def extract(sources: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in order, joined by line breaks."""
    pages = Pages()
    for source in sources:
        pages.add(source)
    chosen = decode(np.array(pages.parent), np.array(pages.depth), model.decision(pages.features()))
    lines: list[list[str]] = [[] for _ in sources]
    for node, text, _ in pages.texts:
        if chosen[node]:
            lines[pages.page[node]].append(text)
    return ["\n".join(x) for x in lines]


def with_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of ``html``, for every row.

    Null and empty pages and pages without main text give an empty text. Whole pages are
    read, however long; repeated rows are extracted each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                run, size = [], 0
                while start + len(run) < len(batch) and size < CHUNK_BYTES:
                    run.append(batch.column(2)[start + len(run)].as_py())
                    size += len(run[-1] or "")
                part = batch.slice(start, len(run))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(extract(run, model), pa.string())], names=["page_id", "url", "text"])
                start += len(run)

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(scan, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    return with_main_text(table(spark, tables_dir, "pages"), fit_page_model()).withColumn("n_chars", F.char_length("text").cast("long"))
