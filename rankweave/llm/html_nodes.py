"""Block elements of web pages and the features that tell main text from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

#: Elements that start a line of their own; all others belong to the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("hr".split())
#: Elements whose content is never page text.
HIDDEN = "script|style|title|template|noscript|svg|textarea|select|button|iframe|object"
#: Start tags that end an open element of the second kind, if no element of the third lies between.
ENDS = (
    (BLOCKS - {"html", "body"}, frozenset(["p"]), frozenset(["td", "th", "li", "table"])),
    (frozenset(["li"]), frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), frozenset(["dl"])),
    (frozenset(["td", "th"]), frozenset(["td", "th"]), frozenset(["tr", "table"])),
    (frozenset(["tr"]), frozenset(["tr"]), frozenset(["table"])),
)

_TOKEN = re.compile(
    r"<!---?>|<!--.*?(?:--!?>|\Z)|<svg(?=[\s/])[^>]*/>"
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Attribute words that go with main text, and those of the parts around it, by kind.
TOKENS = {
    "main": "article articlebody body content copy entry main post prose story text",
    "menu": "bar breadcrumb breadcrumbs links menu nav navbar navigation navigator pager pagination toc toolbar",
    "frame": "aside banner bottom branding copyright foot footer head header legal logo masthead rail sidebar site top widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice notification overlay popup privacy toast",
    "advert": "ad ads adsense advert advertisement adverts affiliate commercial promo promoted promotion sponsor sponsored",
    "form": "form login newsletter register search signup subscribe subscription",
    "talk": "comment comments commentlist discussion disqus feedback replies reply respond responses thread",
    "more": "author byline meta more popular recommended related share sharing social tags trending",
}
_KIND_OF = {word: at for at, words in enumerate(TOKENS.values()) for word in words.split()}
#: Groups of tags that count alike.
TAGS = ("article main", "nav menu", "aside", "header", "footer", "form fieldset", "ul ol dl", "li dt dd", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "table tbody thead tfoot tr td th", "figure figcaption", "dialog details summary address")
_TAG_GROUP = {tag: at for at, tags in enumerate(TAGS) for tag in tags.split()}


@lru_cache(maxsize=20_000)
def _kinds(attributes: str) -> tuple[int, ...]:
    """The kinds of the words in an element's naming attributes, each once."""
    words = {w.lower() for value in _NAMED.findall(attributes) for w in _WORD.findall(value)}
    return tuple(sorted({_KIND_OF[w] for w in words if w in _KIND_OF}))


@dataclass
class Pages:
    """Nodes of many pages in document order, a root for each page first, and their texts."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    group: list[int] = field(default_factory=list)
    kinds: list[tuple[int, ...]] = field(default_factory=list)
    page: list[int] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    texts: list[tuple[int, str, int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def _open(self, parent: int, tag: str, attributes: str) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.end.append(0)
        self.group.append(_TAG_GROUP.get(tag, len(TAGS)))
        self.kinds.append(_kinds(attributes) if "=" in attributes else ())
        self.labels.append("data-main" in attributes)
        self.page.append(len(self.roots) - 1)
        return len(self.parent) - 1

    def add(self, source: str | None) -> None:
        """Parse one page. Unclosed, misplaced and cut-off tags are taken as browsers take them."""
        self.roots.append(len(self.parent))
        stack = [("", self._open(-1, "", ""))]
        run: list[str] = []
        linked = in_link = 0

        def flush() -> None:
            nonlocal linked
            if run:
                text = "".join(run)
                text = " ".join((html.unescape(text) if "&" in text else text).split())
                if text:
                    self.texts.append((stack[-1][1], text, min(linked, len(text))))
                run.clear()
            linked = 0

        def close(at: int) -> None:
            flush()
            while len(stack) > at:
                self.end[stack.pop()[1]] = len(self.parent)

        source, at = source or "", 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                run.append(source[at : token.start()])
                linked += in_link * len(run[-1])
            at = token.end()
            tag = (token[3] or "").lower()
            if tag == "a":
                in_link = int(not token[2])
            elif tag == "br":
                run.append(" ")
            if tag not in BLOCKS:
                continue
            if token[2]:
                found = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if found:
                    close(found)
                else:
                    flush()
                continue
            for starts, ended, barrier in ENDS:
                if tag in starts:
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in ended:
                            close(i)
                            break
                        if stack[i][0] in barrier:
                            break
            flush()
            in_link = 0
            node = self._open(stack[-1][1], tag, token[4])
            if tag in VOID:
                self.end[node] = node + 1
            else:
                stack.append((tag, node))
        if at < len(source):
            run.append(source[at:])
        close(0)

    def features(self) -> np.ndarray:
        """A row of features per node.

        The nodes of a subtree lie side by side, so its sums are differences of running
        totals.
        """
        n = len(self.parent)
        parent, end, depth, page, group = (np.array(x, np.int64) for x in (self.parent, self.end, self.depth, self.page, self.group))
        first = np.array(self.roots, np.int64)[page]
        own = np.zeros((n, 5))
        if self.texts:
            node, text, links = zip(*self.texts)
            measured = [(len(t), k, t.count(" ") + 1, t.count(".") + t.count(",") + t.count("?"), 1) for t, k in zip(text, links)]
            np.add.at(own, np.array(node), np.array(measured, float))
        own = np.column_stack([own, np.ones(n), group == 8, group == 7])
        total = np.vstack([np.zeros(own.shape[1]), own.cumsum(axis=0)])
        under, before = total[end] - total[:n], total[:n] - total[first]
        chars, linked, words, stops, lines, nodes, paragraphs, items = under.T
        whole = np.maximum(under[first, 0], 1)
        up = np.maximum(parent, 0)
        kinds = np.zeros((n, len(TOKENS)))
        for i, k in enumerate(self.kinds):
            if k:
                kinds[i, list(k)] = 1
        # What the nearest named ancestors say, and which special tags lie above.
        above, tags_above = np.zeros_like(kinds), np.zeros((n, 6))
        tags = np.stack([group == g for g in range(6)], axis=1).astype(float)
        for level in range(1, int(depth.max(initial=0)) + 1):
            at = np.flatnonzero(depth == level)
            above[at] = np.maximum(above[up[at]] * 0.7, kinds[up[at]])
            tags_above[at] = np.maximum(tags_above[up[at]] * 0.7, tags[up[at]])
        siblings, beside = np.bincount(up, minlength=n)[up], np.bincount(up, chars, n)[up] - chars
        return np.column_stack(
            [
                group,
                depth,
                np.log1p(chars),
                chars / whole,
                linked / np.maximum(chars, 1),
                chars / nodes,
                words / np.maximum(lines, 1),
                stops / np.maximum(words, 1),
                paragraphs / nodes,
                items / nodes,
                before[:, 0] / whole,
                siblings,
                beside / np.maximum(siblings - 1, 1),
                chars / np.maximum(chars[up], 1),
                linked[up] / np.maximum(chars[up], 1),
                group[up],
                kinds,
                above,
                tags_above,
            ]
        )
