"""HTML link and list extraction as Arrow UDFs.

HTML is not regular (nested markup, comments, script text, entities), so pages are
parsed with the standard library's ``html.parser`` inside Arrow UDFs: one Python
call per Arrow batch, one small state machine per page. Callers pre-filter pages
JVM-side (for example on a marker string) so only candidate pages reach Python.

Text rules: comments and ``<script>``/``<style>`` text never count; entities are
decoded; hrefs are trimmed and resolved against the page url when relative.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code inside each UDF instead of importing it on the workers, so
# executors need no copy of the package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = re.compile(r"[ \t\n\r\f]+")
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
_RAW_TEXT = {"script", "style"}
_LISTS = {"ul", "ol", "menu"}


def clean_text(text: str) -> str:
    """Collapse runs of HTML white space to one space and trim."""
    return _WS.sub(" ", text).strip(" ")


def resolve(href: str, base: str | None) -> str:
    """Trim an href and resolve it against ``base`` when it is relative."""
    h = href.strip(" \t\n\r\f")
    if _SCHEME.match(h) or not base:
        return h
    return urljoin(base, h)


class _PageScanner(HTMLParser):
    """Collects the items of the first matching container, or every link of the page.

    ``container``: (tag or None, attribute, exact value) selecting the first element
    in document order; ``item_tag``: 'li' to collect list items (text + first link),
    'a' to collect links (text + href). With no container, every link is collected.

    Open items form a stack: an item that holds a nested list keeps the text and the
    first link of all that lies inside it.
    """

    def __init__(self, container, item_tag):
        super().__init__(convert_charrefs=True)
        self.container = container
        self.item_tag = item_tag
        self.state = "before" if container else "inside"
        self.depth = 0
        self.container_tag = None
        self.raw = 0
        self.lists = 0
        self.items: list[dict] = []
        self.open: list[dict] = []

    def _matches(self, tag, attrs) -> bool:
        want_tag, attr, value = self.container
        if want_tag is not None and tag != want_tag:
            return False
        return any(k == attr and v == value for k, v in attrs)

    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self.raw += 1
            return
        if self.state == "before":
            if self._matches(tag, attrs):
                self.state, self.container_tag, self.depth = "inside", tag, 1
            return
        if self.state != "inside":
            return
        if self.container_tag is not None and tag == self.container_tag:
            self.depth += 1
        if tag in _LISTS:
            self.lists += 1
        if tag == self.item_tag:
            # An item ends where the next one of its own list starts; links never nest.
            self._close(self.lists if tag == "li" else 0)
            self._start()
        if tag == "a":
            for item in self.open:
                if not item["has_link"]:
                    item["has_link"], item["href"] = True, dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self.raw = max(0, self.raw - 1)
            return
        if self.state != "inside":
            return
        if tag == self.item_tag:
            self._close(self.lists if tag == "li" else 0)
        if tag in _LISTS:
            self._close(self.lists)
            self.lists = max(0, self.lists - 1)
        if self.container_tag is not None and tag == self.container_tag:
            self.depth -= 1
            if self.depth == 0:
                self.open.clear()
                self.state = "after"

    def handle_data(self, data):
        if self.raw or self.state != "inside":
            return
        for item in self.open:
            item["text"].append(data)

    def _start(self):
        item = {"text": [], "href": None, "has_link": False, "list": self.lists}
        self.items.append(item)
        self.open.append(item)

    def _close(self, level):
        """End the open items of the list at ``level`` and of the lists inside it."""
        if self.item_tag == "li":
            self.open = [item for item in self.open if item["list"] < level]
        else:
            self.open.clear()

    def result(self):
        return [item for item in self.items if item["has_link"]]


def scan(html: str | None, base: str | None, container, item_tag: str) -> list[dict]:
    if html is None:
        return []
    p = _PageScanner(container, item_tag)
    p.feed(html)
    p.close()
    out = []
    for it in p.result():
        href = it["href"]
        out.append({
            "text": clean_text("".join(it["text"])),
            "href": None if href is None else resolve(href, base),
        })
    return out


#: Pages whose items are Python objects at a time; those of the rest of a batch are Arrow arrays.
PAGES_AT_A_TIME = 100
ITEMS = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]))


def extract_items(container: tuple[str | None, str, str] | None, item_tag: str):
    """An Arrow UDF ``(html, base_url) -> array<struct<text, href>>`` for one container spec."""

    @F.arrow_udf(ITEMS)
    def _extract(html: pa.Array, base: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())]))
        found = [pa.array([], kind)]
        for start in range(0, len(html), PAGES_AT_A_TIME):
            pages = zip(html.slice(start, PAGES_AT_A_TIME), base.slice(start, PAGES_AT_A_TIME))
            found.append(pa.array([scan(h.as_py(), b.as_py(), container, item_tag) for h, b in pages], kind))
        return pa.concat_arrays(found)

    return _extract


# Company directory layout: the listing table and the profile's main column.
LISTING_TABLE = ("table", "class", "col2_table_listing")
PROFILE_COLUMN = (None, "id", "col3")
