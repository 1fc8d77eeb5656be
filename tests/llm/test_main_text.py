"""Main text of made-up pages whose parts are known."""

import numpy as np
import pytest

from rankweave.llm import main_text
from rankweave.llm.html_nodes import Pages


@pytest.fixture(scope="module")
def model():
    return main_text.fit_page_model()


BODY = [
    "The quick summary of a long day, told in order.",
    "First paragraph with enough words to look like prose, and a comma or two.",
    "Second paragraph; it is shorter.",
    "Third one says that fish & chips cost 5 €, which is fine by most people here.",
]
JUNK = {
    "nav": '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>',
    "header": '<header class="site-header"><div class="logo">The Daily</div></header>',
    "ad": '<div class="ad">Buy this wonderful thing today, you will love it.</div>',
    "sidebar": '<aside class="sidebar"><ul><li><a href="/x">Other story</a></li><li><a href="/y">More</a></li></ul></aside>',
    "notice": '<div id="cookie-notice"><p>We use cookies. Accept them, please.</p></div>',
    "form": '<form action="/s"><p>Sign up for our newsletter</p><input name="m"><button>Go</button></form>',
    "comments": '<section class="comments"><div><p>Anna</p><p>I liked this story, thank you for it.</p></div></section>',
    "footer": "<footer>&copy; The Daily &middot; All rights reserved.</footer>",
}


def _page(container, junk_inside="", wrap="{}"):
    tag, _, name = container.partition(".")
    named = f' class="{name}"' if name else ""
    body = f"<h1>{BODY[0]}</h1><p>{BODY[1]}</p>{junk_inside}<p><b>{BODY[2]}<br><p>Third one says that fish &amp;\n chips cost 5 &euro;, which is <i>fine</i> by most people here.</p>"
    inner = "".join(JUNK[k] for k in ("header", "nav", "notice", "ad", "sidebar")) + f"<{tag}{named}>{body}</{tag}>" + "".join(JUNK[k] for k in ("comments", "form", "footer"))
    return f'<html><head><title>t</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body><!-- <p>old</p> -->{wrap.format(inner)}</body></html>'


@pytest.mark.parametrize("container", ["article", "main", "div.post-content", "div.entry", "section.article-body"])
def test_keeps_the_article_only(model, container):
    pages = [_page(container), _page(container, JUNK["ad"]), _page(container, wrap='<div class="wrapper"><div>{}</div></div>')]
    assert main_text.extract(pages, model) == ["\n".join(BODY)] * 3


def test_cut_off_pages(model):
    whole = _page("article")
    assert main_text.extract([whole[: whole.index("<section")], whole[: whole.index("<footer") + 3]], model) == ["\n".join(BODY)] * 2


@pytest.mark.parametrize("markup", ['<svg class="icon" viewBox="0 0 1 1"/>', "<svg/>", "<!-->", "<!--->", "<!-- x --!>", "<svg><path d='M0 0'/></svg>", "<button-group></button-group>"])
def test_markup_that_ends_at_once_hides_nothing(model, markup):
    assert main_text.extract([_page("article", markup)], model) == ["\n".join(BODY)]


def test_odd_inputs(spark, model):
    rows = [(1, None, None, "t"), (2, "u", "", "t"), (3, "u", "<", "t"), (None, "u", "</p></div><p", "t"), (5, "u", "<div>" * 3000, "t"), (6, "u", _page("article"), "t"), (6, "u", _page("article"), "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.with_main_text(pages, model).collect()
    assert len(got) == len(rows) and all(r["text"] is not None for r in got)
    assert [r["text"] for r in got if r["page_id"] == 6] == ["\n".join(BODY)] * 2
    assert {r["text"] for r in got if r["page_id"] in (1, 2)} == {""}
    assert main_text.with_main_text(pages.limit(0), model).count() == 0


def test_unseen_layouts(model):
    """Accuracy on pages that the model was not fitted on, weighted by text."""
    practice, pages = main_text._Practice(99), Pages()
    for _ in range(200):
        pages.add(practice.page())
    chosen = main_text.decode(np.array(pages.parent), np.array(pages.depth), model.decision(pages.features()))
    right = sum(len(t) for n, t, _ in pages.texts if chosen[n] == pages.labels[n])
    assert right / sum(len(t) for _, t, _ in pages.texts) > 0.97


def test_decoding_is_consistent_and_best():
    """Compared with all assignments on small random trees."""
    rng = np.random.default_rng(3)
    for _ in range(40):
        n = 6
        parent = np.array([-1] + [int(rng.integers(i)) for i in range(1, n)])
        depth = np.zeros(n, int)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        odds = rng.normal(size=n) * 3
        value = lambda inside: sum(-np.logaddexp(0, -o) if x else -np.logaddexp(0, o) for x, o in zip(inside, odds))

        def allowed(inside):
            for i in range(n):
                path, at = [], i
                while at >= 0:
                    path.append(inside[at])
                    at = parent[at]
                # Read upwards: once in the main text and out again, never back in.
                if "1" + "0" in "".join(str(int(x)) for x in path) and inside[i] and "101" in "".join(str(int(x)) for x in path).replace("00", "0"):
                    return False
            return True

        choices = [[bool(c >> i & 1) for i in range(n)] for c in range(2**n)]
        best = max(value(c) for c in choices if allowed(c))
        got = main_text.decode(parent, depth, odds)
        assert allowed(list(got)) and abs(value(got) - best) < 1e-9
