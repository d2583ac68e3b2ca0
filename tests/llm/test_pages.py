"""Main text of pages: sample articles, other layouts, and messages against enumeration."""

from __future__ import annotations

import html
import itertools
import random
import re

import numpy as np
import pytest

from matchbook.llm.layouts import labelled_pages
from matchbook.llm.pages import TreeModel, extract_main_text, main_texts, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_sample_articles_come_out_whole(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    sources = {r.page_id: r.html for r in pages.collect()}
    rows = extract_main_text(pages).collect()
    assert len(rows) == len(sources)
    for r in rows:
        article = re.search("<article>(.*)</article>", sources[r.page_id], re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        plain = (" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?b>", "", b))).split()) for b in blocks)
        assert r.text == "\n".join(b for b in plain if b)


LONG = "This made-up paragraph has several words. It ends with a full stop."

MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/about'>About</a></li></ul>"


@pytest.mark.parametrize("page,want", [
    (f"<body><div id='menu'><a href='/'>Home</a></div><div class='post-content'><p>{LONG}<p>Two</div>"
     f"<div class=sidebar><p>{LONG}</p></div></body>", f"{LONG}\nTwo"),
    (f"<main><h1>Title</h1><p>{LONG}</p><form>Name <input></form><section id=comments><p>{LONG}</p>"
     f"<p>{LONG}</p></section></main>", f"Title\n{LONG}"),
    (f"<div class='cookie-notice'><p>{LONG}</p></div><article><p>a &lt; b&nbsp; c<br>d</p>"
     f"<ul><li>one<li>two</ul><aside>{LONG}</aside></article>", "a < b c d\none\ntwo"),
    (f"<article><script>if (a < b) '</p>'</script><!-- <p>no</p> --><p title='a > b'>{LONG}</p></article>",
     LONG),
    (f"<html><body><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><footer>Copyright</footer></body></html>",
     f"Title\n{LONG}\n{LONG}"),
    (f"<html><body><div><div><p>{LONG}</p><p>{LONG}</p></div></div></body></html>", f"{LONG}\n{LONG}"),
    (f"<body><div><div>{LONG}</div><div>{LONG}</div></div></body>", f"{LONG}\n{LONG}"),
    (f"<html><body>{LONG}</body></html>", LONG), (f"<body>{LONG}</body>", LONG), (LONG, LONG),
    (f"<p>{LONG}</p><p>{LONG}</p>", f"{LONG}\n{LONG}"),
    (f"<body><nav><a href='/'>Home</a></nav><p>{LONG}</p><footer>Made up</footer></body>", LONG),
    (f"<body><div id=menu>{MENU}</div><div><p>{LONG}</p><p>{LONG}</p></div><div class=comments><p>{LONG}</p></div>"
     f"<div class=footer>Made up</div></body>", f"{LONG}\n{LONG}"),
    (f"<body>{MENU}<div><p>{LONG}</p><p>{LONG} {LONG}</p></div></body>", f"{LONG}\n{LONG} {LONG}"),
    (f"<article><h1>Title</h1><p>{LONG}</p>{MENU}<p>{LONG}</p></article>", f"Title\n{LONG}\nHome\nAbout\n{LONG}"),
    (f"<nav>{MENU}</nav>", ""),
    ("<nav><a href='/'>Home</a></nav>", ""), ("", ""), ("<", ""), ("<!-- open", ""),
])
def test_layouts(model, page, want):
    assert main_texts(model, [page]) == [want]


def test_marginals_equal_enumeration():
    rng = np.random.Generator(np.random.PCG64(3))
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    own, root, pairs = rng.normal(size=(8, 3)), rng.normal(size=3), rng.normal(size=(3, 3))
    want = np.zeros((8, 3))
    for parts in itertools.product(range(3), repeat=8):
        weight = sum(own[i, p] for i, p in enumerate(parts))
        weight += sum(root[p] if parents[i] < 0 else pairs[parts[parents[i]], p]
                      for i, p in enumerate(parts))
        want[range(8), parts] += np.exp(weight)
    got = np.exp(TreeModel({}, root, pairs).marginals(parents, own))
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "x" + "</div>" * 3000
    rows = [(1, None, None, 0), (2, "u", "", 0), (2, "u", "", 0), (None, "u", f"<article><p>{LONG}</p>", 0),
            (3, "u", deep, 0), (4, "u", "<a href=\"" * 3000, 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_main_text(df).collect()
    assert len(got) == 6 and [r.text for r in got if r.page_id is None] == [LONG]
    assert all(r.text == "" for r in got if r.page_id in (1, 2))
    assert extract_main_text(df.limit(0)).collect() == []
