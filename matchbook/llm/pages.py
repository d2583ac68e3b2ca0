"""Main text of web pages by a graphical model over the DOM tree.

Every block-level element is a node that is part of the article, of what surrounds it,
or of a frame around both.  An element's name, class words and text speak for each
part, and parents and children influence each other through potentials that are learnt
from labelled pages.  Sum-product messages pass from the leaves to the root and back
and give each node its exact probability; text of nodes that are probably part of the
article is kept.  All pages of a batch are solved together, one level at a time.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.llm.batches import slices, texts
from matchbook.llm.layouts import FRAME, MAIN, REST, labelled_pages

PARTS = (FRAME, MAIN, REST)
#: A node's state is its part, with a state of its own for the element that starts the part:
#: that one has a telling name more often than those inside.
STATES = 2 * len(PARTS)
#: Elements that don't interrupt a block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that mean nothing by themselves.
PLAIN = frozenset(("div", "section", "td", "body"))
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("""script style noscript template textarea select iframe svg math object title
canvas audio video""".split())
#: Elements that an element of the same group ends, within the element that holds the group.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table"))}
TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|[!?/][^>]*+>)""",
    re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
PART = re.compile(r'data-part="(\w+)"')
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: How the shape of a node's text counts, beside its name and class words: much of it follows
#: from the node's neighbours, which speak for themselves.
SHAPE_WEIGHT = 0.3
SHAPES = ("sentence ends", "long text", "short text", "text")


class Page(NamedTuple):
    """The block-level elements of a page, parents first, and its blocks of text."""

    parents: list[int]
    tags: list[str]
    attributes: list[str]
    blocks: list[tuple[int, str]]
    linked: dict[int, int]


def parse(source: str) -> Page:
    """Read a page as browsers do: tags may be missing, misplaced or unmatched."""
    parents, tags, attributes, blocks, linked = [-1], [""], [""], [], {}
    stack, run, in_link, at = [0], [], False, 0

    def start(tag: str, text: str = "") -> None:
        if len(stack) == 1 and tag != "html":  # these two hold all others, written or not
            start("html" if tag in ("head", "body", "frameset") else "body")
        parents.append(stack[-1])
        tags.append(tag)
        attributes.append(text)
        stack.append(len(tags) - 1)

    def end_block() -> None:
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            if len(stack) == 1:  # text outside all elements belongs to the body
                start("body")
                linked[stack[-1]] = linked.pop(0, 0)
            blocks.append((stack[-1], text))
        run.clear()

    while token := TOKEN.search(source, at):
        if token.start() > at:
            run.append(source[at:token.start()])
            if in_link:
                linked[stack[-1]] = linked.get(stack[-1], 0) + token.start() - at
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in SILENT:
            if not closing and not token[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                run.append(" ")
        elif closing:
            end_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if tags[stack[i]] == tag), 0)
            if depth:
                del stack[depth:]
        else:
            end_block()
            if tags[stack[-1]] == "p":
                stack.pop()
            if tag in SIBLINGS:
                ended, holders = SIBLINGS[tag]
                depth = len(stack)
                for i in range(len(stack) - 1, 0, -1):
                    if tags[stack[i]] in holders:
                        break
                    depth = i if tags[stack[i]] in ended else depth
                del stack[depth:]
            if tag not in EMPTY:
                start(tag, token[3])
    run.append(source[at:])
    end_block()
    return Page(parents, tags, attributes, blocks, linked)


def evidence(page: Page) -> list[list[str]]:
    """What speaks for each node's part: its name, its class words and the shape of its text."""
    found = [["<" + tag] for tag in page.tags]
    for node, text in enumerate(page.attributes):
        if text:
            found[node] += {w.lower() for m in NAMES.finditer(text) for w in WORDS.findall(m[1])}
        if page.tags[node] in PLAIN and len(found[node]) == 1:
            found[node][0] += " without a name"  # what surrounds an article is seldom left unnamed
    sizes: dict[int, int] = {}
    for node, text in page.blocks:
        sizes[node] = sizes.get(node, 0) + len(text)
        if text[-1] in ".!?":
            found[node].append("sentence ends")
    for node, size in sizes.items():
        found[node].append("long text" if size > 200 else "short text" if size < 25 else "text")
        if 2 * page.linked.get(node, 0) > size:
            found[node][0] += " of links"
    return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class TreeModel(NamedTuple):
    """Log potentials: of each piece of evidence, of the root, and of child given parent."""

    signs: dict[str, np.ndarray]
    root: np.ndarray
    pairs: np.ndarray

    def marginals(self, parents: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Each node's log probability of each part; roots have parent -1, parents come first."""
        depth = np.zeros(len(parents), np.int64)
        above, rows = parents, np.arange(len(parents))
        while len(rows := rows[above[rows] >= 0]):
            depth[rows] += 1
            above = np.where(above >= 0, parents[above], -1)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(order) else []
        belief, upward = own.copy(), np.zeros_like(own)
        for rows in reversed(levels[1:]):
            upward[rows] = _log_sum(self.pairs[None] + belief[rows][:, None, :], 2)
            np.add.at(belief, parents[rows], upward[rows])
        for rows in levels[:1]:
            belief[rows] += self.root
        for rows in levels[1:]:
            rest = belief[parents[rows]] - upward[rows]
            belief[rows] += _log_sum(rest[:, :, None] + self.pairs[None], 1)
            belief[rows] -= _log_sum(belief[rows], 1)[:, None]
        return belief - _log_sum(belief, 1)[:, None] if len(belief) else belief


def train(pages: list[str]) -> TreeModel:
    """Count evidence and pairs of parts in pages whose elements name theirs in ``data-part``."""
    signs: dict[str, np.ndarray] = {}
    totals, root, pairs = np.ones(STATES), np.ones(STATES), np.full((STATES, STATES), 0.1)
    for page in map(parse, pages):
        part, state = [], []
        for node, found in enumerate(evidence(page)):
            above = page.parents[node]
            named = PART.search(page.attributes[node])
            part.append(PARTS.index(named[1]) if named else part[above] if node else 0)
            starts = not node or part[node] != part[above]
            state.append(part[node] + len(PARTS) * starts)
            totals[state[node]] += 1
            if node:
                pairs[state[above], state[node]] += 1
            else:
                root[state[node]] += 1
            for sign in found:
                signs.setdefault(sign, np.full(STATES, 0.02))[state[node]] += 1
    return TreeModel({s: np.log(n / totals) * (SHAPE_WEIGHT if s in SHAPES else 1)
                      for s, n in signs.items()}, np.log(root / root.sum()),
                     np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def main_texts(model: TreeModel, sources: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line breaks."""
    pages = [parse(s) for s in sources]
    sizes = [len(p.parents) for p in pages]
    firsts = np.cumsum([0, *sizes])
    parents = np.array([q + first if q >= 0 else -1 for page, first in zip(pages, firsts.tolist())
                        for q in page.parents], np.int64)
    silent = np.zeros(STATES)
    own = np.array([sum((model.signs.get(s, silent) for s in found), silent)
                    for page in pages for found in evidence(page)]).reshape(-1, STATES)
    in_main = [PARTS.index(MAIN), PARTS.index(MAIN) + len(PARTS)]
    main = np.exp(model.marginals(parents, own)[:, in_main]).sum(axis=1) > 0.5
    return ["\n".join(text for node, text in page.blocks if main[first + node])
            for page, first in zip(pages, firsts.tolist())]


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      model: TreeModel | None = None) -> DataFrame:
    """The columns ``keep`` and ``text``, one row per row of ``pages``.

    White space inside a block becomes one space, blocks are joined by line breaks in page
    order.  Null and empty pages, and pages without an article, have an empty text.
    Without a ``model``, one is trained on the library's labelled pages.
    """
    model = model or train(labelled_pages())
    columns = pages.select(*keep, F.col(html_col).alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_source", 2 << 20):
            found = pa.array(main_texts(model, texts(batch.column("_source"))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*keep, "text"])

    return columns.mapInArrow(run, columns.drop("_source").withColumn("text", F.lit("")).schema)
