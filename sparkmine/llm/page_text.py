"""Main text of web pages with a tree-structured graphical model.

The elements of a page are the nodes of a tree, and each is main text or not. A node's tag, its class names and the
shape of its text speak for or against; parent and child tend to agree. Messages pass up and down the tree once, which
gives the exact probability of every node, and the text of likely nodes is kept in page order. The weights are fitted
to labelled pages by the same message passing. Pages whose markup says nothing are read in the light of what pages are for:
most hold some main text (``HOLDS_TEXT``).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from sparkmine.llm.labelled_pages import labelled_pages
from sparkmine.llm.tables import map_batches

#: Comments, tags and declarations. A tag that meets another ``<`` outside quotes was text, which also keeps the
#: search linear in faulty pages.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^<>]*+>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"(class|id|role|data-main)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)

#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub"
    " sup time tt u var wbr br".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements whose contents are never text of the page.
UNREAD = frozenset("script style title textarea noscript template iframe svg select object".split())
#: An element here ends an open one of its group, unless the group's container begins in between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
TAGS = (
    "article", "main", "section", "div", "p", "h1 h2 h3 h4 h5 h6", "ul ol dl menu", "li dt dd", "nav", "aside", "header", "footer",
    "form fieldset label button input legend", "table tbody thead tr", "td th", "figure figcaption", "blockquote pre", "body html",
)
NAMES = (
    "article content post entry story text body main",
    "nav navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "comment comments reply replies respond discussion disqus",
    "sidebar aside related recommended widget more trending",
    "cookie cookies consent notice alert popup modal newsletter subscribe subscription gdpr",
    "footer foot copyright legal colophon",
    "header masthead logo topbar",
    "share sharing social search login signup",
)
_TAG_FEATURE = {tag: i for i, group in enumerate(TAGS) for tag in group.split()}
_NAME_FEATURE = {name: len(TAGS) + 1 + i for i, group in enumerate(NAMES) for name in group.split()}
_TEXT_FEATURES = len(TAGS) + 1 + len(NAMES)
FEATURES = _TEXT_FEATURES + 7
#: How much likelier a labelling becomes by having any main text at all.
HOLDS_TEXT = 1000.0


@dataclass
class Page:
    """The block elements of a page in page order, and its blocks of text with the element each is in."""

    parents: list[int] = field(default_factory=list)
    features: list[set[int]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str | None) -> Page:
    """Parse a page as browsers do for the common faults: unclosed paragraphs, items, cells and page ends."""
    html, page = html or "", Page([-1], [{_TAG_FEATURE["html"]}], [0], [])
    names, nodes = ["html"], [0]  # open elements
    opened: Counter = Counter()  # how many of each name, the page itself left out
    pieces: list[str] = []
    letters, linked = [0], [0]
    at, link_depth = 0, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((nodes[-1], text))
            letters[nodes[-1]] += len(text)

    def close(depth: int) -> None:
        end_block()
        opened.subtract(names[depth:])
        del names[depth:], nodes[depth:]

    while True:
        match = _TOKEN.search(html, at)
        text = html[at : match.start()] if match else html[at:]
        if text:
            pieces.append(text)
            if link_depth:
                linked[nodes[-1]] += len(text.strip())
        if not match:
            break
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in INLINE:
            if tag == "a":
                link_depth = 0 if match[1] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        if match[1]:
            if opened[tag]:
                close(next(depth for depth in range(len(names) - 1, 0, -1) if names[depth] == tag))
            else:
                end_block()
            link_depth = 0
            continue
        end_block()
        if tag in EMPTY:
            continue
        if tag in UNREAD:
            end = re.compile(f"</{re.escape(tag)}[\\s>/]", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            continue
        if names[-1] == "p":
            close(len(names) - 1)
        ended, bounds = ENDS.get(tag, ((), ()))
        for depth in range(len(names) - 1, 0, -1) if any(opened[name] for name in ended) else ():
            if names[depth] in bounds:
                break
            if names[depth] in ended:
                close(depth)
                break
        found, label = {_TAG_FEATURE.get(tag, len(TAGS))}, page.labels[nodes[-1]]
        if match[3]:
            for name, value in _ATTRIBUTE.findall(match[3]):
                if name == "data-main":
                    label = int(value.strip("\"'"))
                else:
                    found.update(_NAME_FEATURE[n] for n in re.findall("[a-z]+", value.lower()) if n in _NAME_FEATURE)
        page.parents.append(nodes[-1])
        page.features.append(found)
        page.labels.append(label)
        names.append(tag)
        opened[tag] += 1
        nodes.append(len(page.parents) - 1)
        letters.append(0)
        linked.append(0)
    end_block()
    for node, size in enumerate(letters):
        page.features[node].add(_TEXT_FEATURES + (0 if not size else 1 if size < 40 else 2 if size < 200 else 3))
        if size and linked[node] > 0.5 * size:
            page.features[node].add(_TEXT_FEATURES + 4)
        page.features[node].add(_TEXT_FEATURES + (5 if node else 6))
    return page


class Forest:
    """The trees of many pages side by side, for passing messages level by level."""

    def __init__(self, pages: list[Page]):
        sizes = [len(page.parents) for page in pages]
        self.first = np.cumsum([0, *sizes])[:-1]
        self.parent = np.array([p + first if p >= 0 else -1 for page, first in zip(pages, self.first.tolist()) for p in page.parents])
        self.features = np.zeros((len(self.parent), FEATURES))
        rows = [(node, f) for node, found in enumerate(f for page in pages for f in page.features) for f in found]
        self.features[tuple(np.array(rows).T)] = 1
        depth = []
        for page in pages:
            of_page: list[int] = []
            for parent in page.parents:
                of_page.append(of_page[parent] + 1 if parent >= 0 else 0)
            depth += of_page
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(np.array(depth)[order])) + 1)

    def _own(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(self.parent)), self.features @ weights], axis=1)

    def _pass_upward(self, own: np.ndarray, potential: np.ndarray) -> np.ndarray:
        """Add to each node in ``own`` what its children say, and return what each node tells its parent.

        ``own`` of a page's first node then sums over all labellings of the page.
        """
        upward = np.zeros_like(own)
        for level in reversed(self.levels[1:]):
            highest = own[level].max(axis=1, keepdims=True)
            upward[level] = highest + np.log(np.exp(own[level] - highest) @ potential.T)
            np.add.at(own, self.parent[level], upward[level])
        return upward

    def marginals(self, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each node is main text, and the summed probabilities of parent-child states.

        ``ties[a, b]`` is the log potential of a parent in state ``a`` with a child in state ``b``.
        """
        potential = np.exp(ties)
        own = self._own(weights)
        upward = self._pass_upward(own, potential)
        pairs = np.zeros((2, 2))
        whole = own.copy()  # with what the parent tells as well
        for level in self.levels[1:]:
            rest = whole[self.parent[level]] - upward[level]
            rest = np.exp(rest - rest.max(axis=1, keepdims=True))
            below = np.exp(own[level] - own[level].max(axis=1, keepdims=True))
            joint = rest[:, :, None] * potential * below[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            whole[level] = own[level] + np.log(rest @ potential)
        return 1 / (1 + np.exp(whole[:, 0] - whole[:, 1])), pairs

    def chance_of_none(self, weights: np.ndarray, ties: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Probability, for each page, that none of ``nodes`` is main text."""
        sums = []
        for ruled_out in (nodes, nodes[:0]):
            own = self._own(weights)
            own[ruled_out, 1] = -1e6
            self._pass_upward(own, np.exp(ties))
            sums.append(np.logaddexp(*own[self.first].T))
        return np.exp(np.minimum(0.0, sums[0] - sums[1]))


def fit_page_model(pages: list[str] | None = None, steps: int = 300, penalty: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of parent-child states, by gradient ascent on the likelihood of the labels."""
    read = [read_page(html) for html in (labelled_pages() if pages is None else pages)]
    forest = Forest(read)
    labels = np.array([label for page in read for label in page.labels])
    child = np.flatnonzero(forest.parent >= 0)
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[forest.parent[child]], labels[child]), 1)
    values, speed, scale = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        chance, pairs = forest.marginals(values[:FEATURES], values[FEATURES:].reshape(2, 2))
        slope = np.concatenate([forest.features.T @ (labels - chance), (observed - pairs).ravel()]) - penalty * values
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return values[:FEATURES], values[FEATURES:].reshape(2, 2)


def main_texts(pages: list[str | None], weights: np.ndarray, ties: np.ndarray, holds_text: float = HOLDS_TEXT) -> list[str]:
    """The main text of each page, one block to a line."""
    read = [read_page(html) for html in pages]
    forest = Forest(read)
    chance, _ = forest.marginals(weights, ties)
    with_text = np.array([first + node for page, first in zip(read, forest.first.tolist()) for node, _ in page.blocks], np.int64)
    none = forest.chance_of_none(weights, ties, with_text)
    # Labellings with main text weigh `holds_text` times as much as the one without.
    lift = holds_text / (holds_text * (1 - none) + none)
    return [
        "\n".join(text for node, text in page.blocks if chance[first + node] * more >= 0.5)
        for page, first, more in zip(read, forest.first.tolist(), lift.tolist())
    ]


def extract_main_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a missing or empty page has an empty text."""
    weights, ties = model or fit_page_model()

    def start():
        def extract(rows: dict[str, list]) -> dict[str, list]:
            texts = main_texts(rows["html"], weights, ties)
            return {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": list(map(len, texts))}

        return extract

    return map_batches(pages, ["page_id", "url", "html"], "page_id bigint, url string, text string, n_chars bigint", start)
