"""The main text of web pages, by classifying flat blocks of text.

A page is split into blocks at its block-level tags. Each block is described
by its number of words, its link density, the same of its two neighbours, and
what kind of container it stands in. A decision tree trained on a small table
of labelled blocks tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never shown as text.
UNSEEN = "script|style|noscript|template|title|svg|iframe|object|canvas|select|textarea|button"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL)
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article aside body details dialog div dl fieldset footer form header li main menu nav ol section table ul".split())
SIDE_TAGS = frozenset("nav footer aside form fieldset menu dialog".split())
FIXED_SIDES = frozenset("nav footer aside header menu".split())  # side parts even around a heading
LISTS = frozenset("ul ol menu".split())
HINT = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer form header login menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted reactions related reply replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
# Words that say where or how such a part stands, as in "site-header" or "ad-slot".
PLACE_NAMES = frozenset("area bar block body bottom box container content global inner item left links list main page panel "
                        "primary right secondary section site slot text top wrapper".split())

# Labelled blocks: words, link density, words and link density of the block before, the same of the
# block after, container (1: article, 0: none that tells, -1: menu, footer, advert and the like); article text or not.
LABELLED = np.array([
    [10, 0.0, 6, 0.0, 80, 0.0, 1, 1], [80, 0.0, 10, 0.0, 45, 0.0, 1, 1], [2, 0.0, 60, 0.0, 50, 0.0, 1, 1],
    [1, 0.0, 2, 0.0, 1, 0.0, 1, 1], [45, 0.2, 80, 0.0, 9, 0.0, 1, 1], [9, 0.0, 45, 0.0, 12, 0.0, 1, 1],
    [120, 0.0, 3, 1.0, 4, 1.0, 1, 1], [3, 0.5, 90, 0.0, 30, 0.0, 1, 1], [1, 0.0, 0, 0.0, 0, 0.0, 1, 1],
    [4, 0.0, 1, 1.0, 1, 0.0, 1, 1], [30, 0.0, 8, 0.0, 14, 0.0, 1, 1], [3, 0.0, 300, 0.0, 20, 0.0, 1, 1],
    [2, 1.0, 2, 1.0, 2, 1.0, 1, 0], [3, 1.0, 40, 0.0, 3, 1.0, 1, 0], [4, 1.0, 2, 1.0, 1, 1.0, 1, 0],
    [1, 1.0, 0, 0.0, 1, 1.0, -1, 0], [1, 1.0, 1, 1.0, 1, 1.0, -1, 0], [8, 0.0, 1, 1.0, 10, 0.0, -1, 0],
    [60, 0.0, 1, 1.0, 12, 0.0, -1, 0], [20, 0.0, 90, 0.0, 0, 0.0, -1, 0], [6, 0.2, 40, 0.0, 0, 0.0, -1, 0],
    [150, 0.0, 150, 0.0, 80, 0.0, -1, 0], [35, 0.1, 20, 0.0, 35, 0.1, -1, 0], [2, 0.0, 70, 0.0, 60, 0.0, -1, 0],
    [70, 0.0, 40, 0.0, 60, 0.0, 0, 1], [25, 0.0, 70, 0.0, 3, 0.0, 0, 1], [40, 0.1, 3, 1.0, 55, 0.0, 0, 1],
    [5, 0.0, 60, 0.0, 80, 0.0, 0, 1], [18, 0.0, 30, 0.0, 45, 0.1, 0, 1], [6, 0.0, 2, 1.0, 90, 0.0, 0, 1],
    [200, 0.0, 0, 0.0, 0, 0.0, 0, 1], [30, 0.0, 0, 0.0, 2, 1.0, 0, 1], [16, 0.0, 1, 1.0, 30, 0.0, 0, 1],
    [2, 1.0, 1, 1.0, 2, 1.0, 0, 0], [3, 1.0, 50, 0.0, 3, 1.0, 0, 0], [12, 0.9, 5, 1.0, 8, 0.8, 0, 0],
    [4, 0.0, 2, 1.0, 3, 1.0, 0, 0], [3, 0.0, 1, 0.0, 2, 0.0, 0, 0], [5, 0.0, 3, 1.0, 2, 0.0, 0, 0],
    [7, 0.0, 60, 0.0, 0, 0.0, 0, 0], [40, 0.8, 30, 0.9, 20, 0.7, 0, 0], [2, 0.0, 0, 0.0, 1, 1.0, 0, 0],
    [1, 1.0, 1, 1.0, 1, 1.0, 0, 0], [1, 1.0, 1, 1.0, 7, 0.0, 0, 0], [2, 1.0, 0, 0.0, 1, 1.0, 0, 0],
    [5, 1.0, 4, 1.0, 6, 1.0, 0, 0], [6, 0.8, 3, 1.0, 2, 1.0, 0, 0], [4, 1.0, 80, 0.0, 5, 1.0, 0, 0],
    [9, 1.0, 7, 1.0, 8, 1.0, 0, 0], [2, 1.0, 1, 0.0, 2, 1.0, -1, 0], [12, 0.8, 9, 1.0, 30, 0.0, 0, 0],
    [1, 1.0, 12, 0.0, 1, 1.0, 0, 0], [3, 1.0, 3, 1.0, 40, 0.0, 0, 0], [2, 1.0, 2, 1.0, 0, 0.0, 0, 0],
])


@dataclass
class Node:
    """A split of the tree, or a leaf if ``low`` is None."""

    label: int
    feature: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """Grow a decision tree by the split with the least Gini impurity; ties go to the earlier feature."""
    label = int(2 * labels.sum() >= len(labels))
    if depth == 0 or labels.min() == labels.max():
        return Node(label)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < limit
            cost = sum(side.sum() * (1 - side.mean()) for side in (labels[low], labels[~low]))
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, float(limit), low
    if best is None:
        return Node(label)
    _, feature, limit, low = best
    return Node(label, feature, limit, train_tree(rows[low], labels[low], depth - 1),
                train_tree(rows[~low], labels[~low], depth - 1))


@cache
def default_tree() -> Node:
    return train_tree(LABELLED[:, :-1], LABELLED[:, -1])


def _is_side(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is a menu, notice, advert, form, comment or the like.

    A class or id counts as a whole: "site-header" names a side part, but
    "post-header" and "has-sidebar" do not.
    """
    if tag in SIDE_TAGS or tag == "header" and not inside_article:
        return True
    if tag in ("main", "body", "header"):
        return False
    for value in HINT.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & SIDE_NAMES and words <= SIDE_NAMES | PLACE_NAMES:
                return True
    return False


@dataclass
class Element:
    """An open container: where it stands, and whether it is a side part itself."""

    tag: str
    side: bool
    inside_article: bool
    words: int = 0


def text_blocks(page: str | None) -> list[tuple[str, int, float, int]]:
    """(text, words, link density, container) of every non-empty block of a page, in order.

    A side part that holds the page's ``h1`` or ``main`` wraps the page and does
    not count as one; nor does a form that holds most of the page's words.
    """
    blocks: list[tuple[str, int, float, list[Element], bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[Element] = []
    in_link, own_side, end = False, False, 0

    def close_block() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            for element in open_elements:
                element.words += len(words)
            blocks.append((" ".join(words), len(words), min(1.0, links / len(words)), open_elements.copy(), own_side))
        parts.clear()
        linked.clear()

    def close_element(tag: str, within: frozenset[str] = frozenset()) -> None:
        for at in range(len(open_elements) - 1, -1, -1):
            if open_elements[at].tag == tag:
                del open_elements[at:]
            elif open_elements[at].tag not in within:
                continue
            return

    page = page or ""
    for found in MARKUP.finditer(page):
        parts.append(page[end:found.start()])
        if in_link:
            linked.append(parts[-1])
        end = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not found["close"]
        elif tag in BLOCKS:
            close_block()
            in_link = own_side = False
            if found["close"]:
                if tag in CONTAINERS:
                    close_element(tag)
                continue
            if tag == "li":
                close_element("li", LISTS)
            inside = bool(open_elements) and open_elements[-1].inside_article
            side = _is_side(tag, found["attributes"], inside)
            if tag in ("h1", "main"):
                for element in open_elements:
                    element.side &= element.tag in FIXED_SIDES
            if tag in CONTAINERS:
                open_elements.append(Element(tag, side, inside or tag in ("article", "main")))
            else:
                own_side = side
    parts.append(page[end:])
    if in_link:
        linked.append(parts[-1])
    close_block()
    total = sum(block[1] for block in blocks)

    def container(around: list[Element], own: bool) -> int:
        if own or any(e.side and not (e.tag == "form" and 2 * e.words > total) for e in around):
            return -1
        return int(bool(around) and around[-1].inside_article)

    return [(text, words, density, container(around, own)) for text, words, density, around, own in blocks]


def main_text(page: str | None, tree: Node | None = None) -> str:
    """The blocks that the tree takes for article text, joined by newlines; empty if there are none."""
    blocks, kept = text_blocks(page), []
    for i, (text, words, density, kind) in enumerate(blocks):
        before = blocks[i - 1][1:3] if i else (0, 0.0)
        after = blocks[i + 1][1:3] if i + 1 < len(blocks) else (0, 0.0)
        row, node = (words, density, *before, *after, kind), tree or default_tree()
        while node.low is not None:
            node = node.low if row[node.feature] < node.limit else node.high
        if node.label:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(page: str | Column) -> Column:
    """Main text of a column of HTML pages; null pages give the empty string."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
