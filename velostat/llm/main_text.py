"""Main text of web pages, from flat text blocks and a decision tree.

A page is cut into text blocks at its block-level tags. A block is described by
its number of words and link density, by those of the blocks before and after
it, and by what its enclosing elements say of themselves: page furniture (menus,
headers, footers, sidebars, notices, adverts, forms, comments) or content. A
decision tree, trained on the small labelled table below, picks the blocks that
belong to the main text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from velostat.llm.batches import text_slices, texts_of

SKIPPED = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select",
           "textarea", "button", "canvas", "audio", "video"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track",
        "wbr"}
# Elements whose end tags are often left out; they hold no other parts.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option"}
CONTENT = {"article", "main"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert",
                   "form", "menu", "menubar", "toolbar"}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "breadcrumb",
                   "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
                   "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                   "notice", "pagination", "pager", "popup", "promo", "recommended", "related",
                   "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor",
                   "sponsored", "subscribe", "toolbar", "widget"}

# A name with one of these only tells that there is furniture, or its state.
MENTIONS = {"no", "has", "with", "without", "is", "open", "opened", "closed", "enabled", "disabled", "on", "off"}
# What a head may hold; anything else begins the body, tags for it or not.
HEAD_TAGS = {"title", "meta", "link", "script", "style", "base", "noscript", "template"}

# (words, link density) of a block, the one before and the one after; in page
# furniture; in marked content; whether it is main text. Labelled by hand.
LABELLED_BLOCKS = [
    # articles in a marked element: headline, long and very short paragraphs
    ((9, 0.0), (4, 0.0), (80, 0.0), 0, 1, 1), ((80, 0.0), (9, 0.0), (45, 0.1), 0, 1, 1),
    ((45, 0.1), (80, 0.0), (1, 0.0), 0, 1, 1), ((1, 0.0), (45, 0.1), (120, 0.0), 0, 1, 1),
    ((120, 0.0), (1, 0.0), (3, 0.0), 0, 1, 1), ((3, 0.0), (120, 0.0), (12, 0.3), 0, 1, 1),
    ((6, 1.0), (60, 0.0), (70, 0.0), 0, 1, 1), ((14, 0.5), (30, 0.0), (5, 0.0), 0, 1, 1),
    ((2, 0.0), (0, 0.0), (1, 0.0), 0, 1, 1), ((25, 0.0), (1, 1.0), (8, 0.0), 0, 1, 1),
    ((50, 0.0), (40, 0.0), (0, 0.0), 0, 1, 1), ((30, 0.0), (40, 0.0), (1, 1.0), 0, 1, 1),
    ((2, 0.0), (0, 0.0), (0, 0.0), 0, 1, 1), ((1, 0.0), (1, 1.0), (1, 1.0), 0, 1, 1),
    ((3, 0.0), (2, 1.0), (2, 1.0), 0, 1, 1), ((1, 1.0), (9, 0.0), (0, 0.0), 0, 1, 1),
    ((5, 0.8), (5, 1.0), (4, 1.0), 0, 1, 1), ((4, 0.0), (3, 0.0), (0, 0.0), 0, 1, 1),
    # menus, adverts, forms, footers and comments, inside content or not
    ((1, 1.0), (0, 0.0), (1, 1.0), 1, 0, 0), ((1, 1.0), (1, 1.0), (9, 0.0), 1, 0, 0),
    ((9, 0.0), (1, 1.0), (9, 0.0), 1, 0, 0), ((14, 0.0), (70, 0.0), (0, 0.0), 1, 0, 0),
    ((45, 0.0), (50, 0.0), (30, 0.1), 1, 0, 0), ((60, 0.0), (12, 0.0), (55, 0.0), 1, 1, 0),
    ((4, 0.5), (60, 0.0), (60, 0.0), 1, 1, 0), ((22, 0.0), (40, 0.0), (2, 0.0), 1, 1, 0),
    ((120, 0.0), (90, 0.0), (100, 0.0), 1, 0, 0), ((2, 0.0), (3, 0.0), (1, 0.0), 1, 1, 0),
    # pages that mark nothing: running text is long, holds few links and has
    # neighbours like it
    ((60, 0.0), (8, 0.0), (75, 0.0), 0, 0, 1), ((75, 0.1), (60, 0.0), (30, 0.0), 0, 0, 1),
    ((30, 0.0), (75, 0.1), (18, 0.0), 0, 0, 1), ((18, 0.0), (30, 0.0), (40, 0.1), 0, 0, 1),
    ((40, 0.2), (18, 0.0), (4, 0.0), 0, 0, 1), ((22, 0.0), (3, 1.0), (35, 0.0), 0, 0, 1),
    ((8, 0.0), (50, 0.0), (60, 0.0), 0, 0, 1), ((5, 0.0), (40, 0.0), (45, 0.0), 0, 0, 1),
    ((60, 0.0), (70, 0.0), (0, 0.0), 0, 0, 1), ((40, 0.0), (50, 0.0), (1, 1.0), 0, 0, 1),
    ((55, 0.0), (0, 0.0), (0, 0.0), 0, 0, 1),
    ((1, 1.0), (1, 1.0), (1, 1.0), 0, 0, 0), ((2, 1.0), (0, 0.0), (2, 1.0), 0, 0, 0),
    ((12, 0.9), (10, 0.9), (11, 1.0), 0, 0, 0), ((25, 0.8), (2, 1.0), (20, 0.9), 0, 0, 0),
    ((30, 0.7), (60, 0.0), (25, 0.9), 0, 0, 0), ((4, 0.0), (2, 1.0), (3, 1.0), 0, 0, 0),
    ((6, 0.0), (3, 0.0), (0, 0.0), 0, 0, 0), ((7, 0.3), (5, 0.0), (2, 0.0), 0, 0, 0),
    ((3, 0.0), (0, 0.0), (5, 1.0), 0, 0, 0), ((5, 0.6), (40, 0.0), (1, 1.0), 0, 0, 0),
    ((4, 0.0), (50, 0.0), (0, 0.0), 0, 0, 0), ((3, 1.0), (45, 0.0), (2, 1.0), 0, 0, 0),
    ((2, 0.0), (3, 0.0), (4, 0.0), 0, 0, 0), ((6, 1.0), (30, 0.0), (50, 0.0), 0, 0, 0),
]


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    furniture: bool
    content: bool


def names_furniture(name: str) -> bool:
    """Whether a class or id names its element as page furniture, as
    ``site-footer`` does, but not ``no-sidebar`` or ``comments-open``."""
    parts = set(re.split(r"[\W_]+", name))
    return bool(parts & FURNITURE_NAMES) and not parts & MENTIONS


class BlockParser(HTMLParser):
    """Collects the text blocks of one page. Character references are decoded;
    white space inside a block becomes one space."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if self._open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._end_block()
            self._open.pop()
        if tag in INLINE:
            self._in_link = self._in_link or tag == "a"
            return
        self._end_block()
        if tag in VOID or tag in LOOSE:
            return
        if tag in CONTENT:  # an unclosed menu or header ends here at the latest
            while self._open[-1][0] in ("nav", "header", "footer"):
                self._open.pop()
        _, skipped, furniture, content = self._open[-1]
        attributes = dict(attrs)
        names = " ".join(attributes.get(name) or "" for name in ("class", "id")).lower().split()
        hidden = ("hidden" in attributes or attributes.get("aria-hidden") == "true"
                  or re.search(r"display:\s*none", attributes.get("style") or "") is not None)
        marked = (any(map(names_furniture, names)) or attributes.get("role") in FURNITURE_ROLES
                  or tag in FURNITURE and not (tag == "header" and content))
        self._open.append((tag, skipped or tag in SKIPPED or hidden,
                           furniture or marked and tag not in ("body", "html"),
                           content or tag in CONTENT or attributes.get("role") == "main"))

    def handle_endtag(self, tag):
        if tag in INLINE:
            self._in_link = self._in_link and tag != "a"
            return
        self._end_block()
        if any(tag == name for name, *_ in self._open[1:]):
            while self._open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1][1]:
            self._parts.append(data)
            if self._in_link:
                self._linked.append(data)

    def close(self):
        super().close()
        self._end_block()

    def _end_block(self):
        words = "".join(self._parts).split()
        if words:
            linked = len("".join(self._linked).split())
            _, _, furniture, content = self._open[-1]
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)),
                                     furniture, content))
        self._parts.clear()
        self._linked.clear()
        self._in_link = False


def text_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """The columns of the labelled table, for each block."""
    around = [(0, 0.0), *((block.words, block.link_density) for block in blocks), (0, 0.0)]
    return [[*map(float, around[at + 1] + around[at] + around[at + 2]),
             float(block.furniture), float(block.content)] for at, block in enumerate(blocks)]


def train_block_classifier(spark: SparkSession) -> DecisionTreeClassificationModel:
    """A decision tree for `block_features`, from the labelled table."""
    rows = [([float(value) for pair in row[:3] for value in pair] + [float(row[3]), float(row[4])],
             float(row[5])) for row in LABELLED_BLOCKS]
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    return DecisionTreeClassifier(maxDepth=5, seed=1).fit(
        table.select(array_to_vector("features").alias("features"), "label"))


class Split(NamedTuple):
    feature: int
    threshold: float
    below: Split | bool
    above: Split | bool


def tree_rule(model: DecisionTreeClassificationModel) -> Split | bool:
    """The fitted tree as plain values, for use where pages are parsed."""
    def rule(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1
        split = node.split()
        return Split(split.featureIndex(), split.threshold(), rule(node.leftChild()), rule(node.rightChild()))

    return rule(model._java_obj.rootNode())


def is_main(features: list[float], rule: Split | bool) -> bool:
    while isinstance(rule, Split):
        rule = rule.below if features[rule.feature] <= rule.threshold else rule.above
    return rule


def extract_main_text(pages: DataFrame, model: DecisionTreeClassificationModel | None = None) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages``
    (page_id, url, html): its blocks in page order, joined by one space.

    A page that is null, empty or has no main text gives an empty text.
    Repeated rows stay repeated. An empty table gives an empty result; other
    columns are ignored. Each page is parsed and judged in one step, without a
    shuffle.
    """
    rule = tree_rule(model or train_block_classifier(pages.sparkSession))

    def main_text(html: str) -> str:
        blocks = text_blocks(html)
        return " ".join(block.text for block, features in zip(blocks, block_features(blocks))
                        if is_main(features, rule))

    def extract(batches):
        for batch in text_slices(batches, "html"):
            texts = [main_text(html) for html in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    kinds = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
