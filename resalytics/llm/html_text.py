"""Main text of web pages: boosted trees judge the page's elements, one pass takes the text out.

Every block element of a page gets features: how much of the page's text lies
below it and how densely, how much of that is links, its depth and place among
its siblings, and words in its tag, class, id and role that name page furniture
or content. Gradient-boosted trees turn them into a chance that the element is
part of the main text. Choosing element by element could keep a paragraph of a
menu that was thrown out, so the choice is made for the whole tree at once: on
the way down from the root, main text begins once, may lose parts, and never
begins again inside a part that was lost.

The trees are trained on the pages themselves. Pages that mark their article
(`article`, `main` and the like) serve as examples; half of them with those
words hidden, so that the trees also learn from the text's distribution and
work where nothing is marked. If no page at all marks its article, everything
counts as main text that is not named as page furniture. Training sees a bounded sample; extraction is one
pass over all pages without a shuffle.

Defined results: a NULL page is an empty one; a page without main text gives an
empty text; unclosed and misnested elements are closed as browsers do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalytics.llm.text import small_text_batches
from resalytics.session import materialize

#: Pages the trees are trained on, at most (about).
TRAINING_PAGES = 1500
#: Pages parsed and judged together in a task.
BATCH_PAGES = 256

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var".split()
)
#: Elements whose content is never text of the page.
UNSEEN = set("head title script style template noscript iframe object svg math canvas audio video".split())
#: What may stand in a head; anything else ends it, as browsers do where the tags are left out.
IN_HEAD = set("base link meta title script style template noscript".split())
#: Elements of other languages, in which a tag that ends in a slash is closed.
FOREIGN = {"svg", "math"}
#: An element that starts closes an open one of these, unless a boundary lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
BOUNDARY = set("ul ol dl table button body html".split())

#: Words in tags, classes, ids and roles that name page furniture, and those that name content.
FURNITURE = set(
    "nav navigation navbar menu header masthead footer sidebar aside complementary ad ads advert adverts advertisement "
    "advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup login form search comment comments commentlist disqus reply replies "
    "respond discussion share sharing social related recommended recommendations breadcrumb breadcrumbs pagination "
    "pager widget toolbar copyright legal disclaimer contentinfo tags".split()
)
CONTENT = set("article main content post entry story articlebody maincontent".split())

FEATURES = (
    "text_share", "link_density", "text_per_element", "sentence_density", "paragraph_share", "mean_block",
    "depth", "place", "siblings", "sibling_share", "parent_link_density", "heading", "paragraph", "list", "form",
    "furniture", "furniture_above", "content", "content_above",
)
HIDDEN = [FEATURES.index(name) for name in ("content", "content_above")]


class Page(HTMLParser):
    """A page as a list of block elements, parents first, and the text blocks they hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["#page"], [-1], [set()]
        self.blocks: list[list] = []  # element, pieces of text, characters inside links
        self.open: list[tuple[str, int]] = [("#page", 0)]
        # Open elements by name: all of them, and those since each open boundary.
        self.named: Counter[str] = Counter()
        self.since = [Counter()]
        self.unseen = self.links = 0
        self.broken = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._pop(len(self.open) - 1)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            self.broken |= tag == "hr"
            return
        if tag in INLINE:
            self.links += tag == "a"
            self._push(tag, self.open[-1][1])
            return
        self._close_open(CLOSES.get(tag, {"p"}))
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower())
        self.tags.append(tag)
        self.parents.append(self.open[-1][1])
        self.words.append({tag, *words})
        self._push(tag, len(self.tags) - 1)
        self.unseen += tag in UNSEEN
        self.broken = True

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if any(self.named[name] for name in FOREIGN):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.named[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                self._pop(at)
                return
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and not data.isspace():
            self._pop(len(self.open) - 1)
        if self.open[-1][0] in ("#page", "html") and not data.isspace():
            self.handle_starttag("body", [])
        if self.unseen:
            return
        element = self.open[-1][1]
        if self.broken or self.blocks[-1][0] != element:
            self.blocks.append([element, [], 0])
            self.broken = False
        self.blocks[-1][1].append(data)
        if self.links:
            self.blocks[-1][2] += len(data)

    def _push(self, tag, element):
        self.open.append((tag, element))
        self.named[tag] += 1
        if tag in BOUNDARY:
            self.since.append(Counter())
        else:
            self.since[-1][tag] += 1

    def _close_open(self, tags):
        if not any(self.since[-1][tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name in tags:
                self._pop(at)
                return
            if name in BOUNDARY:
                return

    def _pop(self, at):
        for name, _ in reversed(self.open[at:]):
            self.named[name] -= 1
            if name in BOUNDARY:
                self.since.pop()
            else:
                self.since[-1][name] -= 1
            self.unseen -= name in UNSEEN
            self.links -= name == "a"
            self.broken |= name not in INLINE
        del self.open[at:]


def parse(html: str) -> tuple[Page, list[tuple[int, str]]]:
    """The page and its text blocks as (element, text with single spaces), empty ones left out."""
    page = Page(html)
    page.blocks = [(element, " ".join("".join(pieces).split()), links) for element, pieces, links in page.blocks]
    page.blocks = [block for block in page.blocks if block[1]]
    return page, [block[:2] for block in page.blocks]


def element_features(page: Page) -> np.ndarray:
    """One row of `FEATURES` per element."""
    n = len(page.tags)
    # Sums below each element: characters, link characters, sentence ends, blocks, paragraphs' characters, elements.
    below = np.zeros((n, 6))
    below[:, 5] = 1
    for element, text, links in page.blocks:
        sentences = text.count(". ") + text.count("? ") + text.count("! ") + text.endswith((".", "?", "!"))
        in_paragraph = len(text) if page.tags[element] == "p" else 0
        below[element, :5] += (len(text), min(links, len(text)), sentences, 1, in_paragraph)
    parents = page.parents
    depth, place, children = [0] * n, [0] * n, [0] * n
    furniture = [len(words & FURNITURE) for words in page.words]
    content = [len(words & CONTENT) for words in page.words]
    furniture_above, content_above = [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        depth[i], place[i] = depth[up] + 1, children[up]
        children[up] += 1
        furniture_above[i] = furniture_above[up] + furniture[up]
        content_above[i] = content_above[up] + content[up]
    for i in range(n - 1, 0, -1):
        below[parents[i]] += below[i]
    up = np.maximum(parents, 0)
    characters = np.maximum(below[:, 0], 1)
    link_density = below[:, 1] / characters
    siblings = np.maximum(np.array(children)[up], 1)
    kinds = [
        [tag in kind for tag in page.tags]
        for kind in ({"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"ul", "ol", "li", "dl"},
                     {"form", "button", "select", "textarea", "fieldset"})
    ]
    return np.column_stack([
        below[:, 0] / characters[0], link_density, below[:, 0] / below[:, 5], 100 * below[:, 2] / characters,
        below[:, 4] / characters, below[:, 0] / np.maximum(below[:, 3], 1), depth, np.array(place) / siblings, siblings,
        below[:, 0] / characters[up], link_density[up], *kinds, furniture, furniture_above, content, content_above,
    ]).astype(float)


def marked_content(page: Page) -> np.ndarray | None:
    """Which elements lie in the part the page itself marks as its article; None if it marks none."""
    inside = np.zeros(len(page.tags), bool)
    for i in range(1, len(page.tags)):
        words = page.words[i]
        inside[i] = (inside[page.parents[i]] or bool(words & CONTENT)) and not words & FURNITURE
    return inside if inside.any() else None


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features and labels of the elements of pages that mark their article."""
    for batch in batches:
        rows, labels = [np.empty((0, len(FEATURES)))], [np.empty(0)]
        for html in batch["html"]:
            page, _ = parse(html or "")
            inside = marked_content(page)
            if inside is None:
                continue
            shown = element_features(page)
            hidden = shown.copy()
            hidden[:, HIDDEN] = 0
            rows += [shown, hidden]
            labels += [inside, inside]
        if len(rows) > 1:
            yield pd.DataFrame({"features": list(np.concatenate(rows)), "label": np.concatenate(labels).astype(float)})


class BoostedTrees:
    """Trained trees as flat arrays, judged for many elements at once."""

    #: Without examples: what is not named as page furniture is main text.
    UNTRAINED = ([(FEATURES.index("furniture"), 0.5, 1, 2, 0.0), (0, 0.0, 1, 1, 1.0), (0, 0.0, 2, 2, -1.0)],)

    def __init__(self, trees=UNTRAINED, weights=(1.0,)):
        self.trees = [tuple(map(np.array, zip(*tree))) for tree in trees]
        self.weights = weights

    @classmethod
    def of(cls, model) -> BoostedTrees:
        """From a fitted Spark classifier."""

        def flatten(node, tree):
            at = len(tree)
            tree.append((0, 0.0, at, at, node.prediction()))  # a leaf leads to itself
            if node.subtreeDepth():
                split = node.split()
                left = flatten(node.leftChild(), tree)
                right = flatten(node.rightChild(), tree)
                tree[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
            return at

        trees = [[] for _ in model.trees]
        for fitted, tree in zip(model.trees, trees):
            flatten(fitted._java_obj.rootNode(), tree)
        return cls(trees, list(model.treeWeights))

    def chances(self, rows: np.ndarray) -> np.ndarray:
        score = np.zeros(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), int)
            while True:
                down = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
                if np.array_equal(down, at):
                    break
                at = down
            score += weight * value[at]
        return 1 / (1 + np.exp(-2 * score))


def choose_elements(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which main text begins once on each way down and, once lost, stays lost."""
    ABOVE, MAIN, LOST = range(3)
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    out, main = np.log(1 - chances).tolist(), np.log(chances).tolist()
    best = [[o, m, o] for o, m in zip(out, main)]
    for i in range(len(parents) - 1, 0, -1):
        above, inside, lost = best[i]
        up = best[parents[i]]
        up[ABOVE] += max(above, inside)
        up[MAIN] += max(inside, lost)
        up[LOST] += lost
    state = [ABOVE] * len(parents)
    for i in range(1, len(parents)):
        above, inside, lost = best[i]
        if state[parents[i]] == ABOVE:
            state[i] = MAIN if inside > above else ABOVE
        elif state[parents[i]] == MAIN:
            state[i] = MAIN if inside >= lost else LOST
        else:
            state[i] = LOST
    return np.array(state) == MAIN


def fit_trees(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees trained on a random sample of `pages` (`html`)."""
    share = min(1.0, training_pages / max(pages.count(), 1))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(11), "html"), 11) / F.lit(float(1 << 53)) < share
    examples = materialize(
        pages.where(drawn).select("html").mapInPandas(_examples, "features array<double>, label double")
    )
    if examples.select("label").distinct().count() < 2:
        return BoostedTrees()
    trainer = GBTClassifier(maxDepth=4, maxIter=12, stepSize=0.4, seed=1)
    return BoostedTrees.of(trainer.fit(examples.select(array_to_vector("features").alias("features"), "label")))


def extract_text(pages: DataFrame, trees: BoostedTrees | None = None) -> DataFrame:
    """`pages` (`html`, any more columns) with their main `text`: blocks in page order, joined by a space.

    Trains trees on the pages unless some are given.
    """
    small_text_batches(pages.sparkSession)
    trees = pages.sparkSession.sparkContext.broadcast(trees or fit_trees(pages))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for start in range(0, len(batch), BATCH_PAGES):
                parsed = [parse(html or "") for html in batch[start : start + BATCH_PAGES]]
                chances = trees.value.chances(np.concatenate([element_features(page) for page, _ in parsed]))
                ends = np.cumsum([len(page.tags) for page, _ in parsed])
                for (page, blocks), own in zip(parsed, np.split(chances, ends[:-1])):
                    kept = choose_elements(page.parents, own)
                    texts.append(" ".join(text for element, text in blocks if kept[element]))
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", main_text("html"))
