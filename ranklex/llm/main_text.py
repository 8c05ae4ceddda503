"""The main text of web pages, chosen element by element with boosted trees."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklex.llm.boosted_trees import BoostedTrees
from ranklex.llm.page_examples import PageMaker
from ranklex.llm.page_tree import Node, PageTree
from ranklex.llm.texts import slices

EXAMPLES = 1000
LEAST_USES = 8
#: A page without any main text must be exp(3), about 20, times as likely as the best choice with some.
EMPTY_ODDS = 3.0


def names_of(node: Node) -> list[str]:
    """The tag and the words of class, id and role, the latter with a dot before them."""
    given = " ".join(node.attributes.get(name) or "" for name in ("class", "id", "role"))
    return [node.tag, *{f".{word}" for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", given).lower()) if word}]


def features_of(page: PageTree, vocabulary: dict[str, int]) -> np.ndarray:
    """One row per node: names of the node and of its ancestors, text and link density of its subtree, place among siblings."""
    nodes, width = page.nodes, len(vocabulary)
    parent = np.array([n.parent for n in nodes])
    names = np.zeros((len(nodes), 2 * width), np.float32)
    counts = np.zeros((len(nodes), 5))
    for node, _, link, text in page.texts:
        length = len(text) - text.count(" ")
        counts[node] += length, length * link, text.count(".") + text.count(","), 0, 0
    counts[:, 3] = 1
    counts[:, 4] = [n.tag == "p" for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        counts[parent[i]] += counts[i]
    place, children = np.zeros(len(nodes)), np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        for name in names_of(node):
            if name in vocabulary:
                names[i, vocabulary[name]] = 1
        if i:
            place[i] = children[parent[i]]
            children[parent[i]] += 1
            names[i, width:] = np.maximum(names[parent[i], :width], names[parent[i], width:])
    text, links, marks, elements, paragraphs = counts.T
    above = np.maximum(parent, 0)
    numbers = [
        np.log1p(text), links / np.maximum(text, 1), marks / np.maximum(text, 1), text / elements, elements, paragraphs, children, place,
        children[above] - place, text / np.maximum(text[above], 1), text / max(text[0], 1), [n.depth for n in nodes],
    ]
    return np.concatenate([np.stack(numbers, axis=1), names], axis=1)


def choose(parents: list[int], enters: np.ndarray, leaves: np.ndarray) -> list[bool]:
    """Which nodes hold main text: the likeliest choice in which no ancestor contradicts a descendant.

    ``enters`` are the log odds that main text begins at a node below one outside
    it, and ``leaves`` those that it ends at a node below one inside.  On the way
    down, a branch may enter once and leave once; nothing below an element that was
    taken out comes back.  If the likeliest choice is no main text at all, the
    likeliest beginning is taken all the same, unless it is far less likely.
    """
    enter, stay_out = -np.logaddexp(0, -enters), -np.logaddexp(0, enters)
    leave, stay_in = -np.logaddexp(0, -leaves), -np.logaddexp(0, leaves)
    outside, inside = np.zeros(len(parents)).tolist(), np.zeros(len(parents)).tolist()
    begins, goes_on, odds = [False] * len(parents), [False] * len(parents), [0.0] * len(parents)
    for i in range(len(parents) - 1, -1, -1):
        begin, wait, go_on = enter[i] + inside[i], stay_out[i] + outside[i], stay_in[i] + inside[i]
        begins[i], goes_on[i], odds[i] = begin > wait, go_on >= leave[i], begin - wait
        if i:
            outside[parents[i]] += max(begin, wait)
            inside[parents[i]] += max(go_on, leave[i])
    if not any(begins) and max(odds) > -EMPTY_ODDS:
        begins[odds.index(max(odds))] = True
    kept, over = [begins[0]], [False]
    for i, above in enumerate(parents[1:], 1):
        kept.append(not over[above] and (goes_on[i] if kept[above] else begins[i]))
        over.append(over[above] or kept[above] and not kept[i])
    return kept


def marked(page: PageTree) -> list[bool]:
    """Which nodes of an example page are marked as main text; a page without markup is."""
    kept, over = [len(page.nodes) == 1], [False]
    for node in page.nodes[1:]:
        over.append(over[node.parent] or "data-drop" in node.attributes)
        kept.append(not over[-1] and (kept[node.parent] or "data-main" in node.attributes))
    return kept


class MainTextModel:
    """Learned from ``examples`` marked pages, made anew from ``seed``."""

    def __init__(self, examples: int = EXAMPLES, seed: int = 1) -> None:
        maker = PageMaker(seed)
        pages = [PageTree(maker.page()) for _ in range(examples)]
        uses = Counter(name for page in pages for node in page.nodes for name in names_of(node))
        self.vocabulary = {name: i for i, name in enumerate(sorted(n for n, k in uses.items() if k >= LEAST_USES))}
        features = np.concatenate([features_of(page, self.vocabulary) for page in pages])
        state, above, over = [], [], []
        for page in pages:
            kept = marked(page)
            state += kept
            above += [i > 0 and kept[node.parent] for i, node in enumerate(page.nodes)]
            gone = [False]
            for i, node in enumerate(page.nodes[1:], 1):
                gone.append(gone[node.parent] or kept[node.parent] and not kept[i])
            over += [i > 0 and gone[node.parent] for i, node in enumerate(page.nodes)]
        state, above, over = np.array(state, float), np.array(above), np.array(over)
        self.enters = BoostedTrees(features[~above & ~over], state[~above & ~over])
        self.leaves = BoostedTrees(features[above], 1 - state[above])

    def extract(self, pages: list[str]) -> list[str]:
        trees = [PageTree(html) for html in pages]
        ends = np.cumsum([len(page.nodes) for page in trees])[:-1]
        features = np.concatenate([features_of(page, self.vocabulary) for page in trees])
        scores = (np.split(model.score(features), ends) for model in (self.enters, self.leaves))
        return [page.text_of(choose([n.parent for n in page.nodes], *own)) for page, *own in zip(trees, *scores)]


def _extract(model: MainTextModel, html_col: str, names: list[str]):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_col, rows=256):
            texts = pa.array(model.extract([html or "" for html in part.column(html_col).to_pylist()]), pa.string())
            yield pa.RecordBatch.from_arrays([texts if n == "main_text" else part.column(n) for n in names], names)

    return extract


def extract_main_text(pages: DataFrame, html_col: str = "html", model: MainTextModel | None = None) -> DataFrame:
    """``pages`` with ``main_text``: the article without menus, adverts, notices, comments and markup.

    White space within a block becomes one space and blocks are joined by an
    empty line, in page order.  A null or empty page has an empty text; a page
    without markup is text throughout; an empty table stays empty.  ``pages`` must
    not have a column ``main_text``.
    """
    out = pages.withColumn("main_text", F.lit("").cast("string"))
    return out.mapInArrow(_extract(model or MainTextModel(), html_col, out.columns), out.schema)
