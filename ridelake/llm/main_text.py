"""Main text of web pages: a tree-shaped graphical model over the page's blocks.

Every block element is a node that is either content or not. Its tag, names and
text say something about that, and so does its parent's state. Sum-product
messages, first from the leaves up and then from the root down, give each
node's probability of being content. The weights are trained on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.llm.labelled_pages import MAIN_MARK, SIDE_MARK, labelled_pages
from ridelake.llm.tables import read_corpus

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul option select textarea""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never shown as text.
HIDDEN = frozenset("script style head title template noscript svg iframe object".split())
# An element of the second kind ends an open one of the first.
ENDS_PARAGRAPH = BLOCKS - {"button", "option", "select", "textarea"}
ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
          "th": {"tr", "table"}, "option": {"select"}}

_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")
# Each group of tags or of words in class, id and role is one feature.
TAG_GROUPS = ({"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"},
              {"form", "fieldset", "button", "select", "option", "textarea", "search", "dialog"},
              {"p", "blockquote", "pre", "figcaption"}, {"h1", "h2", "h3", "h4", "h5", "h6"},
              {"li", "ul", "ol", "dl", "dt", "dd"}, {"table", "tr", "td", "th", "tbody", "thead"})
NAME_GROUPS = ({"article", "content", "entry", "main", "body", "story", "text", "post"},
               {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "topbar", "navbar"},
               {"footer", "copyright", "legal", "imprint", "colophon"},
               {"header", "masthead", "banner", "logo", "branding"},
               {"sidebar", "aside", "related", "widget", "recommended", "complementary", "rail"},
               {"cookie", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr", "message"},
               {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "adsense"},
               {"comment", "comments", "reply", "replies", "respond", "disqus", "discussion"},
               {"share", "social", "login", "search", "form", "signup", "toolbar"})
N_FEATURES = len(TAG_GROUPS) + len(NAME_GROUPS) + 8
# The first tag groups and all name groups set a part of the page apart from what surrounds it.
SETS_APART = np.r_[8:14, 8 + len(TAG_GROUPS):N_FEATURES]


class PageTree(HTMLParser):
    """The page's block elements as a tree, with the text that lies in each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.main = [-1], ["html"], [frozenset()], [False]
        self.words, self.link_words, self.stops = [0], [0], [0]
        self.stack: list[tuple[str, int]] = [("html", 0)]
        # Open elements by name: a tag that would end one is looked up here first.
        self.open: Counter[str] = Counter()
        self.links = self.hidden = 0
        self.texts: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._add(" ")
        if tag in VOID:
            self.fresh |= tag == "hr"
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, {"td", "th", "button", "li", "table"} | BLOCKS - {"p"})
        if tag in ENDS_SAME:
            self._end(ENDS_SAME[tag], SCOPES[tag])
        node = self.stack[-1][1]
        if tag in BLOCKS and tag not in ("html", "body"):
            found = dict(attrs)
            names = " ".join(filter(None, (found.get("class"), found.get("id"), found.get("role")))).lower()
            self.parent.append(node)
            node = len(self.tag)
            self.tag.append(tag)
            self.names.append(frozenset(_NAME.findall(names)))
            self.main.append(SIDE_MARK not in found and (MAIN_MARK in found or self.main[self.parent[-1]]))
            self.words.append(0)
            self.link_words.append(0)
            self.stops.append(0)
            self.fresh = True
        self.stack.append((tag, node))
        self.open[tag] += 1
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        # A closing slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def _end(self, tags, scopes):
        """Close the nearest open element of ``tags``, unless one of ``scopes`` lies in between."""
        if not any(self.open[tag] for tag in tags):
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in tags:
                self._cut(at)
                return
            if self.stack[at][0] in scopes:
                return

    def _cut(self, at):
        for tag, _ in self.stack[at:]:
            self.open[tag] -= 1
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
            self.fresh |= tag in BLOCKS
        del self.stack[at:]

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] == tag:
                self._cut(at)
                return
            # An inline end tag does not close the blocks around it.
            if tag not in BLOCKS and self.stack[at][0] in BLOCKS:
                return

    def handle_data(self, data):
        if not self.hidden:
            self._add(data)

    def _add(self, data):
        node = self.stack[-1][1]
        if self.fresh or not self.texts or self.texts[-1][0] != node:
            self.texts.append((node, []))
            self.fresh = False
        self.texts[-1][1].append(data)
        words = len(data.split())
        self.words[node] += words
        self.stops[node] += data.count(". ") + data.count(", ") + data.rstrip().endswith((".", "!", "?"))
        if self.links:
            self.link_words[node] += words

    def features(self) -> np.ndarray:
        size = len(self.tag)
        words, links, stops = (np.array(x, dtype=float) for x in (self.words, self.link_words, self.stops))
        for node in range(size - 1, 0, -1):
            up = self.parent[node]
            words[up] += words[node]
            links[up] += links[node]
            stops[up] += stops[node]
        x = np.zeros((size, N_FEATURES))
        x[:, 0] = 1
        x[:, 1] = np.minimum(np.log1p(words), 6) / 6
        x[:, 2] = links / np.maximum(words, 1)
        x[:, 3] = np.minimum(stops / np.maximum(words, 1) * 5, 1)
        x[:, 4] = words == 0
        x[:, 5] = words > 25
        x[:, 6] = np.array(self.parent) == 0
        x[0, 7] = 1
        for node, (tag, names) in enumerate(zip(self.tag, self.names)):
            for k, group in enumerate(TAG_GROUPS):
                x[node, 8 + k] = tag in group
            for k, group in enumerate(NAME_GROUPS):
                x[node, 8 + len(TAG_GROUPS) + k] = not names.isdisjoint(group)
        return x


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class TreeModel:
    """Node weights, and log potentials ``pair[kind][parent state][own state]``.

    The kind is 1 for an element that its tag or names set apart, 0 for a plain one.
    """

    def __init__(self):
        self.node, self.pair = np.zeros(N_FEATURES), np.zeros((2, 2, 2))

    def marginals(self, tree: PageTree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every node's probability of being content, and the expected number of each parent-child pair of states."""
        parent, size = tree.parent, len(tree.parent)
        kinds = x[:, SETS_APART].any(axis=1).astype(int).tolist()
        pair = self.pair.tolist()
        own = [[0.0, s] for s in (x @ self.node).tolist()]
        message = [(0.0, 0.0)] * size
        for node in range(size - 1, 0, -1):
            no, yes = own[node]
            (p00, p01), (p10, p11) = pair[kinds[node]]
            message[node] = _log_add(p00 + no, p01 + yes), _log_add(p10 + no, p11 + yes)
            up = own[parent[node]]
            up[0] += message[node][0]
            up[1] += message[node][1]
        belief, pairs = np.zeros(size), np.zeros((2, 2, 2))
        belief[0] = 1 / (1 + math.exp(min(own[0][0] - own[0][1], 700)))
        outside = [(0.0, 0.0)] * size
        for node in range(1, size):
            up = parent[node]
            (p00, p01), (p10, p11) = pair[kinds[node]]
            # What the parent knows from everywhere but this node.
            no = own[up][0] - message[node][0] + outside[up][0]
            yes = own[up][1] - message[node][1] + outside[up][1]
            down = _log_add(no + p00, yes + p10), _log_add(no + p01, yes + p11)
            outside[node] = down
            joint = np.array([[no + p00 + own[node][0], no + p01 + own[node][1]],
                              [yes + p10 + own[node][0], yes + p11 + own[node][1]]])
            joint = np.exp(joint - joint.max())
            joint /= joint.sum()
            pairs[kinds[node]] += joint
            belief[node] = joint[0, 1] + joint[1, 1]
        return belief, pairs

    def fit(self, pages: list[str], rounds: int = 150, rate: float = 1.0, decay: float = 0.002) -> TreeModel:
        """Maximum likelihood: move expected features and state pairs towards those of the labelled trees.

        A node is content if the nearest mark, on it or an element around it, says so.
        """
        known = []
        for html in pages:
            tree = PageTree(html)
            state = np.array(tree.main, dtype=int)
            x, seen = tree.features(), np.zeros((2, 2, 2))
            kinds = x[1:, SETS_APART].any(axis=1).astype(int)
            np.add.at(seen, (kinds, state[np.array(tree.parent[1:], dtype=int)], state[1:]), 1)
            known.append((tree, x, state, seen))
        total = sum(len(state) for _, _, state, _ in known)
        node_size, pair_size = np.full(N_FEATURES, 1e-6), np.full((2, 2, 2), 1e-6)
        for _ in range(rounds):
            node_step, pair_step = -decay * self.node, -decay * self.pair
            for tree, x, state, seen in known:
                belief, pairs = self.marginals(tree, x)
                node_step += x.T @ (state - belief) / total
                pair_step += (seen - pairs) / total
            node_size += node_step ** 2
            pair_size += pair_step ** 2
            self.node += rate * node_step / np.sqrt(node_size)
            self.pair += rate * pair_step / np.sqrt(pair_size)
        return self

    def extract(self, html: str | None) -> str:
        """The text of all content blocks in page order, one line each; empty if there is none."""
        if not html:
            return ""
        tree = PageTree(html)
        belief, _ = self.marginals(tree, tree.features())
        blocks = (_SPACE.sub(" ", "".join(parts)).strip() for node, parts in tree.texts if belief[node] >= 0.5)
        return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, model: TreeModel, keep: list[str]) -> DataFrame:
    """Add ``text``, the page's main text, to the columns ``keep``.

    A null or empty page has an empty text, and so has a page without content.
    Repeated rows are read alike.
    """
    kept = [c for c in keep if c != "text"]
    source = pages.select(*kept, F.col("html").cast("string").alias("__html"))

    def run(batches):
        for frame in batches:
            found = pd.Series([model.extract(h) for h in frame.pop("__html")], index=frame.index, dtype=object)
            yield frame.assign(text=found)

    return source.mapInPandas(run, StructType([source.schema[c] for c in kept] + [StructField("text", StringType())]))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    model = TreeModel().fit(labelled_pages())
    found = extract_main_text(read_corpus(spark, data_dir, "pages"), model, ["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
