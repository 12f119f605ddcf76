"""Main text of web pages, by boosted trees over the nodes of the document tree.

Every block element is rated by its tag, attribute names, depth, text and link
density, and its place among its siblings. The ratings are then decoded over the
whole tree: an element can only be main text if all that it stands in is.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.boosting import BoostedTrees, fit_boosted_trees
from forkcast.llm.columns import add_fields, text_function
from forkcast.llm.layouts import CONTENT, OTHERS, labelled_page

# Elements that never hold text of the page.
_SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "button", "select", "textarea", "object"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that an opening tag of the same group ends.
_SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead"}
_TAGS = [{"article", "main"}, {"nav"}, {"header"}, {"footer"}, {"aside"}, {"form"}, {"div", "section"}, {"p"},
         {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"}, {"body", "html"}]
_NAMES = [{part for name in names for part in name.split("-") if part} - {"site", "body", "list", "slot"}
          for _, names in [CONTENT, *OTHERS.values()]]
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*$")


class _Tree(HTMLParser):
    """Block elements with their parents, and runs of text with the block each
    stands in. Inline markup is looked through."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.names, self.marks = ["html"], [-1], [set()], [None]
        self.runs: list[tuple[int, list[str]]] = []
        self.letters, self.linked = [0], [0]
        self.open, self.silent, self.links, self.fresh = [0], [], 0, True
        self.feed(_CUT_TAG.sub("", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            elif tag == "body" and self.silent[0] == "head":
                self.silent = []
            if self.silent:
                return
        if tag in _SILENT:
            self.silent.append(tag)
            return
        if tag in _INLINE or tag in _VOID:
            self.links += tag == "a"
            if tag in ("br", "hr", "img"):
                self.handle_data(" ")
            return
        if tag == "html":
            return
        self.fresh = True
        if self.tag[self.open[-1]] == "p":
            self.open.pop()
        for group in _SIBLINGS:
            if tag in group:
                for i in range(len(self.open) - 1, 0, -1):
                    if self.tag[self.open[i]] in group:
                        del self.open[i:]
                        break
                    if self.tag[self.open[i]] in _HOLDERS:
                        break
        values = dict(attrs)
        named = " ".join(str(values.get(x) or "") for x in ("class", "id", "role")).lower()
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.names.append(set(re.findall(r"[a-z]+", named)) if named.strip() else set())
        self.marks.append(values.get("data-main"))
        self.letters.append(0)
        self.linked.append(0)
        self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag in _INLINE or tag in _VOID:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.fresh = True
        for i in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[i]] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        at = self.open[-1]
        if self.fresh:
            self.runs.append((at, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        self.letters[at] += len(data)
        if self.links:
            self.linked[at] += len(data)

    def features(self) -> np.ndarray:
        """A row per element; see the module's description."""
        n = len(self.tag)
        parent = self.parent
        letters, linked, size, depth = self.letters[:], self.linked[:], [1] * n, [0] * n
        children = [0] * n
        for i in range(n - 1, 0, -1):
            p = parent[i]
            letters[p] += letters[i]
            linked[p] += linked[i]
            size[p] += size[i]
            children[p] += 1
        place, done, before, inside = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            p = parent[i]
            depth[i] = depth[p] + 1
            place[i] = done[p]
            done[p] += 1
            inside[i] = inside[p] or self.tag[i] in _TAGS[0]
        total = 0
        for i in range(n):
            before[i] = total
            total += self.letters[i]
        letters_, linked_ = np.array(letters, float), np.array(linked, float)
        up = np.maximum(np.array(parent), 0)
        columns = [np.array([t in group for t in self.tag], float) for group in _TAGS]
        columns += [np.array([len(x & group) if x else 0 for x in self.names], float) for group in _NAMES]
        columns += [np.log1p(letters_), linked_ / np.maximum(letters_, 1), letters_ / np.array(size), np.array(depth),
                    np.array(children), np.array(children)[up], np.array(place), letters_ / np.maximum(letters_[up], 1),
                    letters_ / max(total, 1), np.array(before) / max(total, 1), np.array(inside),
                    (linked_ / np.maximum(letters_, 1))[up]]
        return np.stack(columns, 1).astype(float)

    def decode(self, margin: np.ndarray) -> list[bool]:
        """The likeliest choice in which no element is kept inside a dropped one."""
        keep = (-np.logaddexp(0, -margin)).tolist()
        drop = (-np.logaddexp(0, margin)).tolist()
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        kept = [True] * len(keep)
        for i in range(1, len(keep)):
            kept[i] = kept[self.parent[i]] and keep[i] > drop[i]
        return kept

    def text(self, kept: list[bool]) -> str:
        blocks = (" ".join("".join(parts).split()) for at, parts in self.runs if kept[at])
        return "\n".join(b for b in blocks if b)


@lru_cache(maxsize=2)
def fit_layout_model(pages: int = 600, seed: int = 0) -> BoostedTrees:
    """Fit the trees to ``pages`` made layouts."""
    rows, labels = [], []
    for i in range(pages):
        tree = _Tree(labelled_page(seed + i))
        mark = [1] * len(tree.tag)
        for j in range(1, len(mark)):
            own = tree.marks[j]
            mark[j] = int(own) if own is not None else mark[tree.parent[j]]
        rows.append(tree.features())
        labels += mark
    return fit_boosted_trees(np.concatenate(rows), np.array(labels, float))


def page_texts(model: BoostedTrees, pages: list[str]) -> list[str]:
    """Main text of each page, read whole."""
    out = []
    for begin in range(0, len(pages), 200):
        trees = [_Tree(p) for p in pages[begin:begin + 200]]
        margin = model.margin(np.concatenate([t.features() for t in trees]))
        bounds = np.cumsum([0] + [len(t.tag) for t in trees])
        out += [t.text(t.decode(margin[a:b])) for t, a, b in zip(trees, bounds[:-1], bounds[1:], strict=True)]
    return out


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None, html: str = "html") -> DataFrame:
    """Adds text, the main text of each page, and n_chars, its length.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by a line feed. A null or empty page, or one that is
    all menus and the like, has the empty text. Existing columns of these names
    are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_layout_model())
    extract = text_function(lambda texts: [page_texts(shared.value, texts)], [("text", "string", pa.string())])
    out = add_fields(pages.drop("n_chars"), extract(F.col(html)), ["text"])
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page: page_id, url, text and n_chars."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
