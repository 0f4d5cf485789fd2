"""The main text of web pages by boosted trees over DOM nodes.

The trees estimate for every node whether its subtree holds no main text.
Decoding then picks the most likely consistent set: whatever lies inside a
dropped node is dropped, and a kept node has kept ancestors only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.boosting import BoostedTrees, fit_boosted_trees
from ledgerspark.llm.layouts import MAIN, PARTS, labelled_page

#: Layouts that the trees are fitted on.
FIT_PAGES = 700
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button canvas audio video annotation annotation-xml".split())
#: Elements of formulas: their text belongs to the element around the formula.
FORMULA = frozenset(
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced maction "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mlabeledtr mtd maligngroup malignmark mglyph".split()
)
#: Elements that only mark up words of a sentence: their text, too, belongs to the element around them.
MARKUP = frozenset("abbr acronym b bdi bdo cite code data dfn em i kbd mark output q rb rp rt rtc ruby s samp strong sub sup tt u var".split())
#: Elements that stand on lines of their own. All others, unknown ones too, run on within their line.
BLOCKS = frozenset(
    "html body address article aside blockquote center details dialog dir div dl dt dd fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li listing main menu nav ol optgroup option p plaintext pre search section summary "
    "ul table caption colgroup thead tbody tfoot tr td th xmp".split()
)
#: Open elements that a start tag ends, and the elements that shelter them.
ENDED_BY = {
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul figure".split(), ("p",)),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
SHELTER = frozenset("table ul ol dl td th article section div aside main body nav header footer form blockquote".split())
TAGS = ("article main", "nav menu", "aside", "header", "footer", "form label input", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th tbody", "a", "div section")
_TAG_KIND = {tag: k + 1 for k, tags in enumerate(TAGS) for tag in tags.split()}
_NAME_KIND = {name: k for k, (names, _) in enumerate(PARTS.values()) for name in names.split()}
_NAME = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in document order, with their text in blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [-1], [frozenset()]
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.block, self.hidden = [0], 0, 0
        self.depths: dict[str, list[int]] = {}
        self.shelters = [0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in FORMULA or tag in MARKUP:
            return
        if tag in VOID:
            if tag == "hr":
                self.block += 1
            elif tag == "br":
                self.texts.append((self.open[-1], self.block, " "))
            return
        ended = max((self._depth(t) for t in ENDED_BY.get(tag, ())), default=0)
        if ended and ended >= self.shelters[-1]:
            self._end(ended)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.depths.setdefault(tag, []).append(len(self.open))
        if tag in SHELTER:
            self.shelters.append(len(self.open))
        self.open.append(len(self.tags))
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.names.append(frozenset(_NAME_KIND[n] for n in _NAME.findall(named) if n in _NAME_KIND) if named else frozenset())
        self.block += tag in BLOCKS and not self.hidden
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _depth(self, tag: str) -> int:
        """How deep the innermost open element with this tag lies; 0 if none is open."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0

    def _end(self, depth: int) -> None:
        for node in reversed(self.open[depth:]):
            tag = self.tags[node]
            self.depths[tag].pop()
            if tag in SHELTER:
                self.shelters.pop()
            self.hidden -= tag in HIDDEN
            self.block += tag in BLOCKS and not self.hidden
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(tag)
        if depth and (depth > self.shelters[-1] or (tag in BLOCKS and tag != "p")):
            self._end(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1], self.block, data))

    def text(self, kept: np.ndarray) -> str:
        """The text of kept elements, a line for each block."""
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    def features(self) -> np.ndarray:
        """A row for each element: its tag and names, those around it, its place and what its subtree holds."""
        size = len(self.tags)
        parents = np.array(self.parents)
        chars, linked, stops, elements, blocks = np.zeros((5, size))
        in_link = np.zeros(size, bool)
        depth, index, siblings = np.zeros((3, size))
        kinds = np.array([_TAG_KIND.get(t, 0) for t in self.tags])
        own = np.zeros((size, len(PARTS)))
        around = np.zeros((size, len(PARTS)))
        tags_around = np.zeros((size, len(TAGS) + 1))
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
            stops[node] += text.count(".") + text.count(",")
        for node in range(1, size):
            parent = parents[node]
            depth[node], index[node] = depth[parent] + 1, siblings[parent]
            siblings[parent] += 1
            in_link[node] = in_link[parent] or self.tags[node] == "a"
            for name in self.names[node]:
                own[node, name] = 1
            around[node] = np.maximum(around[parent], own[parent])
            tags_around[node] = tags_around[parent]
            tags_around[node, kinds[parent]] = 1
        linked[in_link] = chars[in_link]
        elements += 1
        blocks += kinds == 7
        for node in range(size - 1, 0, -1):
            for total in (chars, linked, stops, elements, blocks):
                total[parents[node]] += total[node]
        total = max(chars[0], 1)
        before = np.maximum(parents, 0)
        shape = (
            kinds, np.log1p(chars), linked / np.maximum(chars, 1), stops / np.maximum(chars, 1), chars / elements, chars / total, np.log1p(elements), np.log1p(blocks),
            depth, index, siblings[before], siblings, chars / np.maximum(chars[before], 1), np.arange(size) / size,
        )
        return np.column_stack((*shape, own, around, tags_around[:, 1:6]))


def consistent_choice(parents: list[int], dropped: np.ndarray) -> np.ndarray:
    """Which elements stay, from the log odds that each one's subtree holds nothing: the most likely choice.

    A dropped element drops all inside it. The sums for "all dropped" and
    "kept, each child as suits it" run up the tree, the choice down.
    """
    gone = -np.logaddexp(0, -dropped)
    kept = -np.logaddexp(0, dropped)
    for node in range(len(parents) - 1, 0, -1):
        kept[parents[node]] += max(kept[node], gone[node])
        gone[parents[node]] += gone[node]
    stays = kept >= gone
    for node in range(1, len(parents)):
        stays[node] &= stays[parents[node]]
    return stays


@cache
def learn_main_text(pages: int = FIT_PAGES) -> BoostedTrees:
    """Trees fitted on elements of labelled layouts."""
    rows, labels = [], []
    for seed in range(pages):
        page = Page(labelled_page(seed))
        main = np.zeros(len(page.tags))
        for node, _, text in page.texts:
            main[node] += text.count(MAIN)
        for node in range(len(main) - 1, 0, -1):
            main[page.parents[node]] += main[node]
        rows.append(page.features())
        labels.append(main == 0)
    return fit_boosted_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """The main text of each page."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    odds = trees.log_odds(np.concatenate([p.features() for p in parsed]))
    ends = np.cumsum([len(p.tags) for p in parsed])[:-1]
    return [p.text(consistent_choice(p.parents, own)) for p, own in zip(parsed, np.split(odds, ends), strict=True)]


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """The pages with their main text in column ``name`` instead of ``html``.

    White space inside a block becomes one space, blocks are joined by line
    breaks. NULL, empty and text-free pages give an empty text. All rows stay,
    repeated ones too; an empty table gives an empty result. A column that is already
    called ``name`` is replaced.
    """
    trees = learn_main_text()
    others = [c for c in pages.columns if c not in (html, name)]
    rows = pages.select(*others, F.col(html).alias("__html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield pa.record_batch([*part.columns[:-1], pa.array(main_texts(part.column(len(others)).to_pylist(), trees), pa.string())], names)

    schema = rows.drop("__html").schema.add(name, "string")
    names = schema.names
    return rows.mapInArrow(extracted, schema)
