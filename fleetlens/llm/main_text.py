"""The main text of web pages, by boosted trees over the blocks of their markup.

A page becomes a tree of block elements.  Each block is described by its text
and link density, its tag and attribute words, its depth and its siblings, and
boosted trees give the odds that it belongs to the article.  The blocks of a
page are then decided together: what lies in a dropped block is dropped too,
and among all choices that obey this, the likeliest one is taken.
"""

from __future__ import annotations

import html
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.boosted_trees import BoostedTrees
from fleetlens.llm.page_layouts import MAIN_TOKENS, OTHER_TOKENS, labelled_page
from fleetlens.llm.words import pieces

#: Made-up pages that the trees learn from.
TRAINING_PAGES = 1200
#: Elements whose content is never text of the page.
_SILENT = ["iframe", "noscript", "object", "select", "svg", "template", "textarea", "title"]
#: Elements whose content is code: only their own end tag ends it, whatever it says.
_CODE = ["script", "style"]
#: Elements that stand in a line of text and do not end it.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "meter", "nobr", "output", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr", "img", "picture", "source", "map", "area",
           "math", "annotation", "annotation-xml", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover",
           "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable",
           "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
#: Elements without content or end tag.
_EMPTY = {"base", "br", "col", "embed", "hr", "input", "link", "meta", "param", "track"}
#: Elements that end when one of the same group begins beside them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_LANDMARKS = {"article": 1, "main": 1, "nav": -1, "aside": -1, "footer": -1, "header": -1, "form": -1, "button": -1, "fieldset": -1,
              "dialog": -1, "menu": -1}
_KINDS = {"p": 1, "blockquote": 1, "pre": 1, "h1": 2, "h2": 3, "h3": 3, "h4": 3, "h5": 3, "h6": 3, "ul": 4, "ol": 4, "li": 5, "dl": 4,
          "table": 6, "tr": 6, "td": 6, "th": 6, "tbody": 6, "html": 7, "body": 7}

_NOT_TEXT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_CODE)})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|"
    rf"<({'|'.join(_SILENT)})(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\2\s*>|(?=<body[\s>])|\Z))|</?head(?=[\s/>])[^>]*>|<[!?][^>]*>", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\sstyle\s*=\s*(?:"[^"]*|'[^']*|[^\s>]*)(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I)
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+)""")
_HIDDEN_ALONE = re.compile(r"(?:^|\s)hidden(?=[\s/=]|$)", re.I)
_MAIN, _OTHER = set(MAIN_TOKENS), {t for tokens in OTHER_TOKENS.values() for t in tokens}


@cache
def _attribute_votes(attributes: str) -> tuple[int, int]:
    """How many words of class, id and role speak for the article and for the parts around it."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return sum(w in _MAIN for w in words), sum(w in _OTHER for w in words) + 2 * bool(
        _HIDDEN.search(attributes) or _HIDDEN_ALONE.search(_QUOTED.sub("= ", attributes)))


class Blocks:
    """The block elements of one or more pages, in page order, with columns as plain lists."""

    def __init__(self):
        self.parent, self.page, self.depth, self.kind = [], [], [], []
        self.main, self.other, self.landmark, self.named = [], [], [], []
        self.length, self.linked, self.marks, self.tag = [], [], [], []
        self.at: list[int] = []
        self.texts: list[tuple[int, str]] = []     # block and text, in page order

    def _open(self, parent: int, page: int, tag: str, attributes: str, at: int) -> int:
        main, other = _attribute_votes(attributes) if attributes and len(attributes) < 400 else (
            _attribute_votes.__wrapped__(attributes) if attributes else (0, 0))
        landmark = _LANDMARKS.get(tag, 0) or (self.landmark[parent] if parent >= 0 else 0)
        named = -1 if other else 1 if main else self.named[parent] if parent >= 0 else 0
        for column, value in ((self.parent, parent), (self.page, page), (self.depth, self.depth[parent] + 1 if parent >= 0 else 0),
                              (self.kind, _KINDS.get(tag, 0)), (self.main, main), (self.other, other),
                              (self.landmark, landmark), (self.named, named), (self.length, 0), (self.linked, 0), (self.marks, 0), (self.at, at), (self.tag, tag)):
            column.append(value)
        return len(self.parent) - 1

    def add(self, source: str, page: int, places: bool = False) -> None:
        """Read one page.  ``places`` notes where each block begins (only for sources without silent parts)."""
        pieces_ = _TAG.split(source if places else _NOT_TEXT.sub("", source))
        now = self._open(-1, page, "", "", 0)
        stack, links, at = [("", now)], 0, 0
        texts = self.texts
        for i in range(0, len(pieces_), 4):
            text = pieces_[i]
            if text:
                size = len(text)
                self.length[now] += size
                self.marks[now] += text.count(". ") + text.count(", ")
                if links:
                    self.linked[now] += size
                texts.append((now, text))
            if i + 3 >= len(pieces_):
                break
            end, tag, attributes = pieces_[i + 1], pieces_[i + 2].lower(), pieces_[i + 3]
            if places:
                at += len(text)
            if tag in _INLINE:
                if tag == "a":
                    links = 0 if end else 1
            elif tag in _EMPTY:
                texts.append((now, " "))
            else:
                texts.append((now, " "))
                links = 0
                if end:
                    for k in range(len(stack) - 1, 0, -1):
                        if stack[k][0] == tag:
                            del stack[k:]
                            break
                        if tag == "p":
                            break
                else:
                    if stack[-1][0] == "p" or len(stack) > 1 and stack[-1][0] in _ENDS.get(tag, ()):
                        stack.pop()
                        if tag == "tr" and stack[-1][0] == "tr":
                            stack.pop()
                    stack.append((tag, self._open(stack[-1][1], page, tag, attributes, at)))
                now = stack[-1][1]
                texts.append((now, " "))
            if places:
                at += len(end) + len(tag) + len(attributes) + 2

    def levels(self) -> list[np.ndarray]:
        """The blocks of each depth, outermost first."""
        depth = np.array(self.depth)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def features(self) -> np.ndarray:
        parent = np.array(self.parent)
        up = np.maximum(parent, 0)
        own = np.array([self.length, self.linked, self.marks, np.ones(len(parent))], np.float64)
        whole = own.copy()
        for level in reversed(self.levels()[1:]):
            for k in range(4):
                np.add.at(whole[k], parent[level], whole[k, level])
        length, linked, marks, blocks = whole
        siblings = np.bincount(up, minlength=len(parent))[up]
        before = np.zeros(len(parent))
        order = np.argsort(parent, kind="stable")
        before[order] = np.arange(len(parent)) - np.searchsorted(parent[order], parent[order])
        near = np.zeros(len(parent))                 # text of the block before, if it has the same parent
        near[order[1:]] = np.where(parent[order[1:]] == parent[order[:-1]], length[order[:-1]], 0)
        return np.column_stack([
            np.log1p(length), np.log1p(own[0]), linked / np.maximum(length, 1), marks / np.maximum(length, 1) * 100,
            length / blocks, np.log(blocks), np.array(self.depth), siblings, before / np.maximum(siblings, 1),
            length / np.maximum(length[up], 1), np.log1p(near), linked[up] / np.maximum(length[up], 1), np.array(self.kind),
            np.array(self.kind)[up], np.array(self.main), np.array(self.other), np.array(self.landmark), np.array(self.landmark)[up],
            np.array(self.named), np.array(self.named)[up], np.array([_LANDMARKS.get(t, 0) for t in self.tag])])


def decide(blocks: Blocks, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of blocks in which no kept block lies in a dropped one."""
    parent, levels = np.array(blocks.parent), blocks.levels()
    keep, drop = odds.copy(), -odds
    for level in reversed(levels[1:]):
        np.add.at(keep, parent[level], np.maximum(keep[level], drop[level]))
        np.add.at(drop, parent[level], drop[level])
    kept = keep > drop
    kept[levels[0]] = True          # the page itself; its blocks decide what is left of it
    for level in levels[1:]:
        kept[level] &= kept[parent[level]]
    return kept


def fit(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Learn from made-up pages which blocks hold an article."""
    blocks, wanted = Blocks(), []
    for seed in range(pages):
        page, (first, last), inside = labelled_page(seed)
        page = page.replace("<title>t</title>", "")
        shift = len("<title>t</title>")
        begin = len(blocks.at)
        blocks.add(page, seed, places=True)
        at = np.array(blocks.at[begin:]) + shift
        own = (at >= first) & (at < last)
        for low, high in inside:
            own &= ~((at >= low) & (at < high))
        wanted.append(own)
    wanted = np.concatenate(wanted)
    parent = np.array(blocks.parent)
    for level in reversed(blocks.levels()[1:]):       # what holds a part of the article has to stay
        wanted[parent[level[wanted[level]]]] = True
    return BoostedTrees(blocks.features(), wanted.astype(float))


def extract(pages: DataFrame, trees: BoostedTrees, column: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article in ``column``, blocks in page order, white space as single spaces.

    Character references are decoded.  A page that is null, empty or without an
    article has an empty text.  A column named ``text`` is replaced.
    """
    if column != "text":
        pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in pieces(batches, column):
            blocks = Blocks()
            for i, source in enumerate(batch.column(column).to_pylist()):
                blocks.add(source or "", i)
            kept = decide(blocks, shared.value.log_odds(blocks.features())).tolist()
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            for block, text in blocks.texts:
                if kept[block]:
                    found[blocks.page[block]].append(text)
            texts = [" ".join(html.unescape("".join(x)).split()) for x in found]
            columns = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})

    schema = T.StructType([f for f in pages.schema if f.name != "text"] + [T.StructField("text", T.StringType())])
    return pages.mapInArrow(run, schema)
