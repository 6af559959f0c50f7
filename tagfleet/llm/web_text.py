"""Main text of web pages by a graphical model over the page's tree of blocks.

Every block element is a node that either is main text or is not. Its own evidence comes
from its tag, its class names, its length and its links; potentials between parent and
child say how often the two agree. Messages passed from the leaves to the root and back
give each node's marginal probability. All weights are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagfleet.llm.labelled_pages import PAGES
from tagfleet.llm.words import put_column, small_batches

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
# A comment or declaration that nothing ends hides the rest of the page.
_UNFINISHED = re.compile("<[!?]")
_ATTRIBUTE = re.compile(r"""(class|id|role|data-main|data-other)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_HIDDEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "select", "textarea", "button"}
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
_CLOSABLE = re.compile(rf"<(/?)({'|'.join(sorted(_HIDDEN - _RAW))})(?=[\s/>])", re.I)
_BLOCKS = set(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption nav header footer aside form fieldset address details summary hr center".split()
)
# An open element of the first kind ends where one of the second kind begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": _BLOCKS}

_TAG_GROUPS = {
    "article": 1, "main": 1, "nav": 2, "footer": 3, "header": 4, "aside": 5, "form": 6, "fieldset": 6, "p": 7, "pre": 7, "blockquote": 7,
    "h1": 8, "h2": 8, "h3": 8, "h4": 8, "ul": 9, "ol": 9, "li": 9, "div": 10, "section": 10, "td": 11, "table": 11, "tr": 11,
    "figure": 10, "figcaption": 7, "caption": 7, "dl": 9, "dt": 9, "dd": 9,
}
_NAME_GROUPS = [
    {"article", "content", "post", "entry", "story", "text", "main", "body"},
    {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "footer", "copyright", "top", "logo", "contentinfo", "banner", "toolbar"},
    {"ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "newsletter", "subscribe", "share", "social"},
    {"sidebar", "widget", "related", "recommended", "complementary", "aside", "popular", "tags"},
    {"comment", "comments", "reply", "replies", "respond", "disqus", "discussion"},
    {"cookie", "cookies", "notice", "consent", "popup", "modal", "gdpr", "alert", "login", "search", "form"},
]
FEATURES = 12 + len(_NAME_GROUPS) + 2


@dataclass
class Block:
    """A block element: its parent's place in the list of blocks, its text and its evidence."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    label: int | None = None
    linked: int = 0
    length: int = 0
    runs: list[int] = field(default_factory=list)


def _closed(html: str) -> set[int]:
    """Where hidden elements begin that have an end tag of their own."""
    begun, closed = {}, set()
    for tag in _CLOSABLE.finditer(html):
        same = begun.setdefault(tag[2].lower(), [])
        if not tag[1]:
            same.append(tag.start())
        elif same:
            closed.add(same.pop())
    return closed


def parse(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks in page order, parents first, and the text runs with the block each is in.

    Text right inside the head belongs to the body, which begins there. A hidden element
    without an end tag ends with the block that it is in.
    """
    blocks = [Block(-1, "html")]
    open_blocks, runs, text = [0], [], []
    hidden, links, at = "", 0, 0
    inside: list[str] = []  # blocks open inside the hidden element
    closed, has_end = None, False

    def flush() -> None:
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                runs.append((open_blocks[-1], line))
            text.clear()

    def add(piece: str) -> None:
        if piece and not hidden:
            text.append(piece)
            block = blocks[open_blocks[-1]]
            block.length += len(piece)
            block.linked += len(piece) * (links > 0)

    last = html.rfind(">") + 1  # no tag ends later, so none is looked for
    while at < len(html):
        found = _TAG.search(html, at, last) if at < last else None
        if not found:
            unfinished = _UNFINISHED.search(html, at)
            add(html[at : unfinished.start()] if unfinished else html[at:])
            break
        add(html[at : found.start()])
        at = found.end()
        if html.startswith("<!--", found.start()) and not html.endswith("-->", found.start() + 4, at):
            break  # a comment without end
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if hidden:
            if closing and tag in inside:
                while inside.pop() != tag:
                    pass
                continue
            if closing and tag == hidden:
                hidden = ""
                continue
            if tag in ("head", "body", "html"):
                ends = not has_end
            elif closing:
                ends = any(blocks[b].tag == tag for b in open_blocks[1:])
            else:
                ends = not has_end and (tag == hidden or not inside and tag in _ENDED_BY.get(blocks[open_blocks[-1]].tag, ()))
            if not ends:
                if tag in _RAW and not closing:
                    end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                elif not closing and (tag in _BLOCKS and tag != "hr" or tag == hidden) and not found[3].endswith("/"):
                    inside.append(tag)
                continue
            hidden = ""
        if tag in _HIDDEN:
            if not closing and not found[3].endswith("/"):
                if tag in _RAW:
                    end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                else:
                    closed = _closed(html) if closed is None else closed
                    hidden, has_end = tag, found.start() in closed
                    inside.clear()
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            flush()
            if closing:
                for depth in range(len(open_blocks) - 1, 0, -1):
                    if blocks[open_blocks[depth]].tag == tag:
                        del open_blocks[depth:]
                        break
                continue
            links = 0
            while len(open_blocks) > 1 and tag in _ENDED_BY.get(blocks[open_blocks[-1]].tag, ()):
                open_blocks.pop()
            if tag in ("hr", "html", "body"):
                continue
            names, label = set(), None
            for name, value in _ATTRIBUTE.findall(found[3]) if found[3] else ():
                if name in ("data-main", "data-other"):
                    label = int(name == "data-main")
                else:
                    names.update(re.findall(r"[a-z]+", value.lower()))
            blocks.append(Block(open_blocks[-1], tag, frozenset(names), label))
            open_blocks.append(len(blocks) - 1)
    flush()
    return blocks, runs


@cache
def _features_of(tag: str, names: frozenset[str], long: bool, linked: bool) -> tuple[int, ...]:
    on = [_TAG_GROUPS.get(tag, 0)]
    on += [12 + i for i, group in enumerate(_NAME_GROUPS) if names & group]
    base = 12 + len(_NAME_GROUPS)
    return tuple(on + [base] * long + [base + 1] * linked)


def features(block: Block) -> tuple[int, ...]:
    """Numbers of the features that a block has."""
    return _features_of(block.tag, block.names, block.length >= 120, 2 * block.linked > block.length)


@dataclass(frozen=True)
class PageModel:
    """Weights of the features, and of parent and child both being main text or both not."""

    weights: tuple[float, ...]
    both: float
    neither: float

    def marginals(self, blocks: list[Block]) -> tuple[list[float], list[float], list[float]]:
        """Probability of main text per block, and of block and parent agreeing on yes and no."""
        n = len(blocks)
        both, neither = math.exp(self.both), math.exp(self.neither)
        odds = [sum(self.weights[f] for f in features(b)) for b in blocks]
        up = [0.0] * n
        message = lambda x: math.log((1 + both * x) / (neither + x))
        limit = lambda x: math.exp(max(-30.0, min(30.0, x)))
        inner = [i for i in range(1, n) if blocks[i].parent]  # the page itself is no node
        for i in reversed(inner):  # from the leaves
            up[i] = message(limit(odds[i]))
            odds[blocks[i].parent] += up[i]
        yes, no = [0.0] * n, [0.0] * n
        total = odds[:]
        for i in inner:  # and back from the outermost blocks
            rest, own = limit(total[blocks[i].parent] - up[i]), limit(odds[i])
            total[i] = odds[i] + message(rest)
            scale = neither + rest + own + both * rest * own
            yes[i], no[i] = both * rest * own / scale, neither / scale
        return [1 / (1 + 1 / limit(x)) for x in total], yes, no


def fit_page_model(pages: list[str], steps: int = 400, rate: float = 0.1, decay: float = 0.003) -> PageModel:
    """Raise the likelihood of the labels of all blocks of ``pages`` by gradient steps."""
    parsed = [parse(page)[0] for page in pages]
    for blocks in parsed:
        for b in blocks:
            if b.label is None:
                b.label = blocks[b.parent].label if b.parent >= 0 else 0
    params = np.zeros(FEATURES + 2)
    speed = np.full(FEATURES + 2, 1e-6)
    for _ in range(steps):
        model = PageModel(tuple(params[:-2]), *params[-2:])
        slope = -decay * params
        for blocks in parsed:
            chance, yes, no = model.marginals(blocks)
            for i, b in enumerate(blocks[1:], 1):
                for f in features(b):
                    slope[f] += b.label - chance[i]
                if b.parent:
                    above = blocks[b.parent].label
                    slope[-2] += b.label * above - yes[i]
                    slope[-1] += (1 - b.label) * (1 - above) - no[i]
        speed += slope * slope
        params += rate * 5 * slope / np.sqrt(speed)
    return PageModel(tuple(params[:-2].tolist()), *params[-2:].tolist())


def main_text(html: str, model: PageModel) -> str:
    """Blocks whose marginal is at least one half, in page order, one per line.

    A page without block elements is all main text.
    """
    blocks, runs = parse(html)
    if len(blocks) == 1:
        return "\n".join(line for _, line in runs)
    chance = model.marginals(blocks)[0]
    return "\n".join(line for block, line in runs if chance[block] >= 0.5)


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text", labelled: list[str] = PAGES) -> DataFrame:
    """``pages`` with the main text of each; a null or empty page has an empty text.

    An existing column named ``out`` is replaced.
    """
    model = fit_page_model(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_col):
            texts = [main_text(html, model) if html else "" for html in batch.column(html_col).to_pylist()]
            yield put_column(batch, {out: pa.array(texts, pa.string())})

    kept = [f for f in pages.schema.fields if f.name != out]
    return pages.mapInArrow(run, T.StructType(kept + [T.StructField(out, T.StringType())]))
