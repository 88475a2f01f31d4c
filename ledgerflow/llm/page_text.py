"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.session import read_table

#: Elements whose content is never shown as text of the page.
UNSEEN = "script style template noscript iframe object svg math canvas title textarea select datalist"
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form button dialog menu fieldset".split())
#: Elements that hold the article where a page marks it.
MAIN = frozenset("article main".split())
#: Elements that run on within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, which never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Classes, ids and roles that mark menus, notices, adverts, sidebars and reader comments.
SIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|primary|secondary|left|right)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|box|links|list|menu))?"
    r"|(?:comments?|sidebar)[_-][\w-]+"
)
#: How names begin that mark such blocks too, if they hold little text of their own: 'related-work' may be a chapter.
SIDE_STARTS = re.compile(r"(?:ads?|advert\w*|consent|cookies?|disqus|newsletter|popup|promo|related|share|sharing|social|sponsor\w*|subscribe)[_-]")
#: The most characters outside links that such a block holds.
SHORT_BLOCK = 500

_SKIP = re.compile(rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<({UNSEEN.replace(' ', '|')})(?![\w:-])(?:[^>]*+(?<=/)>|[^>]*+>.*?(?:</\1\s*+>|\Z))", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*+>|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>""")
_WORD = re.compile(r"\w")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)


class Element(NamedTuple):
    """An element that ends lines: the one around it, its tag, and whether its names put it beside the article, always or if it is short."""

    parent: int
    name: str
    side: bool
    side_if_short: bool


def side_elements(elements: list[Element], sizes: list[int]) -> list[bool]:
    """Whether each element lies beside the article, from the text outside links that each holds itself.

    An element that holds the marked article or most of the page's text never
    does, whatever it is called. An article counts as the page's own if no
    more text than it has lies outside all side elements.
    """
    held = list(sizes)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    side = [x.side or x.side_if_short and size <= SHORT_BLOCK for x, size in zip(elements, held)]

    def spread(spared: set[int]) -> list[bool]:
        out = [False] * len(elements)
        for i in range(1, len(elements)):
            out[i] = out[elements[i].parent] or side[i] and i not in spared
        return out

    spared = {i for i in range(1, len(elements)) if side[i] and held[i] * 2 > held[0]}
    aside = spread(spared)
    marked = [i for i, x in enumerate(elements) if x.name in MAIN and held[i]]
    if marked and all(aside[i] for i in marked):
        at = max(marked, key=lambda i: (held[i], i))
        if elements[at].name == "main" or held[at] >= sum(n for n, beside in zip(sizes, aside) if not beside):
            while at:
                spared.add(at)
                at = elements[at].parent
            aside = spread(spared)
    return aside


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The page's text lines: text, its length outside links, whether it is in a marked article, and whether it is the title.

    Markup goes; every tag that isn't inline ends a line. Lines without text and
    those of menus, forms, notices and the like are left out.
    """
    elements, sizes = [Element(0, "", False, False)], [0]
    lines: list[tuple[str, int, int]] = []
    open_tags, text = [0], []
    articles, links, plain = 0, 0, 0

    def end_line() -> None:
        nonlocal plain
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                lines.append((line, min(plain, len(line)), open_tags[-1]))
                sizes[open_tags[-1]] += lines[-1][1]
            text.clear()
        plain = 0

    def add(piece: str) -> None:
        nonlocal plain
        if piece:
            text.append(piece)
            # Bars and dots between links are no text of their own.
            if not links and _WORD.search(piece):
                plain += len(piece.strip())

    at = 0
    page = _SKIP.sub(" ", page)
    for tag in _TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name, rest = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        end_line()
        if name in VOID or rest.endswith("/"):
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if elements[open_tags[i]].name == name), None)
            if depth is not None:
                articles -= sum(elements[i].name in MAIN for i in open_tags[depth:])
                del open_tags[depth:]
            continue
        names = " ".join(x.strip("\"'") for x in _NAMED.findall(rest)).lower().split()
        side = name in AROUND or name == "header" and not articles or name not in ("html", "body") and any(map(SIDE_NAMES.fullmatch, names))
        elements.append(Element(open_tags[-1], name, side, name not in ("html", "body") and any(map(SIDE_STARTS.match, names))))
        sizes.append(0)
        open_tags.append(len(elements) - 1)
        articles += name in MAIN
    add(page[at:])
    end_line()

    aside, inside, title = side_elements(elements, sizes), [False], [False]
    for element in elements[1:]:
        inside.append(inside[element.parent] or element.name in MAIN)
        title.append(title[element.parent] or element.name == "h1")
    return [(line, size, inside[i], title[i]) for line, size, i in lines if not aside[i]]


def main_text(page: str | None, window: int = 3, surge: int = 40) -> str:
    """The page's main text: lines between where text first surges and where it last dives, joined by one blank.

    Where a page marks an article, that is all lines in it. Elsewhere every line
    weighs its text outside links. Text surges at a line whose window of `window`
    lines weighs `surge` or more, and dives where a whole window weighs nothing.
    All lines with text outside links stay from the first surge, or the title
    before it, to the last dive, and so do the lines between them without such
    text, unless a whole window of them follows one another, as in a menu. A null
    or empty page has no text; on one with too little text everywhere the heaviest
    window counts as a surge.
    """
    lines = page_lines(page or "")
    if any(inside for _, _, inside, _ in lines):
        return " ".join(line for line, _, inside, _ in lines if inside)
    weight = np.array([size for _, size, _, _ in lines], np.int64)
    if not weight.any():
        return ""
    sums = np.convolve(weight, np.ones(window, np.int64))[window - 1 :]  # of each line and those after it
    surges = np.flatnonzero((weight > 0) & (sums >= min(surge, int(sums.max()))))
    start = max((i for i in range(surges[0]) if lines[i][3] and weight[i]), default=surges[0])
    dives = np.flatnonzero(sums[surges[-1] :] == 0)
    end = surges[-1] + dives[0] if len(dives) else len(lines)
    heavy = np.flatnonzero(weight[start:end]) + start
    kept = [heavy[:1]] + [np.arange(a + 1, b + 1) if b - a <= window else [b] for a, b in zip(heavy, heavy[1:])]
    return " ".join(lines[i][0] for run in kept for i in run)


def extract_pages(pages: DataFrame) -> DataFrame:
    """`page_id`, `url` and the main `text` of every page, from its whole `html`; extra columns are left out.

    Null pages and pages without an article have the text "". Repeated rows give repeated rows, an empty table an empty one.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), found], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
