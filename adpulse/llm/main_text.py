"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
shallow features: how many words it has, what share of them are links, the same
for the blocks before and after, and the region of the page it stands in.  A
decision tree, trained on a small table of labelled blocks, says which belong to
the article.  No rendering and no tree of the whole page is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.arrays import text_slices
from adpulse.llm.trees import Trees, fit
from adpulse.sources.tables import load

#: Content of these is never text. An annotation repeats its formula in another notation.
RAW = "script|style|noscript|template|textarea|select|svg|iframe|object|title|annotation-xml|annotation"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s>/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Parts of formulas.
MATH = frozenset("maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Tags that stay inside a block of text.
INLINE = MATH | frozenset("math a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose regions nest, so that their end is tracked.
NESTING = frozenset("div section article main nav header footer aside form ul ol dl table tr td figure blockquote details dialog fieldset button center".split())
VOID = frozenset("br img input wbr hr meta link".split())

#: Regions of a page, by tag and by what its class, id or role says.
REGIONS = ("article", "menu", "header", "footer", "sidebar", "form", "notice", "advert", "comments", "other")
BY_TAG = {"article": "article", "main": "article", "nav": "menu", "header": "header", "footer": "footer", "aside": "sidebar", "form": "form", "button": "form", "fieldset": "form", "dialog": "notice"}
NAMED = {
    word: region
    for region, words in {
        "comments": "comment comments commentlist commentform disqus replies respond",
        "advert": "ad ads advert adverts advertisement advertisements advertising adsense banner sponsor sponsors sponsored promo promos promotion promoted taboola outbrain",
        "notice": "onetrust cookiebot didomi usercentrics cookie cookies consent notice notices alert alerts popup modal gdpr newsletter subscribe disclaimer",
        "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs toolbar share social",
        "sidebar": "sidebar aside related recommended widget widgets complementary",
        "footer": "footer copyright contentinfo",
        "header": "masthead site-header topbar",
        "form": "login signup search",
    }.items()
    for word in words.split()
}
#: What may stand beside these words in a name, as in "cookie-box". Other words change the meaning: "has-sidebar" is no sidebar.
BESIDE = frozenset(
    "area article articles bar bg block body bottom box button buttons card container div entry footer form global google gpt group header icons inner item items left link links list main message"
    " module overlay page panel policy post posts primary region right sdk secondary section site slot stories story text thread title top unit wrap wrapper".split()
)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Where a name such as "cookieConsent" has its next word.
WORD_START = re.compile(r"(?<=[a-z])(?=[A-Z])")
UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
#: Blocks of so many words are running text, not labels.
RUNNING = 10

FEATURES = ("words before", "links before", "words", "links", "words after", "links after", *REGIONS)

#: Labelled blocks: words and percent of linked words of the block before, the block and the block after; region; 1 for main text.
LABELLED = """
0 0 9 0 40 0 article 1      9 0 40 0 60 2 article 1     40 0 80 3 55 0 article 1     60 0 1 0 30 0 article 1
30 0 2 0 12 0 article 1     12 0 5 0 0 0 article 1      5 100 7 0 30 0 article 1     1 0 1 0 1 0 article 1
80 0 25 40 90 0 article 1   50 5 12 100 44 0 article 1  44 0 3 0 4 100 article 1     0 0 300 1 0 0 article 1
3 100 400 0 20 0 article 1  20 0 15 0 7 100 article 1   14 0 1 100 60 0 article 1    10 0 4 0 200 0 article 1
0 0 1 100 1 100 menu 0      1 100 1 100 1 100 menu 0    2 100 3 100 9 0 menu 0       1 100 14 0 30 0 menu 0
3 0 40 10 50 0 menu 0       0 0 6 0 1 100 header 0      6 50 12 0 3 100 header 0     0 0 30 0 60 0 header 0
2 0 70 0 50 0 header 0      50 0 12 0 0 0 footer 0      40 0 5 60 6 0 footer 0       80 0 60 0 0 0 footer 0
9 0 2 100 2 100 footer 0    60 0 20 50 30 0 sidebar 0   30 0 45 0 50 0 sidebar 0     4 0 3 100 4 100 sidebar 0
10 0 90 0 12 0 sidebar 0    0 0 2 0 1 0 form 0          5 0 25 0 3 0 form 0          40 0 1 0 50 0 form 0
1 0 80 0 6 0 form 0         0 0 20 10 9 0 notice 0      12 0 60 5 30 0 notice 0      30 0 4 0 40 0 notice 0
1 100 12 0 9 0 advert 0     50 0 9 0 60 0 advert 0      40 0 50 0 70 0 advert 0      0 0 3 100 10 0 advert 0
60 0 15 0 20 0 comments 0   15 0 40 0 35 0 comments 0   35 0 90 0 12 0 comments 0    20 0 3 100 18 0 comments 0
0 0 8 0 50 0 other 1        8 0 60 0 70 0 other 1       60 0 35 5 60 0 other 1       70 0 4 0 45 0 other 1
45 0 6 0 30 0 other 1       30 0 20 0 2 100 other 1     4 100 45 0 80 0 other 1      0 0 120 3 0 0 other 1
90 2 18 20 60 0 other 1     2 100 25 0 40 0 other 1     55 0 1 0 70 0 other 1        0 0 30 0 25 0 other 1
0 0 2 100 3 100 other 0     3 100 2 100 2 100 other 0   2 100 4 80 12 0 other 0      40 0 3 100 2 100 other 0
2 100 5 100 0 0 other 0     1 100 2 0 3 100 other 0     3 100 3 0 2 100 other 0      5 90 8 70 6 100 other 0
0 0 3 0 0 0 other 1         0 0 12 0 0 0 other 1        0 0 5 0 30 0 other 1         30 0 4 0 0 0 other 1
2 100 4 0 0 0 other 0       4 100 6 50 1 0 other 0      30 0 15 90 10 80 other 0     8 80 25 75 4 100 other 0
"""


@lru_cache(maxsize=1)
def block_tree() -> Trees:
    """One decision tree over the labelled blocks."""
    values = LABELLED.split()
    rows = [values[i : i + 8] for i in range(0, len(values), 8)]
    table = np.array([[*map(float, r[:6]), *(float(r[6] == x) for x in REGIONS)] for r in rows])
    table[:, [1, 3, 5]] /= 100
    return fit(table, np.array([float(r[7]) for r in rows]), [0] * len(FEATURES), trees=1, depth=12, rate=1.0, l2=0.1, least=0.2)


def _named(name: str) -> str | None:
    """The region that a whole class name, id or role stands for."""
    if name in NAMED:
        return NAMED[name]
    parts = re.split("[_-]+", name)
    if all(p in NAMED or p in BESIDE or not p.isalpha() for p in parts):
        return next((NAMED[p] for p in parts if p in NAMED), None)
    return None


def _claim(tag: str, attributes: str) -> tuple[str | None, bool]:
    """The region that an element asks for by its names or else its tag, and whether it holds the page's main part."""
    said, main = None, tag == "main"
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "style" and UNSEEN.search(value):
            return "notice", main
        if name == "id" and value.lower() == "header":
            # A page has one such id, for its logo and menus. An article's own header has a class or tag.
            return "menu", main
        if name in ("class", "id", "role"):
            main = main or name == "role" and value.lower() == "main"
            said = said or next(filter(None, map(_named, WORD_START.sub("-", value).lower().split())), None)
    return ("article" if main else said or BY_TAG.get(tag)), main


def _within(claim: str | None, around: str) -> str:
    """The region of an element that asks for ``claim`` in another region."""
    # An article's own header holds its headline.
    return around if not claim or around not in ("article", "other") or (around, claim) == ("article", "header") else claim


@dataclass
class Element:
    """An element of a page: the one around it, the region it asks for, and its blocks from ``start`` to ``end``."""

    tag: str
    around: int
    claim: str | None
    start: int
    end: int | None = None


def _regions(elements: list[Element], words: list[int], first: dict[str, int]) -> list[str]:
    """The region of each element.

    A form, sidebar or the like around the whole page is none: it has the page's main
    part in it, or over half of its words with its first headline or article.  A form
    is also none with over half of the running text.
    """
    total = [0, *accumulate(words)]
    running = [0, *accumulate(w if w >= RUNNING else 0 for w in words)]

    def page_wide(e: Element) -> bool:
        end = len(words) if e.end is None else e.end

        def most(sums: list[int]) -> bool:
            return 2 * (sums[end] - sums[e.start]) > sums[-1]

        # Comments are often articles themselves.
        starts = ("h1",) if e.claim == "comments" else ("h1", "article")
        return (
            e.start <= first.get("main", -1) < end
            or most(total) and any(e.start <= first.get(x, -1) < end for x in starts)
            or e.claim == "form" and most(running)
        )

    found = ["other"]
    for e in elements[1:]:
        around = found[e.around]
        found.append(around if e.claim not in (None, "article") and page_wide(e) else _within(e.claim, around))
    return found


def blocks(html: str) -> list[tuple[str, int, int, str]]:
    """Text blocks of a page in order: text, words, linked words and region. Blocks without text are left out."""
    found: list[tuple[str, int, int, int, str | None]] = []
    pieces: list[str] = []
    linked, links = 0, False
    elements, opened = [Element("", 0, None, 0)], [0]
    first: dict[str, int] = {}
    own = None

    def close() -> None:
        nonlocal pieces, linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((text, text.count(" ") + 1, linked, opened[-1], own))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text.split())

    at = 0
    for m in TAG.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        ends, attributes = bool(m[2] or m[5]), m[4] or m[7] or ""
        if tag == "a":
            links = not ends
        elif tag == "br" or tag in MATH and not ends:
            # Numbers that stand above each other in a formula are not one number.
            pieces.append(" ")
        if tag in INLINE:
            continue
        close()
        own, links = None, False
        if tag == "h1" and not ends:
            first.setdefault(tag, len(found))
        if tag not in NESTING:
            if not ends and attributes and tag not in VOID and tag not in ("body", "html"):
                own = _claim(tag, attributes)[0]
        elif not ends:
            claim, main = _claim(tag, attributes)
            if main or tag == "article":
                first.setdefault("main" if main else tag, len(found))
            elements.append(Element(tag, opened[-1], claim, len(found)))
            opened.append(len(elements) - 1)
        elif any(elements[i].tag == tag for i in opened):
            while True:
                last = elements[opened.pop()]
                last.end = len(found)
                if last.tag == tag:
                    break
    add(html[at:])
    close()
    regions = _regions(elements, [words for _, words, *_ in found], first)
    return [(text, words, linked, _within(own, regions[i])) for text, words, linked, i, own in found]


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each page: its kept blocks, joined by line breaks."""
    found = [blocks(p) for p in pages]
    rows = []
    for page in found:
        shape = [(0.0, 0.0), *((float(w), min(1.0, l / w)) for _, w, l, _ in page), (0.0, 0.0)]
        rows += [[*shape[i], *shape[i + 1], *shape[i + 2], *(float(region == x) for x in REGIONS)] for i, (_, _, _, region) in enumerate(page)]
    keep = iter((block_tree().log_odds(np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))) > 0).tolist())
    return ["\n".join([text for text, *_ in page if next(keep)]) for page in found]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page_id, url, text, n_chars)`` for every row of ``pages``; a page without main text, or without html, has an empty one."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html", 4 << 20):
            texts = main_texts(part.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page under ``base``."""
    return extract_main_text(load(spark, base, "pages"))
