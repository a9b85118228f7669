"""Main text of web pages by the distribution of text over lines.

1. Markup is stripped.  A line is the text between two block-level tags; elements that never
   hold main text (scripts, menus, forms, adverts, comments and the like, by tag or by class)
   leave empty lines.  They end where HTML ends them, also without an end tag.  Forms and class
   words that hold most of a page's text say nothing about it and are passed over.
2. A line's weight is the length of its text outside links.  Weights are summed over sliding
   windows of :data:`WINDOW` lines.  Tags between two texts leave empty lines, more of them where
   one part of the page ends and another starts than between paragraphs.
3. Text surges where the sum rises above :data:`SURGE` of the page's density, the length of the line
   in which its average letter stands, and dives where it falls below it.  Between a surge and the
   next dive all lines are kept if the stretch's largest sum is at least :data:`MIN_SHARE` of the
   page's largest.  So an article is found without any telling tag or name, short paragraphs among
   long ones stay, and notices and legal lines around it go.
4. Where a page marks at least half of its text as an article or as main, the other lines are left
   out, all marked text has weight, and text surges as soon as there is any.

Pages are independent, so this is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.words import map_texts
from cartera.sources.tables import table_path

WINDOW = 5
SURGE = 0.3
MIN_SHARE = 0.2

#: Elements whose content is raw text up to their end tag.
RAW = frozenset("script style textarea title noscript template iframe svg xmp".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside form button select dialog menu object video audio canvas".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others end the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Words of class, id and role attributes that mark elements beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer footer login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
#: Words whose elements may well hold more text than the article, but hardly almost all of the page.
LONG_ASIDES = frozenset("comment comments consent cookie cookies disclaimer replies".split())
#: Shares of a page's text from which a form or class word is passed over, and one of :data:`LONG_ASIDES`.
MOST, ALMOST_ALL = 0.5, 0.9
#: Start tags that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Other elements that a start tag ends, and those in which they must stand for it.
ENDS = {
    tag: (frozenset(ended.split()), frozenset(within.split()))
    for tags, ended, within in (
        ("li", "li", "ul ol menu dir table"), ("dt dd", "dt dd", "dl table"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
        ("tbody thead tfoot", "caption colgroup tbody thead tfoot tr", "table"),
    )
    for tag in tags.split()
}
_TABLE = frozenset("table caption tbody thead tfoot tr td th".split())
_CELLS = frozenset("table caption td th".split())
#: First words of names that describe what is around an element, such as ``with-sidebar``.
LAYOUT_WORDS = frozenset("has with no without".split())
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def _aside_marks(tag: str, attributes: str, in_article: bool) -> set[str]:
    """What tells that an element stands beside the main text: ``<tag>`` and class words."""
    marks = {f"<{tag}>"} if tag in ASIDE or tag == "header" and not in_article else set()
    if not attributes or tag in ("html", "body", "main"):
        return marks
    names = [name for m in _NAMES.finditer(attributes) for name in m[1].strip("\"'").split()]
    words = [re.findall("[A-Z]?[a-z]+|[A-Z]+", name) for name in names]
    words = {w.lower() for name in words if name and name[0].lower() not in LAYOUT_WORDS for w in name}
    if tag == "article":
        return words & {"comment"}
    if "header" in words and not in_article and not words & {"article", "entry", "post"}:
        marks.add("header")
    return marks | words & ASIDE_WORDS


def _still_open(opened: list[str], counts: Counter[str], tag: str, closing: bool) -> int:
    """How many of the ``opened`` elements, the outermost first, a tag leaves open."""
    if closing and opened and opened[-1] == tag:
        return len(opened) - 1

    def before(ended: frozenset[str] | set[str], stop: frozenset[str], blocks_stop: bool = False) -> int:
        if any(counts[t] for t in ended):
            for i in range(len(opened) - 1, -1, -1):
                if opened[i] in ended:
                    return i
                if opened[i] in stop or blocks_stop and opened[i] != "p" and opened[i] not in INLINE:
                    break
        return len(opened)

    if closing:
        return before({tag}, frozenset() if tag in _TABLE or tag in ("body", "html") else _CELLS, tag in INLINE)
    left = len(opened)
    if counts["head"] and tag not in ("base", "link", "meta"):
        left = opened.index("head")
    if tag in ENDS_P:
        left = min(left, before({"p"}, _CELLS))
    if tag in ENDS:
        left = min(left, before(*ENDS[tag]))
    return left


def _read_lines(html: str, passed: set[str]) -> tuple[list[str], list[int], list[bool], Counter[tuple[str, bool]]]:
    """Lines as of :func:`page_lines`, and the text outside links that each mark but the ``passed`` ones leaves out.

    The latter is by mark and whether it stands in an article; the empty mark has the sum.
    """
    lines, weights, marked = [], [], []
    text: list[str] = []
    weight, links, at = 0, 0, 0
    articles = 0
    position, end = 0, len(html)
    lowered = ""
    opened: list[str] = []
    counts: Counter[str] = Counter()
    # Depths of the element that is left out, and of one in it that never holds main text.
    skipped, silent = 0, 0
    marks: set[str] = set()
    beside: Counter[tuple[str, bool]] = Counter()

    def close_line() -> None:
        nonlocal weight
        line = " ".join(unescape("".join(text)).split())
        if line or not articles:
            lines.append(line)
            weights.append(min(weight, len(line)))
            marked.append(articles > 0)
        text.clear()
        weight = 0

    while position < end:
        found = _TAG.search(html, position)
        at = found.start() if found else end
        if at > position and not skipped:
            text.append(html[position:at])
            weight += 0 if links and not articles else at - position
        elif at > position and not silent and not links:
            length = len(" ".join(html[position:at].split()))
            for mark in ("", *marks):
                beside[mark, articles > 0] += length
        if not found:
            break
        position = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if not closing and tag in RAW:
            lowered = lowered or html.lower()
            stop = lowered.find(f"</{tag}", position) if len(lowered) == end else html.find(f"</{tag}", position)
            position = end if stop < 0 else stop
            continue
        if tag == "a":
            links = 0 if closing else 1
        left = _still_open(opened, counts, tag, closing)
        for ended in opened[left:]:
            counts[ended] -= 1
        own_end = closing and left == skipped - 1 and left < len(opened)
        del opened[left:]
        if left < silent:
            silent = 0
        if left < skipped:
            skipped = 0
            close_line()
            if own_end:
                continue
        if not closing and tag not in VOID:
            opened.append(tag)
            counts[tag] += 1
        if skipped:
            if not closing and not silent and tag in ASIDE and tag != "form":
                silent = len(opened)
            continue
        if not closing and tag not in VOID and (marks := _aside_marks(tag, found[3], articles > 0) - passed):
            close_line()
            skipped = len(opened)
            silent = skipped if any(m[0] == "<" and m != "<form>" for m in marks) else 0
        elif tag in ("article", "main"):
            close_line()
            articles = max(0, articles - 1) if closing else articles + 1
        elif tag == "br":
            text.append(" ")
        elif tag not in INLINE:
            close_line()
    close_line()
    return lines, weights, marked, beside


def page_lines(html: str) -> tuple[list[str], list[int], list[bool]]:
    """Lines of a page, their weights, and whether they are in an article or main element."""
    passed: set[str] = set()
    while True:
        lines, weights, marked, beside = _read_lines(html, passed)
        total = sum(weights) + beside["", True] + beside["", False]
        # What stands outside a sizeable article is no part of it, however long.
        has_article = sum(w for w, m in zip(weights, marked) if m) >= max(1, MIN_SHARE * total)
        held: Counter[str] = Counter()
        for (mark, inside), length in beside.items():
            if mark and (inside or not has_article):
                held[mark] += length
        most = {m for m, length in held.items() if length > total * (ALMOST_ALL if m in LONG_ASIDES else MOST)}
        if not most:
            return lines, weights, marked
        passed |= most


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks joined by an empty line; empty if it has none."""
    lines, weights, marked = page_lines(html or "")
    total = max(1, sum(weights))
    surge = SURGE * sum(w * w for w in weights) / total
    if 2 * sum(w for w, m in zip(weights, marked) if m) >= total:
        lines, weights = zip(*((line, w) for line, w, m in zip(lines, weights, marked) if m))
        surge = 0.0
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW // 2 :][: len(lines)]
    text = np.concatenate([[False], sums > surge, [False]])
    surges, dives = np.flatnonzero(~text[:-1] & text[1:]), np.flatnonzero(text[:-1] & ~text[1:])
    kept = [line for a, b in zip(surges, dives) if sums[a:b].max() >= MIN_SHARE * sums.max() for line in lines[a:b] if line]
    return "\n\n".join(kept)


def extract_text(html: str | Column) -> Column:
    """Main text of each page as a column; NULL and empty pages give empty text."""

    def run(pages: pa.Array) -> pa.Array:
        return map_texts(lambda p: pa.array([main_text(h) for h in p.to_pylist()], pa.string()), pages, pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    texts = pages.select("page_id", "url", extract_text("html").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
