"""Main text of web pages by paths that the pages of a host agree on.

Every page's containers are scored by the text they hold outside menus, notices
and the like.  The best container's path, tags and classes with numbers made
alike, is the page's vote; the votes of a host are counted in Spark, and every
page is extracted again along its host's winning path.  Where a page lacks that
path, its own best container stands in.
"""

from __future__ import annotations

import html as references
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phraselab.llm.tables import saved, text_slices

# A quote opens a string only as the first sign of an attribute's value.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that run inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Blocks that hold a piece of text rather than a part of the page.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "figcaption", "caption", "td", "th", "tr"}
# A new one of these ends an open one.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "option"}
# Parts of a page that are never its main text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "math", "object", "audio", "video", "canvas"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
# Words of a class or id that mark such parts.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|promotion|banner|cookies?|consent|gdpr|notice|alert|popup|modal"
    r"|overlay|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|side|aside|widget|related|recommended|share|sharing|social"
    r"|comments?|replies|discussion|disqus|respond|newsletter|subscribe|subscription|signup|login|search|pagination|pager|toolbar|hidden)(?:$|[^a-z])"
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Shares of a page's text: what the chosen container holds at least, and what counts as most.
NEARLY_ALL = 0.98
MOST = 0.5
BETWEEN_BLOCKS = "\n\n"


@dataclass(frozen=True)
class Block:
    """A block of text and the path of the containers around it."""

    path: tuple[str, ...]
    text: str
    heading: bool = False
    doubts: tuple[int, ...] = ()  # numbers of the elements around it that may be asides


def _without_asides(blocks: list[Block]) -> list[Block]:
    """The blocks outside doubtful elements, except those that hold most of the page's text."""
    held: defaultdict[int, int] = defaultdict(int)
    for block in blocks:
        for doubt in block.doubts:
            held[doubt] += len(block.text)
    most = MOST * sum(len(b.text) for b in blocks)
    return [b for b in blocks if all(held[d] > most for d in b.doubts)]


def _is_aside(tag: str, attributes: str) -> tuple[bool, bool, str]:
    """Whether an element stands beside the main text, whether it only may, and its class made general.

    A name that is such a word marks the element for certain.  One that has it as a
    part, like ``has-sidebar``, may as well tell what else is on the page, and a tag
    like ``nav`` counts only once its end is found.
    """
    classes, aside, doubtful = "", False, tag in ASIDE
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "class":
            classes = re.sub(r"\d+", "#", ".".join(value.split()))
        if name in ("class", "id"):
            if tag not in ("body", "html", "article", "main"):
                marked = [m for m in map(ASIDE_WORDS.search, value.split()) if m]
                aside = aside or any(m[0] == m.string for m in marked)
                doubtful = doubtful or bool(marked)
        elif name == "role":
            aside = aside or value in ASIDE_ROLES
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            aside = True
    return aside, doubtful and not aside, classes


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without those that stand beside the main text."""
    blocks: list[Block] = []
    text: list[str] = []
    open_elements: list[tuple[str, bool]] = []  # tag, and whether it is or lies in an aside
    doubts: list[tuple[int, int]] = []  # depth and number of open elements that may be asides
    sure: set[int] = set()  # numbers of those that are, as they ended where they should
    path: list[str] = []
    lengths: list[int] = []  # of the path, before each open element

    def flush() -> None:
        if text:
            words = references.unescape("".join(text)).split()
            if words and not (open_elements and open_elements[-1][1]):
                heading = bool(open_elements) and open_elements[-1][0] in HEADINGS
                blocks.append(Block(tuple(path), " ".join(words), heading, tuple(n for _, n in doubts)))
            text.clear()

    def close(depth: int) -> None:
        del open_elements[depth:]
        del path[lengths[depth] :]
        del lengths[depth:]
        while doubts and doubts[-1][0] >= depth:
            doubts.pop()

    at = 0
    while m := MARKUP.search(page, at):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if m[1]:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
            if depth is not None:
                if tag in ASIDE:
                    sure.update(number for at_depth, number in doubts if at_depth == depth)
                close(depth)
            continue
        if tag in SELF_CLOSING and open_elements and open_elements[-1][0] == tag:
            close(len(open_elements) - 1)
        elif open_elements and open_elements[-1][0] == "p":
            close(len(open_elements) - 1)
        # The header of an article holds its headline.
        own_header = tag == "header" and any(t in ("article", "main") for t, _ in open_elements)
        aside, doubtful, classes = _is_aside("article" if own_header else tag, m[3])
        if doubtful:
            doubts.append((len(open_elements), at))
        lengths.append(len(path))
        open_elements.append((tag, aside or bool(open_elements and open_elements[-1][1])))
        if tag not in LEAVES:
            path.append(f"{tag}.{classes}" if classes else tag)
    text.append(page[at:])
    flush()
    return _without_asides([b for b in blocks if sure.isdisjoint(b.doubts)])


def best_path(blocks: list[Block]) -> str | None:
    """The deepest container that holds nearly all of the page's text, as a path.

    It also holds every heading, however short.  An article element that holds most
    of the text counts before others.
    """
    if not blocks:
        return None
    scores: defaultdict[tuple[str, ...], int] = defaultdict(int)
    headings: defaultdict[tuple[str, ...], int] = defaultdict(int)
    for block in blocks:
        for depth in range(1, len(block.path) + 1):
            scores[block.path[:depth]] += len(block.text)
            headings[block.path[:depth]] += block.heading
    total, all_headings = sum(len(b.text) for b in blocks), sum(b.heading for b in blocks)
    articles = [p for p, n in scores.items() if p[-1].partition(".")[0] == "article" and n > MOST * total]
    if articles:
        return "/".join(max(articles, key=lambda p: (scores[p], -len(p))))
    large = [p for p, n in scores.items() if n >= NEARLY_ALL * total and headings[p] == all_headings]
    return "/".join(max(large, key=lambda p: (len(p), scores[p]))) if large else ""


def text_along(blocks: list[Block], path: str | None) -> str:
    """Text of the blocks inside containers of the path, or of the page's own best.

    The path must hold most of the page's text or all of its headings.
    """

    def along(wanted: str) -> list[Block]:
        steps = tuple(wanted.split("/")) if wanted else ()
        return [b for b in blocks if b.path[: len(steps)] == steps]

    found = along(path) if path is not None else []
    headings = sum(b.heading for b in blocks)
    all_headings = headings and sum(b.heading for b in found) == headings
    if not all_headings and sum(len(b.text) for b in found) <= MOST * sum(len(b.text) for b in blocks):
        found = along(best_path(blocks) or "")
    return BETWEEN_BLOCKS.join(b.text for b in found)


@F.arrow_udf(T.StringType())
def _vote(page: pa.Array) -> pa.Array:
    return pa.array([best_path(page_blocks(p)) for part in text_slices(page) for p in part], pa.string())


@F.arrow_udf(T.StringType())
def _extract(page: pa.Array, path: pa.Array) -> pa.Array:
    pages = (p for part in text_slices(page) for p in part)
    return pa.array([text_along(page_blocks(p), w) for p, w in zip(pages, path.to_pylist())], pa.string())


def winning_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, path)``: the path most of a host's pages vote for; ties go to the first in order."""
    votes = pages.select(_host(url).alias("host"), _vote(F.col(html)).alias("path")).where(
        "host IS NOT NULL AND path IS NOT NULL"
    )
    ranked = F.struct(F.col("votes"), F.col("path"))
    counted = votes.groupBy("host", "path").agg((-F.count("*")).alias("votes"))
    return counted.groupBy("host").agg(F.min(ranked)["path"].alias("path"))


def _host(url: str):
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, its blocks parted by an empty line.

    Character references are decoded and white space inside a block becomes one
    space.  Null and empty pages, and pages without main text, give an empty
    text.  Pages without a host follow their own best container.  Repeated rows
    are each extracted, and each vote; other columns are ignored.
    """
    paths = saved(winning_paths(pages, url, html), "paths")
    pages = pages.select("page_id", F.col(url).alias("url"), F.col(html).alias("html"), _host(url).alias("host"))
    return pages.join(paths, "host", "left").select("page_id", "url", _extract("html", "path").alias("text"))
