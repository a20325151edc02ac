"""Extract the article of web pages by the container that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import tables

MOST_OF_PAGE = 0.75
"""A container is the page's article if it holds this share of the text that is neither chrome nor link."""

# Elements whose contents are no page text.
_HIDDEN = "script|style|title|noscript|template|textarea|svg|iframe|object|select|canvas|audio|video"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr math mi mn mo mrow ms mtext msub msup msubsup mfrac msqrt mroot".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset(
    "html body div section article main table tbody tr td center figure blockquote ul ol dl nav aside header footer"
    " form menu dialog fieldset details head button".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CHROME_TAGS = frozenset("head nav aside footer form menu dialog button".split())
_CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination"
    " pager popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget complementary contentinfo".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
"""Beside one of these in a name, ``header`` is the article's own."""


@dataclass
class Container:
    """An element with its generalised path and the range of text pieces inside it."""

    tag: str
    path: str
    chrome: bool
    first: int
    last: int = -1
    named: bool = False
    outer: Container | None = None


def _names(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's classes with numbers removed, and whether a class, id or role names page chrome.

    A heading's id is made from its words and says nothing about its place, and
    inline elements are part of the sentence around them.
    """
    classes, chrome = [], False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() == "id" and tag in _HEADINGS:
            continue
        for single in value.split():
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", single).lower()))
            chrome |= not words.isdisjoint(_CHROME_WORDS - {"header"} if words & _ARTICLE_WORDS else _CHROME_WORDS)
        if name.lower() == "class":
            classes = sorted({re.sub(r"\d+", "#", c.lower()) for c in value.split()})
    return "".join(f".{c}" for c in classes), chrome and tag not in _INLINE


def _mark_chrome(elements: list[Container], pieces: list[tuple[str, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """Settle which elements named as chrome are chrome, and mark the text inside them.

    One that holds most of the page's text outside links is the page itself or its
    article, named for something it contains or for its state.
    """
    weight = _weights(pieces)
    for element in elements:
        named = element.named and 2 * (weight[element.last] - weight[element.first]) <= weight[-1]
        if not element.chrome and (named or element.outer and element.outer.chrome):
            element.chrome = True
            for i in range(element.first, element.last) if named else ():
                text, _, link = pieces[i]
                pieces[i] = (text, text != "<", link)
    return pieces


def _weights(pieces: list[tuple[str, bool, bool]]) -> list[int]:
    """Running sums of the characters that are neither chrome nor link."""
    return [0, *accumulate(0 if chrome or link or text == "<" else len(text.strip()) for text, chrome, link in pieces)]


def parse(page: str) -> tuple[list[Container], list[tuple[str, bool, bool]]]:
    """A page's containers, and its pieces of text, each with whether it is chrome and whether it is a link.

    Paragraphs, headings and inline elements only matter for spacing, so ones that are
    never closed do no harm, unless they are named as chrome.
    """
    elements, pieces, stack, links, at = [], [], [Container("", "", False, 0)], 0, 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            stack.pop().last = len(pieces)

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append((page[at : found.start()], stack[-1].chrome, links > 0))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            pieces.append(("<", False, False))
        if found[2]:
            links = max(0, links - (tag == "a"))
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _VOID or found[4].endswith("/") and tag not in _CONTAINERS:
            continue
        links += tag == "a"
        if tag not in _INLINE and stack[-1].tag == "p" or tag == "body" and stack[-1].tag == "head":
            close(len(stack) - 1)
        classes, named = _names(tag, found[4]) if found[4] else ("", False)
        if tag not in _CONTAINERS and not named:
            continue
        outer = stack[-1]
        inside_article = any(x.tag in ("article", "main") for x in stack)
        chrome = tag in _CHROME_TAGS or tag == "header" and not inside_article
        named &= tag not in ("html", "body", "main")
        path = f"{outer.path}>{tag}{classes}"
        stack.append(Container(tag, path, outer.chrome or chrome, len(pieces), named=named, outer=outer))
        elements.append(stack[-1])
    if at < len(page):
        pieces.append((page[at:], stack[-1].chrome, links > 0))
    close(0)
    pieces = _mark_chrome(elements, pieces)
    return [element for element in elements if element.tag in _CONTAINERS], pieces


def article_container(containers: list[Container], pieces: list[tuple[str, bool, bool]]) -> Container | None:
    """The innermost container with most of the page's text, an ``article`` or ``main`` before others."""
    weight = _weights(pieces)
    enough = [c for c in containers if not c.chrome and weight[c.last] - weight[c.first] >= MOST_OF_PAGE * weight[-1] > 0]
    for tag in ("article", "main"):
        if named := [c for c in enough if c.tag == tag]:
            return named[-1]
    return enough[-1] if enough else None


def container_path(page: str | None) -> str | None:
    """Path of the page's article, for which the page votes."""
    best = article_container(*parse(page or ""))
    return best.path if best else None


def _agrees(at_path: list[Container], best: Container, weight: list[int]) -> bool:
    """Whether the containers at the host's path hold the article, rather than some line beside it.

    They do if they hold most of the page's text, or lie in a wrapper that also
    holds much else. An ``article`` or ``main`` is no mere wrapper.
    """
    held = sum(weight[c.last] - weight[c.first] for c in at_path)
    wrapped = best.tag not in ("article", "main") and all(best.first <= c.first and c.last <= best.last for c in at_path)
    return wrapped or 2 * held >= weight[-1]


def article_text(page: str | None, path: str | None) -> str:
    """Text of the containers at ``path``, or of the page's own article if that is elsewhere.

    Chrome inside them is left out, character references are decoded and blocks
    are joined by single spaces.
    """
    containers, pieces = parse(page or "")

    def text(chosen: list[Container]) -> str:
        parts, end = [], 0
        for c in chosen:
            parts += [" " if t == "<" else html.unescape(t) for t, chrome, _ in pieces[max(c.first, end) : c.last] if not chrome]
            parts.append(" ")
            end = max(end, c.last)
        return " ".join("".join(parts).split())

    at_path = [c for c in containers if c.path == path and not c.chrome]
    agreed = text(at_path)
    best = article_container(containers, pieces)
    if agreed and (best is None or _agrees(at_path, best, _weights(pieces))):
        return agreed
    return text([best]) if best else text([Container("", "", False, 0, len(pieces))])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of the article of every page.

    Each page votes for the path of its article: tags and classes from the
    root down, numbers removed. The path with most votes on a host is used for all its
    pages; pages that lack it use their own. Pages without a host vote together. A null or
    empty page has an empty text. An empty table gives an empty result; columns besides ``page_id``,
    ``url`` and ``html`` are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    vote = F.arrow_udf(lambda column: pa.array([container_path(x.as_py()) for x in column], pa.string()), "string")
    votes = pages.select("host", vote("html").alias("path")).where("path is not null")
    votes = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    winners = tables.stored(votes.withColumn("rank", first).where("rank = 1").select("host", "path"), "paths")

    def extracted(page: pa.Array, path: pa.Array) -> pa.Array:
        return pa.array([article_text(x.as_py(), y.as_py()) for x, y in zip(page, path, strict=True)], pa.string())

    text = F.arrow_udf(extracted, "string")("html", "path")
    return pages.join(winners, "host", "left").select("page_id", "url", text.alias("text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of all pages."""
    return extract_articles(tables.read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
