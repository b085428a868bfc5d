"""Main text of web pages, by what the pages of a host have in common.

One page alone rarely tells its article from a long notice. So each page names the
innermost container that holds all of its readable text, as a path of tags and
classes without numbers, and the pages of a host vote. The winning path is then
read from every page of the host whose readable text it holds, a long notice beside
it aside; any other page falls back to its own choice.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runon.llm.urls import url_host
from runon.session import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LETTERS = re.compile(r"[a-z]+")
CONTAINERS = frozenset("main article section div nav header footer aside form table tbody tr td th ul ol dl".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset("html body p li dt dd pre blockquote figure figcaption address hr caption".split())
#: Elements that don't hold the article; only a form may wrap it.
BOILERPLATE_TAGS = frozenset("head nav footer aside form dialog menu".split())
#: Words in a class, id or role that mark such an element.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related"
    " recommended replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, names of parts that can be longer than the article.
LONG_NAMES = frozenset("comment comments consent cookie cookies disclaimer disqus replies respond".split())
#: What a container has or lacks says nothing about the container itself, as in "has-sidebar".
_ASIDES = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][\w-]*")
PROSE = 50  # characters of a block that is more than a label
#: Elements in which a text outside the host's container is never a notice.
SECTIONS = ("article", "main", "section")


def _path_part(tag: str, attributes: str) -> str:
    found = _CLASS.search(attributes)
    names = sorted(set(_LETTERS.findall((found[1] or found[2] or found[3] or "").lower()))) if found else []
    return ".".join([tag, *names])


class _Open(NamedTuple):
    """An open container: ``marks`` are the wrappers around it that may be boilerplate, ``article`` what it belongs to."""

    tag: str
    part: str
    dropped: bool
    marks: tuple[int, ...]
    article: tuple[str, tuple[int, ...]] | None  # main or article, and the marks around it


def _names(attributes: str) -> set[str]:
    """Words in the class, id and role of an element."""
    values = (_ASIDES.sub(" ", (m[1] or m[2] or m[3] or "").lower()) for m in _NAMES.finditer(attributes))
    return {w for value in values for w in _LETTERS.findall(value)}


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Path, text and length of link text of each block outside boilerplate, in page order.

    A heading often links to its own page, so links in headings count as plain text.
    A form or an element with a boilerplate name stays if it wraps the article.
    """
    stack: list[_Open] = []
    found: list[tuple[_Open | None, tuple[str, ...], str, int]] = []
    long_marks: set[int] = set()
    n_marks = 0
    text: list[str] = []
    in_link, in_heading, linked = False, False, 0

    def flush():
        nonlocal linked
        joined, links = " ".join(unescape("".join(text)).split()), linked
        text.clear()
        linked = 0
        if joined and not (stack and stack[-1].dropped):
            found.append((stack[-1] if stack else None, tuple(s.part for s in stack), joined, links))

    for token in _TOKEN.finditer(html or ""):
        tag = token[3]
        if tag is None:
            raw = token[0]
            if raw[0] != "<" or raw == "<":
                text.append(raw)
                linked += len(raw) * (in_link and not in_heading)
            continue
        tag, closing, attributes = tag.lower(), token[2] == "/", token[4]
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS or tag in BOILERPLATE_TAGS:
            flush()
            in_heading = tag in HEADINGS and not closing
            if tag not in CONTAINERS and tag not in BOILERPLATE_TAGS:
                continue
            if not closing:
                around = stack[-1] if stack else _Open("", "", False, (), None)
                marks, article = around.marks, around.article
                names = _names(attributes) & BOILERPLATE_NAMES
                page_header = tag == "header" and not any(s.tag in ("article", "main") for s in stack)
                if tag in ("main", "article"):
                    if not names and (article is None or article[0] != "main"):
                        article = (tag, marks)
                elif names or tag == "form":
                    marks = (*marks, n_marks)
                    if names & LONG_NAMES:
                        long_marks.add(n_marks)
                    n_marks += 1
                dropped = around.dropped or page_header or (tag in BOILERPLATE_TAGS and tag != "form")
                stack.append(_Open(tag, _path_part(tag, attributes), dropped, marks, article))
            elif any(s.tag == tag for s in stack):
                while stack.pop().tag != tag:
                    pass
    flush()
    wrappers = _wrappers(found, long_marks) if n_marks else set()
    return [block for where, *block in found if where is None or wrappers.issuperset(where.marks)]


def _wrappers(found: list[tuple[_Open | None, tuple[str, ...], str, int]], long_marks: set[int]) -> set[int]:
    """Marks of elements that hold the main element or the only articles of the page.

    On a page without articles, marks of elements with several blocks that hold most of its prose.
    """
    articles = {where.article for where, *_ in found if where and where.article}
    free = any(not marks for _, marks in articles)
    wrappers = {mark for tag, marks in articles if tag == "main" or not free for mark in marks}
    if articles:  # comments can be articles too, which doesn't make them the page's article
        beside = any(len(text) - 2 * links >= PROSE and not (where and where.marks) for where, _, text, links in found)
        of_main = {mark for tag, marks in articles if tag == "main" for mark in marks}
        return wrappers - (long_marks - of_main if beside else set())
    prose, parts = Counter(), Counter()
    for where, _, text, links in found:
        marks = where.marks if where else ()
        parts.update(marks)
        if len(text) - 2 * links >= PROSE:
            prose.update(dict.fromkeys((None, *marks), len(text)))
    return {m for m in parts if m not in long_marks and parts[m] > 1 and 2 * prose[m] > prose[None]}


def best_container(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[tuple[str, ...], int] | None:
    """Innermost path that holds all readable text, and how much that is; blocks that are mostly links don't count."""
    readable = [(path, len(text) - 2 * links) for path, text, links in found if len(text) > 2 * links]
    if not readable:
        return None
    return tuple(os.path.commonprefix([path for path, _ in readable])), sum(n for _, n in readable)


def _without_notices(found: list[tuple[tuple[str, ...], str, int]], wanted: tuple[str, ...]) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks without those that are alone in a container beside ``wanted`` and longer than all text in it."""
    length = sum(len(text) for path, text, _ in found if path[: len(wanted)] == wanted)
    alone = Counter(path for path, _, _ in found)

    def notice(path: tuple[str, ...], text: str) -> bool:
        beside = path[: len(wanted)] != wanted and path != wanted[: len(path)]
        return beside and alone[path] == 1 and len(text) > length and not any(part.split(".")[0] in SECTIONS for part in path)

    return [block for block in found if not notice(*block[:2])] if length else found


def container_text(html: str | None, path: str | None) -> str:
    """Text of the blocks under ``path``, or under the page's own best container if that path lacks readable text of the page.

    The empty path is the whole page; null stands for no path.
    """
    found = blocks(html)
    wanted = tuple((path or "").split())
    if path is not None:
        found = _without_notices(found, wanted)
    best = best_container(found)
    if best and (path is None or best[0][: len(wanted)] != wanted):
        wanted = best[0]
    elif path is None:
        return ""
    return "\n\n".join(text for p, text, _ in found if p[: len(wanted)] == wanted)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, path)``: the container path with most votes on each host; pages vote with the text that they hold there."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                best = best_container(blocks(html))
                if best:
                    rows.append((host, " ".join(best[0]), best[1]))
            yield pd.DataFrame(rows, columns=["host", "path", "weight"])

    named = pages.select(url_host(url_col).alias("host"), F.col(html_col).alias("html"))
    votes = named.mapInPandas(vote, "host string, path string, weight long").groupBy("host", "path").agg(
        F.sum("weight").alias("weight")
    )
    return votes.groupBy("host").agg(F.max_by("path", F.struct("weight", "path")).alias("path"))


def extract_text(html: Column | str, path: Column | str) -> Column:
    """The main text of a page; empty for a null page and for one without readable text."""

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([container_text(h, p) for h, p in zip(htmls, paths)], dtype=object)

    return extract(html, path)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``: one row per page. Pages without a host share the votes of the empty host."""
    winners = stored(host_paths(pages, url_col, html_col), "host-paths")
    named = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        url_host(url_col).alias("host"),
    )
    return named.join(winners, "host", "left").select("page_id", "url", extract_text("html", "path").alias("text"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table and its length."""
    texts = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
