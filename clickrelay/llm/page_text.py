"""Main text of web pages, by a site style tree per host.

The pages of a host are merged into one tree.  A node of it is a container
element (``div``, ``section``, ``ul`` ...) with its class, at the same place in
every page.  A node is important if its pages lay it out differently and fill it
with different text; menus, notices and adverts look and read alike on many
pages.  Branches of low importance are removed from each page.

Where the markup itself names a part's role (``nav``, ``footer``, a class such as
``sidebar``), that role decides.  So pages of small sites, for which a tree
proves little, lose their menus as well.  A name does not decide for a part that
holds the article, or all of the page, and inside an article only plain names do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickrelay.llm.tables import written

#: Branches less important than this are removed.
LEAST_IMPORTANCE = 0.4
#: Pages that must share a node before its importance counts.
LEAST_PAGES = 10
#: Weight that passes from a node's layouts to its text with each layout that it has.
ATTENUATION = 0.9

#: Containers nested deeper count as parts of the one at this depth; browsers have such a limit, too.
MOST_DEPTH = 128

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    # A quote counts as one only where a value begins.
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>"""
    r"""|<[!?/][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTAINERS = frozenset("article main section div nav aside header footer form ul ol dl table figure menu dialog details blockquote".split())
_BLOCKS = _CONTAINERS | frozenset("body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr address summary button option label".split())
_ARTICLE = frozenset(("article", "main"))
_NOT_CONTENT = frozenset(("nav", "aside", "footer", "menu", "dialog"))
#: Words in a class, id or role that name a part beside the article.
_PART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_COMMENTS = frozenset(("comment", "comments"))
#: Whole classes and roles that name a part beside the text inside an article too; ids there often repeat a heading.
_PLAIN_NAMES = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertisements breadcrumb breadcrumbs nav navbar navigation newsletter pagination promo "
    "share sharing sidebar social sponsored subscribe".split())
#: Classes that tell what a container has, not what it is.
_HAS = re.compile("(?:has|with|no|without)[-_]")


class Block(NamedTuple):
    """A block of text with the containers it stands in."""

    path: tuple[str, ...]
    in_article: bool
    named_part: bool
    text: str


class _Container(NamedTuple):
    tag: str
    path: tuple[str, ...]
    in_article: bool
    #: Its tag, or that of a container around it, is for parts beside the article.
    beside: bool
    #: Places in the page of the containers, from the outermost to itself, whose names say so.
    named: tuple[int, ...]


def _opened(tag: str, attributes: str, parent: _Container, place: int) -> _Container:
    if len(parent.path) == MOST_DEPTH:
        return parent._replace(tag=tag)
    words = [(kind.lower(), word) for kind, *value in _NAMES.findall(attributes) for word in "".join(value).lower().split()]
    names = sorted({w for _, word in words for w in re.findall("[a-z]+", word)})
    beside = tag in _NOT_CONTENT or tag == "header" and not parent.in_article or tag == "article" and not _COMMENTS.isdisjoint(names)
    if tag in _ARTICLE:
        named = False
    elif parent.in_article:
        named = any(word in (_COMMENTS if kind == "id" else _PLAIN_NAMES) for kind, word in words)
    else:
        named = tag == "form" or any(not _PART_NAMES.isdisjoint(re.findall("[a-z]+", word)) for _, word in words if not _HAS.match(word))
    return _Container(tag, (*parent.path, ".".join([tag, *names])), parent.in_article or tag in _ARTICLE, parent.beside or beside,
                      (*parent.named, place) if named else parent.named)


def _judged(found: list[tuple[_Container, str]]) -> list[Block]:
    """Blocks from texts and their containers.

    If all of the article, or of a page without one, stands in containers with the
    name of a part, those around its least enclosed blocks are no such parts.
    """
    content = [c for c, _ in found if not c.beside]
    content = [c for c in content if c.in_article] or content
    least = min((len(c.named) for c in content), default=0)
    around = {place for c in content if len(c.named) == least for place in c.named}
    return [Block(c.path, c.in_article, c.beside or not around.issuperset(c.named), text) for c, text in found]


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page in order: references decoded, white space joined, empty blocks left out.

    Tags that are never closed end with their container, and stray end tags are ignored.
    """
    stack = [_Container("", (), False, False, ())]
    found: list[tuple[_Container, str]] = []
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((stack[-1], text))

    last = 0
    for token in _TOKEN.finditer(html):
        parts.append(html[last:token.start()])
        last = token.end()
        _, closing, tag, attributes = token.groups()
        tag = (tag or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if tag in _CONTAINERS:
            if not closing:
                if not attributes.endswith("/"):
                    stack.append(_opened(tag, attributes, stack[-1], token.start()))
            elif any(c.tag == tag for c in stack):
                while stack.pop().tag != tag:
                    pass
    parts.append(html[last:])
    end_block()
    return _judged(found)


def _nodes(pages: DataFrame) -> DataFrame:
    """The nodes of every page: ``host``, ``path``, and once per page its ``layout`` (how many blocks and branches it has) and each text."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                texts: dict[tuple[str, ...], list[str]] = {}
                for block in page_blocks(html.as_py()):
                    for depth in range(1, len(block.path) + 1):
                        inside = texts.setdefault(block.path[:depth], [])
                        inside.append(block.text if depth == len(block.path) else block.path[depth])
                for path, inside in texts.items():
                    found.append((host.as_py(), "/".join(path), True, str(len(inside))))
                    found += [(host.as_py(), "/".join(path), False, text) for text in set(inside)]
            columns = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_(), pa.string()), strict=True)],
                                             ["host", "path", "layout", "value"])

    return pages.mapInArrow(nodes, "host string, path string, layout boolean, value string").withColumn("value", F.xxhash64("value"))


def style_tree(pages: DataFrame) -> DataFrame:
    """The ``importance`` (0 to 1) of each node (``host``, ``path``) on at least ``LEAST_PAGES`` pages.

    With m pages, a layout on a share p of them adds -p log p / log m; a text on n
    pages tells 1 - log n / log m.  ``pages`` has the columns ``host`` and ``html``.
    """
    values = _nodes(pages).groupBy("host", "path", "layout", "value").agg(F.count(F.lit(1)).alias("n"))
    spread = F.col("n") * F.log("n")
    layout, text = F.col("layout"), ~F.col("layout")
    nodes = values.groupBy("host", "path").agg(
        F.sum(F.when(layout, F.col("n"))).alias("pages"), F.sum(F.when(layout, spread)).alias("layout_spread"),
        F.count(F.when(layout, 1)).alias("layouts"), F.sum(F.when(text, F.col("n"))).alias("texts"),
        F.sum(F.when(text, spread)).alias("text_spread")).filter(F.col("pages") >= LEAST_PAGES)
    look = 1 - F.col("layout_spread") / F.col("pages") / F.log("pages")
    told = 1 - F.col("text_spread") / F.col("texts") / F.log("pages")
    passed = F.pow(F.lit(ATTENUATION), F.col("layouts"))
    return nodes.select("host", "path", ((1 - passed) * F.greatest(look, told) + passed * told).alias("importance"))


def main_text(html: str, removed: frozenset[str]) -> str:
    """The blocks of a page outside named parts and removed branches; only those of its article if it has one.

    If the removed branches hold all that is left, the site repeats whole pages, and the blocks stay.
    """
    blocks = [b for b in page_blocks(html) if not b.named_part]
    if removed:
        blocks = [b for b in blocks if not any("/".join(b.path[:d]) in removed for d in range(1, len(b.path) + 1))] or blocks
    article = [b.text for b in blocks if b.in_article]
    return "\n".join(article or [b.text for b in blocks])


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for html, removed in batches:
        yield pa.array([main_text(h.as_py(), frozenset(r.as_py() or ())) for h, r in zip(html, removed, strict=True)], pa.string())


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``.

    Blocks are joined by one newline.  A null or empty page has an empty text; a
    page without a readable host is judged with others of that kind.
    """
    host: Column = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    plain = (style_tree(pages.select("host", "html")).filter(F.col("importance") < LEAST_IMPORTANCE)
             .groupBy(F.col("host").alias("site")).agg(F.collect_list("path").alias("removed")))
    return (pages.join(written(plain, "site-branches"), F.col("host") == F.col("site"), "left")
            .select("page_id", "url", _main_text("html", "removed").alias("text")))
