"""Extract the main text of web pages by a path that each host's pages agree on.

Pages of one host share a template. Every page scores its containers by the
text they hold and votes for their paths, written as tags and classes without
the numbers in them. The host's winning path then says which container is the
article, also on pages whose own scores would mislead.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, read, staged, text_blocks

_RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object"
# Attributes run to the tag's ">", over quoted values whatever they hold; an
# unclosed tag is text.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*'|["'])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^<>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile(r"\d+")

CONTAINERS = frozenset("html body main article section div td".split())
# Parts of a page that are never its article.
ASIDE_TAGS = frozenset("head nav header footer aside form button menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "main-nav main-menu nav-menu site-nav site-header site-footer page-header page-footer cookie-notice "
    "cookie-banner cookie-consent social-share share-buttons related-posts related-articles "
    "breadcrumb breadcrumbs header footer sidebar aside widget related recommended cookie cookies consent notice "
    "notices alert popup modal overlay newsletter subscribe signup login share sharing social comment comments "
    "disqus replies respond pagination pager".split()
)
# Words that mark such a part wherever they stand in a name, as in "post-comments",
# unless the name says what its element has, as in "has-comments".
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent newsletter "
    "related recommended share sharing social sidebar widget comment comments disqus replies breadcrumb breadcrumbs".split()
)
_HAVING = frozenset("has have no not with without and".split())
BLOCKS = CONTAINERS | ASIDE_TAGS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th pre blockquote figure figcaption "
    "address details summary hr fieldset".split()
)
# Never beside the article, whatever their classes say.
_PAGE_TAGS = frozenset("html body main article".split())
# Tags that say themselves that they stand beside the article, however long.
_BESIDE = frozenset("head nav header footer aside".split())
# What readers wrote may be longer than the article.
_READERS = frozenset("comment comments disqus replies respond".split())
_PATH_STEPS = 12
_ARTICLE_BONUS = {"article": 1.5, "main": 1.2}
_FROM_CHILD = 0.7


class Container(NamedTuple):
    """A container of a page: the last steps of its path, its score and its blocks."""

    path: str
    score: float
    first: int  # its blocks lie in page.blocks[first:last]
    last: int
    own: tuple[int, ...]  # blocks of its own that are not mostly links, outside inner containers


def _described(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """A generalised path step, and whether the element stands beside the article
    and holds what readers wrote."""
    names = {name.lower(): a or b or c for name, a, b, c in _NAMES.findall(attributes)} if attributes else {}
    whole = {_DIGITS.sub("", name).strip("-_") for name in " ".join(names.values()).lower().split()}
    for name in list(whole):
        words = set(re.split("[-_]+", name))
        if len(words) > 1 and not words & _HAVING:
            whole |= words & ASIDE_WORDS
    aside = tag not in _PAGE_TAGS and (tag in ASIDE_TAGS or bool(whole & ASIDE_NAMES))
    classes = ".".join(sorted(set(_DIGITS.sub("", names.get("class", "")).lower().split())))
    return f"{tag}.{classes}" if classes else tag, aside, aside and bool(whole & _READERS)


def parsed(html: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[str], list[Container]]:
    """The text blocks of a page outside menus and the like, and its containers.

    An element that looks like a menu or a form but holds most of the page's text
    wraps the article. Such ``wrappers``, named by the place of their tags, are
    found in a first pass and read like other containers in a second one.
    """
    blocks: list[str] = []
    inline: list[str] = []
    found: list[Container] = []
    linked = 0  # characters of the current block that are link text
    in_link = False
    # An open element: tag, step, aside, first block, score so far, characters
    # outside links, its place if it looks like an aside, -1 for readers' text, and
    # its own blocks.
    stack: list[list] = [["", "", False, 0, 0.0, 0, None, []]]
    asides: list[tuple[int, int]] = []  # characters and place
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(inline)).split())
        inline.clear()
        if text:
            if 2 * linked < len(text):
                stack[-1][7].append(len(blocks))
            blocks.append(text)
            stack[-1][4] += max(len(text) - 2 * linked, 0)
        linked = 0

    def close() -> None:
        tag, _, aside, first, score, plain, place, own = stack[-1]
        if place != -1:
            stack[-2][5] += plain
            if place is not None:
                asides.append((plain, place))
        if not aside:
            score *= _ARTICLE_BONUS.get(tag, 1.0)
            if tag in CONTAINERS and score:
                path = "/".join(element[1] for element in stack[max(1, len(stack) - _PATH_STEPS) :])
                found.append(Container(path, score, first, len(blocks), tuple(own)))
            stack[-2][4] += _FROM_CHILD * score
        stack.pop()
        opened[tag] -= 1

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            text = html[at : token.start()]
            if not in_link:
                stack[-1][5] += len(text.strip())
            if not stack[-1][2]:
                inline.append(text)
                linked += len(text) if in_link else 0
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br" or token[1]:
            inline.append(" ")
        elif tag == "a":
            in_link = not token[2]
        if tag not in BLOCKS:
            continue
        end_block()
        if token[2]:
            if opened[tag]:
                while stack[-1][0] != tag:
                    close()
                close()
            continue
        if stack[-1][0] in ("p", tag) and stack[-1][0] not in CONTAINERS:
            close()  # its end tag was left out
        step, aside, readers = _described(tag, token[4])
        place = -1 if readers else token.start() if aside and tag not in _BESIDE else None
        if token.start() in wrappers:
            aside, place = False, None
        if aside or tag in CONTAINERS:  # other blocks only part the text
            stack.append([tag, step, aside or stack[-1][2], len(blocks), 0.0, 0, place, []])
            opened[tag] += 1
    stack[-1][5] += len(html[at:].strip())
    if not stack[-1][2]:
        inline.append(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    large = frozenset(place for plain, place in asides if 2 * plain > stack[0][5])
    if large and not wrappers:
        return parsed(html, large)
    if stack[0][4]:
        found.append(Container("", stack[0][4] * _FROM_CHILD, 0, len(blocks), tuple(stack[0][7])))
    return blocks, found


def votes(html: str) -> dict[str, float]:
    """Each container path of a page with its score as a share of the best one's."""
    _, found = parsed(html)
    best = max((container.score for container in found), default=0)
    shares: dict[str, float] = {}
    for container in found:
        shares[container.path] = max(shares.get(container.path, 0), container.score / best)
    return shares


def article(html: str, path: str | None) -> str:
    """The text of the page's containers at ``path``, else of its best container.

    A headline or an introduction often stands beside the text's container, in
    the one around both. Such text of the outer container's own is added, up to
    the first that has none; the page itself is not asked.
    """
    blocks, found = parsed(html)
    chosen = [container for container in found if container.path == path]
    if not chosen:
        chosen = [max(found, key=lambda container: container.score)] if found else []
    taken = {block for container in chosen for block in range(container.first, container.last)}
    for container in chosen:
        step = container.path
        while "/" in step:
            step = step.rpartition("/")[0]
            around = [c for c in found if c.path == step and c.first <= container.first and container.last <= c.last]
            if not around or not around[0].own or step.rpartition("/")[2].partition(".")[0] in ("html", "body"):
                break
            taken.update(around[0].own)
    return "\n".join(blocks[block] for block in sorted(taken))


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, unless one other than comments wraps most of the
    page's text. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by line breaks.
    Returns one row per page: ``page_id``, ``url`` and ``text``, empty for NULL
    or empty pages. Pages without a URL are a host of their own. Repeated rows
    each get their text; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            rows = [
                (host, path, share)
                for host, html in zip(block.column("host").to_pylist(), block.column("html").to_pylist())
                for path, share in votes(html or "").items()
            ]
            hosts, paths, shares = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(shares, pa.float64())],
                names=["host", "path", "share"],
            )

    tally = map_batches(pages.select("host", "html"), vote, "host string, path string, share double")
    tally = tally.groupBy("host", "path").agg(F.sum(F.col("share").cast("decimal(20,6)")).alias("votes"))
    winners = staged(tally.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            columns = (block.column(name).to_pylist() for name in ("html", "path"))
            texts = [article(html or "", path) for html, path in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.join(winners, "host", "left"), extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = main_texts(read(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
