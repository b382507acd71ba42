"""Main text of web pages by removing what a site repeats on its pages.

Every page is read into blocks of text, each with the elements around it. The
subtrees of those elements are hashed and counted over all pages of a host. A
subtree that several different pages of a host share belongs to the site's
template and is deleted, with its text. Menus, advertisements and the like often
differ from page to page; those are known by the names of their elements.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold main text, whatever the site.
NEVER = frozenset("head nav footer aside form button dialog menu".split())
#: Elements of running text: they may recur in copies of an article.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table tr td th tbody thead dl dd dt figure "
                 "figcaption article main body html".split())
#: Elements that may recur in different articles, unless all their text is in links.
LISTS = frozenset("ul ol li".split())
#: Words in a class, id or role that name something beside the article.
BESIDE = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|newsletter|subscri\w+|popup|modal|menu|"
                    r"nav\w*|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|complementary|contentinfo")
#: Words that do so often, but also name sections and layouts.
UNSURE = re.compile(r"banner|notices?|side|header|related|recommend\w*|share|sharing|social|widget|search")
#: Words that may stand beside those above in one name, as in "site-footer".
PLACES = frozenset("site main top bottom left right primary secondary global list box bar block area slot wrap wrapper "
                   "container section link links button buttons post posts user reader signup form item items unit "
                   "inner panel overlay message row group".split())
#: Words that name a layout, too, if another word stands with them.
LAYOUT = re.compile(r"sidebar|menu|nav\w*")
PART = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACES = re.compile(r"\s+")
BLOCKS = "array<struct<text: string, marks: array<bigint>>>"


@lru_cache(10_000)
def beside(names: str) -> str:
    """Whether an element with these names lies beside the article: "surely",
    "perhaps" or "" (no). Every part of a name must be known: a "sidebar" does,
    but not what "has-sidebar"."""
    found = ""
    for name in names.split():
        parts = [p.lower() for p in PART.findall(name)]
        known = [p for p in parts if BESIDE.fullmatch(p) or UNSURE.fullmatch(p)]
        if known and all(p in known or p in PLACES for p in parts):
            if any(BESIDE.fullmatch(p) and not (len(parts) > 1 and LAYOUT.fullmatch(p)) for p in known):
                return "surely"
            found = "perhaps"
    return found


class _Element:
    __slots__ = ("tag", "out", "texts", "mark", "article", "plain", "unsure", "size", "titled")

    def __init__(self, tag: str, out: bool, article: bool, unsure: bool = False):
        self.tag, self.out, self.article, self.unsure = tag, out, article, unsure
        self.size = 0  # characters that may belong to the article
        self.titled = False  # whether it holds a main heading
        self.texts: list[str] = []
        self.plain = False  # whether it holds text outside links
        self.mark = None if tag in TEXT or tag in INLINE else [0]


def read_page(source: str | None) -> list[tuple[str, list[int]]]:
    """Blocks of text that may belong to the article, in page order, each with
    the hashes of the subtrees around it. Lists and their items have one only if
    all their text is in links. Unclosed elements end with the one around them.

    An element that only perhaps lies beside the article stays if it holds the
    main heading, or most of the page's text and not in links alone."""
    source = source or ""
    top = _Element("html", False, False)
    stack, blocks, line = [top], [], []
    link = False

    def end_block() -> None:
        text = SPACES.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            for element in stack:
                if element.mark is not None:
                    element.texts.append(text)
            if not stack[-1].out:
                top.size += len(text)
                unsure = [e for e in stack if e.unsure]
                for element in unsure:
                    element.size += len(text)
                    element.titled |= stack[-1].tag == "h1"
                blocks.append((text, [e.mark for e in stack if e.mark is not None], unsure))

    def close() -> None:
        element = stack.pop()
        stack[-1].plain |= element.plain
        if element.mark is not None and not (element.tag in LISTS and element.plain):
            content = "\n".join([element.tag, *element.texts]).encode()
            element.mark[0] = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)

    def add_text(text: str) -> None:
        line.append(text)
        stack[-1].plain |= not link and not text.isspace() and text != ""

    at = 0
    for match in TOKEN.finditer(source):
        add_text(source[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in INLINE:
            link = not match["end"] if tag == "a" else link
            continue
        if tag in VOID:
            if tag == "br":
                line.append(" ")
            else:
                end_block()
            continue
        end_block()
        if match["end"]:
            if any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and stack[-1].tag in (tag, "p"):
            close()
        names = " ".join(filter(None, (x for m in NAMED.finditer(match["attributes"]) for x in m.groups())))
        around = stack[-1]
        article = around.article or tag in ("article", "main") and not around.out
        side = beside(names) if names and tag not in ("html", "body", "article", "main") else ""
        out = around.out or tag in NEVER or tag == "header" and not around.article or side == "surely"
        stack.append(_Element(tag, out, article, side == "perhaps"))
    add_text(source[at:])
    end_block()
    while len(stack) > 1:
        close()
    return [(text, [m[0] for m in marks if m[0]]) for text, marks, unsure in blocks
            if all(e.titled or e.plain and 2 * e.size > top.size for e in unsure)]


def page_blocks(pages: DataFrame) -> DataFrame:
    """``pages`` (``_page``, ``_host``, ``_html``) with ``blocks`` for ``_html``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.struct([("text", pa.string()), ("marks", pa.list_(pa.int64()))])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                blocks = [[{"text": t, "marks": m} for t, m in read_page(h)]
                          for h in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(blocks, pa.list_(block))],
                                                 names=[*part.schema.names[:-1], "blocks"])

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "_html")
    return pages.mapInArrow(run, f"{head}, blocks {BLOCKS}")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html",
              least_pages: int = 5) -> DataFrame:
    """``key``, ``url`` and ``text``, the main text of each page.

    A subtree is part of the template if at least ``least_pages`` different pages
    of its host have it; pages with the same text count as one, so that copies of
    a page keep their text. Paragraphs, headings and whole articles are never
    taken for a template, as different pages may quote them.
    White space within a block becomes one space, blocks are joined by one. A
    null or empty page has an empty text. Pages without a url count as one host.
    Repeated rows each come back.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.xxhash64(url, source).alias("_page"),
                         host.alias("_host"), F.col(source).alias("_html"))
    # Texts are not kept between the two readings: they would take as much disk as the pages.
    marks = stage(pages.sparkSession, page_blocks(named.select("_page", "_host", "_html")).select(
        "_page", "_host", F.xxhash64("blocks.text").alias("content"),
        F.array_distinct(F.flatten("blocks.marks")).alias("marks")), "page-marks")
    marks = marks.select("_page", "_host", "content", F.explode("marks").alias("mark"))
    template = (marks.select("_host", "mark", "content").distinct().groupBy("_host", "mark")
                .agg(F.count("*").alias("n")).where(F.col("n") >= least_pages).select("_host", "mark"))
    # Once written, its size is known: if it is small, pages need not be shuffled to meet it.
    cut = stage(pages.sparkSession, marks.drop("content").distinct().join(template, ["_host", "mark"])
                .groupBy("_page").agg(F.collect_set("mark").alias("cut")), "page-cuts")
    kept = F.filter("blocks", lambda b: F.col("cut").isNull() | ~F.arrays_overlap(b["marks"], F.col("cut")))
    return page_blocks(named).join(cut, "_page", "left").select(
        F.col("_key").alias(key), F.col("_url").alias(url),
        F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
