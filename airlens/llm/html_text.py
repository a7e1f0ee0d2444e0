"""Main text of web pages, by what a site repeats and what its markup says.

The pages of one host are merged into a site style tree (Yi, Liu and Li,
2003).  A node stands for the elements at one path of tags and classes; it
counts the layouts and the contents found there.  Entropy over the host's
pages gives each node an importance: a branch that looks and reads the same on
every page is furniture, one that differs is content.  Branches of low
importance are removed from each page, along with those that the markup itself
names as menus, notices, adverts, forms or comments.  Single paragraphs go by
their text: one that most pages of the host repeat is a notice.  Copies of a page say
nothing about what a site repeats, so pages of equal text count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.words import slices
from airlens.sources.tables import read_table

# A node needs this many pages before its entropy says anything, and is
# removed below this importance (0: the same everywhere, 1: always different).
MIN_PAGES = 10
MIN_IMPORTANCE = 0.2
DECAY = 0.9
# Share of a host's pages that make a paragraph a notice.
NOTICE_SHARE = 0.8
# Stands for the page itself among the paths; paragraphs are below it.
PAGE = -1
# Pages of one host are dealt into so many parts when they meet its branches.
PARTS = 64

# Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "option", "button", "object", "canvas", "head"}
RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "title", "iframe"}
FURNITURE = {"nav", "header", "footer", "aside", "dialog", "menu"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "img", "br", "picture", "source",
}
# Elements that a new block closes when their own end tag is missing.
CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}
# Elements that are never removed for what the style tree says.
KEPT = CLOSED_BY_BLOCK | ARTICLE | {"#page", "html", "body"}
# Words in class, id or role that name furniture.
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|header|footer|masthead|comments?|replies|disqus|"
    r"share|sharing|social|related|search|login|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.IGNORECASE)
# An unclosed tag or quote lasts to the end of the page, as in a browser, so no
# part of a page is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)", re.DOTALL
)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
SPACES = re.compile(r"\s+")


class Element:
    """An open element: where it stands in the style tree and what it means.

    Some elements are furniture by their tag, as are comments.  Others only have
    a name that says so, or are forms; as pages often wrap all they hold in such
    an element, :meth:`judge` decides once the page is read.
    """

    __slots__ = ("tag", "path", "parent", "article", "dropped", "named", "furniture", "size", "holds_main", "layout", "text")

    def __init__(self, tag: str, names: str, anchor: str, parent: Element | None):
        style = tag + "".join("." + name for name in sorted([*names.split(), *anchor.split()]))
        self.tag, self.parent = tag, parent
        self.path = crc32(style.encode(), parent.path if parent else 0)
        self.article = tag in ARTICLE or bool(parent and parent.article)
        inner_header = tag == "header" and self.article
        if self.article:  # a header inside the article holds its title
            names = names.replace("header", "")
        # Inside the article an id is often made from a heading, so only a whole one counts.
        called = NAMED.search(names) or (NAMED.fullmatch if self.article else NAMED.search)(anchor)
        self.named = tag == "form" or (tag not in ARTICLE and tag not in ("html", "body") and bool(called))
        comments = self.named and bool(COMMENTS.search(f"{names} {anchor}"))
        marked = tag in RAW or comments or (tag in FURNITURE and not inner_header)
        self.dropped = marked or bool(parent and parent.dropped)
        self.furniture = self.holds_main = False
        self.size = self.layout = self.text = 0

    def judge(self, page_size: int) -> None:
        """Settle whether this is furniture: not by its name if it holds most of the page's text, or its main part."""
        wraps = 2 * self.size > page_size or self.holds_main
        self.furniture = self.dropped or (self.named and not wraps) or bool(self.parent and self.parent.furniture)


def read_blocks(html: str) -> tuple[list[tuple[str, list[Element]]], list[Element]]:
    """Text blocks in page order with their open elements, and all elements.

    Missing end tags, stray ones and unclosed comments are tolerated.  Every
    element keeps a checksum of its child tags and of its text.
    """
    stack: list[Element] = [Element("#page", "", "", None)]
    page = stack[0]
    elements, blocks, text = [], [], []

    def flush() -> None:
        block = SPACES.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if block:
            blocks.append((block, stack.copy()))
            code = block.encode("utf-8", "replace")
            size = 0 if stack[-1].dropped else len(block)
            for element in stack:
                element.text = crc32(code, element.text)
                element.size += size

    at, end = 0, len(html)
    while at < end:
        found = TOKEN.search(html, at)
        if found is None:
            text.append(html[at:])
            break
        if found.start() > at:
            text.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag in CLOSED_BY_BLOCK or (tag in CLOSED_BY_SAME and stack[-1].tag == tag):
            stack.pop()
        if tag == "body":  # an unclosed head ends here
            del stack[1:]
        stack[-1].layout = crc32(tag.encode(), stack[-1].layout)
        if tag in VOID:
            continue
        names = anchor = ""
        if found[3]:
            given = [(a[1].lower(), a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(found[3])]
            names = " ".join("cookie" if name == "hidden" else value for name, value in given if name != "id")
            anchor = " ".join(value for name, value in given if name == "id")
        element = Element(tag, names, anchor, stack[-1])
        if tag == "main" and not element.dropped:
            for outer in stack:
                outer.holds_main = True
        if tag in RAW_TEXT:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
        elif not found[3].endswith("/"):
            stack.append(element)
            elements.append(element)
    flush()
    for element in elements:
        element.judge(page.size)
    return blocks, elements


def paragraph_code(text: str) -> int:
    """What stands for a paragraph among the paths."""
    return PAGE - 1 - crc32(text.encode("utf-8", "replace"))


def main_text(html: str | None, low: set[int]) -> str:
    """The blocks of the article, or of the page if it has none, one a line.

    ``low`` holds the paths of unimportant branches of the page's host, and the
    codes of paragraphs that it repeats.  The article and what encloses it are
    never such branches.
    """
    return article_text(*read_blocks(html or ""), low)


def article_text(blocks: list[tuple[str, list[Element]]], elements: list[Element], low: set[int]) -> str:
    """:func:`main_text` of a page that is read already."""
    whole = not any(element.tag in ARTICLE and element.text and not element.furniture for element in elements)

    def unimportant(element: Element) -> bool:
        return element.path in low and element.tag not in KEPT and (whole or element.article)

    return "\n".join(
        text
        for text, path in blocks
        if (whole or path[-1].article) and not path[-1].furniture and not any(map(unimportant, path))
        and not (low and path[-1].tag == "p" and paragraph_code(text) in low)
    )


def low_branches(pages: DataFrame) -> DataFrame:
    """Per ``_host`` the array ``_low`` of paths whose branches say little.

    For each path: entropy of its layouts, and mean of one minus the entropy of
    each content over the pages that show it, both to the base of the path's
    page count; they are weighted by ``DECAY`` to the number of layouts.  Pages
    of a host with the same text, furniture aside, are one page here.  Codes of
    paragraphs on ``NOTICE_SHARE`` of these pages are among the paths.
    """
    kind = pa.list_(pa.struct([("path", pa.int64()), ("layout", pa.int64()), ("content", pa.int64())]))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_html"):
                codes, trees = [], []
                for html in part.column("_html").to_pylist():
                    blocks, elements = read_blocks(html or "")
                    merged: dict[int, tuple[int, int]] = {PAGE: (0, 0)}
                    merged |= {paragraph_code(text): (0, 0) for text, at in blocks if at[-1].tag == "p" and not at[-1].furniture}
                    for e in elements:
                        if e.text and not e.furniture and e.tag not in CLOSED_BY_BLOCK:
                            layout, text = merged.get(e.path, (0, 0))
                            merged[e.path] = layout * 31 + e.layout & 0xFFFFFFFF, text * 31 + e.text & 0xFFFFFFFF
                    text = article_text(blocks, elements, set()).encode("utf-8", "replace")
                    codes.append(blake2b(text, digest_size=16).digest())
                    trees.append([{"path": path, "layout": n[0], "content": n[1]} for path, n in sorted(merged.items())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("_host"), pa.array(codes, pa.binary()), pa.array(trees, kind)], names=["_host", "page", "nodes"]
                )

    schema = "_host string, page binary, nodes array<struct<path: bigint, layout: bigint, content: bigint>>"
    distinct = pages.select("_host", "_html").mapInArrow(nodes, schema).groupBy("_host", "page").agg(F.min("nodes").alias("nodes"))
    tree = distinct.select("_host", F.inline("nodes"))
    seen = tree.groupBy("_host", "path", "layout", "content").agg(F.count("*").alias("n"))
    # A paragraph has one row here, so rare ones need not go on.
    seen = seen.filter((F.col("path") >= PAGE) | (F.col("n") >= MIN_PAGES))
    node = ["_host", "path"]
    # One row per distinct layout and per distinct content of each node.
    kinds = seen.unpivot([*node, "n"], ["layout", "content"], "kind", "value")
    kinds = kinds.groupBy(*node, "kind", "value").agg(F.sum("n").alias("n"))
    layout, content = F.col("kind") == "layout", F.col("kind") == "content"
    sums = kinds.groupBy(*node).agg(
        F.sum(F.when(layout, F.col("n"))).alias("pages"),
        F.count(F.when(layout, 1)).alias("layouts"),
        F.sum(F.when(layout, F.col("n") * F.ln("n"))).alias("layout_sum"),
        F.sum(F.when(content, F.col("n") * F.ln("n"))).alias("content_sum"),
    )
    sums = sums.filter(F.col("pages") >= MIN_PAGES)
    # With counts n of m pages: both terms are 1 - sum(n ln n) / (m ln m).
    most = F.col("pages") * F.ln("pages")
    weight = F.pow(F.lit(DECAY), F.col("layouts"))
    importance = (1 - weight) * (1 - F.col("layout_sum") / most) + weight * (1 - F.col("content_sum") / most)
    # Pages and paragraphs have one layout and one content, so their importance is 0.
    low = sums.filter(importance < MIN_IMPORTANCE).groupBy("_host").agg(
        F.collect_list(F.struct("path", "pages")).alias("found"), F.max(F.when(F.col("path") == PAGE, F.col("pages"))).alias("all")
    )
    often = F.col("all") * NOTICE_SHARE
    removed = F.filter("found", lambda x: (x["path"] > PAGE) | ((x["path"] < PAGE) & (x["pages"] >= often)))
    return low.select("_host", removed["path"].alias("_low"))


def extract_text(pages: DataFrame, carry: tuple[str, ...] = ("page_id", "url"), url: str = "url", html: str = "html") -> DataFrame:
    """``carry`` columns, ``text`` and ``n_chars`` of every page.

    Null html is empty and gives empty text; pages without a host in their
    address form one site; repeated pages are extracted each.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(*carry, host.alias("_host"), pages[html].alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_html"):
                found = zip(part.column("_html").to_pylist(), part.column("_low").to_pylist())
                texts = [main_text(page, set(low or ())) for page, low in found]
                columns = [*map(part.column, carry), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*carry, "text", "n_chars"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    low = low_branches(rows).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.hash("_html"), F.lit(PARTS)))
    return dealt.join(low, ["_host", "_part"], "left").mapInArrow(run, f"{schema}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
