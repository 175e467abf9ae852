"""Main text of web pages, without the template of their site.

What surrounds an article recurs on other pages of the same host. Every container element of a page is
hashed with all that is in it, the hashes are counted over the host's pages, and elements that recur on many
different pages are deleted. Elements whose tag, role or class says that they aren't part of an article go as
well, so menus, adverts and forms that differ from page to page are left out too, unless the article is in them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.scans import written
from quarry.sources.tables import read_table

#: The start of a tag, comment or declaration.
MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)|(!--)|[!?/])")
#: A tag's attributes, up to its end. Only a quote that opens a value can hide a ">".
ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
ARTICLE = {"article", "main"}
#: Elements that are never part of an article; a header is, inside one.
ASIDE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "menu", "nav", "object", "select", "svg"}
#: Elements that a form holds only if it spans the page.
PAGE_PARTS = ARTICLE | {"footer", "h1", "header", "nav"}
#: Text and articles, whatever their class.
TEXT = ARTICLE | {"blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "p", "pre"}
#: Names in an element's class, id or role that say the same as ASIDE, alone or among PARTS.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "search", "share", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "toolbar"}
PARTS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons", "inner",
         "item", "items", "left", "links", "list", "main", "message", "outer", "page", "panel", "posts", "primary", "reader", "right",
         "secondary", "section", "site", "slot", "stories", "thread", "top", "unit", "user", "widget", "wrap", "wrapper"}
#: Start tags that end open elements, unless one of the last set was opened since: an item ends the item before it.
CELLS, PARAGRAPH = ({"td", "th"}, {"tr", "table"}), ({"p"}, {"button", "object", "table", "td", "th"})
IMPLIED_ENDS = {"li": [({"li"}, {"menu", "ol", "ul"})], "dt": [({"dt", "dd"}, {"dl"})], "dd": [({"dt", "dd"}, {"dl"})], "td": [CELLS], "th": [CELLS],
                "tr": [({"tr"}, {"table"})]} | dict.fromkeys(
    ["address", "article", "aside", "blockquote", "details", "div", "dl", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
     "main", "nav", "ol", "p", "pre", "section", "table", "ul"], [PARAGRAPH])
#: Elements that can be part of a site's template. Paragraphs and headings are text, which pages may well share.
CONTAINERS = {"aside", "center", "details", "div", "dl", "figure", "footer", "form", "header", "nav", "ol", "section", "table", "ul"}


def is_aside(tag: str, attributes: str, in_article: bool, follows_article: bool) -> bool:
    if tag in ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    if tag in TEXT and not (tag == "article" and follows_article):  # readers' comments may be articles too
        return False
    return any(is_aside_name(n) for m in ATTRIBUTE.finditer(attributes) for n in (m[2] or m[3] or m[4] or "").split())


def is_aside_name(name: str) -> bool:
    words = {w.lower() for w in re.findall(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+", name)}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PARTS


class Element(NamedTuple):
    """An open element: whether it is left out, is or lies in an article, and how long each list was before it."""
    tag: str
    aside: bool
    in_article: bool
    before: list[int]


class PageText:
    """The text of a page and the hashes of its containers, gathered in one pass whose time grows with the page's length."""

    def __init__(self, page: str, templates: frozenset[int]):
        self.page, self.templates = page, templates
        self.has_article = re.search(r"<(?:article|main)[\s>]", page, re.I) is not None
        self.pieces: list[tuple[str, bool]] = []  # text, and whether an article holds it
        self.texts: list[bool] = []  # one for each piece that isn't blank
        self.told: list[bool] = []  # one for each of them that is in an article and in no template
        self.containers: list[int] = []
        self.cuts: list[tuple[int, int]] = []  # pieces that are templates
        self.articles: list[bool] = []  # one for each article
        self.parts: list[bool] = []  # one for each of PAGE_PARTS
        self.stack: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of open elements in the stack, by tag; of all blocks under ""
        self.hashes: list[list] = []  # of open containers: hash so far, and where the part that it lacks begins
        self.read()
        self.close(0, len(page))

    def text(self) -> str:
        """The text of the articles, if they hold any, else of the whole page."""
        kept, at = [], 0
        for start, end in [*self.cuts, (len(self.pieces), 0)]:
            kept += self.pieces[at:start]
            kept.append((" ", True))
            at = end
        return " ".join("".join(t for t, in_article in kept if in_article).split()) or " ".join("".join(t for t, _ in kept).split())

    def read(self) -> None:
        page, at, quotes = self.page, 0, True
        while found := MARKUP.search(page, at):
            self.add(page[at:found.start()])
            if found[2] is None:
                end = page.find("-->", found.start() + 2) + 2 if found[3] else page.find(">", found.end())
                if end < found.end() - 1:
                    return  # the page ends in a comment
                at = end + 1
                continue
            tag, rest = found[2].lower(), ATTRIBUTES.match(page, found.end()) if quotes else None
            if rest is None:
                quotes = False  # the last quotes are never closed, so from here on they hide nothing
                end = page.find(">", found.end())
                if end < 0:
                    return  # the page ends in a tag
            else:
                end = rest.end() - 1
            at = end + 1
            if found[1]:
                self.end(tag, at)
            elif tag in RAW:
                if (closing := re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)) is None:
                    return
                at = page.find(">", closing.end()) + 1 or len(page)
            else:
                self.start(tag, page[found.end():end], found.start())
            if tag not in INLINE:
                self.pieces.append((" ", True))
        self.add(page[at:])

    def add(self, text: str) -> None:
        if text:
            in_article = bool(self.stack) and self.stack[-1].in_article
            self.pieces.append((unescape(text), in_article))
            if not text.isspace():
                self.texts.append(True)
                if in_article:
                    self.told.append(True)

    def last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element with one of the tags stands in the stack, -1 without one."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def start(self, tag: str, attributes: str, at: int) -> None:
        for ended, unless in IMPLIED_ENDS.get(tag, ()):
            if (place := self.last(ended)) > self.last(unless):
                self.close(place, at)
        if tag not in INLINE:
            self.pieces.append((" ", True))
        if tag in VOID or attributes.endswith("/"):
            return
        in_article = bool(self.stack) and self.stack[-1].in_article
        aside = is_aside(tag, attributes, in_article, bool(self.articles))
        before = [len(x) for x in (self.pieces, self.texts, self.told, self.containers, self.cuts, self.articles, self.parts)]
        self.places[tag].append(len(self.stack))
        if tag not in INLINE:
            self.places[""].append(len(self.stack))
        self.stack.append(Element(tag, aside, in_article or tag in ARTICLE, before))
        if tag in ARTICLE:
            self.articles.append(True)
        if tag in PAGE_PARTS:
            self.parts.append(True)
        if tag in CONTAINERS:
            if self.hashes:
                outer = self.hashes[-1]
                outer[0].update(self.page[outer[1]:at].encode("utf-8", "replace"))
            self.hashes.append([blake2b(digest_size=8), at])

    def end(self, tag: str, at: int) -> None:
        # An item's end tag doesn't reach out of a list in it, nor that of a part of a line out of a block.
        unless = [""] if tag in INLINE else {"li": ["menu", "ol", "ul"], "td": ["table"], "th": ["table"], "tr": ["table"]}.get(tag, [])
        if (place := self.last([tag])) > self.last(unless):
            self.close(place, at)

    def close(self, place: int, at: int) -> None:
        """End all elements from that place of the stack on."""
        while len(self.stack) > place:
            tag, aside, in_article, before = self.stack.pop()
            self.places[tag].pop()
            if tag not in INLINE:
                self.places[""].pop()
            n_pieces, n_texts, n_told, n_containers, n_cuts, n_articles, n_parts = before
            # What holds the page's first article, or is a form around the page, is no aside and no template.
            is_first = not n_told and not (self.stack and self.stack[-1].in_article)
            holds_article = is_first and len(self.articles) > n_articles
            if tag == "form":
                aside = aside and not (is_first and len(self.parts) > n_parts)
            elif tag not in ASIDE:
                aside = aside and not holds_article
            key = self.container_hash(at) if tag in CONTAINERS else 0
            if aside:
                del self.pieces[n_pieces:], self.texts[n_texts:], self.told[n_told:], self.containers[n_containers:], self.cuts[n_cuts:]
            elif tag in CONTAINERS and len(self.texts) > n_texts and not holds_article:
                key = key | 1 if in_article or not self.has_article else key & ~1
                self.containers.append(key)
                if key in self.templates:
                    self.cuts[n_cuts:] = [(n_pieces, len(self.pieces))]
                    del self.told[n_told:]
            elif tag in ARTICLE and len(self.cuts) > n_cuts and len(self.told) == n_told:
                del self.cuts[n_cuts:]  # an article that recurs whole is no template
                self.told.append(True)

    def container_hash(self, at: int) -> int:
        """Hash of the innermost open container, made from its own markup and text and the hashes of the containers in it."""
        hashed, start = self.hashes.pop()
        hashed.update(self.page[start:at].encode("utf-8", "replace"))
        if self.hashes:
            self.hashes[-1][0].update(hashed.digest())
            self.hashes[-1][1] = at
        return int.from_bytes(hashed.digest(), "big", signed=True)


def main_text(page: str, templates: frozenset[int] = frozenset()) -> tuple[str, list[int]]:
    """A page's text without the elements in ``templates``, and the hashes of its containers.

    The text is that of the ``article`` or ``main`` elements, if any holds text, else of the whole page. A hash is
    odd if its element may hold article text: inside such an element, or anywhere on a page that has none. Broken
    markup is read as browsers do, but for quotes that nothing closes: the tag ends at the next ">".
    """
    read = PageText(page, templates)
    return read.text(), read.containers


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def site_templates(pages: DataFrame, least_pages: int, least_text_pages: int) -> DataFrame:
    """By ``host`` and ``digest`` of a page, ``templates``: the hashes of its elements that recur on the host.

    ``pages`` has ``host``, ``digest`` and ``html``. Copies of a page count as one page.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [sorted(set(main_text(h or "")[1])) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(hashes, pa.list_(pa.int64()))], ["host", "digest", "hashes"])

    found = written(pages.select("host", "digest", "html").mapInArrow(run, "host string, digest string, hashes array<long>"), "elements")
    single = found.select("host", "digest", F.explode("hashes").alias("element")).distinct()
    may_be_text = F.col("element").bitwiseAND(1) == 1
    often = single.groupBy("host", "element").count() \
        .filter(F.col("count") >= F.when(may_be_text, least_text_pages).otherwise(least_pages)).select("host", "element")
    return written(single.join(often, ["host", "element"]).groupBy("host", "digest")
                   .agg(F.collect_list("element").alias("templates")), "templates")


def extract_main_text(df: DataFrame, html: str = "html", url: str = "url", least_pages: int = 5, least_text_pages: int = 8) -> DataFrame:
    """The other columns of ``df`` with ``text``, each page's main text, and ``n_chars``, its code points.

    A container element goes if it recurs on ``least_pages`` different pages of its host. Where it may be article text,
    inside an ``article`` or ``main`` or on a page without one, it must recur on ``least_text_pages``. Neither number depends
    on the size of the host. An article that recurs whole stays.
    Character references are decoded, each stretch of white space is one space, and blocks are joined by one. A null
    or empty page has an empty text. Pages without a host in their ``url`` count as one site.
    """
    kept = [c for c in df.columns if c not in (html, "text", "n_chars")]
    pages = df.select(F.struct(*kept).alias("row"), host(F.col(url)).alias("host"), F.md5(F.coalesce(html, F.lit(""))).alias("digest"),
                      F.col(html).alias("html"))
    templates = site_templates(pages, least_pages, least_text_pages)
    joined = pages.join(templates, ["host", "digest"], "left").select("row", "html", "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", frozenset(t or ()))[0] for h, t in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    schema = T.StructType([joined.schema["row"], T.StructField("text", T.StringType())])
    return joined.mapInArrow(run, schema).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
