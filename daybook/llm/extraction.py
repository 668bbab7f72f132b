"""Main text of web pages, with the site's recurring parts removed.

A page is read once into blocks of text. Elements that are never article text (menus, forms,
adverts, ...) are left out by their tag, role or class. The other containers are hashed with
their whole subtree and counted per host in Spark: a subtree that recurs on many different
pages of a host belongs to the site's template, and its blocks are deleted.
"""

from __future__ import annotations

import re
from html import unescape

import xxhash
from pyspark.sql import DataFrame, functions as F

from daybook.llm.tables import keep, map_rows
from pyspark.sql.types import StructType

# A quote opens a value only straight after an equals sign; stray ones are ordinary characters.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
                    r"""|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
SPACE = frozenset("br td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are text themselves: inside an article only their whole class can tell that they are not.
TEXTS = HEADINGS | frozenset("p blockquote pre li dt dd figcaption".split())
TITLE = re.compile(r"<(h[1-6])\b[^>]*>(.*?)</\1\b", re.DOTALL | re.IGNORECASE)
# Articles with less than this share of the page's text are cards beside a story of at least so many characters.
ARTICLE_SHARE, STORY_CHARS = 0.25, 200
CONTAINERS = frozenset("div section ul ol dl table figure details center".split())
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that hold no article text.
DROPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe "
                    "object svg canvas audio video menu dialog map title".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu "
                          "menubar toolbar".split())
# First words of class names and ids of menus, notices, adverts, sidebars and reader comments.
DROPPED_NAMES = re.compile(
    r"(?:^|\s)(?i:ads?|adverts?|advertis(?:ing|ements?)|adsense|banners?|sponsor(?:s|ed|ship)?|promos?|promot(?:ed|ions?)|cookies?"
    r"|consent|gdpr|notices?|popups?|modals?|overlays?|newsletters?|subscri(?:be|bers?|ptions?)|side-?bars?|widgets?|related"
    r"|recommend(?:ed|ations?)|shares?|sharing|socials?|breadcrumbs?|menus?|nav|navbar|navigation"
    r"|(?:site|page|main|global)[_-]?(?:header|footer|nav|menu)|headers?|footers?|masthead|comments?|disqus|respond|replies"
    r"|pagination|pager|skip-link|toolbars?|login|signup)(?=$|[\s_\d-]|[A-Z][a-z])")


def _dropped_by(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element holds no article text by its tag, role or style, and whether by its name.

    A form counts as a name: some sites wrap whole pages in one.
    """
    if tag in DROPPED:
        return True, False
    if tag == "form":
        return False, True
    if not attributes or tag in ("html", "body", "main"):
        return False, False
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role", "").lower() in DROPPED_ROLES:
        return True, False
    if "display:none" in values.get("style", "").replace(" ", "").lower():
        return True, False
    if in_article and tag in TEXTS:
        return False, any(found.end() == len(name) for name in (values.get("class") or "").split()
                          if (found := DROPPED_NAMES.match(name)))
    return False, any(DROPPED_NAMES.search(values.get(name, "")) for name in ("class", "id"))


class Page:
    """Blocks of a page and the subtrees they stand in, read in one pass over its markup.

    Names like "widget" also stand on wrappers of whole articles. If a page has such names, a pass
    before measures what they hold: an element that is or contains the article, or holds most of
    the page's text outside links, is not dropped by its name. Nor is a section of the article whose
    id only repeats its heading.
    """

    def __init__(self, html: str):
        self.html = html
        self.spared: frozenset[int] | None = None          # starts of elements that stay despite their names
        self._reset()
        self._read()
        if self.named:
            self.spared = self._spare()
            self._reset()
            self._read()

    def _reset(self) -> None:
        self.named: list[tuple[int, int, int, bool]] = []  # start, end, characters outside links, in the article
        self.articles: list[tuple[int, int, int, str]] = []    # characters, start, end, tag; outermost only
        self.prose = 0
        self.blocks: list[tuple[int, str]] = []            # region (2 article, 1 main, 0 other), text
        self.subtrees: list[tuple[int, int, int]] = []     # hash, first block, block after the last
        self.open: list[tuple] = []                        # tag, start, first block, dropped, named, prose before
        self.text: list[str] = []
        self.dropped = 0
        self.inside = {"article": 0, "main": 0, "header": 0, "heading": 0, "a": 0}

    def _spare(self) -> frozenset[int]:
        whole = [x for x in self.articles if x[3] == "article"] or self.articles
        _, article, _, _ = max(whole, default=(0, -1, 0, ""))
        own = {start for _, start, _, _ in whole}
        return frozenset(start for start, end, prose, inside in self.named
                         if start in own or start <= article < end or 2 * prose > self.prose
                         or inside and self._titled(start, end, prose))

    def _titled(self, start: int, end: int, prose: int) -> bool:
        """Whether an element's id is made from its heading's words, and most of it is no links."""
        title, markup = TITLE.search(self.html, start, end), MARKUP.match(self.html, start)
        if not title or not markup:
            return False
        words = re.findall(r"\w+", unescape(MARKUP.sub("", title[2])).lower())
        values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(markup[3])}
        text = len(" ".join(MARKUP.sub(" ", self.html[start:end]).split()))
        return len(words) > 1 and re.findall(r"[^\W_]+", values.get("id", "").lower()) == words and 2 * prose > text

    def _add(self, text: str) -> None:
        if not self.dropped:
            self.text.append(text)
            if self.spared is None and not self.inside["a"]:
                self.prose += len(text.strip())

    def _read(self) -> None:
        html, at = self.html, 0
        while found := MARKUP.search(html, at):
            if found.start() > at:
                self._add(html[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._close(tag, at)
                continue
            self._start(tag, attributes, found.start())
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
        self._add(html[at:])
        while self.open:
            self._pop(len(html))
        self._flush()

    def _start(self, tag: str, attributes: str, start: int) -> None:
        if tag in SPACE and not self.dropped:
            self.text.append(" ")
        elif tag not in INLINE:
            self._flush()
            if any(entry[0] == "p" for entry in self.open[-4:]):
                self._close("p", start)
        closes = CLOSES_ITSELF.get(tag)
        if closes and self.open and self.open[-1][0] in closes:
            self._pop(start)
        if tag in VOID:
            return
        dropped, named = _dropped_by(tag, attributes, self.inside["article"] > 0)
        if named and self.spared is not None:
            dropped = start not in self.spared
        if tag == "header" and not self.inside["article"]:
            dropped = True
        self.open.append((tag, start, len(self.blocks), dropped, named, self.prose))
        self.dropped += dropped
        self._count(tag, 1)

    def _count(self, tag: str, step: int) -> None:
        name = "heading" if tag in HEADINGS else tag
        if name in self.inside:
            self.inside[name] += step

    def _close(self, tag: str, end: int) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._pop(end)
                return

    def _pop(self, end: int) -> None:
        tag = self.open[-1][0]
        if tag not in INLINE and tag not in SPACE:
            self._flush()
        tag, start, first, dropped, named, before = self.open.pop()
        self._count(tag, -1)
        if named:
            self.named.append((start, end, self.prose - before, self.inside["article"] > 0))
        if tag in ("article", "main") and not self.inside[tag] and not self.dropped:
            self.articles.append((self.prose - before, start, end, tag))
        self.dropped -= dropped
        region = self._region()
        if not self.dropped and len(self.blocks) > first and (
                tag in CONTAINERS or not region and tag not in INLINE and tag not in ("html", "body", "article", "main")):
            digest = xxhash.xxh64_intdigest(self.html[start:end].encode())
            self.subtrees.append((digest - (1 << 63), first, len(self.blocks)))

    def _region(self) -> int:
        return 2 if self.inside["article"] else 1 if self.inside["main"] else 0

    def _flush(self) -> None:
        if not self.text:
            return
        text = "".join(self.text)
        self.text.clear()
        text = " ".join((unescape(text) if "&" in text else text).split())
        # Of a header inside the article only its headings belong to the text.
        if text and not (self.inside["header"] and not self.inside["heading"]):
            self.blocks.append((self._region(), text))

    def main(self) -> tuple[list[str], list[tuple[int, int, int]]]:
        """The articles' blocks, or those of the main element, or all; and subtrees among them.

        The narrowest region counts that holds a fair share of the page's text.
        """
        sizes = [sum(len(text) for region, text in self.blocks if region >= least) for least in range(3)]
        region = max(least for least in range(3) if least == 0 or sizes[least] > 0 and (
            sizes[least] >= ARTICLE_SHARE * sizes[0] or sizes[0] - sizes[least] < STORY_CHARS))
        places, kept = [0], []
        for block_region, text in self.blocks:
            if block_region >= region:
                kept.append(text)
            places.append(len(kept))
        subtrees = {(digest, places[first], places[last]) for digest, first, last in self.subtrees}
        return kept, sorted(s for s in subtrees if s[2] > s[1])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 min_pages: int = 20, small_pages: int = 4, small_share: float = 0.5) -> DataFrame:
    """``(id, url, blocks)`` per page: its main text as blocks in page order.

    Character references are decoded and white space inside a block is one space. A subtree is
    the site's template if it stands on at least ``min_pages`` different pages of the host, however
    many the host has. On small hosts ``small_share`` of the pages is enough, but at least
    ``small_pages``: on fewer, template and text cannot be told apart. Pages with the same text
    count once, so copies of a page do not erase each other. Paragraphs of an article are never counted, however common. Null, empty
    and textless pages have no blocks; pages without a host share one; repeated rows are
    extracted each; an empty table gives no rows.
    """
    named = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         F.col(url_column).alias("url"))
    schema = StructType([*named.schema.fields, *StructType.fromDDL(
        "host string, page long, blocks array<string>, subtrees array<struct<key:long,first:int,last:int>>").fields])
    host = F.lower(F.coalesce(F.try_parse_url(F.col(url_column), F.lit("HOST")), F.lit("")))

    def compute(row):
        blocks, subtrees = Page(row[4] or "").main()
        page = xxhash.xxh64_intdigest("\n".join(blocks).encode()) - (1 << 63)
        return (*row[:4], page, blocks, [dict(key=k, first=a, last=b) for k, a, b in subtrees])

    parsed = keep(map_rows(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), F.col(url_column),
                                        host.alias("host"), F.col(html_column)), compute, schema, rows=256), "page-blocks")
    seen = parsed.select("row", "host", "page", F.explode("subtrees.key").alias("key"))
    hosts = parsed.select(F.col("host").alias("_host"), "page").distinct().groupBy("_host").agg(F.count("page").alias("pages"))
    recurring = (seen.select("host", "key", "page").distinct().groupBy("host", "key").agg(F.count("page").alias("times"))
                 .where(F.col("times") >= min(min_pages, small_pages)).join(hosts, F.col("host") == F.col("_host"))
                 .where((F.col("times") >= min_pages) | (F.col("times") >= F.greatest(F.lit(small_pages), small_share * F.col("pages"))))
                 .select(F.col("host").alias("_host"), F.col("key").alias("_key")))
    template = keep(seen.join(recurring, (F.col("host") == F.col("_host")) & (F.col("key") == F.col("_key")))
                    .groupBy(F.col("row").alias("_row")).agg(F.collect_set("key").alias("removed")), "site-templates")
    clean = F.filter("blocks", lambda _, i: ~F.exists("subtrees", lambda s: F.array_contains("removed", s["key"])
                                                      & (s["first"] <= i) & (i < s["last"])))
    return (parsed.join(template, F.col("row") == F.col("_row"), "left")
            .select("id", "url", F.when(F.col("removed").isNull(), F.col("blocks")).otherwise(clean).alias("blocks")))
