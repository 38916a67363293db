"""Main text of web pages, with site templates removed.

Menus, banners and footers are the same markup on many pages of a site. So the element
subtrees of every page are hashed, the hashes are counted per host, and subtrees that recur
on many different pages of their host are deleted. Pages count as different if their longest
blocks of text differ, so that copies of one page count once. Writers repeat sentences, too: inside
an ``article`` or ``main`` element a single block only counts where notices stand, at its start
or end.

What a site repeats too rarely to count is recognised by its role instead: the element's
name, or a role, class or id such as ``sidebar`` or ``cookie-notice``. All other text stays,
inside an ``article`` or ``main`` element and outside.

Text comes in blocks (paragraphs, headings, list items, cells ...), with character
references decoded and white space inside a block turned into one space.

Defined results for odd input: a null, empty or markup-free page gives its text, if any;
unclosed elements end with the element around them; a null url is a host of its own; pages
that share an id share their templates; an empty table gives an empty table; input columns
named like an added column are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.tables import broadcast_if_small, stage, without

#: Different pages of a host on which a subtree must recur to be a template.
TEMPLATE_PAGES = 5
#: Memory that the templates of a page take, about.
TEMPLATES_ROW_BYTES = 400
#: The same for one template of a host.
TEMPLATE_BYTES = 100

#: Elements that never hold text of an article.
SKIPPED_TAGS = frozenset(
    "script style noscript template head nav footer aside form button select textarea iframe svg canvas object "
    "dialog menu datalist".split()
)
#: Elements that start a block of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content or end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LIST_TAGS = frozenset("ul ol dl table".split())
#: Elements that another one's start tag ends, if no list or table lies between.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
}
#: Elements whose content is not text at all.
SILENT_TAGS = frozenset("script style noscript template head textarea iframe svg canvas object datalist".split())
#: Words of a role, class or id that name boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu nav navbar navigation newsletter notice notices pagination popup promo related "
    "reply replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets "
    "complementary contentinfo search dialog alert modal overlay gdpr recommended".split()
)
#: The same for an ``article``, whose classes often tell about the page's layout.
ASIDE_ARTICLE_WORDS = frozenset("ad advert comment comments related replies reply sponsored".split())
_WORD = re.compile(r"[A-Z]?[a-z]+")

PARSED_SCHEMA = "longest long, blocks array<string>, subtrees array<struct<hash: long, first: int, last: int>>"


@dataclass
class Element:
    tag: str
    skips: bool
    owns: bool
    first: int
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


class PageParser(HTMLParser):
    """Blocks of text of one page that no role rules out, and the subtrees around them: hash, first and last block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.skipping = self.own = self.silent = 0
        self.text: list[str] = []
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
            self.end_open({"p"}, BLOCK_TAGS - {"p"})
        if tag in ENDS_BEFORE:
            self.end_open(ENDS_BEFORE[tag], LIST_TAGS)
        if tag in VOID_TAGS:
            return
        element = Element(tag, self.is_boilerplate(tag, attrs), tag in ("article", "main"), len(self.blocks))
        element.owns &= not element.skips
        element.digest.update(tag)
        self.open.append(element)
        self.skipping += element.skips
        self.own += element.owns
        self.silent += tag in SILENT_TAGS

    def end_open(self, tags: set[str], within: frozenset[str]) -> None:
        """End the innermost open element of these tags, unless one of `within` lies between."""
        for depth, element in enumerate(reversed(self.open), 1):
            if element.tag in tags:
                return self.end_elements(depth)
            if element.tag in within:
                return None
        return None

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED_TAGS or tag == "header" and not self.own:
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        named = {word.lower() for name, value in attrs if name in ("class", "id", "role") for word in _WORD.findall(value or "")}
        if tag == "article":
            return not named.isdisjoint(ASIDE_ARTICLE_WORDS)
        return not named.isdisjoint(BOILERPLATE_WORDS) or "header" in named and not self.own

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if any(element.tag == tag for element in self.open):
            self.end_open({tag}, frozenset())

    def end_elements(self, count: int) -> None:
        """End the last `count` open elements; an element's hash covers all that is inside it."""
        for _ in range(count):
            element = self.open.pop()
            self.skipping -= element.skips
            self.own -= element.owns
            self.silent -= element.tag in SILENT_TAGS
            if element.owns:
                self.subtrees = [x for x in self.subtrees if not element.first < x[1] == x[2] < len(self.blocks) - 1]
            if element.first < len(self.blocks):
                self.subtrees.append((element.digest.intdigest() - (1 << 63), element.first, len(self.blocks) - 1))
            if self.open:
                self.open[-1].digest.update(element.digest.digest())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def end_block(self) -> None:
        text, self.text = " ".join("".join(self.text).split()), []
        if not text:
            return
        if not self.skipping:
            self.blocks.append(text)
        if self.open:
            self.open[-1].digest.update(text.encode("utf-8", "replace"))

    def close(self) -> None:
        super().close()
        self.end_block()
        self.end_elements(len(self.open))


def _parse(pages: pd.Series) -> pd.DataFrame:
    parsed = []
    for html in pages:
        parser = PageParser()
        parser.feed(html or "")
        parser.close()
        longest = max(parser.blocks, key=len, default="").encode("utf-8", "replace")
        subtrees = [{"hash": x, "first": first, "last": last} for x, first, last in parser.subtrees]
        parsed.append((xxhash.xxh64_intdigest(longest) - (1 << 63), parser.blocks, subtrees))
    return pd.DataFrame(parsed, columns=["longest", "blocks", "subtrees"])


def site_templates(parsed: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, templates): the subtrees of each page that recur on its host."""
    subtrees = parsed.select("page_id", "host", "longest", F.explode(F.array_distinct("subtrees.hash")).alias("subtree"))
    recurring = (
        subtrees.groupBy("host", "subtree", "longest").agg(F.lit(1).alias("page"))
        .groupBy("host", "subtree").agg(F.count("page").alias("pages"))
        .where(F.col("pages") >= template_pages).select("host", "subtree")
    )
    recurring = broadcast_if_small(stage(recurring, "templates"), TEMPLATE_BYTES)
    return subtrees.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """`pages` (page_id, url, html) without html, with text (blocks joined by two line ends) and n_chars."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rest = without(pages, ["html", "text", "n_chars"]).columns
    parse = F.pandas_udf(_parse, PARSED_SCHEMA)
    parsed = stage(
        pages.withColumn("_parsed", parse("html")).select(
            "page_id", F.struct(*rest).alias("page"), host.alias("host"), "_parsed.longest", "_parsed.blocks", "_parsed.subtrees"
        ),
        "pages",
    )
    templates = stage(site_templates(parsed, template_pages), "templates")
    found = parsed.join(broadcast_if_small(templates, TEMPLATES_ROW_BYTES), "page_id", "left")
    deleted = F.filter("subtrees", lambda x: F.array_contains("templates", x["hash"]))
    deleted = F.flatten(F.transform(deleted, lambda x: F.sequence(x["first"], x["last"])))
    numbers = F.filter(F.sequence(F.lit(0), F.size("blocks")), lambda n: n < F.size("blocks"))
    kept = F.array_except(numbers, F.coalesce(deleted, F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda n: F.get("blocks", n)), "\n\n")
    return found.select("page.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
