"""The main text of web pages, without what a site repeats around it.

Pages of one host share templates. Merged into one style tree, its nodes show how much each branch
varies from page to page: text that reads the same everywhere (a notice, a byline, a call to subscribe)
has a low entropy, the article a high one. The text that stands directly in a branch of low importance is
removed from each page; branches below it are judged by their own text. Parts whose element or name says
that they are no article (menus, forms, adverts) are removed as a whole.

Only counts per node travel to build the tree. A host that holds a third of all pages is counted in
parts first. Most sites have no branch to remove, so the list of them is mostly small enough to send to
every task, and the pages stay where they are; a longer list is joined by host.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stage

# Elements that never hold main text.
SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav footer aside form button select"
    " textarea label fieldset dialog menu".split())
# Elements inside a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
MAIN = frozenset(("article", "main"))
# Words that name other parts of a page, and those that may stand before and after them in one name. A class,
# id or role counts only as a whole: "site-search" and "share-buttons" do, "has-sidebar" and "tag-search" don't.
PARTS = (
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    r"|newsletter|subscribe|signup|login|sidebar|widget|menu|nav\w*|breadcrumbs?|masthead|site-?header|footer"
    r"|share|sharing|social|search|toolbar|pager|pagination|complementary|contentinfo")
# Parts that often consist of articles themselves: readers' comments, and teasers of other pages.
ARTICLE_LISTS = (
    r"comments?|disqus|respond|reply|replies|(?:related|recommended)(?:-(?:articles?|content|pages|posts|reads|stories))?")
BEFORE = r"article|bottom|entry|google|main|mobile|post|primary|secondary|site|top"
AFTER = (
    r"area|bar|block|box|buttons?|container|form|group|icons?|inner|items?|links?|list|section|slot|title|unit"
    r"|wrap|wrapper|\d+")


def whole_names(parts: str) -> re.Pattern:
    """Finds names that consist of ``parts`` and the words around them."""
    return re.compile(rf"(?<!\S)(?:(?:{BEFORE}|{PARTS})-+)*(?:{parts})\d*(?:-+(?:{AFTER}|{PARTS}|{ARTICLE_LISTS}))*(?!\S)")


OTHER_PARTS, OTHER_ARTICLES = whole_names(PARTS), whole_names(ARTICLE_LISTS)

# Elements whose end tag may be left out: those that each one ends, and those around it that it can't end.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
}

LEAST_IMPORTANCE = 0.2
# How many pages the first guess about a branch counts for: it is as important as its share of the pages' text.
GUESS_PAGES = 2
BROADCAST_BYTES = 8 << 20


@lru_cache(maxsize=1 << 12)
def meaning(name: str) -> tuple[bool, bool]:
    """Whether an element's names stand for another part of the page, and for a list of other articles."""
    name = name.replace("_", "-")
    return bool(OTHER_PARTS.search(name)), bool(OTHER_ARTICLES.search(name))


def digest(text: str) -> int:
    """64 bits that stand for a text."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1 << 14)
def branch_below(branch: int, element: str) -> int:
    """The number of the style tree's node for an element that stands in the node ``branch``."""
    return digest(f"{branch}/{element}")


OUTSIDE = ("", 0, False, False, False, 0)


class PageBlocks(HTMLParser):
    """A page's text blocks in order: (branch of the style tree, place, text).

    The place is 2 inside an article, 1 inside one that stands among comments or teasers, else 0. The name of
    an element, or of one around it, never hides an article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Element, branch, skipped for good, skipped by name, among comments or teasers, place.
        self.open: list[tuple[str, int, bool, bool, bool, int]] = []
        self.blocks: list[tuple[int, int, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            _, branch, *_, place = self.open[-1] if self.open else OUTSIDE
            self.blocks.append((branch, place, text))

    def end_unclosed(self, tag: str) -> None:
        """End what the start of ``tag`` ends by itself, such as the table cell before it."""
        if tag == "p":
            if self.open and self.open[-1][0] == tag:
                self.open.pop()
            return
        ended, around = ENDS[tag]
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                del self.open[i:]
                return
            if self.open[i][0] in around:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE and tag != "span":
            return
        if tag == "span" and not attrs:  # counts only so that its end isn't taken for that of a span around it
            self.open.append((tag, *(self.open[-1] if self.open else OUTSIDE)[1:]))
            return
        if tag in EMPTY:
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
        if tag == "p" or tag in ENDS:
            self.end_unclosed(tag)
        _, branch, skipped, named_other, listed, place = self.open[-1] if self.open else OUTSIDE
        named = {k: (v or "").lower() for k, v in attrs}
        name = " ".join(named.get(k, "") for k in ("class", "id", "role"))
        skipped = (
            skipped or tag in SKIPPED or (tag == "header" and not place) or "hidden" in named
            or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""))
        if tag in MAIN:
            named_other, place = False, 1 if listed else 2
        elif tag not in ("html", "body"):
            other_part, other_articles = meaning(name)
            listed, named_other = listed or other_articles, named_other or other_part or other_articles
        self.open.append((tag, branch_below(branch, f"{tag}.{named.get('class', '')}"), skipped, named_other, listed, place))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        if tag not in INLINE:
            self.end_block()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not (self.open and (self.open[-1][2] or self.open[-1][3])):
            self.text.append(data)


def main_blocks(html: str | None) -> list[tuple[int, str]]:
    """(branch, text) of the blocks in a page's articles, or of all blocks if it has none.

    Articles among comments or teasers count only on pages without others.
    """
    blocks = PageBlocks(html or "").blocks
    best = max((place for _, place, _ in blocks), default=0)
    return [(branch, text) for branch, place, text in blocks if place == best]


def host_of(url: Column) -> Column:
    """The host in an address, in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def style_tree(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, branch, pages, importance) of every branch that holds text on two different pages or more.

    The importance starts from the entropy of the branch's text over the pages that hold it, as a share of
    the highest one that so many pages allow: 0 if all read the same, 1 if all differ, on sites of any size.
    A few pages prove little, as two of them may be versions of one article. So the branch's share of their
    text is averaged in with the weight of two pages: a short notice is found on two pages, while text that
    makes up nearly the whole page has to be the same on eight. Copies of a page count as one page.
    """
    def count(batches):
        for batch in batches:
            seen: set[tuple[str, int, int, int, float]] = set()
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts: dict[int, list[str]] = {}
                blocks = main_blocks(page)
                for branch, text in blocks:
                    texts.setdefault(branch, []).append(text)
                whole = " ".join(text for _, text in blocks)
                page_digest = digest(whole)
                for branch, parts in texts.items():
                    text = " ".join(parts)
                    seen.add((host, branch, digest(text), page_digest, len(text) / len(whole)))
            hosts, branches, held_texts, wholes, parts_of_page = zip(*seen, strict=True) if seen else ((),) * 5
            yield pa.record_batch({
                "host": pa.array(hosts, pa.string()), "branch": pa.array(branches, pa.int64()),
                "text": pa.array(held_texts, pa.int64()), "page": pa.array(wholes, pa.int64()),
                "share": pa.array(parts_of_page, pa.float64())})

    held = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(
        count, "host string, branch long, text long, page long, share double").distinct()
    times = held.groupBy("host", "branch", "text").agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("share"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    branches = times.groupBy("host", "branch").agg(
        F.sum("n").alias("pages"), entropy.alias("entropy"), (F.sum("share") / F.sum("n")).alias("share"))
    seen_part = F.col("pages") * F.col("entropy") / F.log("pages")
    return branches.where(F.col("pages") > 1).select(
        "host", "branch", "pages",
        ((seen_part + GUESS_PAGES * F.col("share")) / (F.col("pages") + GUESS_PAGES)).alias("importance"))


def unimportant_branches(tree: DataFrame) -> DataFrame:
    """(host, branches): those whose text hardly varies from page to page."""
    return tree.where(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(
        F.collect_set("branch").alias("branches"))


def extract_page_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) of every page.

    ``text`` joins the page's remaining blocks in order by one space, with white space inside a block
    turned into one space and character references decoded. It is empty for a null or empty page.
    Pages without a host are one site; repeated rows give repeated results. What a site repeats is
    found from its second page on.
    """
    low = stage(unimportant_branches(style_tree(pages, url, html)), "unimportant-branches").select(
        F.col("host").alias("site"), "branches")
    size = low.agg(F.sum(F.length("site") + 8 * F.size("branches"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        low = F.broadcast(low)
    met = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).withColumn(
        "host", host_of(F.col("url"))).join(low, F.col("host") == F.col("site"), "left")
    kind = dict(met.dtypes)["page_id"]

    def extract(batches):
        for batch in batches:
            texts = []
            for page, branches in zip(batch.column("html").to_pylist(), batch.column("branches").to_pylist(), strict=True):
                dropped = set(branches or ())
                texts.append(" ".join(text for branch, text in main_blocks(page) if branch not in dropped))
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return met.select("page_id", "url", "html", "branches").mapInArrow(extract, f"page_id {kind}, url string, text string")
