"""The main text of web pages, by the style trees of their hosts.

A page is read into blocks of text and into elements, each a run of blocks. Elements that are furniture by
their tag or by a word in their class or id (menus, footers, adverts, forms and so on) are left out at once. Such a word does not
count where it would cost the page its article, or where it is only part of a name (``has-sidebar``) and most of the page's text is at
stake; nor is a form furniture that is wrapped around the page.

What looks like content but is not, such as notices and changing adverts in plain ``div``s, shows when the pages of a host are laid over each
other. At the same path of the tree, the main text is another on every page, while the rest has few layouts and few texts that come again and
again. A path tells elements of the same tag and names apart by their place among their siblings. For every path of a host, the entropies of its
layouts and of its texts give how many different ones there are in effect. The more of them for each page, the more
important the branch, and branches far less important than whole pages are removed from each page. A text's copies count by their logarithm, so one article copied to many pages
does not make all articles look alike. Inside an article only what hardly ever changes goes, and a branch that holds half of its pages' text or more always stays.
On few pages a branch can be the same by chance or because a text is there twice, so
its importance is drawn toward that of a whole page, the more so the fewer pages have it and the more of their text it holds.

Of what is left, the text is that of the page's ``article`` or ``main`` elements, unless there is far more text beside them.

Defined cases: null or empty html gives an empty text; a page without a host, or the only one of its host, is cleaned by tags
and names alone, and so are hosts whose pages are all alike; unclosed and cut-off markup is read as far as it goes; of repeated rows each is
returned; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.joins import join_measured
from starloom.operators.staging import stage

MIN_PAGES = 2
PRIOR_PAGES = 8  # as many pages speak for a branch that holds all their text, fewer for a smaller one
MIN_IMPORTANCE = 0.5  # of a branch, relative to whole pages
MIN_ARTICLE_IMPORTANCE = 0.05  # of a branch inside an article
MAIN_SHARE = 0.5  # of the pages' text, with which a branch always stays
MIN_ARTICLE_SHARE = 1 / 3  # of a page's text; with less, its articles are teasers
TEXT_WEIGHT = 0.9

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style textarea title".split())
FURNITURE_TAGS = frozenset("aside button dialog footer head menu nav object select svg template".split()) | RAW
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe widget".split())
CONTENT_TAGS = frozenset(("article", "main"))
PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements that close an open one of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                             "pre section table ul".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class Page:
    """``blocks`` of text in page order and ``elements`` (path, layout, first block, end), outermost last."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.elements: list[tuple[int, int, int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self._text: list[str] = []
        # Forms and elements with a furniture word: first block, end, tag, whether the word is a whole name, whether they hold an article.
        self._doubtful: list[tuple[int, int, str, bool, bool]] = []
        # Open elements: tag, path, child tags, first block, whether they are left out, their names if a furniture word is among them,
        # and how many children of each tag and names they have.
        self._open = [("", 0, [], 0, False, "", Counter())]
        self._read(html)
        self._leave_out_doubtful()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text = []
        if text:
            self.blocks.append(text)

    def _close(self) -> None:
        tag, path, children, first, left_out, doubtful, _ = self._open.pop()
        if tag not in INLINE or doubtful:
            self._end_block()
        if len(self.blocks) > first and not left_out:
            if tag in CONTENT_TAGS:
                self.articles.append((first, len(self.blocks)))
            if path:
                self.elements.append((path, xxh64_intdigest(" ".join(children)), first, len(self.blocks)))
            if doubtful:
                self._doubtful.append((first, len(self.blocks), tag, not FURNITURE_NAMES.isdisjoint(doubtful.split()),
                                       any(start >= first for start, _ in self.articles)))

    def _leave_out_doubtful(self) -> None:
        """Take out the blocks of furniture by name. Comments may be articles too, but not the only ones of their page."""
        if not self._doubtful:
            return
        elsewhere = any(all(not (whole_name and first <= start < end) for first, end, _, whole_name, _ in self._doubtful) for start, _ in self.articles)
        size = [0, *accumulate(map(len, self.blocks))]
        keep = [True] * len(self.blocks)
        for first, end, tag, whole_name, has_article in self._doubtful:
            most = 2 * (size[end] - size[first]) > size[-1] and not (tag == "form" and elsewhere)
            if (elsewhere or not has_article) if whole_name else not (has_article or most):
                keep[first:end] = [False] * (end - first)
        at = [0, *accumulate(keep)]
        self.blocks = [block for block, kept in zip(self.blocks, keep) if kept]
        self.elements = [(path, layout, at[a], at[b]) for path, layout, a, b in self.elements if at[a] < at[b]]
        self.articles = [(at[a], at[b]) for a, b in self.articles if at[a] < at[b]]

    def _read(self, html: str) -> None:
        at = 0
        while (found := _MARKUP.search(html, at)) is not None:
            left_out = self._open[-1][4]
            if not left_out:
                self._text.append(html[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                depth = next((k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] == tag), 0)
                while depth and len(self._open) > depth:
                    self._close()
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if tag not in INLINE and not left_out:
                self._end_block()
            if tag in VOID:
                continue
            ends = SIBLINGS.get(tag, set()) | ({"p"} if tag in CLOSES_PARAGRAPH else set())
            if ends:
                for k in range(len(self._open) - 1, 0, -1):
                    if self._open[k][0] in ends:
                        while len(self._open) > k:
                            self._close()
                        break
                    if self._open[k][0] not in INLINE:
                        break
            self._start(tag, attributes)
        if not self._open[-1][4]:
            self._text.append(html[at:])
        while self._open:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        names = " ".join(value.strip("\"'").lower() for _, value in _NAMES.findall(attributes)) if attributes else ""
        inside = any(x[0] in CONTENT_TAGS for x in self._open)
        left_out = parent[4] or tag in FURNITURE_TAGS or (tag == "header" and not inside)
        doubtful = not left_out and names and tag not in ("html", "body", "main") and not FURNITURE_NAMES.isdisjoint(_WORD.findall(names))
        if tag == "form" and not left_out:
            names, doubtful = f"{names} form", True
        if tag not in INLINE:
            parent[2].append(tag)
        # Paragraphs, headings and inline elements without a name of their own are part of the element around them.
        own = names or not (tag in INLINE or tag in PARAGRAPHS)
        path = 0
        if own and tag not in ("html", "body"):
            kind = f"{tag}.{names}"
            path = xxh64_intdigest(f"{parent[1]}/{kind}/{parent[6][kind]}") >> 2 << 1 | inside  # odd inside an article
            parent[6][kind] += 1
        if doubtful or left_out and not parent[4]:
            self._end_block()
        self._open.append((tag, path, [], len(self.blocks), left_out, names if doubtful else "", Counter()))

    def main_text(self, unimportant: set[int]) -> str:
        """The blocks of the page's articles, or of all of it if these are but a small part, without unimportant branches."""
        keep, in_article = [True] * len(self.blocks), [False] * len(self.blocks)
        for path, _, first, end in self.elements:
            if path in unimportant:
                keep[first:end] = [False] * (end - first)
        for first, end in self.articles:
            in_article[first:end] = [True] * (end - first)
        sizes = [len(block) * kept for block, kept in zip(self.blocks, keep)]
        if sum(size for size, inside in zip(sizes, in_article) if inside) > MIN_ARTICLE_SHARE * sum(sizes):
            keep = [kept and inside for kept, inside in zip(keep, in_article)]
        return " ".join(block for block, kept in zip(self.blocks, keep) if kept)


def host(url: Column) -> Column:
    """The host of a web address in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def unimportant_branches(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(host, paths): for each host that has any, the branches that vary far less than its pages do.

    Tasks count layouts and texts of each path before the shuffle, and the entropies are grouped sums, so a host
    with a large share of all pages is spread over its texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            shares: Counter = Counter()  # of the pages' text, summed
            for name, html in zip(batch["host"], batch["html"]):
                page = Page(html)
                seen[name, 0, True, _signed(xxh64_intdigest("\n".join(page.blocks)))] += 1
                size = [0, *accumulate(map(len, page.blocks))]
                for path, layout, first, end in page.elements:
                    text = name, path, True, _signed(xxh64_intdigest("\n".join(page.blocks[first:end])))
                    seen[text] += 1
                    shares[text] += (size[end] - size[first]) / size[-1]
                    seen[name, path, False, _signed(layout)] += 1
            yield pd.DataFrame([(*key, n, float(shares[key])) for key, n in seen.items()],
                               columns=["host", "path", "is_text", "value", "n", "share"])

    known = pages.select(host(F.col("url")).alias("host"), "html").where(F.col("host").isNotNull() & F.col("html").isNotNull())
    counts = known.mapInPandas(count, "host string, path long, is_text boolean, value long, n long, share double").groupBy(
        "host", "path", "is_text", "value").agg(F.sum("n").alias("n"), F.sum("share").alias("share"))
    weight = 1 + F.log("n")
    kinds = {"text": F.col("is_text"), "layout": ~F.col("is_text")}
    varied = counts.groupBy("host", "path").agg(
        F.sum("share").alias("share"),
        *[F.sum(F.when(kind, F.col("n"))).alias(f"{name}_n") for name, kind in kinds.items()],
        *[F.sum(F.when(kind, weight)).alias(f"{name}_w") for name, kind in kinds.items()],
        *[F.sum(F.when(kind, weight * F.log(weight))).alias(f"{name}_s") for name, kind in kinds.items()])

    def variety(name: str) -> Column:
        """From 0, always the same, to 1, always different: the exponential of the entropy is a number of different values."""
        total = F.col(f"{name}_w")
        entropy = F.log(total) - F.col(f"{name}_s") / total
        return ((F.exp(entropy) - 1) / (F.col(f"{name}_n") - 1)).alias(name)

    # Read twice below: stored, so that pages are not parsed again.
    measured = stage(pages.sparkSession, varied.where(F.col("text_n") >= max(2, min_pages)).select(
        "host", "path", "text_n", (F.col("share") / F.col("text_n")).alias("share"), variety("text"), variety("layout")
    ), "style-entropies")
    whole = measured.where("path = 0").select(F.col("host").alias("_host"), F.col("text").alias("_page"))
    importance = TEXT_WEIGHT * F.col("text") + (1 - TEXT_WEIGHT) * F.col("layout")
    prior_n = PRIOR_PAGES * F.col("share")
    drawn = (importance * F.col("text_n") + F.col("_page") * prior_n) / (F.col("text_n") + prior_n)
    least = F.when(F.col("path") % 2 == 1, min(MIN_ARTICLE_IMPORTANCE, min_importance)).otherwise(min_importance)
    low = measured.where((F.col("path") != 0) & (F.col("share") < MAIN_SHARE)).join(
        whole, F.col("host") == F.col("_host")).where(drawn < least * F.col("_page"))
    return low.groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """(page_id, url, text) for every page."""

    @F.pandas_udf("string")
    def extract(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(h).main_text(set(p) if p is not None else set()) if h else "" for h, p in zip(html, paths)], dtype=object)

    low = stage(pages.sparkSession, unimportant_branches(pages, min_pages, min_importance), "style-trees")
    named = pages.select("page_id", "url", "html", host(F.col("url")).alias("_page_host"))
    return join_measured(named, low, F.col("_page_host") == F.col("host")).select("page_id", "url", extract("html", "paths").alias("text"))
