"""The main text of web pages, without what a site puts around it.

Tags with their paths and text blocks are tokens.  Tokens of a site that occur on the same pages form an
equivalence class.  Classes that cover many pages, hold tags and keep their order are nested: each stands between the same two
tokens of the class around it.  Together they are the site's template; what lies between its texts are the slots that each
page fills.  Template text is left out if it stands in its place outside the article.  The article is what a page marks as
such, but for marked elements that only hold template text, else the element that holds most of the text in slots.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.llm.words import slices, span_hashes, text_bytes
from commentflow.sources.tables import read_table

# A class belongs to the template if it covers this part of a site's pages and at least so many of them.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title|object)\b[^>]*>.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-label)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
              "hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = set("nav footer aside menu dialog button".split())
_ASIDE_NAMES = set("ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent gdpr notice notices alert "
                   "sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer header masthead topbar comment comments reply replies discussion "
                   "share sharing social related recommended newsletter subscribe signup login search popup modal overlay widget pagination pager toolbar "
                   "complementary contentinfo hidden".split())
# Names that parts of an article's own text have as well.
_ARTICLE_NAMES = {"header", "alert"}
_CONTAINERS = {"body", "div", "section", "td"}


# Forms and elements with such names may also lay out the whole page, so they only count as _MAYBE an aside.
_MAYBE, _SURE = 1, 1 << 20


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    if tag in _ASIDE or tag == "header" and not in_article:
        return _SURE
    if tag in ("html", "head", "body", "article", "main"):
        return 0
    found = _MAYBE if tag == "form" else 0
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return _SURE
        if set(re.split(r"[^a-z]+", value.lower())) & (_ASIDE_NAMES - _ARTICLE_NAMES if in_article else _ASIDE_NAMES):
            found = _MAYBE
    return found


@dataclass
class Page:
    """What of a page is no aside, in page order."""

    texts: list[str] = field(default_factory=list)
    paths: list[int] = field(default_factory=list)  # a hash of the tags around each text
    inside: list[int] = field(default_factory=list)  # the container that holds each text; on a page that marks its article, the marked element
    parents: list[int] = field(default_factory=lambda: [0])  # the container around each container; 0 is the page; none if the article is marked
    tags: list[tuple[int, int]] = field(default_factory=list)  # path hashes of tags that occur once, and the number of texts before each


def read_page(html: str) -> Page:
    """The text blocks of a page that are no aside; only those in an article if there is one.

    What looks like an aside but holds the page's first article or main element lays out the page.  If all text
    is in such elements, that in the fewest of them is the page's.
    """
    page = Page()
    found: list[tuple[int, int, str, int, int]] = []
    text: list[str] = []
    # Tag, asides around it, marked element (an article's number, a main element's number below zero, or 0), path, container.
    open_: list[tuple[str, int, int, int, int]] = [("", 0, 0, 0, 0)]
    seen: set[str] = set()
    paths: Counter[int] = Counter()
    tags: list[tuple[int, int]] = []
    elements = 0

    def close_block() -> None:
        if text:
            plain = " ".join(unescape("".join(text)).split())
            if plain and open_[-1][1] < _SURE:
                found.append((*open_[-1][1:3], plain, *open_[-1][3:]))
            text.clear()

    def close(names: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] in names:
                del open_[k:]
                return
            if open_[k][0] in until:
                return

    for token in _TOKEN.finditer(html):
        _, slash, tag, attributes, words = token.groups()
        if words is not None:
            text.append(words)
        elif tag:
            tag = tag.lower()
            own = 0 if slash or tag in _EMPTY else _aside(tag, attributes, open_[-1][2] != 0)
            if tag in _BLOCKS or own or slash and open_[-1][0] == tag and len(open_) > 1 and open_[-1][1] != open_[-2][1]:
                close_block()
            elif tag == "br":
                text.append(" ")
            if slash:
                close((tag,))
            elif tag not in _EMPTY:
                if tag in _BLOCKS:  # ends an open paragraph
                    close(("p",), ("div", "article", "section", "td", "li", "blockquote", "main", "body"))
                if tag == "li":
                    close(("li",), ("ul", "ol", "menu"))
                is_main = tag in ("article", "main")
                if is_main and tag not in seen and open_[-1][1] < _SURE:
                    seen.add(tag)
                    open_ = [(name, 0, *rest) for name, _, *rest in open_]
                _, asides, article, path, container = open_[-1]
                path = crc32(tag.encode(), path)
                paths[path] += 1
                tags.append((path, len(found)))
                if is_main and (article == 0 or article < 0 and tag == "article"):
                    elements += 1
                    article = elements if tag == "article" else -elements
                if tag in _CONTAINERS:
                    page.parents.append(container)
                    container = len(page.parents) - 1
                open_.append((tag, asides + own, article, path, container))
    close_block()
    fewest = min((block[0] for block in found), default=0)
    kept = [i for i, block in enumerate(found) if block[0] == fewest]
    marked = [i for i in kept if found[i][1]]
    kept = marked or kept
    for _, article, plain, path, container in (found[i] for i in kept):
        page.texts.append(plain)
        page.paths.append(path)
        page.inside.append(article if marked else container)
    if marked:
        page.parents = []
    page.tags = [(path, bisect_left(kept, before)) for path, before in tags if paths[path] == 1]
    return page


def in_place(places: list[int | None]) -> set[int]:
    """The indexes of a longest increasing run of places, gaps allowed; None has no place."""
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for i, place in enumerate(places):
        if place is not None:
            k = bisect_left(ends, place)
            ends[k:k + 1], last[k:k + 1] = [place], [i]
            before[i] = last[k - 1] if k else -1
    kept, i = set(), last[-1] if last else -1
    while i >= 0:
        kept.add(i)
        i = before[i]
    return kept


def fill_slots(texts: list[str], tokens: list[int], inside: list[int], parents: list[int], template: list[int]) -> list[str]:
    """The texts of a page that are not its site's.

    Template texts out of their order count as the page's own.  Marked elements with text of the page's own are its article, whole;
    others are parts of the site, like a teaser on all pages.  Without marks, the article is the innermost container with most
    of the page's own text, in two blocks or more if there are as many.  Template text in it stays, like a
    heading that all articles have; where the body itself is the article, only between own texts.
    """
    order = {token: place for place, token in enumerate(template)}
    fixed = in_place([order.get(token) for token in tokens])
    own = [i for i in range(len(texts)) if i not in fixed]
    if not own:
        return texts
    if not parents:
        articles = {inside[i] for i in own}
        return [text for i, text in enumerate(texts) if inside[i] in articles]
    sizes, counts = [0] * len(parents), [0] * len(parents)
    for i in own:
        sizes[inside[i]] += len(texts[i])
        counts[inside[i]] += 1
    for k in range(len(parents) - 1, 0, -1):  # a container comes after those around it
        sizes[parents[k]] += sizes[k]
        counts[parents[k]] += counts[k]
    article = max(k for k in range(len(parents)) if 2 * sizes[k] > sizes[0] and counts[k] >= min(2, len(own)))
    within = [k == article for k in range(len(parents))]
    for k in range(article + 1, len(parents)):
        within[k] = within[parents[k]]
    first, last = (own[0], own[-1]) if parents[article] == 0 and article <= 1 else (0, len(texts))
    return [text for i, text in enumerate(texts) if i not in fixed or within[inside[i]] and first <= i <= last]


def _hashes(texts: list[str]) -> np.ndarray:
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    return span_hashes(data, bounds[:-1], bounds[1:], cased=True).view(np.int64) if len(data) else np.zeros(len(texts), np.int64)


def page_tokens(page: Page) -> tuple[list[int], list[bool]]:
    """A page's tokens in page order and which of them are tags.

    A text's token is a hash of it with its path and how often both came before."""
    times: Counter[tuple[int, str]] = Counter()
    named = []
    for path, text in zip(page.paths, page.texts, strict=True):
        named.append(f"{path} {times[path, text]} {text}")
        times[path, text] += 1
    texts = [(i, 1, token) for i, token in enumerate(_hashes(named).tolist())]
    order = sorted(texts + [(before, 0, path) for path, before in page.tags], key=lambda token: token[:2])
    return [token for *_, token in order], [not is_text for _, is_text, _ in order]


def nest(tokens: list[int], classes: dict[int, tuple[int, int]]) -> list[tuple[int, int, int]]:
    """How the classes of a page's tokens, in page order, lie in each other.

    ``classes`` gives a token's class and its number in it, from 0.  Returns each class with the one around it (0: none) and how many
    tokens of that come before it.  Classes out of order, or that begin inside another and end after it, are left out."""
    known = [classes[token] for token in tokens if token in classes]
    sizes = Counter(kind for kind, _ in known)
    seen: Counter[int] = Counter()
    around: dict[int, tuple[int, int]] = {}
    broken: set[int] = set()
    open_: list[int] = []
    for kind, number in known:
        if kind in broken:
            continue
        if kind not in around:
            around[kind] = (open_[-1], seen[open_[-1]]) if open_ else (0, 0)
            open_.append(kind)
        while open_[-1] != kind:
            broken.add(open_.pop())
        if number != seen[kind]:
            broken.add(open_.pop())
            continue
        seen[kind] += 1
        while open_ and seen[open_[-1]] == sizes[open_[-1]]:
            open_.pop()
    return [(kind, *place) for kind, place in around.items() if kind not in broken]


def unfold(classes: dict[int, list[int]], around: list[tuple[int, int, int]]) -> list[int]:
    """The tokens of nested classes in page order; ``around`` is as from :func:`nest`, neighbours in page order."""
    within: dict[tuple[int, int], list[int]] = {}
    for kind, parent, before in around:
        within.setdefault((parent, before), []).append(kind)
    order: list[int] = []
    todo = [(kind, 0) for kind in reversed(within.pop((0, 0), []))]
    while todo:
        kind, k = todo.pop()
        if k < len(classes[kind]):
            order.append(classes[kind][k])
            todo.append((kind, k + 1))
            todo += [(inner, 0) for inner in reversed(within.pop((kind, k + 1), []))]
    return order


def _templates(found: DataFrame) -> DataFrame:
    """The tokens of each host's template, in page order."""
    size = F.size("tokens")
    seen = F.transform("tokens", lambda token, i: F.struct(token.alias("token"), F.get("tags", i).alias("tag"), (i / size).alias("place")))
    tokens = found.select("host", "page", F.explode(seen).alias("seen")).groupBy("host", "seen.token", "seen.tag").agg(
        F.count("*").alias("pages"), F.sum(F.xxhash64("page").cast("decimal(38,0)")).alias("vector"), F.avg("seen.place").alias("place"))
    sizes = found.groupBy("host").agg(F.count("*").alias("size")).where(F.col("size") >= TEMPLATE_PAGES)
    # The sum of hashes of the pages that hold a token stands for its occurrence vector.  All tokens of a class are on the same pages, so
    # their mean places are in the order that they keep there.
    classes = tokens.where(F.col("pages") >= TEMPLATE_PAGES).join(sizes, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("size")).groupBy("host", "vector").agg(
        F.bool_or("tag").alias("tags"), F.max("pages").alias("pages"), F.min("place").alias("place"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "token"))), lambda own: own["token"]).alias("tokens"))
    classes = stored(classes.where("tags").select("host", F.xxhash64("vector").alias("class"), "pages", "place", "tokens"), "classes")
    by_host = classes.groupBy("host").agg(F.collect_list(F.struct("class", "tokens")).alias("classes"))

    def nested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, rows = [], []
            known: dict[str, dict[int, tuple[int, int]]] = {}
            for i, (host, tokens) in enumerate(zip(batch["host"].to_pylist(), batch["tokens"].to_pylist(), strict=True)):
                if host not in known:
                    known[host] = {token: (c["class"], k) for c in batch["classes"][i].as_py() for k, token in enumerate(c["tokens"])}
                places = nest(tokens, known[host])
                hosts += [host] * len(places)
                rows += places
            kinds, parents, before = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *[pa.array(c, pa.int64()) for c in (kinds, parents, before)]], ["host", "class", "parent", "before"])

    def unfolded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = [unfold({c["class"]: c["tokens"] for c in classes}, [(c["class"], c["parent"], c["before"]) for c in classes]) for classes in batch["classes"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(orders, pa.list_(pa.int64()))], ["host", "template"])

    places = found.select("host", "tokens").join(by_host, "host").mapInArrow(nested, "host string, class long, parent long, before long")
    # A class belongs where it lies on most of its pages.
    places = places.groupBy("host", "class", "parent", "before").agg(F.count("*").alias("times"))
    placed = classes.join(places, ["host", "class"]).where("2 * times > pages").groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("place", "class", "parent", "before", "tokens"))).alias("classes"))
    return placed.mapInArrow(unfolded, "host string, template array<long>")


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the column ``html`` by text (blocks joined by an empty line) and n_chars, also where such columns exist.

    Pages without a host in their address form a site of their own.  A null or empty page has an empty text.
    Repeated rows are pages of their own.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.struct(F.lit(0).alias("none_"), *[F.col(f"`{c}`") for c in kept]).alias("row"), host.alias("host"),
                        F.monotonically_increasing_id().alias("page"), F.coalesce(f"`{html}`", F.lit("")).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [read_page(page) for page in part["html"].to_pylist()]
                tokens, tags = zip(*map(page_tokens, found), strict=True) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["host"], part["page"], pa.array([page.texts for page in found], pa.list_(pa.string())), pa.array(tokens, longs),
                     pa.array(tags, pa.list_(pa.bool_())), pa.array([page.inside for page in found], ints), pa.array([page.parents for page in found], ints)],
                    ["row", "host", "page", "texts", "tokens", "tags", "inside", "parents"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [fill_slots(page, [token for token, tag in zip(tokens, tags, strict=True) if not tag], *rest)
                     for page, tokens, tags, *rest in zip(*(batch[c].to_pylist() for c in ("texts", "tokens", "tags", "inside", "parents", "template")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.list_(pa.string()))], ["row", "texts"])

    found = stored(rows.mapInArrow(split, f"row {kind}, host string, page long, texts array<string>, tokens array<long>, tags array<boolean>, "
                                          "inside array<int>, parents array<int>"), "blocks")
    # Written first, so that Spark knows their size and needn't move the pages to them if they are small.
    templates = stored(_templates(found.where("size(texts) > 0")), "templates")
    slots = found.join(templates, "host", "left").withColumn("template", F.coalesce("template", F.array().cast("array<long>"))).mapInArrow(filled, f"row {kind}, texts array<string>")
    text = F.array_join("texts", "\n\n")
    return slots.select(*[F.col("row").getField(c).alias(c) for c in kept], text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, folder, "pages"))
