"""Main text of web pages: the article's blocks, without what a page shares with its neighbours."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Comments, declarations, and tags with their attributes. Quotes count only after an equals sign, and nothing is tried twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                 r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

#: Elements whose content isn't markup or isn't shown.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg"}
#: Elements that hold no main text.
CHROME = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class or role, and whole ids, that say the same of any element. Ids of headings are link targets.
CHROME_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


@dataclass
class Block:
    text: str
    chrome: bool
    article: bool


@dataclass
class Hidden:
    """An element taken for furniture: where its tag starts, whether it is or holds a main element, and
    the text lengths of its outermost articles."""

    start: int
    main: bool
    articles: list[int]


def blocks_of(html: str | None) -> list[Block]:
    """The page's blocks of text in order, each marked as page furniture or as part of an article.

    What is or holds the page's main element or its article is no furniture, whatever its name. The
    page's article is one that is longer than all article text outside of furniture: comments and
    teasers may be articles, too."""
    shown: set[int] = set()
    while True:
        out, hidden = _read_blocks(html or "", shown)
        more = {h.start for h in hidden if h.main}
        if not more:
            longest = max(hidden, key=lambda h: max(h.articles, default=0), default=None)
            if longest and max(longest.articles, default=0) > sum(len(b.text) for b in out if b.article and not b.chrome):
                more = {longest.start}
        if not more:
            return out
        shown |= more


def _names_furniture(element: str, attributes: str) -> bool:
    for m in NAMES.finditer(attributes):
        value = (m[2] or m[3] or m[4] or "").lower()
        if m[1].lower() == "id":
            if value in CHROME_NAMES and element not in HEADINGS:
                return True
        elif not CHROME_NAMES.isdisjoint(re.split(r"[^a-z]+", value)):
            return True
    return False


def _read_blocks(html: str, shown: set[int]) -> tuple[list[Block], list[Hidden]]:
    """The blocks and the furniture, of which no element starts at a place in ``shown``."""
    out: list[Block] = []
    found: list[Hidden] = []
    parts: list[str] = []
    hidden = ""  # the furniture we are in, and how many elements of its name are open there
    depth = in_article = inside = at = 0  # inside: how many articles are open in the furniture
    endless: set[str] = set()  # elements of RAW that no tag closes from here on

    def close() -> None:
        if text := SPACE.sub(" ", unescape("".join(parts))).strip():
            out.append(Block(text, bool(hidden), in_article > 0))
            if hidden and inside:
                found[-1].articles[-1] += len(text)
        parts.clear()

    while True:
        tag = TAG.search(html, at)
        parts.append(html[at:tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        ends, name = bool(tag[1]), (tag[2] or "").lower()
        if not ends and name in RAW:
            if name == "svg" and tag[3].endswith("/") or name in endless:
                continue
            if end := re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at):
                at = end.end()
            elif name == "svg":  # markup that was left open; what follows is shown
                endless.add(name)
            else:
                at = len(html)
            continue
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in CHROME and not tag[3]:
            continue
        starts_hidden = not ends and not hidden and name not in VOID and name not in ("html", "body") and tag.start() not in shown and (
            name in CHROME or _names_furniture(name, tag[3] or "") or (name == "header" and not in_article))
        if name in BLOCKS or starts_hidden or name == hidden:
            close()
        if starts_hidden:
            hidden, depth, inside = name, 1, 0
            found.append(Hidden(tag.start(), False, []))
        if hidden and name in ARTICLE:
            found[-1].main |= name == "main" and not ends
            if not ends and not inside:
                found[-1].articles.append(0)
            inside = max(inside + (-1 if ends else 1), 0)
        if starts_hidden:
            continue
        if hidden == name:
            depth += -1 if ends else 1
            hidden = hidden if depth else ""
        elif name in ARTICLE and not hidden:
            in_article = max(in_article + (-1 if ends else 1), 0)
    close()
    return out, found


def shared_lines(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """A longest common subsequence of two lists of lines, as pairs of positions."""
    where = defaultdict(list)
    for j, line in enumerate(b):
        where[line].append(j)
    ends: list[int] = []  # the smallest last position in b of a common subsequence, by length
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, j, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        pairs.append(chain[:2])
        chain = chain[2]
    return pairs[::-1]


def main_text(blocks: list[Block], shared: set[int]) -> str:
    """The page's own blocks, joined by empty lines: what is neither furniture by name nor shared with a
    neighbouring page. Inside an article that the page marks, shared blocks stay, as they are quotes. Where nothing
    is shared, nothing tells a frame apart, and a marked article stands alone."""
    kept = [b for k, b in enumerate(blocks) if not b.chrome and (b.article or k not in shared)]
    if not shared:
        kept = [b for b in kept if b.article] or kept
    return "\n\n".join(b.text for b in kept)


def _mark_shared(a: list[Block], b: list[Block], in_a: set[int], in_b: set[int]) -> None:
    """Adds the lines that the two pages share to those of either page, unless that page would then have
    no open text of its own: then it is a copy and not another article in the same frame."""
    pairs = shared_lines([x.text for x in a], [x.text for x in b])
    for blocks, marked, own in ((a, in_a, {i for i, _ in pairs}), (b, in_b, {j for _, j in pairs})):
        if any(not x.chrome and k not in marked and k not in own for k, x in enumerate(blocks)):
            marked |= own


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The path without query, fragment, closing slash and file ending."""
    path = F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*|[?#].*$", "")
    return F.regexp_replace(path, r"(\.[a-z]{2,5}|/)$", "")


@dataclass(frozen=True)
class Ranges:
    """The first and last sort key of each range that the pages are dealt into."""

    first: list[str]
    last: list[str]

    def of(self, key: str) -> list[int]:
        """The range of a key and, at its edge, the one next to it, which needs the page as a neighbour."""
        at = max(bisect_right(self.first, key) - 1, 0)
        return [at] + [at - 1] * (key == self.first[at] and at > 0) + [at + 1] * (key == self.last[at] and at + 1 < len(self.first))


def _ranges(keys: DataFrame) -> Ranges:
    """Ranges of about equal numbers of keys. Two keys a range reach the driver."""
    parts = 4 * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (keys.repartitionByRange(parts, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"), F.max("key").alias("last"))
             .select("first", "last").orderBy("first").collect())
    return Ranges([r["first"] for r in edges], [r["last"] for r in edges])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: id, url, ``text``, its length ``n_chars``, and ``n_shared``, the blocks that
    a neighbouring page has as well.

    Pages are sorted by host and path, and each is aligned with the pages before and after it on its
    host, line by line, by longest common subsequence. Shared lines are the site's frame and are dropped, except
    inside an article that the page itself marks: two articles may quote the same passage. Elements that are
    furniture by name, class or role are dropped unless they hold the article. The sort deals a large host over many
    tasks; pages at the edge of a task also go to the next one, so the result doesn't depend on how they are dealt.

    Null and empty pages give an empty text. Pages without a host have no neighbours. Repeated pages
    count as copies, which don't take each other's text away. An empty table gives an empty result. Other columns are ignored.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    place = F.concat_ws("\0", host_of(url), path_of(url), F.col(id_col).cast("string"))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          host_of(url).alias("host"), place.alias("key"))
    ranges = _ranges(source.select("key"))
    dealt = F.pandas_udf(lambda keys: keys.map(ranges.of), "array<int>")
    sorted_pages = (source.select("*", F.posexplode(dealt("key")).alias("guest", "range")).repartition("range")
                    .sortWithinPartitions("range", "key"))
    id_kind = to_arrow_type(source.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last = None
            for batch in batches:
                for i, u, html, host, _, guest, part in zip(*batch.columns, strict=True):
                    page = (i.as_py(), u.as_py(), (part.as_py(), host.as_py()), blocks_of(html.as_py()), set(), guest.as_py())
                    if last:
                        if page[2][1] and page[2] == last[2]:
                            _mark_shared(last[3], page[3], last[4], page[4])
                        yield last
                    last = page
            if last:
                yield last

        done: list[tuple] = []
        for i, u, _, blocks, shared, guest in rows():
            if guest:
                continue
            text = main_text(blocks, shared)
            done.append((i, u, text, len(text), len(shared)))
            if len(done) == 1000:
                yield _batch(done, id_kind)
                done = []
        if done:
            yield _batch(done, id_kind)

    id_type = source.schema["id"].dataType.simpleString()
    found = sorted_pages.mapInArrow(run, f"id {id_type}, url string, text string, n_chars long, n_shared long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})


def _batch(rows: list[tuple], id_kind: pa.DataType) -> pa.RecordBatch:
    kinds = (id_kind, pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["id", "url", "text", "n_chars", "n_shared"])
