"""Main text of web pages, with suffix arrays for pages that do not mark it.

A page's markup says where its article is, and which parts are menus, adverts and the like.
Words outside the article are put behind each other for some pages at a time. In the suffix
array of that stream, equal runs are neighbours and become one row. The rows of all streams
tell on how many different pages of its host a run stands; long runs on several of them are
the host's boilerplate. A page without a marked article keeps its other words as text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassenbuch.llm import words as W
from kassenbuch.llm.fm_index import suffix_array
from kassenbuch.llm.tables import map_batches, sent_if_small, table
from kassenbuch.llm.url_filter import host_and_path
from kassenbuch.session import materialize

# Words that a run must have to count as boilerplate.
RUN = 8
# Pages of a host with different main texts on which a run must stand.
SEVERAL = 5
# Pages whose words share a suffix array; it has no influence on the result.
PAGES = 1000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
MAIN = {"article", "main"}
# Elements whose class, id and role speak of the whole page.
WHOLE = MAIN | {"html", "body"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "title", "button", "select"}
# Elements that do not end the block of text around them.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements of an article that are its content whatever they are called.
CONTENT = INLINE | {
    "h1", "h2", "h3", "h4", "h5", "h6", "table", "caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th",
    "pre", "blockquote", "figure", "math",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NAMED = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?"""
    r"""|consent|disqus|menu|navigation|navbar|newsletter|notice|popup|promo|related|share|sharing|sidebar|social"""
    r"""|sponsor\w*|subscribe|widget)(?![a-z])""",
    re.IGNORECASE,
)
# Inside an article a class name counts only as a whole: one of these words, alone or with words
# that say nothing of their own ("related-posts", but not "related-work" or "share-price").
NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "consent", "disqus", "menu", "navigation", "navbar", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
NEUTRAL = {
    "area", "articles", "bar", "block", "box", "buttons", "container", "content", "form", "icons", "inner", "links",
    "list", "main", "page", "posts", "section", "site", "slot", "thread", "wrap", "wrapper",
}
CLASSES = re.compile(r"""(?<![a-z-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _is_named(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is called like furniture."""
    if not in_article:
        return bool(NAMED.search(attributes))
    if name in CONTENT:
        return False
    classes = " ".join("".join(found) for found in CLASSES.findall(attributes)).lower().split()
    parts = [set(re.split("[-_]+", one)) for one in classes]
    return any(words & NAMES and words <= NAMES | NEUTRAL for words in parts)


@dataclass
class Page:
    """Text of a page: the marked article, and blocks outside it (is furniture, text)."""

    marked: bool = False
    article: list[str] = field(default_factory=list)
    outside: list[tuple[bool, str]] = field(default_factory=list)


def read_page(source: str) -> Page:
    """Sort a page's blocks of text by the elements that they stand in.

    Character references are decoded and white space inside a block becomes one space.
    Unclosed elements end with their parent; stray end tags do nothing.

    An element named like furniture ("right-sidebar") may also be the frame of the whole page.
    So names count only beyond those that stand around all of the main text. Inside an article
    only whole class names count, and never those of headings, tables and inline elements.
    """
    parts: list[str] = []
    # Open elements: name, inside an article, inside furniture, elements around named like furniture.
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    blocks: list[tuple[bool, bool, int, str]] = []
    articles: list[int] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((*stack[-1][1:], text))

    at = 0
    for match in TOKEN.finditer(source):
        parts.append(source[at : match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        named = not match[2] and name not in WHOLE and bool(match[4]) and _is_named(name, match[4], stack[-1][1])
        if name in INLINE and not named and not any(name == open_ for open_, *_ in stack):
            continue
        end_block()
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in VOID and not match[4].endswith("/"):
            if stack[-1][0] == "p" and name not in INLINE:
                stack.pop()
            _, article, furniture, names = stack[-1]
            if name in MAIN and not furniture:
                articles.append(names)
            header = name == "header" and not article
            stack.append((name, article or name in MAIN, furniture or header or name in FURNITURE, names + named))
    parts.append(source[at:])
    end_block()
    return _sorted_blocks(blocks, articles)


def _sorted_blocks(blocks: list[tuple[bool, bool, int, str]], articles: list[int]) -> Page:
    """The page of all blocks (in an article, in furniture, names around, text).

    ``articles`` holds the names around each article. Articles inside named elements are the
    page's own only if they hold more text than what stands outside such elements.
    """
    around = min(articles, default=0)
    loose = [(names, len(text)) for article, furniture, names, text in blocks if not article and not furniture]
    inside = sum(len(text) for article, furniture, names, text in blocks if article and not furniture and names == around)
    marked = bool(articles) and sum(size for names, size in loose if names < around) <= inside
    if not marked:
        around = min((names for names, _ in loose), default=0)
    page = Page(marked)
    for article, furniture, names, text in blocks:
        furniture = furniture or names > around
        if not article:
            page.outside.append((furniture, text))
        elif marked and not furniture:
            page.article.append(text)
    return page


def _main_hash(page: Page) -> int:
    """Hash of a page's main text, or of all its text where it has none.

    Copies of an article under several urls share it, so they count as one page.
    """
    main = page.article if page.marked else [text for furniture, text in page.outside if not furniture]
    text = " ".join(main or [text for _, text in page.outside])
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def equal_runs(words: np.ndarray, first: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of some pages begin, equal runs next to each other, and their hashes.

    ``first`` holds each page's first word. Suffixes that begin with the same run are
    neighbours in the suffix array.
    """
    if len(words) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    page = W.text_of_word(first)
    order = suffix_array(words)
    order = order[order <= len(words) - run]
    order = order[page[order] == page[order + run - 1]]
    return order, W.window_hashes(words, run)[order]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run outside the articles of a few pages, with the places where it stands."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES):
            few = batch.slice(at, PAGES)
            read = [read_page(x.as_py() or "") for x in few.column("html")]
            outside = pa.array([" ".join(text for _, text in p.outside) for p in read], pa.string())
            parts, counts = [], [0]
            for _, _, data, offsets in W.text_slices(outside):
                hashes, first = W.word_hashes(data, offsets, W.BYTES_OF_WORDS, fold=False)
                parts.append(hashes)
                counts += np.diff(first).tolist()
            first = np.cumsum(counts)
            page = W.text_of_word(first)
            # Runs are compared within a host, so each host has words of its own.
            host = few.column("host").to_numpy().view(np.uint64)
            begins, runs = equal_runs(W.mix(np.concatenate(parts) ^ host[page]), first)
            if not len(runs):
                continue
            groups = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
            own = page[begins]
            places = {
                "pages": few.column("_key").to_numpy()[own],
                "mains": np.array([_main_hash(p) for p in read], np.int64)[own],
                "starts": (begins - first[own]).astype(np.int32),
            }
            ends = pa.array(np.append(groups, len(runs)).astype(np.int32))
            lists = {name: pa.ListArray.from_arrays(ends, pa.array(values)) for name, values in places.items()}
            yield pa.record_batch({"run": pa.array(runs[groups].view(np.int64)), **lists})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_repeated`` of every row of ``pages``.

    ``text`` is the marked article, or without one the words outside furniture that are not
    the host's boilerplate: runs of ``RUN`` words on ``SEVERAL`` pages with different main texts; empty for null and empty pages. ``n_repeated`` counts the words
    outside the article that the host repeats. Rows and ids may repeat or be null; a page
    without a host is judged with the others of that kind.
    """
    keyed = pages.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("_key"), "html")

    def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = [read_page(x.as_py() or "") for x in batch.column("html")]
        articles = [" ".join(p.article) if p.marked else None for p in read]
        blocks = [None if p.marked else [{"loose": not furniture, "text": t} for furniture, t in p.outside] for p in read]
        kind = pa.list_(pa.struct([("loose", pa.bool_()), ("text", pa.string())]))
        kept = {c: batch.column(c) for c in ("page_id", "url", "_key")}
        return pa.record_batch({**kept, "article": pa.array(articles, pa.string()), "blocks": pa.array(blocks, kind)})

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, unique = [], []
        for blocks, starts in zip(batch.column("blocks").to_pylist(), batch.column("starts").to_pylist()):
            repeated = {start + i for start in starts or () for i in range(RUN)}
            counts.append(len(repeated))
            at, left = 0, []
            for block in blocks or ():
                words = block["text"].split(" ")
                if block["loose"]:
                    left += [word for i, word in enumerate(words, at) if i not in repeated]
                at += len(words)
            unique.append(" ".join(left))
        return pa.record_batch(
            {
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": pc.coalesce(batch.column("article"), pa.array(unique, pa.string())),
                "n_repeated": pa.array(counts, pa.int64()),
            }
        )

    host = F.xxhash64(host_and_path(F.col("url"))[0]).alias("host")
    runs = keyed.select("_key", host, "html").mapInArrow(_runs, "run long, pages array<long>, mains array<long>, starts array<int>")
    runs = materialize(runs, "page-runs")
    # The least few of each row's texts tell whether there are several in all, also for a run
    # that stands on most pages of a large host.
    least = F.slice(F.array_sort(F.array_distinct("mains")), 1, SEVERAL)
    seen = runs.select("run", F.explode(least).alias("main")).repartition("run").distinct()
    common = materialize(seen.groupBy("run").count().where(F.col("count") >= SEVERAL).select("run"), "common-runs")
    places = runs.join(sent_if_small(common), "run").select(F.inline(F.arrays_zip("pages", "starts")))
    starts = places.groupBy("pages").agg(F.collect_set("starts").alias("starts"))
    own = map_batches(
        keyed, texts, "page_id long, url string, _key long, article string, blocks array<struct<loose:boolean,text:string>>"
    )
    joined = own.join(starts, own["_key"] == starts["pages"], "left").drop("_key", "pages")
    return map_batches(joined, cut, "page_id long, url string, text string, n_repeated long")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
