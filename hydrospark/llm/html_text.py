"""Main text of web pages.

Markup settles most of a page: scripts, menus, footers, adverts and the like
go, and what an ``article`` or ``main`` element holds is the text.  Every page is
also compared with the pages next to it by URL on its host: their lines are
aligned by longest common subsequence, and shared lines, which the site's
template wrote, are deleted.  Articles quote and copy each other, so within a
marked article a shared line is the template's only if it stands in a labelled
box of which all lines are shared, such as a notice that no list of labels knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hydrospark.llm.words import text_slices
from hydrospark.session import materialize, ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|iframe|svg|select|button|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
SPACED = frozenset(("br", "td", "th"))
MAIN = frozenset(("article", "main"))
#: Elements whose content is not part of the text; a header within an article holds its title and stays.
DROPPED = frozenset("aside dialog footer form head menu nav".split())
#: Words in a class, id or role that mark an element as something other than text.
DROPPED_LABELS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
                           "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related search share "
                           "sidebar social sponsored subscribe".split())
MAIN_TAG = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


#: Start tags that end an open element whose end tag is left out.
_CELLS = frozenset("td th tr tbody tfoot".split())
CLOSED_BY = {"head": BLOCKS | {"body"}, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELLS, "th": _CELLS,
             "tr": _CELLS - {"td", "th"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}}
STRUCTURE = BLOCKS | {"html", "head", "body", "td", "th"}


def _labels(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in LABELS.findall(attributes)).lower()


def _labelled(attributes: str) -> bool:
    return not DROPPED_LABELS.isdisjoint(_labels(attributes).split())


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of it (or else of the page) in order.

    Character references are decoded, white space within a block becomes one
    space, and empty blocks are left out.  Elements end where HTML ends them,
    also without an end tag.
    """
    marked, blocks = boxed_blocks(html)
    return marked, [text for text, _ in blocks]


def boxed_blocks(html: str) -> tuple[bool, list[tuple[str, str]]]:
    """:func:`page_blocks`, each with the labels of the innermost labelled element around it within the article."""
    marked, blocks = _walk(html, True)
    if not marked and MAIN_TAG.search(html):
        inner = _walk(html, False)  # what looks like a sidebar or a form holds the article itself
        return inner if inner[0] else (marked, blocks)
    return marked, blocks


def _walk(html: str, drop_outside: bool) -> tuple[bool, list[tuple[str, str]]]:
    """:func:`boxed_blocks`; elements that are no text are dropped within the article and, if asked for, outside of it."""
    inner: list[tuple[str, str]] = []
    outer: list[tuple[str, str]] = []
    parts: list[str] = []
    open_: list[str] = []
    boxes: list[str] = []  # for each open element, the labels that hold within it
    main = marked = at = 0
    dropped = None  # how many elements are open around the dropped one

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            (inner if main else outer).append((text, boxes[-1] if boxes else ""))

    def end(size: int) -> None:
        """Ends all but the outermost ``size`` open elements."""
        nonlocal dropped, main
        if dropped is None:
            main -= sum(name in MAIN for name in open_[size:])
        elif size <= dropped:
            main -= sum(name in MAIN for name in open_[size:dropped])
            dropped = None
        del open_[size:], boxes[size:]

    for found in MARKUP.finditer(html):
        if dropped is None:
            parts.append(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if dropped is None:
            if name in SPACED:
                parts.append(" ")
            elif name in BLOCKS:
                close()
        if found[2]:
            if name in open_:
                end(len(open_) - 1 - open_[::-1].index(name))
            continue
        while name in STRUCTURE:
            holder = next((place for place in range(len(open_) - 1, -1, -1) if open_[place] in STRUCTURE), None)
            if holder is None or name not in CLOSED_BY.get(open_[holder], ()):
                break
            end(holder)
        if name in VOID:
            continue
        if dropped is None:
            if (drop_outside or main) and (name in DROPPED or name == "header" and not main
                                           or name not in ("html", "body") and "=" in found[4] and _labelled(found[4])):
                close()
                dropped = len(open_)
            elif name in MAIN:
                main, marked = main + 1, 1
        own = _labels(found[4]) if main and name in BLOCKS and name not in MAIN and "=" in found[4] else ""
        open_.append(name)
        boxes.append(own or (boxes[-1] if boxes else ""))
    if dropped is None:
        parts.append(html[at:])
    close()
    return bool(marked), inner if marked else outer


def _prefix_scores(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` and each prefix of ``a``, by bit-parallel rows."""
    places: dict[int, int] = {}
    for at, value in enumerate(a):
        places[value] = places.get(value, 0) | 1 << at
    full = row = (1 << len(a)) - 1
    for value in b:
        hit = row & places.get(value, 0)
        row = ((row + hit) | (row - hit)) & full
    bits = np.frombuffer((row ^ full).to_bytes(len(a) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(bits, bitorder="little")[: len(a)], dtype=np.int64)])


def common_places(a: list[int], b: list[int], start: int = 0) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, in memory linear in both."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    ends = [*range(start, start + head)], [*range(start + len(a) - tail, start + len(a))]
    a, b, start = a[head : len(a) - tail], b[head : len(b) - tail], start + head
    if not a or not b:
        found = []
    elif len(b) == 1:
        found = [start + a.index(b[0])] if b[0] in a else []
    else:
        half = len(b) // 2
        cut = int(np.argmax(_prefix_scores(a, b[:half]) + _prefix_scores(a[::-1], b[half:][::-1])[::-1]))
        found = common_places(a[:cut], b[:half], start) + common_places(a[cut:], b[half:], start + cut)
    return ends[0] + found + ends[1]


def _neighbours(pages: DataFrame) -> DataFrame:
    """Adds ``before`` and ``after``: the pages next to each in order of host and path, those that mark an article apart.

    Pages are sorted by range, so a host of any size is spread over tasks; only
    the first and last page of each range meet in one task.
    """
    page = F.struct("host", "marked", "path", "lines")
    order = ["host", "marked", "path", "mark"]
    ranges = materialize(pages.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    order, parts = Window.partitionBy("part").orderBy("place"), Window.orderBy("part")
    edges = (ranges.groupBy("part").agg(F.min_by(page, "place").alias("first"), F.max_by(page, "place").alias("last"))
             .select("part", F.lag("last").over(parts).alias("earlier"), F.lead("first").over(parts).alias("later")))
    return (ranges.withColumn("before", F.lag(page).over(order)).withColumn("after", F.lead(page).over(order))
            .join(edges, "part")
            .select("mark", "host", "marked", "path", "lines", "boxes", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")))


def template_places(lines: list[int], boxes: list[int | None], others: list[list[int]]) -> list[int]:
    """Places of the lines in a marked article that the site's template wrote.

    These are the lines of a box that all stand on every neighbour too.  A
    neighbour that shares half of the article or more is a copy of it and tells
    nothing about the template.
    """
    shared = [set(common_places(lines, other)) for other in others]
    if any(2 * len(places) >= len(lines) for places in shared):
        return []
    own = {box for at, box in enumerate(boxes) if not all(at in places for places in shared)}
    return [at for at, box in enumerate(boxes) if box is not None and box not in own]


def _shared_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the lines that each page has from the template it shares with its neighbours."""
    for batch in batches:
        marks, shared = [], []
        for row in batch.to_pylist():
            others = [page for page in (row["before"], row["after"]) if page and (page["host"], page["marked"]) == (row["host"], row["marked"])]
            if others:
                marks.append(row["mark"])
                if row["marked"]:
                    shared.append(template_places(row["lines"], row["boxes"], [page["lines"] for page in others]))
                else:
                    nearest = max(others, key=lambda page: len(commonprefix([page["path"], row["path"]])))
                    shared.append(common_places(row["lines"], nearest["lines"]))
        yield pa.RecordBatch.from_arrays([pa.array(marks, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["mark", "shared"])


def _page_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every page, the boxes they stand in, and whether the page marks its article."""
    for batch in text_slices(batches, "html"):
        pages = [boxed_blocks(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("mark"), batch.column("host"), batch.column("path"), pa.array([marked for marked, _ in pages], pa.bool_()),
                                          pa.array([[text for text, _ in blocks] for _, blocks in pages], pa.list_(pa.string())),
                                          pa.array([[box or None for _, box in blocks] for _, blocks in pages], pa.list_(pa.string()))],
                                         ["mark", "host", "path", "marked", "blocks", "boxes"])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per input row: the key and URL columns, ``text`` (blocks joined by line feeds) and ``n_chars``.

    Null or empty html gives an empty text.  Repeated rows each get their text.
    A page without a host is compared with others without one.  Other columns
    are not read.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(key), F.col(url), F.coalesce(F.col(html), F.lit("")).alias("html"),
                        F.xxhash64(key, url, html).alias("mark"))
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    lines = (rows.select("mark", F.lower(F.substring_index(address, "/", 1)).alias("host"),
                         F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), "html")
             .mapInArrow(_page_lines, "mark long, host string, path string, marked boolean, blocks array<string>, boxes array<string>")
             .select("mark", "host", "path", "marked", F.transform("blocks", lambda block: F.xxhash64(block)).alias("lines"),
                     F.transform("boxes", lambda box: F.when(box.isNotNull(), F.xxhash64(box))).alias("boxes")))
    compared = materialize(lines.dropDuplicates(["mark"]).withColumn("copy", F.xxhash64("host", "marked", "lines", "boxes")))
    # Copies of a page count as one, so that they get the same neighbours and the same text.
    single = (compared.groupBy("copy").agg(F.min(F.struct("path", "host", "marked", "lines", "boxes")).alias("page"))
              .select(F.col("copy").alias("mark"), "page.*"))
    shared = _neighbours(single).mapInArrow(_shared_lines, "mark long, shared array<int>").withColumnRenamed("mark", "copy")
    shared = materialize(compared.select("mark", "copy").join(shared.where(F.size("shared") > 0), "copy").select("mark", "shared"))
    kinds = {column: rows.schema[column].dataType.simpleString() for column in (key, url)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for page, places in zip(batch.column("html").to_pylist(), batch.column("shared").to_pylist(), strict=True):
                gone = frozenset(places or ())
                texts.append("\n".join(block for at, block in enumerate(page_blocks(page)[1]) if at not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(url), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], [key, url, "text", "n_chars"])

    return (rows.join(shared, "mark", "left").select(key, url, "html", "shared")
            .mapInArrow(extract, f"`{key}` {kinds[key]}, `{url}` {kinds[url]}, text string, n_chars long"))
