"""Main texts of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over the elements of a page:
each element occurs once, optionally, or repeatedly, and texts that differ
between pages are slots.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import broadcast_if_small
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>", re.S | re.I)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*[\"']?([^\"'>]+)", re.I)
VOID = {"br", "img", "meta", "link", "input", "hr", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "img", "wbr", "br"}
# Elements that a new one of the same group ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "article", "main", "body"}
MAIN = {"article", "main"}
# Class words of these tell what else the page holds.
WHOLE = {"html", "body", *MAIN}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
               "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
GROUP = 4


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with the path of elements it stands in.

    End tags may be missing.  An element's label is its name, with ``!``
    after it if its class, id or role names a side part of the page.
    """
    stack: list[str] = []
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(stack), text

    for tag in TAG.finditer(page):
        parts.append(page[at:tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if not name:
            continue
        side = not tag[2] and "=" in tag[4] and name not in WHOLE and any(
            word in ASIDE_NAMES for names in CLASS.findall(tag[4]) for word in re.split(r"[^a-z]+", names.lower()))
        if name in INLINE and not side:
            if name == "br":
                parts.append(" ")
            continue
        yield from block()
        if tag[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].rstrip("!") == name:
                    del stack[k:]
                    break
            continue
        ended = ENDS.get(name, set()) | ({"p"} if name not in INLINE else set())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k] in ended:
                del stack[k:]
            elif stack[k].rstrip("!") in HOLDERS:
                break
        if name not in VOID and not tag[4].endswith("/"):
            stack.append(name + "!" * side)
    parts.append(page[at:])
    yield from block()


# A wrapper node is [label, optional, repeated, children]; a text is ["#", optional, repeated, its words or None].

def _merge(a: list, b: list) -> list:
    """One node that matches what either node matches."""
    if a[0] == "#":
        inner = a[3] if a[3] == b[3] else None
    else:
        inner = _align(a[3], b[3])
    return [a[0], a[1] or b[1], a[2] or b[2], inner]


def _shape(node: list) -> str:
    return node[0] if node[0] else "(" + " ".join(_shape(k) for k in node[3]) + ")"


def _fold(nodes: list[list]) -> list[list]:
    """Turn neighbours of the same shape, single or in groups of up to four, into one repeated node."""
    for size in range(1, GROUP + 1):
        out: list[list] = []
        for node in nodes:
            out.append(node)
            while len(out) >= size + 1:
                last, before = out[-size:], out[-size - 1]
                if size == 1 and _shape(before) == _shape(last[0]):
                    out[-2:] = [[*_merge(before, last[0])[:2], True, _merge(before, last[0])[3]]]
                elif size > 1 and before[0] == "" and [_shape(k) for k in before[3]] == [_shape(k) for k in last]:
                    group = ["", before[1], True, [_merge(x, y) for x, y in zip(before[3], last, strict=True)]]
                    out[-size - 1:] = [group]
                elif size > 1 and len(out) >= 2 * size and [_shape(k) for k in out[-2 * size:-size]] == [_shape(k) for k in last]:
                    group = ["", False, True, [_merge(x, y) for x, y in zip(out[-2 * size:-size], last, strict=True)]]
                    out[-2 * size:] = [group]
                else:
                    break
        nodes = out
    return nodes


def _align(a: list[list], b: list[list]) -> list[list]:
    """Align two sequences on their longest common subsequence; what only one has becomes optional."""
    x, y = [_shape(n) for n in a], [_shape(n) for n in b]
    if x == y:
        return [_merge(m, n) for m, n in zip(a, b, strict=True)]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if x[i] == y[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i] == y[j]:
            out.append(_merge(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(y) or i < len(x) and best[i + 1][j] >= best[i][j + 1]:
            out.append([a[i][0], True, *a[i][2:]])
            i += 1
        else:
            out.append([b[j][0], True, *b[j][2:]])
            j += 1
    return _fold(out)


def page_wrapper(found: list[tuple[tuple[str, ...], str]]) -> list:
    """The wrapper of a single page: its elements, neighbours that repeat folded together."""
    root: list = ["page", False, False, []]
    open_nodes: list[list] = [root]
    for path, text in found:
        depth = 0
        while depth < min(len(path), len(open_nodes) - 1) and open_nodes[depth + 1][0] == path[depth] and path[depth] != "p":
            depth += 1
        del open_nodes[depth + 1:]
        for label in path[depth:]:
            node: list = [label, False, False, []]
            open_nodes[-1][3].append(node)
            open_nodes.append(node)
        open_nodes[-1][3].append(["#", False, False, text if len(text) <= 200 else None])

    def fold(node: list) -> list:
        return node if node[0] == "#" else [*node[:3], _fold([fold(k) for k in node[3]])]

    return fold(root)


def slots(wrapper: list) -> dict[tuple[str, ...], bool]:
    """For each path of the wrapper, whether its texts vary.

    Texts that are there and the same on all pages are part of the template.
    """
    fixed: dict[tuple[str, ...], bool] = {}

    def walk(node: list, path: tuple[str, ...], optional: bool) -> None:
        for kid in node[3]:
            if kid[0] == "#":
                fixed[path] = fixed.get(path, True) and kid[3] is not None and not (optional or kid[1])
            else:
                walk(kid, (*path, kid[0]) if kid[0] else path, optional or kid[1])

    walk(wrapper, (), False)
    return {path: not (same and wrapper[2]) for path, same in fixed.items()}


def main_text(found: list[tuple[tuple[str, ...], str]], varies: dict[tuple[str, ...], bool]) -> str:
    """The main text among the blocks of one page.

    Menus, footers and the like don't belong to it.  If this page has text in
    ``article`` or ``main``, only that counts, otherwise texts that vary.
    Parts that only their class, id or role marks as aside are left out too,
    unless they hold most of the text, or, inside an article, all of it but
    headings: then the name tells of the layout.
    """
    def start(path: tuple[str, ...]) -> int | None:
        return next((k for k, label in enumerate(path) if label in MAIN), None)

    rows = [(path, text) for path, text in found if not ASIDE.intersection(path) and "header" not in path[:start(path)]]
    rows = [(path, text) for path, text in rows if start(path) is not None or varies[path]]
    inside = [(path, text) for path, text in rows
              if start(path) is not None and not any(label.endswith("!") for label in path[:start(path)])]
    rows = inside or rows
    released: set[tuple[str, ...]] = set()

    def mark(path: tuple[str, ...]) -> tuple[str, ...] | None:
        return next((path[:k + 1] for k, label in enumerate(path) if label.endswith("!") and path[:k + 1] not in released), None)

    while True:
        sizes: dict[tuple[str, ...] | None, int] = {None: 0}
        for path, text in rows:
            if not HEADINGS.intersection(path):
                sizes[mark(path)] = sizes.get(mark(path), 0) + len(text)
        free = sizes.pop(None)
        largest = max(sizes, key=sizes.__getitem__, default=None)
        if largest is None or (free > 0 if inside else 2 * sizes[largest] <= free + sum(sizes.values())):
            break
        released.add(largest)
    rows = [(path, text) for path, text in rows if mark(path) is None]
    return " ".join(text for path, text in [r for r in rows if start(r[0]) is not None] or rows)


def infer_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (JSON) from all ``pages(host, html)``.

    Each task aligns the pages it reads into one wrapper a host.  These are
    aligned in turn, first in 16 parts, then as a whole, so no task sees all
    pages of a large host.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[str, list] = {}
        for rows in batches:
            for host, page in zip(rows["host"], rows["html"], strict=True):
                own = page_wrapper(list(blocks(page)))
                merged[host] = [*_merge(merged[host], own)[:2], True, _merge(merged[host], own)[3]] if host in merged else own
        if merged:
            yield pd.DataFrame({"host": list(merged), "wrapper": [json.dumps(w) for w in merged.values()]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ordered = sorted(rows["wrapper"])
        wrapper = json.loads(ordered[0])
        for other in ordered[1:]:
            wrapper = [*_merge(wrapper, json.loads(other))[:2], True, _merge(wrapper, json.loads(other))[3]]
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(wrapper)]})

    kind = "host string, wrapper string"
    parts = pages.mapInPandas(scan, kind).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(16)))
    halves = parts.groupBy("host", "part").applyInPandas(join, kind)
    return materialize(spark, halves.groupBy("host").applyInPandas(join, kind), "wrappers")


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Extract the main text of every page with the wrapper of its host.

    White space inside a block becomes one space, and blocks are joined by
    one space.  Null and empty pages give an empty text.  Pages without a URL
    form a host of their own.  Rows may repeat; other columns are ignored.

    Returns ``page_id, url, text``.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = infer_wrappers(spark, rows.select("host", "html"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, dict[tuple[str, ...], bool]] = {}
        for part in batches:
            texts = []
            for wrapper, page in zip(part["wrapper"], part["html"], strict=True):
                if wrapper not in known:
                    known[wrapper] = slots(json.loads(wrapper))
                texts.append(main_text(list(blocks(page)), known[wrapper]))
            yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts})

    joined = rows.join(broadcast_if_small(wrappers, F.length("wrapper") + 64), "host")
    return joined.select("page_id", "url", "html", "wrapper").mapInPandas(scan, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all pages and their lengths in code points."""
    texts = main_texts(spark, read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
