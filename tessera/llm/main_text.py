"""The main text of web pages, by wrappers learned for each host.

A page is a tree of blocks.  The trees of a host's pages are aligned by simple
tree matching.  Text that stays the same on most of them belongs to the host's
template; text that varies is the article, together with the headings between.
Parts that name themselves as menus, adverts, comments and the like are left
out anywhere, as their text can vary, too.

Pages of one shape align node by node, so Spark adds up their statistics.  Each
distinct shape is matched with its host's commonest one, by itself, and what
they have in common is added up again.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import window_hashes, word_hashes
from tessera.llm.url_filter import url_host
from tessera.session import new_output_dir, write_table

#: A text is part of the template if it is the same on this share of a host's pages, and on so many at least.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 4

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
           "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "button", "select", "dialog"}
#: Words in classes, ids and roles of parts that are not the article.
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
                "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "notices", "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
                "sponsored", "subscribe", "toolbar", "widget"}
#: Words that stand beside these without another meaning: "comment-list" is aside, "search-tips" is not.
_PLAIN_NAMES = {"area", "bar", "block", "bottom", "box", "buttons", "container", "content", "footer", "form", "global", "header", "inner", "item", "items", "left", "links",
                "list", "main", "outer", "page", "panel", "right", "section", "site", "slot", "thread", "top", "unit", "wrap", "wrapper"}
_HEADINGS = {"h2", "h3", "h4", "h5", "h6"}

Tree = list[tuple[int, str]]


def parse(page: str | None) -> tuple[Tree, list[tuple[int, str]]]:
    """A page's nodes (parent and label) and its blocks of text (node and text), both in page order.

    Neighbours with equal labels are one node, so pages differ in shape only
    where their layout does.  Open tags are closed as browsers do.
    """
    page = page or ""
    nodes: Tree = [(-1, "")]
    last_child, stack, blocks, text = [-1], [0], [], []

    def end_block() -> None:
        if text and (found := " ".join("".join(text).split())):
            blocks.append((stack[-1], found))
        text.clear()

    def add(raw: str) -> None:
        text.append(html.unescape(raw) if "&" in raw else raw)

    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            add(page[at : match.start()])
        at = match.end()
        closes, tag, rest = match[1], (match[2] or "").lower(), match[3]
        if tag in _RAW and not closes:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif not tag or tag in _VOID or tag in _INLINE:
            continue
        elif closes:
            end_block()
            k = next((k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]][1].split(".")[0] == tag), None)
            if k:
                del stack[k:]
        else:
            end_block()
            open_tag = nodes[stack[-1]][1].split(".")[0]
            if open_tag == "p" or open_tag == tag in {"li", "tr", "td", "th", "dt", "dd", "option"}:
                stack.pop()
            given = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower()
            names = filter(None, ("-".join(re.findall(r"[a-z]+", name)) for name in given.split()))
            label, parent = ".".join([tag, *names]), stack[-1]
            if last_child[parent] < 0 or nodes[last_child[parent]][1] != label:
                last_child[parent] = len(nodes)
                nodes.append((parent, label))
                last_child.append(-1)
            stack.append(last_child[parent])
    add(page[at:])
    end_block()
    return nodes, blocks


def _children(tree: Tree) -> list[list[int]]:
    out: list[list[int]] = [[] for _ in tree]
    for i, (parent, _) in enumerate(tree):
        if parent >= 0:
            out[parent].append(i)
    return out


def match_trees(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the largest set of pairs of equal labels that keeps parents and order."""
    below_a, below_b = _children(a), _children(b)
    tables: dict[tuple[int, int], np.ndarray] = {}
    by_label: dict[str, list[int]] = {}
    for j, (_, label) in enumerate(b):
        by_label.setdefault(label, []).append(j)
    for i in reversed(range(len(a))):  # children come after their parents
        for j in by_label.get(a[i][1], ()):
            table = np.zeros((len(below_a[i]) + 1, len(below_b[j]) + 1), int)
            for x, c in enumerate(below_a[i], 1):
                for y, d in enumerate(below_b[j], 1):
                    both = tables.get((c, d))
                    table[x, y] = max(table[x - 1, y], table[x, y - 1], table[x - 1, y - 1] + (0 if both is None else both[-1, -1] + 1))
            tables[i, j] = table
    pairs, open_pairs = {}, [(0, 0)]
    while open_pairs:
        i, j = open_pairs.pop()
        pairs[i] = j
        table, x, y = tables[i, j], len(below_a[i]), len(below_b[j])
        while x and y:
            if table[x, y] == table[x - 1, y]:
                x -= 1
            elif table[x, y] == table[x, y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                open_pairs.append((below_a[i][x], below_b[j][y]))
    return pairs


def _is_aside(tree: Tree, i: int) -> bool:
    tag, *names = tree[i][1].split(".")
    if tag == "header":
        parent = tree[i][0]
        while parent >= 0 and tree[parent][1].split(".")[0] != "article":
            parent = tree[parent][0]
        return parent < 0
    if tag in _ASIDE_TAGS:
        return True
    words = [set(name.split("-")) for name in names]
    return tag not in {"html", "body", "article", "main"} and any(name & _ASIDE_NAMES and name <= _ASIDE_NAMES | _PLAIN_NAMES for name in words)


def article_nodes(tree: Tree, chars: np.ndarray, constant: np.ndarray) -> list[int]:
    """The nodes of ``tree`` whose text is the article, by the text in each and whether it is the template's."""
    aside = np.zeros(len(tree), bool)
    for i, (parent, _) in enumerate(tree):
        aside[i] = parent >= 0 and aside[parent] or _is_aside(tree, i)
    article = ~aside & ~constant & (chars > 0)
    if not article.any():  # nothing varies: all pages have the same text
        return np.flatnonzero(~aside & (chars > 0)).tolist()
    # A heading such as "Summary" is the same in all articles; the site's own name stands in an h1 or away from them.
    parents = {tree[i][0] for i in np.flatnonzero(article)}
    return [i for i, (parent, label) in enumerate(tree) if article[i] or constant[i] and not aside[i] and parent in parents and label.split(".")[0] in _HEADINGS]


def _shape(tree: Tree) -> int:
    """A number for the tree, equal for equal trees."""
    words = word_hashes(" ".join(f"{parent}:{label}" for parent, label in tree).encode())
    return int(window_hashes(words, len(words)).view(np.int64)[0])


_NODES = "array<struct<node:int,parent:int,label:string,low:long,high:long,chars:long,place:int>>"


def _tree(nodes: list[dict]) -> Tree:
    return [(node["parent"], node["label"]) for node in nodes]


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shape's nodes with their places in the host's commonest shape, or -1."""
    for batch in batches:
        for k, row in enumerate(batch.select(["nodes", "common"]).to_pylist()):
            pairs = match_trees(_tree(row["nodes"]), _tree(row["common"]))
            nodes = [{**node, "place": pairs.get(i, -1)} for i, node in enumerate(row["nodes"])]
            yield pa.RecordBatch.from_arrays([*(batch[c].slice(k, 1) for c in ("host", "shape", "pages")), pa.array([nodes], batch["nodes"].type)],
                                             ["host", "shape", "pages", "nodes"])


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The article's nodes of each shape, given the constant texts of its host."""
    for batch in batches:
        found = []
        for row in batch.select(["nodes", "template"]).to_pylist():
            template = {(text["place"], text["low"]) for text in row["template"] or ()}
            constant = np.array([node["low"] == node["high"] and (node["place"], node["low"]) in template for node in row["nodes"]])
            found.append(article_nodes(_tree(row["nodes"]), np.array([node["chars"] for node in row["nodes"]]), constant))
        yield pa.RecordBatch.from_arrays([batch["host"], batch["shape"], pa.array(found, pa.list_(pa.int32()))], ["host", "shape", "article"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """From ``host`` and ``html``: the nodes of the article for each ``host`` and ``shape`` of page."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[int]] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                tree, blocks = parse(page.as_py())
                shape, own = _shape(tree), [""] * len(tree)
                for node, text in blocks:
                    own[node] += text + "\n"
                for node, ((parent, label), text) in enumerate(zip(tree, own)):
                    words = word_hashes(text.encode())
                    digest = int(window_hashes(words, len(words)).view(np.int64)[0]) if len(words) else 0
                    seen = found.setdefault((host, shape, node, parent, label), [0, digest, digest, 0])
                    seen[:] = seen[0] + 1, min(seen[1], digest), max(seen[2], digest), seen[3] + len(text)
            columns = list(zip(*((*key, *value) for key, value in found.items()))) or [()] * 9
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema)], names)

    names = ["host", "shape", "node", "parent", "label", "pages", "low", "high", "chars"]
    schema = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4]
    rows = pages.select("host", "html").mapInArrow(measure, "host string, shape long, node int, parent int, label string, pages long, low long, high long, chars long")
    nodes = rows.groupBy(*names[:5]).agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("chars").alias("chars"))
    node = F.struct("node", "parent", "label", "low", "high", "chars", F.lit(-1).alias("place"))
    shapes = nodes.groupBy("host", "shape").agg(F.max("pages").alias("pages"), F.array_sort(F.collect_list(node)).alias("nodes"))
    shapes = write_table(shapes, new_output_dir(pages.sparkSession, "page_shapes"))
    hosts = shapes.groupBy("host").agg(F.max_by("nodes", F.struct("pages", "shape")).alias("common"), F.sum("pages").alias("host_pages"))
    placed = shapes.join(hosts.select("host", "common"), "host").mapInArrow(_placed, f"host string, shape long, pages long, nodes {_NODES}")
    placed = write_table(placed, new_output_dir(pages.sparkSession, "matched_shapes"))
    texts = placed.select("host", "pages", F.inline("nodes")).where("low = high AND place >= 0 AND chars > 0")
    counts = texts.groupBy("host", "place", "low").agg(F.sum("pages").alias("n"))
    common = F.col("n") >= F.greatest(F.lit(TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("host_pages"))
    # Few texts can be on half of all pages, so a host's template is no longer than a page.
    template = counts.join(hosts.select("host", "host_pages"), "host").where(common).groupBy("host").agg(F.collect_list(F.struct("place", "low")).alias("template"))
    return placed.join(template, "host", "left").select("host", "shape", "nodes", "template").mapInArrow(_articles, "host string, shape long, article array<int>")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per input row of ``page_id, url, html``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` has the article's blocks in page order, one a line.  It is empty
    for null and empty pages and where nothing but template is found.  Pages
    whose URL is null or has no host share one wrapper.
    """
    pages = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
        for batch in batches:
            parsed = [parse(page.as_py()) for page in batch["html"]]
            found = pa.array([[{"node": node, "text": text} for node, text in texts] for _, texts in parsed], kind)
            shapes = pa.array([_shape(tree) for tree, _ in parsed], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], shapes, found], ["page_id", "url", "host", "shape", "blocks"])

    # Written first, so that Spark knows its size and need not move the pages for a small table.
    wrappers = write_table(learn_wrappers(pages), new_output_dir(pages.sparkSession, "wrappers"))
    parsed = pages.mapInArrow(blocks, "page_id long, url string, host string, shape long, blocks array<struct<node:int,text:string>>")
    article = F.filter("blocks", lambda b: F.array_contains("article", b["node"]))
    text = F.array_join(F.transform(article, lambda b: b["text"]), "\n")
    return parsed.join(wrappers, ["host", "shape"], "left").select("page_id", "url", F.coalesce(text, F.lit("")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
