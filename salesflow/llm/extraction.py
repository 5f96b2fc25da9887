"""Extract the main text of web pages with wrappers learned for each host.

Pages of one host that have the same containers share a layout. Texts that all
pages of a layout have in the same place belong to its template, all others
are content. The wrapper of a layout is the path to the lowest container that
holds all content outside menus and other side elements, and the template's
texts within it. Every page is then read through the wrapper of its layout.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.session import stage

SURE = 4
DEEPEST = 50
BLOCKS = "layout long, paths array<string>, keys array<long>, texts array<string>"

# Quotes count after an equals sign only; a tag that does not end before the next one begins is text.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>|<[/!?a-zA-Z][^<>]*\Z", re.S)
RAW_END = {name: re.compile(rf"</{name}\s*>|\Z", re.I) for name in ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTAINERS = {"article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}
NEVER_SIDE = {"article", "body", "main"}
LEFT_OUT = {"aside", "button", "dialog", "footer", "head", "header", "menu", "nav", "select"}
SIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:no|has|with|without)[_-]\S+", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """An element: ``key`` is its tag with its class.

    ``side`` elements hold no content. ``perhaps`` ones hold none unless they
    are around the main part of the page.
    """

    tag: str
    key: str = ""
    side: bool = False
    perhaps: bool = False
    children: list = field(default_factory=list)

    def nodes(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def element(tag: str, attributes: str) -> Node:
    named = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    # Names such as no-sidebar tell what is around or inside an element, not what it is.
    names = "" if tag in NEVER_SIDE else LAYOUT_NAMES.sub("", f"{named.get('class', '')} {named.get('id', '')} {named.get('role', '')}").strip()
    hidden = "hidden" in named or named.get("aria-hidden") == "true"
    key = f"{tag}.{named['class'].split()[0]}" if named.get("class", "").split() else tag
    whole = any(SIDE_NAMES.fullmatch(name) for name in names.split())
    return Node(tag, key, tag in LEFT_OUT or hidden or whole, tag == "form" or bool(SIDE_NAMES.search(names)))


def settle(root: Node) -> None:
    """Decide which elements are ``side``: also forms and those with names such as share-price, unless most text or a main heading is in them.

    An article's own header is part of it.
    """
    order, size, main = [(root, None, False)], {}, set()
    for node, _, inside in order:
        node.side &= not (inside and node.tag == "header")
        inside = (inside or node.tag in ("article", "main")) and not node.side
        order += [(child, node, inside) for child in node.nodes()]
    for node, parent, _ in reversed(order):
        size[id(node)] = size.get(id(node), 0) + sum(len(c) for c in node.children if isinstance(c, str))
        if node.tag in ("h1", "main"):
            main.add(id(node))
        if parent is not None and not node.side:
            size[id(parent)] = size.get(id(parent), 0) + size[id(node)]
            if id(node) in main:
                main.add(id(parent))
    for node, _, _ in order:
        node.side |= node.perhaps and id(node) not in main and 2 * size[id(node)] <= size[id(root)]


def parse(page: str) -> Node:
    """The element tree of a page. Inline markup is dropped, its text stays in the block around it."""
    root = Node("html", "html")
    stack, at = [root], 0
    while match := TAG.search(page, at):
        if match.start() > at:
            stack[-1].children.append(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag in INLINE or tag == "html":
            continue
        if tag in RAW_END:
            if not match[1]:
                at = RAW_END[tag].search(page, at).end()
        elif tag in VOID:
            stack[-1].children.append(" ")
        elif match[1]:
            if any(node.tag == tag for node in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        else:
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in CLOSES_ITSELF:
                stack.pop()
            node = element(tag, match[3])
            stack[-1].children.append(node)
            stack.append(node)
    if at < len(page):
        stack[-1].children.append(page[at:])
    settle(root)
    return root


def blocks(root: Node) -> list[tuple[str, str]]:
    """The texts of a page in their order with their containers, without elements that hold no content."""
    found, run, todo = [], [], [(iter(root.children), "html/")]
    while todo:
        children, path = todo[-1]
        child = next(children, None)
        if isinstance(child, str):
            run.append(child)
            continue
        if text := SPACE.sub(" ", html.unescape("".join(run))).strip():
            found.append((path, text))
        run = []
        if child is None:
            todo.pop()
        elif not child.side:
            todo.append((iter(child.children), inner_path(child, path)))
    return found


def inner_path(node: Node, path: str) -> str:
    """The path of what is in an element; beyond 50 containers it stays the same."""
    return f"{path}{node.key}/" if node.tag in CONTAINERS and path.count("/") <= DEEPEST else path


def containers(root: Node) -> set[str]:
    """The paths of a page's containers. Those within articles and tables are content, not layout."""
    found, todo = set(), [(root, "html/")]
    while todo:
        node, path = todo.pop()
        found.add(path)
        if node.tag != "article":
            todo += [(child, inner_path(child, path)) for child in node.nodes() if not child.side and child.tag != "table"]
    return found


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def read(page: str | None) -> tuple[int, list[str], list[int], list[str]]:
    """A page's layout, and the container, key and text of its blocks; the key stands for text and container."""
    tree = parse(page or "")
    found = blocks(tree)
    return digest(" ".join(sorted(containers(tree)))), [p for p, _ in found], [digest(p + t) for p, t in found], [t for _, t in found]


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """For each ``host`` and ``layout`` the ``path`` of the content and the keys of ``constant`` texts.

    All pages count. Where all have the same texts, there is no telling content
    from template, and everything is content. With two or three different
    pages, texts they share only help to find the path.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                layout, paths, keys, _ = read(page)
                # An entry without a path stands for the whole page.
                rows += [(host, layout, path, key) for key, path in {**dict(zip(keys, paths, strict=True)), digest(str(keys)): ""}.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], ["host", "layout", "path", "key"])

    @F.pandas_udf("string")
    def shared(first: pd.Series, last: pd.Series) -> pd.Series:
        common = [os.path.commonprefix([a or "", b or ""]) for a, b in zip(first, last, strict=True)]
        return pd.Series([c[: c.rfind("/") + 1] for c in common], dtype=object)

    found = pages.filter("html is not null").select("host", "html").mapInArrow(texts, "host string, layout long, path string, key long")
    counted = stage(found.groupBy("host", "layout", "path", "key").agg(F.count("*").alias("n")), "page-texts")
    sizes = counted.filter("path = ''").groupBy("host", "layout").agg(F.sum("n").alias("pages"), F.count("*").alias("different"))
    constant = (F.col("n") == F.col("pages")) & (F.col("different") > 1)
    content = F.when(~constant, F.col("path"))
    # The first and the last path in order share what all paths share.
    wrappers = counted.filter("path != ''").join(sizes, ["host", "layout"]).groupBy("host", "layout").agg(
        F.min(content).alias("first"), F.max(content).alias("last"), F.collect_list(F.when(constant & (F.col("different") >= SURE), F.col("key"))).alias("constant")
    )
    return stage(wrappers.select("host", "layout", shared("first", "last").alias("path"), "constant"), "wrappers")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with their main ``text``; needs ``page_id``, ``url`` and ``html``.

    Blocks of text are joined by a line break, white space within them is one
    space and character references are decoded. NULL or empty pages, and those
    without content, have an empty text. Pages with a NULL or malformed address
    share one wrapper. Existing columns ``text`` and ``host`` are replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.drop("text", "host").withColumn("host", host)
    wrappers = learn_wrappers(hosted).select(F.col("host").alias("_host"), F.col("layout").alias("_layout"), F.col("path").alias("_path"), F.col("constant").alias("_constant"))

    @F.pandas_udf(BLOCKS)
    def parts(page: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read(x) for x in page], columns=["layout", "paths", "keys", "texts"])

    parsed = hosted.withColumn("_page", parts("html"))
    joined = parsed.join(wrappers, (parsed["host"] == wrappers["_host"]) & (parsed["_page.layout"] == wrappers["_layout"]), "left")
    kept = F.filter(F.arrays_zip("_page.paths", "_page.keys", "_page.texts"), lambda b: b["paths"].startswith(F.coalesce("_path", F.lit(""))) & ~F.coalesce(F.array_contains("_constant", b["keys"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["texts"]), "\n")
    return joined.withColumn("text", text).drop("host", "_page", "_host", "_layout", "_path", "_constant")


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every stored web page and its length in characters."""
    pages = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
