"""Main text of web pages, with templates learned from pages of the same host.

A page becomes a tree of the elements that hold text. The trees of a host are aligned by simple
tree matching and merged into one template. A node whose text is the same on every page belongs to
the template; a node whose text varies is a slot for content. Elements whose tag or role names another
purpose (navigation, footers, forms) never count as content. Those that only have a class or id word for
one (adverts, notices, comments) count if they hold the article or most of the text outside the template.

Copies of a page count once, as they say nothing about what different pages share. Templates are merged
inside each task first, so a host with very many pages sends one small tree per task to the last merge.
Only constant texts of a host go back to its pages.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshop.llm.common import stored

MIN_PAGES = 3
_MAX_HOSTS = 20_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\s(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)?)/?>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?<![a-z-])([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSED_BY_SAME = set("li dt dd tr td th option".split())
_NO_CONTENT = set("head nav footer aside form button menu dialog object audio video canvas".split())
_NO_CONTENT_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar".split())
_NO_CONTENT_WORDS = set(
    "ad ads advert adverts advertisement adsense sponsor sponsored banner promo promotion cookie cookies consent gdpr notice "
    "notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead comment "
    "comments disqus replies share sharing social related recommended newsletter subscribe signup login pagination pager "
    "toolbar skip".split()
)
_SPACE = re.compile(r"\s+")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements nested deeper than this share the node of the last level, in templates only.
_LEVELS = 64


@dataclass
class Doubt:
    """An element whose class or id speaks against content, inside other such elements."""

    number: int
    around: Doubt | None
    cleared: bool = False


@dataclass
class Block:
    """A run of text in one block element; ``path`` names the elements around it.

    ``doubt`` is the innermost of them whose class or id speaks against content.
    """

    path: tuple[str, ...]
    text: str
    in_article: bool
    doubt: Doubt | None = None


def _purpose(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """The name of an element (tag and class), whether it can hold content, and whether its words speak against it."""
    fine = tag not in _NO_CONTENT and (tag != "header" or in_article)
    if not attributes.strip():
        return tag, fine, False
    found = {m[0].lower(): m[1] or m[2] or m[3] for m in _ATTRIBUTE.findall(attributes)}
    words = set(re.split(r"[\s_-]+", f"{found.get('class', '')} {found.get('id', '')}".lower()))
    hidden = re.search(r"\shidden(?:\s|$)|aria-hidden\s*=\s*.?true|display\s*:\s*none", attributes, re.IGNORECASE)
    fine, doubtful = fine and not hidden, False
    if tag not in ("html", "body"):
        fine = fine and found.get("role", "").lower() not in _NO_CONTENT_ROLES
        doubtful = bool(words & _NO_CONTENT_WORDS) or ("header" in words and not in_article)
    # Many systems give the body of every page classes of its own.
    return f"{tag}.{found['class'].lower()}" if found.get("class") and tag != "body" else tag, fine, doubtful


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in page order, without elements that cannot hold content.

    If an ``article`` or ``main`` element holds text, only such elements count. Elements around the
    first ``main``, or the first ``article`` in it or on a page without one, are never in doubt.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    names: list[str] = []
    open_tags: Counter[str] = Counter()
    texts: list[str] = []
    skipped_from, article_from = None, None
    doubts: list[tuple[int, Doubt]] = []
    opened, main_seen, article_seen = 0, False, False

    def close_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(texts))).strip()
        texts.clear()
        if text:
            blocks.append(Block(tuple(names[:_LEVELS]), text, article_from is not None, doubts[-1][1] if doubts else None))

    def pop_to(depth: int) -> None:
        nonlocal skipped_from, article_from
        closed = [tag for tag, _ in stack[depth:]]
        outer = sum(tag not in _INLINE for tag in closed)
        if skipped_from is None and outer:
            close_block()
        del stack[depth:]
        del names[len(names) - outer :]
        open_tags.subtract(closed)
        while doubts and doubts[-1][0] >= depth:
            doubts.pop()
        if skipped_from is not None and depth <= skipped_from:
            skipped_from = None
        if article_from is not None and depth <= article_from:
            article_from = None

    def clear_doubts() -> None:
        for _, doubt in doubts:
            doubt.cleared = True

    at = 0
    # The added mark ends a tag that the page leaves open at its end.
    for markup in _MARKUP.finditer(page + ">"):
        if skipped_from is None and markup.start() > at:
            texts.append(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or markup[6] or "").lower()
        if not tag:
            continue
        if markup[2] or markup[5]:
            if open_tags[tag] > 0:
                pop_to(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in _VOID:
            if skipped_from is None:
                texts.append(" ")
            continue
        if tag not in _INLINE:
            last = stack[-1][0] if stack else ""
            closes = "p" if tag not in _CLOSED_BY_SAME else tag
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
            if depth is not None and stack[depth][0] == closes and last != "button":
                pop_to(depth)
            if skipped_from is None:
                close_block()
        name, fine, doubtful = _purpose(tag, markup[4] or markup[7] or "", article_from is not None)
        if skipped_from is None and (not fine or (doubtful and tag in _INLINE)):
            if tag in _INLINE:
                texts.append(" ")
            skipped_from = len(stack)
        if doubtful and skipped_from is None:
            opened += 1
            doubts.append((len(stack), Doubt(opened, doubts[-1][1] if doubts else None)))
        if tag in ("article", "main") and skipped_from is None:
            if tag == "main" and not main_seen:
                main_seen, article_seen = True, False
                clear_doubts()
            elif tag == "article" and not article_seen and (not main_seen or open_tags["main"] > 0):
                article_seen = True
                clear_doubts()
            # Doubts are cleared together with all around them, so the innermost tells for all.
            if article_from is None and (not doubts or doubts[-1][1].cleared):
                article_from = len(stack)
        stack.append((tag, name))
        open_tags[tag] += 1
        if tag not in _INLINE:
            names.append(name)
    if skipped_from is None:
        texts.append(page[at:])
        close_block()
    for block in blocks:
        block.doubt = block.doubt if block.doubt and not block.doubt.cleared else None
    return [b for b in blocks if b.in_article] if any(b.in_article and not b.doubt for b in blocks) else blocks


def without_doubtful(blocks: list[Block]) -> list[Block]:
    """The blocks outside doubtful elements, and those in doubtful elements that hold most of the text."""
    held: Counter[int] = Counter()
    found: dict[int, Doubt] = {}
    for block in blocks:
        doubt = block.doubt
        if doubt:
            held[doubt.number] += len(block.text)
        while doubt and doubt.number not in found:
            found[doubt.number] = doubt
            doubt = doubt.around
    for number in sorted(found, reverse=True):
        if found[number].around:
            held[found[number].around.number] += held[number]
    total = sum(len(b.text) for b in blocks)
    # What surrounds an element holds at least as much text, so the innermost one decides.
    return [b for b in blocks if not b.doubt or 2 * held[b.doubt.number] > total]


@dataclass
class Node:
    """A template node. ``text`` is the hash of its only text, "" without text, None if texts vary."""

    name: str
    text: str | None = ""
    pages: int = 1
    children: list[Node] = field(default_factory=list)

    def to_list(self) -> list:
        return [self.name, self.text, self.pages, [c.to_list() for c in self.children]]

    @classmethod
    def from_list(cls, data: list) -> Node:
        return cls(data[0], data[1], data[2], [cls.from_list(c) for c in data[3]])


def text_hash(text: str) -> str:
    return xxhash.xxh64_hexdigest(text.encode())


def page_tree(blocks: Iterable[Block]) -> Node:
    """The tree of a page. Siblings of one name become one node, since they fill the same slot."""
    root = Node("")
    for block in blocks:
        node = root
        for name in block.path:
            child = next((c for c in node.children if c.name == name), None)
            if child is None:
                child = Node(name)
                node.children.append(child)
            node = child
        found = text_hash(block.text)
        node.text = found if node.text in ("", found) else None
    return root


def tree_match(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: how many nodes match in order, and which children do."""
    if a.name != b.name:
        return 0, []
    m, n = len(a.children), len(b.children)
    weight = [[tree_match(x, y)[0] for y in b.children] for x in a.children]
    best = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m):
        for j in range(n):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    pairs, i, j = [], m, n
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[m][n] + 1, pairs[::-1]


def merge(a: Node, b: Node) -> Node:
    """The template of the pages behind ``a`` and ``b``; nodes that only one has stay optional."""
    _, pairs = tree_match(a, b)
    text = a.text or b.text if "" in (a.text, b.text) and None not in (a.text, b.text) else a.text if a.text == b.text else None
    children, i, j = [], 0, 0
    for x, y in [*pairs, (len(a.children), len(b.children))]:
        children += a.children[i:x] + b.children[j:y]
        if x < len(a.children) and y < len(b.children):
            children.append(merge(a.children[x], b.children[y]))
        i, j = x + 1, y + 1
    return Node(a.name, text, a.pages + b.pages, children)


def constant_texts(template: Node, min_pages: int = MIN_PAGES) -> list[str]:
    """``path:hash`` of each text that all pages with its node share.

    Empty if no node varies: then all pages are the same, which says nothing about templates.
    A main heading is never part of the template.
    """
    constant, varying = [], False
    todo = [(template, "")]
    while todo:
        node, path = todo.pop()
        varying = varying or node.text is None
        if node.text and node.pages >= min_pages and node.name.split(".")[0] != "h1":
            constant.append(f"{path}:{node.text}")
        todo += [(c, f"{path}/{c.name}") for c in node.children]
    return sorted(set(constant)) if varying else []


def host(url: Column) -> Column:
    """The host of a URL in lower case; null if it has none."""
    found = F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    return F.when(found != "", found)


def _host_batch(templates: dict[str, Node]) -> pa.RecordBatch:
    trees = [json.dumps(t.to_list()) for t in templates.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(templates), pa.string()), pa.array(trees, pa.string())], ["host", "tree"])


def _page_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [json.dumps(page_tree(page_blocks(page.as_py() or "")).to_list()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string())], ["host", "tree"])


def _merged_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates: dict[str, Node] = {}
    for batch in batches:
        for name, tree in zip(batch.column("host").to_pylist(), batch.column("tree"), strict=True):
            node = Node.from_list(json.loads(tree.as_py()))
            templates[name] = merge(templates[name], node) if name in templates else node
        if len(templates) > _MAX_HOSTS:
            yield _host_batch(templates)
            templates = {}
    yield _host_batch(templates)


def _host_constants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((name.as_py(), tree.as_py()) for b in batches for name, tree in zip(b.column("host"), b.column("tree"), strict=True))
    for name, trees in groupby(rows, key=lambda r: r[0]):
        template = None
        for _, tree in trees:
            node = Node.from_list(json.loads(tree))
            template = merge(template, node) if template else node
        if found := constant_texts(template):
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([found])], ["host", "constants"])


def host_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and ``constants`` (see :func:`constant_texts`) of each host that has any."""
    source = pages.select(host(pages[url]).alias("host"), pages[html].alias("html")).where("host IS NOT NULL")
    different = source.mapInArrow(_page_trees, "host string, tree string").distinct()
    parts = different.mapInArrow(_merged_trees, "host string, tree string")
    return parts.repartition("host").sortWithinPartitions("host").mapInArrow(_host_constants, "host string, constants array<string>")


def main_text(page: str, constants: Iterable[str]) -> str:
    """The content blocks of a page, one per line. Headings in an article stay even if all articles have them."""
    blocks, constants = page_blocks(page), set(constants)
    if constants:
        heading = lambda b: b.in_article and b.path and b.path[-1].split(".")[0] in _HEADINGS
        blocks = [b for b in blocks if heading(b) or f"{''.join(f'/{p}' for p in b.path)}:{text_hash(b.text)}" not in constants]
    return "\n".join(b.text for b in without_doubtful(blocks))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The key, URL and main ``text`` of each page, empty if it has none or its html is null.

    Pages without a host are read without a template. Every row is kept, repeated ones included.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, constants in batches:
            yield pa.array([main_text(c.as_py() or "", k.as_py() or ()) for c, k in zip(contents, constants, strict=True)], pa.string())

    templates = stored(host_templates(pages, url, html)).withColumnRenamed("host", "template_host")
    source = pages.select(pages[key].alias("k"), pages[url].alias("u"), pages[html].alias("h"))
    joined = source.join(templates, host(source["u"]) == templates["template_host"], "left")
    return joined.select(F.col("k").alias(key), F.col("u").alias(url), text("h", "constants").alias("text"))
