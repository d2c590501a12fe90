"""Main text of web pages by wrapper induction.

Pages of one host share a template. A text's slot is the path of elements that leads to it.
Over all pages of a host, whatever their size, it is counted on how many different ones a
text stands in the same slot. Texts on nearly all are the template; what varies is content.
The wrapper is then applied to every page of the host, and takes a text only in its slot.

Markup settles what a wrapper can't see. Menus, headers, footers, sidebars, notices,
adverts, forms, scripts, styles and reader comments go, by element or by a whole class
name, id or role, even where their text varies. Neither the page itself, a heading nor an
article goes by its name, and what holds the page's only article stays. If a page marks its article, only that is read, and
constant nodes in it stay, since a host may hold many copies of one article.

A null or empty page has an empty text. Repeated pages are extracted each for itself. A
page without a host shares the template of all such pages. White space within a block
becomes one space; blocks are joined by line ends.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import boxed, with_computed
from sirocco.session import saved

# Fewer distinct pages don't show what is constant.
LEAST_PAGES = 3
# Of a host's pages; some odd ones, such as error pages, lack the template.
TEMPLATE_SHARE = 0.8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"'=]|=\s*(?:"[^"]*"|'[^']*')|[="'])*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_FURNITURE = frozenset("head nav header footer aside form menu dialog button title".split())
# Whole class names, ids and roles. A part of a name says little: "has-sidebar" is often a class of the body.
_FURNITURE_NAME = re.compile(
    r"(?:(?:site|main|top|bottom|left|right|global|primary|secondary|mobile)[-_]?)?"
    r"(?:breadcrumbs?|footer|header|menu|nav|navbar|navigation|search|sidebar|toolbar)(?:[-_]?(?:bar|box|form|links|list|menu|wrapper|container))?"
    r"|(?:page|post|article|entry|user|reader)[-_](?:comments|footer|nav|navigation|share|sharing)"
    r"|(?:cookie|cookies|consent|newsletter|social|share|sharing|related|comments?|ad|ads|advert|promo|sponsor)"
    r"(?:[-_]?(?:area|banner|bar|box|buttons|consent|container|form|icons|links|list|notice|popup|posts|articles|section|signup|slot|unit|widget|wrapper))?"
    r"|(?:disqus|comments?|replies)[-_]?(?:thread|respond)|(?:disqus|fb|facebook)[-_]comments|disqus|respond"
    r"|advertisement|adverts|advertising|banner|notices?|popup|sponsored|subscribe|widget|complementary|contentinfo"
)
_NEVER_FURNITURE = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# An element that an opening one ends, if it is the innermost.
_ENDS = {x: {x} for x in ("p", "li", "option", "tr")} | {x: {"td", "th"} for x in ("td", "th")} | {x: {"dt", "dd"} for x in ("dt", "dd")}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)


@dataclass
class Node:
    """A block element, or a stretch of text in one (then ``label`` is empty)."""

    label: str
    text: str = ""
    furniture: bool = False
    article: bool = False
    children: list[Node] = field(default_factory=list)


def parse(html: str) -> Node:
    """The page's block elements as a tree; inline elements are part of their text."""
    root = Node("page")
    stack = [("", root)]
    text: list[str] = []
    hidden: list[tuple[Node, list[Node]]] = []
    shown = False

    def close_text() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            stack[-1][1].children.append(Node("", block))
        text.clear()

    at = 0
    for m in _TOKEN.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE and not (m[4] and _NAMED.search(m[4])):
            if tag == "br":
                text.append(" ")
            continue
        if m[2]:
            if any(name == tag for name, _ in stack):
                if tag not in _INLINE or stack[-1][1].furniture:
                    close_text()
                while stack.pop()[0] != tag:
                    pass
            elif tag == "p":
                close_text()
            continue
        names = {w for x in _NAMED.findall(m[4]) for w in "".join(x).lower().split()}
        named = tag not in _NEVER_FURNITURE and any(map(_FURNITURE_NAME.fullmatch, names))
        furniture = tag in _FURNITURE or named
        if tag in _INLINE and not furniture:
            continue
        close_text()
        if tag in _VOID:
            continue
        if tag in _ENDS_PARAGRAPH and stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ()):
            stack.pop()
        # The heading of an article is often in a header of its own.
        inside = any(n.article for _, n in stack)
        # Without numbers, which often differ from page to page.
        words = {w for x in names for w in re.split(r"[^a-z]+", x)}
        node = Node(f"{tag} {' '.join(sorted(words))}".strip(), "", furniture and not (tag == "header" and inside and not named),
                    tag in ("article", "main") or "articlebody" in names)
        if node.article:
            around = [n for _, n in stack if n.furniture]
            if tag == "main":
                for x in around:
                    x.furniture = False
            elif around:
                hidden.append((node, around))
            else:
                shown = True
        shown = shown or tag == "main"
        stack[-1][1].children.append(node)
        stack.append((tag, node))
    text.append(html[at:])
    close_text()
    # Articles in furniture are comments or teasers, unless the page has no other article.
    for node, around in [] if shown else hidden:
        node.article = False
        for x in around:
            x.furniture = False
    return root


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"\0".join(parts), digest_size=16).digest()


def text_slots(page: Node) -> list[tuple[Node, bytes]]:
    """Texts outside furniture and articles in page order, each with a key of its path and wording."""
    found, stack = [], [(page, b"")]
    while stack:
        node, path = stack.pop()
        if node.text:
            found.append((node, _digest(path, node.text.encode("utf-8", "replace"))))
        elif not node.article:
            path = _digest(path, node.label.encode())
            stack += [(x, path) for x in reversed(node.children) if not x.furniture]
    return found


def _template_nodes(page: Node, template: list[dict]) -> set[int]:
    """The ``id`` of each text that fills a slot of the template."""
    slots = text_slots(page)
    places, wanted = defaultdict(list), defaultdict(list)
    for i, (_, key) in enumerate(slots):
        places[key].append(i)
    for x in template:
        wanted[x["key"]].append(x)
    taken: set[int] = set()
    for key, copies in wanted.items():
        at = places[key]
        if len(at) > len(copies):
            # Some are content of equal wording; the template's stand as far from the page's start or end as elsewhere.
            for x in copies:
                nearest = min(at, key=lambda i: min(abs(i - x["front"]), abs(len(slots) - 1 - i - x["back"])))
                at.remove(nearest)
                taken.add(id(slots[nearest][0]))
        else:
            taken.update(id(slots[i][0]) for i in at)
    return taken


def _articles(tree: Node) -> list[Node]:
    """The outermost marked articles."""
    articles: list[Node] = []
    # Depth first in page order; long and deep pages don't exhaust the call stack.
    stack = [tree]
    while stack:
        node = stack.pop()
        if node.article and not node.furniture:
            articles.append(node)
        elif not node.furniture:
            stack += reversed(node.children)
    return articles


def main_text(html: str, template: list[dict] | None = None) -> str:
    """The page's content blocks, without the host's template."""
    tree = parse(html)
    articles = _articles(tree)
    known = _template_nodes(tree, template) if template and not articles else ()
    blocks, stack = [], list(reversed(articles or [tree]))
    while stack:
        node = stack.pop()
        if node.text and id(node) not in known:
            blocks.append(node.text)
        stack += reversed([x for x in node.children if not x.furniture])
    return "\n".join(blocks)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def _page_slots(html: str) -> tuple[bytes, bool, list[dict]]:
    """The page's digest, whether it marks no article, and its slots; the first, without a key, stands for the page."""
    tree = parse(html)
    slots, seen = text_slots(tree), Counter()
    rows = [{"key": b"", "copy": 0, "front": 0, "back": 0}] if html.strip() else []
    for i, (_, key) in enumerate(slots):
        rows.append({"key": key, "copy": seen[key], "front": i, "back": len(slots) - 1 - i})
        seen[key] += 1
    return _digest(html.encode("utf-8", "replace")), not _articles(tree), rows


def induce_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, template``: the constant slots of each host with any."""
    def start():
        return lambda texts: list(zip(*map(_page_slots, texts.to_pylist()))) or [[], [], []]

    known = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("page")).dropna()
    slots = with_computed(known, ["page"], "page binary, plain boolean, slots array<struct<key: binary, copy: int, front: int, back: int>>", start)
    # Copies of a page count once.
    slots = slots.select("host", "page", "plain", F.inline("slots")).distinct()
    usual = lambda x: F.percentile_approx(x, 0.5, 100).alias(x)
    counts = slots.groupBy("host", "key", "copy").agg(F.count("*").alias("n"), F.count_if("plain").alias("n_plain"), usual("front"), usual("back"))
    counts = saved(counts.filter(F.col("n") >= LEAST_PAGES), "slot-counts")
    hosts = counts.filter("key = X''").select("host", F.col("n").alias("pages"), F.col("n_plain").alias("plain_pages"))
    # Pages without a marked article, which alone need the template, may have one of their own.
    constant = (F.col("n") >= TEMPLATE_SHARE * F.col("pages")) | (
        (F.col("n_plain") >= LEAST_PAGES) & (F.col("n_plain") >= TEMPLATE_SHARE * F.col("plain_pages")))
    template = counts.filter("key <> X''").join(hosts, "host").filter(constant)
    return template.groupBy("host").agg(F.collect_list(F.struct("key", "front", "back")).alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, which replaces a column of that name; other columns may have any name."""
    templates = saved(induce_templates(pages, url, html), "page-templates")
    hosted = boxed(pages, html).withColumn("host", host_of(F.col(f"row.`{url}`"))).join(templates, "host", "left")

    def start():
        return lambda texts, known: [[main_text(t or "", k) for t, k in zip(texts.to_pylist(), known.to_pylist(), strict=True)]]

    found = with_computed(hosted, ["text", "template"], "main_text string", start)
    kept = [x for x in pages.columns if x.lower() != "main_text"]
    return found.select(*(F.col("text" if x == html else f"row.`{x}`").alias(x) for x in kept), "main_text")
