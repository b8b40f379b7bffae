"""Main text of web pages by composite text density.

The page is read into a tree, from which parts that are never content (scripts, menus, controls,
adverts, comments and the like) are left out. An element's name alone doesn't do that where most
of the page's text lies in it, with the article or main element if there is one: then it is a
wrapper. Every node then gets its characters per tag,
lowered where links hold much of the text. The node whose blocks' densities have the largest
sum is the heart of the article. From there the selection widens along the path to the body: to
the article or main element that the page declares, or else for as long as the density stays
near that of the step before, which takes in sections side by side.

Defined results: a null or empty page, or one without text, gives the empty string. Broken
markup never fails: unclosed elements end with their parent, and stray end tags are ignored.
Texts are never cut. Extra columns are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from gapwise.llm.common import table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL,
)
SPACE = re.compile(r"\s+")
#: Parts of an id, class or role: runs of letters, split where a capital starts.
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
#: An element ends an open one of these kinds, unless one of CONTAINERS lies between.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
} | {tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "tbody", "thead", "tfoot"}}
CONTAINERS = frozenset("article aside body div dl footer header main nav ol section table ul".split())

#: Elements that never hold the article's text.
LEFT_OUT = frozenset(
    "script style noscript template iframe object svg canvas audio video head nav aside footer"
    " button select textarea menu dialog input label".split()
)
#: The same for parts of names that sites give to elements, unless they wrap most of the text.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice notices overlay pager pagination popup promo recommended related"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Readers' comments can outweigh the article; only with the page's title in it is this a wrapper.
DISCUSSION = frozenset("comment comments disqus respond".split())
#: A name part after one of these tells of a layout, not of the element's content.
LAYOUT = frozenset({"has", "no", "with", "without"})

#: The selection widens while the density is at least so much of the step before.
NEAR = 0.6


@dataclass
class Node:
    tag: str
    parent: Node | None
    left_out: bool = False
    #: What the element's name says against it.
    doubts: frozenset[str] = frozenset()
    #: Texts and nodes in page order.
    inside: list[str | Node] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    titles: int = 0
    #: Article and main elements, itself included.
    articles: int = 0
    density: float = 0.0


def _is_left_out(tag: str, attributes: str, parent: Node) -> bool:
    if parent.left_out or tag in LEFT_OUT:
        return True
    if tag == "header":  # an article's own header holds its title
        at = parent
        while at.parent and at.tag not in ("article", "main"):
            at = at.parent
        if at.tag not in ("article", "main"):
            return True
    return tag not in ("html", "body", "main", "article") and "hidden" in attributes.lower().split()


def _doubts(tag: str, attributes: str) -> frozenset[str]:
    """The parts of an element's names that tell of something other than the article."""
    if tag in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return frozenset()
    found = set()
    for value in LABELS.findall(attributes):
        parts = [p.lower() for p in NAME_PART.findall(value)]
        found.update(p for before, p in zip(["", *parts], parts) if p in LEFT_OUT_NAMES and before not in LAYOUT)
    return frozenset(found)


def parse(html: str) -> Node:
    """The page as a tree. Nodes that are left out keep no text."""
    root = at = Node("", None)
    opened: Counter[str] = Counter()
    position = 0
    # Behind the last ">" no tag can end, so that looking for one ends there too.
    last = html.rfind(">") + 1

    def leave(node: Node) -> Node:
        """End ``node`` and all that is open in it; returns what holds it."""
        inner = at
        while inner is not node.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while match := MARKUP.search(html, position, last):
        if not at.left_out and match.start() > position:
            at.inside.append(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                position = len(html)
            continue
        tag = tag.lower()
        if closing:
            if opened[tag]:
                node = at
                while node.tag != tag:
                    node = node.parent
                at = leave(node)
            continue
        ends = ENDS.get(tag, ())
        if any(opened[t] for t in ends):
            node = at
            while node.parent and node.tag not in ends and node.tag not in CONTAINERS:
                node = node.parent
            if node.tag in ends:
                at = leave(node)
        node = Node(tag, at, _is_left_out(tag, attributes, at))
        if not node.left_out:
            node.doubts = _doubts(tag, attributes)
            at.inside.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, position, last)
            position = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            at = node
            opened[tag] += 1
    if not at.left_out:
        at.inside.append(html[position:].partition("<!--")[0])
    _drop_doubtful(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting += [x for x in reversed(node.inside) if isinstance(x, Node)]
    return nodes


def _count(nodes: list[Node]) -> None:
    """Characters, tags and links of every node; parents come before their children."""
    for node in reversed(nodes):
        own = sum(len(x) for x in node.inside if isinstance(x, str) and not x.isspace())
        children = [x for x in node.inside if isinstance(x, Node)]
        node.chars = own + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
        node.titles = (node.tag == "h1") + sum(c.titles for c in children)
        node.articles = (node.tag in ("article", "main") and not node.doubts) + sum(c.articles for c in children)


def _drop_doubtful(root: Node) -> None:
    """Take out what its name speaks against, but no element with most of the unlinked text."""
    nodes = _in_order(root)
    if not any(n.doubts for n in nodes):
        return
    _count(nodes)

    def wraps(node: Node) -> bool:
        most = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
        if not most or root.articles and not node.articles:
            return False
        return node.titles > 0 or not root.titles or not node.doubts & DISCUSSION

    for node in nodes:
        node.inside = [x for x in node.inside if isinstance(x, str) or not x.doubts or wraps(x)]


def heart(root: Node) -> Node:
    """The node that holds the article, or several that hold parts of it."""
    nodes = _in_order(root)
    _count(nodes)
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        plain = node.chars - node.link_chars
        base = math.log(node.chars * node.link_chars / max(plain, 1) + share * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * math.log(ratio + 1) / math.log(base + 1)
    best = max(nodes, key=lambda n: sum(c.density for c in n.inside if isinstance(c, Node) and c.tag in BLOCKS))
    at = best
    while at and at.tag not in ("article", "main"):
        at = at.parent
    if at:
        # The text can go on in further articles; teasers of other pages are far less dense.
        beside = at.parent.inside if at.tag == "article" else []
        near = [x for x in beside if isinstance(x, Node) and x.tag == "article" and x.density >= NEAR * at.density]
        return Node("", None, inside=near) if len(near) > 1 else at
    while best.parent and best.tag != "body" and best.parent.density >= NEAR * best.density:
        best = best.parent
    return best


def text_of(node: Node) -> str:
    """The node's text: one line for each block, white space inside it as single spaces."""
    lines, line = [], []

    def end_line() -> None:
        if text := SPACE.sub(" ", unescape("".join(line))).strip():
            lines.append(text)
        line.clear()

    waiting: list[str | Node | None] = [node]
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            line.append(x)
        elif x is None or x.tag in BLOCKS:
            end_line()
        elif x.tag == "br":
            line.append(" ")
        if isinstance(x, Node):
            waiting += [*([None] if x.tag in BLOCKS else []), *reversed(x.inside)]
    end_line()
    return "\n".join(lines)


def main_text(html: str | None) -> str:
    return text_of(heart(parse(html))) if html else ""


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows without their html, plus ``text`` and ``n_chars``, its number of code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(1)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), sizes], ["row", "text", "n_chars"])

    kept = [F.col(f"`{c}`") for c in pages.columns if c != html_col]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(html_col).alias("html"))
    schema = StructType([rows.schema["row"]]).add("text", StringType()).add("n_chars", LongType())
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    found = extract(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", "n_chars")
