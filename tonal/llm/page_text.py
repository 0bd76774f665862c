"""The main text of web pages, found by a tree-structured graphical model.

Each block element of a page is a variable: it belongs to the article or it
doesn't. Its own features speak for one or the other, and each element leans
towards the label of its parent. On a tree, sum-product messages, once up from
the leaves and once down from the top, give the exact marginal probability of
every element. The text of all elements likelier inside than outside is the
main text. Features and leanings are counted from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.labelled_pages import PAGES
from tonal.session import ship_library
from tonal.sources.tables import read_table

ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
BLOCKS = frozenset(
    "article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_BLOCK = rf"/?(?:{'|'.join(sorted(BLOCKS))})(?=[\s/>])"
#: Elements without text of the article are left out whole. One that is never closed ends at the next block element.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|iframe|textarea|title)\b[^>]*>(?:.*?</\1\s*>|(?:[^<]++|<(?!{_BLOCK}))*+)"
    r"|<(?!svg\b[^>]*/>)(noscript|template|svg|object|select|button)\b[^>]*>"
    rf"(?:(?:[^<]++|<(?!/?\2\b))*+</\2\s*>|(?:[^<]++|<(?!/?\2\b|{_BLOCK}))*+)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>", re.I | re.S)
#: A new element of the first kind ends an open one of the others.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
#: Elements that end an open paragraph.
ENDS |= {tag: {"p"} for tag in BLOCKS - set(ENDS) - {"html", "body"}}
SPACES = ("br", "hr", "img")
#: Elements that hold a piece of their parent's text. An article may have any number of them, so unless they have names,
#: they speak neither for nor against it; what they hold counts for the elements around them.
PIECES = frozenset("dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())


@dataclass
class Node:
    """A block element: where it hangs, what it is called, and its own text."""

    tag: str
    names: tuple[str, ...]
    parent: int
    label: str | None = None
    chars: int = 0
    linked: int = 0
    sentence: bool = False
    children: list[int] = field(default_factory=list)


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and all pieces of text with their element.

    Unclosed and stray tags are allowed. Inline elements belong to the block
    around them. Line breaks become a space. Text outside all blocks, up to the
    next one, counts as an element of its own.
    """
    nodes, pieces, path, links, at, loose = [Node("html", (), -1)], [], [0], 0, 0, 0

    def add(raw: str) -> None:
        nonlocal loose
        if raw:
            text = unescape(raw) if "&" in raw else raw
            size = len(text.strip())
            if size and not path[-1] and not loose:
                loose = len(nodes)
                nodes[0].children.append(loose)
                nodes.append(Node("text", (), 0))
            pieces.append((path[-1] or loose, text))
            node = nodes[path[-1] or loose]
            node.chars += size
            node.linked += size if links else 0
            node.sentence = node.sentence or text.rstrip().endswith((".", "!", "?"))

    for found in MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "a":
            links = 0 if found[3] else 1
        elif tag in SPACES:
            pieces.append((path[-1] or loose, " "))
        elif tag not in BLOCKS or tag in ("html", "body"):
            continue
        elif found[3]:
            open_ = next((i for i in range(len(path) - 1, 0, -1) if nodes[path[i]].tag == tag), 0)
            if open_:
                del path[open_:]
            links = 0
        else:
            ends, links, loose = ENDS.get(tag, ()), 0, 0
            while len(path) > 1 and nodes[path[-1]].tag in ends:
                path.pop()
            names, label = [], nodes[path[-1]].label
            for key, *values in ATTRIBUTE.findall(found[5]):
                value = "".join(values).lower()
                if key.lower() in ("class", "id", "role"):
                    names += [x for x in re.split(r"[^a-z]+", value) if x]
                elif key.lower() == "data-main":
                    label = value
            nodes[path[-1]].children.append(len(nodes))
            nodes.append(Node(tag, tuple(names), path[-1], label))
            path.append(len(nodes) - 1)
    add(html[at:])
    return nodes, pieces


def features(nodes: list[Node]) -> list[list[str]]:
    """What speaks for or against each element: its names, and the amount, links and sentences of its text."""
    chars, linked = [x.chars for x in nodes], [x.linked for x in nodes]
    ended = [x.chars if x.sentence else 0 for x in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        for total in (chars, linked, ended):
            total[nodes[i].parent] += total[i]
    found = []
    for x, n, k, s in zip(nodes, chars, linked, ended, strict=True):
        own = [f"name {name.removesuffix('s')}" for name in set(x.names)]
        if x.tag in ("div", "section") and not own:
            own = [f"unnamed, links {round(3 * k / n) if n else 0}, sentences {round(2 * s / n) if n else 0}"]
        if x.tag not in PIECES or x.parent <= 0:
            own += [f"tag {x.tag}{'' if x.parent else ' alone'}", f"length {min(3, int(math.log(1 + n, 8)))}",
                    f"links {round(3 * k / n) if n else 0}", f"sentences {round(2 * s / n) if n else 0}"]
        found.append(own)
    return found


@dataclass(frozen=True)
class PageModel:
    """Log odds of each feature, and how likely a child is inside, given its parent is outside or inside."""

    weights: dict[str, float]
    inside: tuple[float, float]


def trained_model(pages: list[str]) -> PageModel:
    """Count features and parent-child labels over labelled pages.

    Features count where a label begins: what lies inside has it from its parent.
    """
    seen, total, pairs = (Counter(), Counter()), [0, 0], Counter()
    for page in pages:
        nodes, _ = parse(page)
        for node, own in zip(nodes, features(nodes), strict=True):
            if node.label is not None:
                label, above = int(node.label), nodes[node.parent].label
                if above != node.label:
                    total[label] += 1
                    seen[label].update(own)
                if above is not None:
                    pairs[int(above), label] += 1
    share = lambda f, k: (seen[k][f] + 0.5) / (total[k] + 1)
    return PageModel({f: math.log(share(f, 1) / share(f, 0)) for f in seen[0] | seen[1]},
                     tuple((pairs[k, 1] + 0.1) / (pairs[k, 0] + pairs[k, 1] + 0.2) for k in (0, 1)))


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """The probability of each element to be inside the article.

    Messages are ratios of inside to outside. Elements right below the page
    have no parent to lean on.
    """
    own = [math.exp(max(-30.0, min(30.0, sum(model.weights.get(f, 0.0) for f in x)))) for x in features(nodes)]
    below, up = own[:], [1.0] * len(nodes)
    (out0, in0), (out1, in1) = ((1 - p, p) for p in model.inside)
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = (out1 + in1 * below[i]) / (out0 + in0 * below[i])
        if nodes[i].parent:
            below[nodes[i].parent] = min(1e200, max(1e-200, below[nodes[i].parent] * up[i]))
    result = below[:]
    for i, node in enumerate(nodes):
        if node.parent > 0:
            above = result[node.parent] / up[i]
            result[i] = below[i] * (in0 + in1 * above) / (out0 + out1 * above)
            result[i] = min(1e200, max(1e-200, result[i]))
    return [x / (1 + x) for x in result]


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return trained_model(PAGES)


def main_text(html: str, model: PageModel) -> str:
    """The text of all elements inside the article, in page order, with single spaces."""
    nodes, pieces = parse(html)
    chance = marginals(nodes, model)
    chance[0] = 0.0
    parts, last = [], None
    for node, text in pieces:
        if chance[node] > 0.5:
            parts += [text] if node == last else [" ", text]
        last = node
    return " ".join("".join(parts).split())


def extracted(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. The whole page is read. Null and empty pages, and pages without
    an article, give an empty text. Text without any block element around it
    counts as one element.
    """
    ship_library(pages.sparkSession)
    used = model or default_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x or "", used) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extracted(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
