"""Main text of web pages by consensus of the pages of a host.

Every page scores its containers by the text they hold and names the best one
by its path of tags and classes, with numbers left out.  The pages of a host
vote on the path in Spark; all pages are then read again and give the text of
the winning container.  A page without it gives that of its own best one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import scratch_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold no text of an article.
DROPPED = frozenset("head nav aside footer form script style noscript template iframe object svg canvas button select textarea dialog menu".split())
RAW = frozenset("script style textarea title template noscript iframe".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | DROPPED | frozenset(
    "header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr blockquote pre figure figcaption hr address details summary fieldset".split())
SPACES = frozenset("br td th img".split())
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("hr br img input meta link wbr area base col embed source track".split())

#: Parts of class names, ids and roles that mark what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|sidebar|menu|nav|"
    r"navbar|navigation|breadcrumbs?|comments?|disqus|respond|replies|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|login|search|footer|contentinfo|complementary|dialog)(?:$|[\s_-])", re.I)


#: Names that only say how a part is laid out around an article, such as ``has-sidebar`` or ``comments-open``.
LAYOUT = re.compile(r"^(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled|on|off)$", re.I)


class Container(NamedTuple):
    name: str
    """Tag and classes, numbers left out."""
    parent: int
    """Index of the container around it; the first one is its own."""
    in_article: bool


def _around(containers: list[Container], at: int) -> list[int]:
    """The containers around one, outermost first, and itself; the page as a whole is left out."""
    out = []
    while at:
        out.append(at)
        at = containers[at].parent
    return out[::-1]


def path_of(containers: list[Container], at: int) -> str:
    return "".join(f">{containers[c].name}" for c in _around(containers, at))


def _surrounds(names: dict[str, str]) -> bool:
    return any(SURROUNDINGS.search(x) and not LAYOUT.search(x) for value in names.values() for x in value.split())


def parse(page: str) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """Containers of a page, and its blocks: container, text and characters in links."""
    containers, blocks = [Container("", 0, False)], []
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, dropped
    parts: list[str] = []
    links = in_link = at = 0

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((stack[-1][1], text, links))
        parts.clear()
        links = 0

    while at < len(page):
        token = _TOKEN.search(page, at)
        stop = token.start() if token else len(page)
        if stop > at and not stack[-1][2]:
            text = html.unescape(page[at:stop])
            parts.append(text)
            links += len(text) if in_link else 0
        if not token:
            break
        at = token.end()
        closing, tag, rest = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in SPACES:
            parts.append(" ")
        if tag not in BLOCKS:
            if tag in RAW and not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        flush()
        if closing:
            if any(s[0] == tag for s in reversed(stack)):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if stack[-1][0] in CLOSED_BY_BLOCK:
            stack.pop()
        _, around, dropped = stack[-1]
        names = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(rest)} if rest.strip() else {}
        if not dropped and tag not in ("html", "body", "article", "main"):
            dropped = tag in DROPPED or (tag == "header" and not containers[around].in_article) or _surrounds(names)
        if tag in CONTAINERS and not dropped:
            name = tag + "".join("." + re.sub(r"\d+", "0", c.replace(">", "")) for c in sorted(names.get("class", "").split()))
            containers.append(Container(name, around, containers[around].in_article or "article" in name or "main" in name))
            around = len(containers) - 1
        stack.append((tag, around, dropped))
    flush()
    return containers, blocks


def best_container(containers: list[Container], blocks: list[tuple[int, str, int]]) -> tuple[int, float]:
    """The container with the most text outside links, and how much that is.

    A block counts in full for the container that holds it, half for the one
    around that, and so on.  The article around the winner is taken, if any.
    """
    scores = [0.0] * len(containers)
    for own, text, links in blocks:
        scores[own] += max(0, len(text) - 2 * links)
    for c in range(len(containers) - 1, 0, -1):  # a container comes after the one around it
        scores[containers[c].parent] += scores[c] / 2
    best = max(range(len(scores)), key=scores.__getitem__)
    around = _around(containers, best)
    for kind in ("article", "main"):
        for c in around:
            if containers[c].name.split(".", 1)[0] == kind:
                return c, scores[best]
    return best, scores[best]


def _at_path(containers: list[Container], path: str) -> set[int]:
    """The containers at a path, found step by step from the outermost."""
    names = path.split(">")[1:]
    depth = {0: 0}  # containers that lie on the path so far
    for c, (name, parent, _) in enumerate(containers[1:], 1):
        step = depth.get(parent)
        if step is not None and step < len(names) and names[step] == name:
            depth[c] = step + 1
    return {c for c, n in depth.items() if c and n == len(names)}


def main_text(page: str | None, path: str | None = None) -> str:
    """Blocks of the containers at ``path``, or else of the best one, a line each."""
    containers, blocks = parse(page or "")

    def inside(chosen: set[int]) -> list[str]:
        within = [0 in chosen]
        for c, container in enumerate(containers[1:], 1):
            within.append(c in chosen or within[container.parent])
        return [text for own, text, _ in blocks if within[own]]

    return "\n".join(inside(_at_path(containers, path) if path else set()) or inside({best_container(containers, blocks)[0]}))


def _each(change: Callable[[list], list[pa.Array]], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_arrays(change(batch.slice(at, 500)), names=names)

    return run


def _vote(batch: pa.RecordBatch) -> list[pa.Array]:
    votes = []
    for page in batch.column("html").to_pylist():
        containers, blocks = parse(page or "")
        best, score = best_container(containers, blocks)
        votes.append((path_of(containers, best), score))
    return [batch.column("host"), pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes], pa.float64())]


def _extract(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = [main_text(p, path) for p, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
    return [batch.column("row"), pa.array(texts, pa.string())]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main text to pages with columns ``url`` and ``html``.

    Returns the other columns as a struct ``row``, and ``text``: its blocks,
    one per line, with character references decoded and white space made
    single.  A missing or empty page has an empty text.  Pages without a host
    in their url use their own best container.  Of paths with equal votes the
    last in order wins.  Every row is kept.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "html"]).alias("row")
    pages = pages.select(row, "html", F.when(host != "", host).alias("host"))
    votes = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(
        _each(_vote, ["host", "path", "score"]), "host string, path string, score double")
    path = scratch_path(spark, "host-paths")
    (votes.groupBy("host", "path").agg(F.sum(F.round("score", 3)).alias("score")).where("score > 0")
     .groupBy("host").agg(F.max(F.struct("score", "path")).getField("path").alias("path")).write.parquet(path))
    read = pages.join(spark.read.parquet(path), "host", "left").select("row", "html", "path")
    return read.mapInArrow(_each(_extract, ["row", "text"]), f"row {read.schema['row'].dataType.simpleString()}, text string")
