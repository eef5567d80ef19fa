"""Main text of web pages by wrapper induction.

Pages of one host share a template. A block whose text stands at the same place
on several pages may belong to it. Each page is reduced to an outline in which
such blocks are nodes of their own, and what varies between two of them is one
node for each tag. The outlines of a host are aligned with its most common one
by simple tree matching. A block that is the same on nearly all pages that have
its node is template; what varies is content. Elements that say what they are
(``nav``, ``footer``, ``class="ad"``) are template on every page, also on a host
with a single page, and an ``article`` or ``main`` element confines the content
to it.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import table, written
from riskloom.operators.joins import broadcast_if_small

# Distinct pages that must show a block before it counts as template, and the share of those with its node that must agree.
PAGES, AGREE = 3, 0.9
# Outlines deeper than this are compared down to it.
DEPTH = 60

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
CHROME = RAW | frozenset("head nav footer aside form button select dialog menu".split())
CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navigation|navbar|menu|sidebar|footer|header|masthead|breadcrumbs?|ads?|adverts?|advertisement|banner|promo|sponsor(?:ed)?|cookies?|consent|notice|popup|modal"
    r"|comments?|respond|newsletter|subscribe|social|share|sharing|related|complementary|contentinfo)(?:$|[\s_-])", re.IGNORECASE
)
# An open element of the second set ends where one of the first begins.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    "tbody": {"tr", "td", "th", "thead"}, "body": {"head"},
}
SCOPES = frozenset("table ul ol dl select html".split())

_TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z))", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Node:
    """An element with its text and child elements in page order."""

    tag: str
    name: str = ""
    parts: list = field(default_factory=list)
    at: int = -1


def parse(page: str) -> Node:
    """The element tree of a page. Missing end tags are allowed, as browsers do; inline elements dissolve into their text."""
    root = Node("#page")
    stack, at = [root], 0
    while at < len(page):
        tag = _TAG.search(page, at)
        if not tag:
            stack[-1].parts.append(page[at:])
            break
        if tag.start() > at:
            stack[-1].parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        kind = tag[2].lower()
        if kind in INLINE:
            if kind == "br":
                stack[-1].parts.append("\n")
            continue
        if tag[1]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == kind), 0)
            if depth:
                del stack[depth:]
            continue
        shut = CLOSES.get(kind, ())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == "p" or stack[depth].tag in shut:
                del stack[depth:]
                if not shut:
                    break
            elif stack[depth].tag in SCOPES or not shut:
                break
        node = Node(kind, " ".join(x for m in _NAMES.findall(tag[3]) for x in m if x))
        stack[-1].parts.append(node)
        if kind in RAW:
            end = re.compile(rf"</{re.escape(kind)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif kind not in VOID and not tag[3].endswith("/"):
            stack.append(node)
    return root


def is_chrome(node: Node, inside: bool) -> bool:
    """Whether an element declares itself as something around the content. The header of an article is part of it."""
    if node.tag == "header":
        return not inside
    return node.tag in CHROME or bool(node.name and node.tag not in ("html", "body", "article", "main") and CHROME_NAMES.search(node.name)) or node.tag == "article" and bool(re.search("comment", node.name, re.IGNORECASE))


def content_roots(root: Node) -> list[Node]:
    """The outermost article or main elements outside any chrome; the whole page if it has none."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        for part in reversed(node.parts):
            if isinstance(part, Node) and not is_chrome(part, False):
                todo.append(part)
        if node.tag in ("article", "main"):
            found.append(node)
            inner = [p for p in node.parts if isinstance(p, Node)]
            todo = [t for t in todo if not any(t is i for i in inner)]
    return found or [root]


Outline = tuple  # (label, outline of each child); the label is a tag, with the key of the block if it may be template


def _hash(text: str) -> str:
    import xxhash

    return xxhash.xxh3_64_hexdigest(text.encode("utf-8", "replace"))


def blocks(roots: list[Node]) -> list[tuple[int, str, str | None]]:
    """Number of the parent, tag and key of each element of the content, in page order.

    The key stands for the element's own text and the tags that lead to it; an
    element without text has none. Every element learns its number (``at``).
    """
    found: list[tuple[int, str, str | None]] = [(-1, "#content", None)]
    places = [""]
    todo = [(0, r) for r in reversed(roots)]
    while todo:
        above, node = todo.pop()
        node.at = len(found)
        places.append(_hash(f"{places[above]} {node.tag}"))
        text = squeezed([p for p in node.parts if isinstance(p, str)])
        found.append((above, node.tag, _hash(f"{places[-1]} {text}") if text else None))
        todo += [(node.at, p) for p in reversed(node.parts) if isinstance(p, Node) and not is_chrome(p, True)]
    return found


def outline(nodes: list[tuple[int, str, str | None]]) -> Outline:
    """The outline of a page from parent, tag and key of its elements; only blocks that may be template have a key here.

    Such a block is one node, however often its parent repeats it. Other
    children vary together: those of one tag are one node up to the next block with a key.
    """
    shapes: list[list] = []
    known: list[dict[str, int]] = []
    at: list[int] = []
    for above, tag, key in nodes:
        label = tag if key is None else f"{tag} {key}"
        siblings = known[at[above]] if above >= 0 else {}
        if label not in siblings:
            if key is not None:
                for old in [k for k in siblings if " " not in k]:
                    del siblings[old]
            siblings[label] = len(shapes)
            shapes.append([label])
            known.append({})
            if above >= 0:
                shapes[at[above]].append(shapes[-1])
        at.append(siblings[label])
    return _frozen(shapes[0])


def _frozen(shape: list, depth: int = 0) -> Outline:
    return (shape[0], *(_frozen(s, depth + 1) for s in shape[1:])) if depth < DEPTH else (shape[0],)


def match(a: Outline, b: Outline, known: dict | None = None) -> tuple[float, tuple]:
    """Simple tree matching: size of the largest common tree that keeps levels and order, and its pairs of labels.

    Nodes match by their tags; a pair whose blocks differ counts half.
    """
    known = {} if known is None else known
    if a[0].split(" ")[0] != b[0].split(" ")[0]:
        return 0, ()
    if (id(a), id(b)) in known:
        return known[id(a), id(b)]
    m, n = len(a) - 1, len(b) - 1
    best = [[0.0] * (n + 1) for _ in range(m + 1)]
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(a[i], b[j], known)[0])
    pairs, i, j = [(a[0], b[0])], m, n
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            pairs += match(a[i], b[j], known)[1]
            i, j = i - 1, j - 1
    known[id(a), id(b)] = best[m][n] + (1 if a[0] == b[0] else 0.5), tuple(pairs)
    return known[id(a), id(b)]


def squeezed(parts: list[str]) -> str:
    return " ".join(entities.unescape("".join(parts)).split())


def main_text(page: str | None, template: set[str]) -> str:
    """The content of a page without the blocks whose keys are in ``template``."""
    if not page:
        return ""
    roots = content_roots(parse(page))
    skip = {i for i, (_, _, key) in enumerate(blocks(roots)) if key in template}
    out: list[str] = []
    todo: list[Node | str] = list(reversed(roots))
    run: list[str] = []
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        out.append(squeezed(run))
        run = []
        if part.tag == "#end" or part.at < 0:
            continue
        todo.append(Node("#end"))
        todo += [p for p in reversed(part.parts) if isinstance(p, Node) or part.at not in skip]
    return " ".join(b for b in [*out, squeezed(run)] if b)


def host(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def induce(pages: DataFrame) -> DataFrame:
    """``host, template`` for the hosts with template blocks inside their content.

    ``pages`` has ``host`` and ``html``; all of them count, copies of a page
    once. ``template`` lists the keys of such blocks.
    """

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for name, page in zip(rows.host, rows.html):
                if page:
                    nodes = blocks(content_roots(parse(page)))
                    out.append((name, _hash(repr(nodes)), [{"above": a, "tag": t, "key": k} for a, t, k in nodes]))
            yield pd.DataFrame(out, columns=["host", "page", "nodes"])

    @F.pandas_udf("string")
    def outlined(pages: pd.Series) -> pd.Series:
        return pd.Series([repr(outline([(n["above"], n["tag"], n["shared"]) for n in nodes])) for nodes in pages], dtype=object)

    @F.pandas_udf("array<struct<block: string, same: boolean>>")
    def aligned(outlines: pd.Series, commons: pd.Series) -> pd.Series:
        import ast

        pairs = (match(ast.literal_eval(a), ast.literal_eval(b))[1] for a, b in zip(outlines, commons))
        return pd.Series([[{"block": b, "same": a == b} for a, b in found if " " in b] for found in pairs], dtype=object)

    nodes = "array<struct<above: int, tag: string, key: string>>"
    seen = written(pages.select("host", "html").mapInPandas(survey, f"host string, page string, nodes {nodes}").dropDuplicates(["host", "page"]), "page_blocks")
    keys = seen.select("host", F.explode(F.array_distinct("nodes.key")).alias("key")).where("key IS NOT NULL")
    shared = keys.groupBy("host", "key").count().where(F.col("count") >= PAGES).select("host", "key", F.col("key").alias("shared"))
    # Hosts without such a block have no template.
    some = seen.join(broadcast_if_small(shared.select("host").distinct()), "host", "left_semi")
    flat = some.select("host", "page", F.posexplode("nodes").alias("at", "n")).select("host", "page", "at", "n.*").join(broadcast_if_small(shared), ["host", "key"], "left")
    whole = flat.groupBy("host", "page").agg(F.array_sort(F.collect_list(F.struct("at", "above", "tag", "shared"))).alias("nodes"))
    outlines = written(whole.select("host", outlined("nodes").alias("outline")).groupBy("host", "outline").agg(F.count("*").alias("pages")), "page_outlines")
    common = outlines.groupBy("host").agg(F.max(F.struct("pages", "outline"))["outline"].alias("common"))
    votes = outlines.join(broadcast_if_small(common), "host").select("host", "pages", F.explode(aligned("outline", "common")).alias("v"))
    votes = votes.groupBy("host", "v.block").agg(F.sum("pages").alias("all"), F.sum(F.when(F.col("v.same"), F.col("pages")).otherwise(0)).alias("same"))
    fixed = votes.where((F.col("same") >= PAGES) & (F.col("same") >= AGREE * F.col("all")))
    return fixed.groupBy("host").agg(F.collect_set(F.substring_index("block", " ", -1)).alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded; white space inside a block becomes one
    space, and so do the borders of blocks. A missing or empty page has an empty
    text. Pages without a usable address form one host. Repeated rows stay;
    other columns are not read.
    """
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    templates = written(induce(pages), "page_templates")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, template in batches:
            yield pd.Series([main_text(h, set() if t is None else set(t)) for h, t in zip(html, template)], dtype=object)

    return pages.join(broadcast_if_small(templates), "host", "left").select("page_id", "url", text("html", "template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
