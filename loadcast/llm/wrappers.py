"""Main text of web pages, through a template inferred for each host."""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.joins import checked_broadcast, matched
from loadcast.session import checkpointed

#: Comments, declarations, elements whose content is no markup, and tags. A quoted value may hold a ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>\"[^\"<]*\"|'[^'<]*'|[^>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^">]*)|'([^'>]*)|([^\s"'>]*))""", re.I)
#: A page or region said to have or lack a side part is not that part.
ABOUT = re.compile(r"(?:no|not|has|have|with|without|hide)[-_]")
#: Elements that group blocks, and further ones that begin a block of text.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table tr td th figure "
                       "blockquote dialog fieldset select button menu".split())
BLOCKS = CONTAINERS | frozenset("head p h1 h2 h3 h4 h5 h6 li dt dd pre hr figcaption caption address summary details".split())
#: Elements, and words in a class, id or role, that mark what is not main text.
SIDE_TAGS = frozenset("nav header footer aside form dialog select button menu head".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer header masthead cookie cookies consent notice popup modal newsletter subscribe signup share "
    "sharing social related recommended comment comments respond replies disqus widget pagination search login".split())
MAIN = ("article", "main")
MAIN_START = re.compile(r"<(?:article|main)\b[^>]*>", re.I)
#: Start tags that end open elements, if no element of the second set lies between: HTML lets their end tags out.
CELLS = ("td", "th")
ENDS = {"li": (("li",), CONTAINERS - {"div"}), "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": ((*CELLS, "tr"), {"table"})}
#: Containers nested deeper than this are part of the path of the one around them.
DEPTH = 60
#: A container is the main one if it holds this share of the text that differs between pages.
MAIN_SHARE = 0.6


def labels_of(tag: str, attributes: str) -> tuple[list[str], bool]:
    """The words in an element's class, id and role, and whether they mark it as a side part.

    An article's id often comes from its title, and a page's classes tell what it contains. So for these elements only a
    whole class or role counts.
    """
    words: list[str] = []
    side = False
    for kind, *values in LABEL.findall(attributes):
        for label in "".join(values).lower().split():
            parts = [w for w in re.split(r"[^a-z0-9]+", label) if w.isalpha()]
            words += parts
            if tag in MAIN:
                side = side or kind.lower() != "id" and label in SIDE_WORDS
            elif tag not in ("html", "body") and not ABOUT.match(label):
                side = side or not SIDE_WORDS.isdisjoint(parts)
    return words, side


def holds_main(page: str, tag: str, start: int, mains: list[int]) -> bool:
    """Whether the element of ``tag`` whose content begins at ``start`` has an article or main element inside."""
    place = bisect_left(mains, start)
    if place == len(mains):
        return False
    depth = 1
    for m in re.compile(rf"<(/?){tag}\b", re.I).finditer(page, start, mains[place]):
        depth += -1 if m.group(1) else 1
        if not depth:
            return False
    return True


def events(page: str | None) -> Iterator[tuple[str, str, bool]]:
    """``("open", name, side)``, ``("close", "", False)`` and ``("text", block, side)`` of well-nested containers.

    A name is the tag and the first word of its class, id or role. End tags without an open container are
    ignored, also those in a table cell whose container began outside it; containers left open end with the one
    around them. ``side`` holds for all within a container that is marked as something else than main text, so an
    advert inside an article is side text. A class, id or role never marks an element around the main text. All open containers are followed, but only the ``DEPTH`` outer ones reported.
    """
    page = page or ""
    nest: list[tuple[str, bool, bool]] = []  # tag, side, reported
    places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements in nest
    shown = 0
    text: list[str] = []
    done = 0
    mains = [m.start() for m in MAIN_START.finditer(page) if not labels_of("main", m.group())[1]]

    def block() -> Iterator[tuple[str, str, bool]]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield "text", words, bool(nest) and nest[-1][1]

    def last(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def end(place: int) -> Iterator[tuple[str, str, bool]]:
        nonlocal shown
        while len(nest) > place:
            tag, _, reported = nest.pop()
            places[tag].pop()
            if reported:
                shown -= 1
                yield "close", "", False

    for m in MARKUP.finditer(page):
        text.append(page[done:m.start()])
        done = m.end()
        tag = (m.group(3) or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        if m.group(2):
            place = last([tag])
            around = {"table": (), "tr": ("table",), "td": ("table",), "th": ("table",), "li": ("table", *CELLS, "ul", "ol")}.get(tag, ("table", *CELLS))
            if place > last(around):
                yield from end(place)
            continue
        ended, around = ENDS.get(tag, ((), ()))
        for t in ended:
            if (place := last([t])) > last(around):
                yield from end(place)
        labels, side = labels_of(tag, m.group(4))
        if side and tag not in MAIN and not (nest and nest[-1][1]) and holds_main(page, tag, done, mains):
            side = False
        side = side or tag in SIDE_TAGS
        if tag in CONTAINERS or tag in ("head", "li"):
            reported = tag != "li" and shown < DEPTH
            places[tag].append(len(nest))
            nest.append((tag, side and tag != "li" or bool(nest) and nest[-1][1], reported))
            if reported:
                shown += 1
                yield "open", ".".join([tag, *labels[:1]]), nest[-1][1]
    text.append(page[done:])
    yield from block()
    yield from end(0)


# A template is a list of nodes [name, count, chars, text, children]: count is "1", "?" (optional), "+" or "*"
# (repeated); a text slot is named "#", and its text is a hash that becomes null once two pages differ.

def template(page: str | None) -> list:
    """The template of a single page."""
    top: list = []
    nest = [top]
    for kind, value, side in events(page):
        if kind == "open":
            node = [f"!{value}" if side else value, "1", 0, None, []]
            nest[-1].append(node)
            nest.append(node[4])
        elif kind == "close":
            children = nest.pop()
            children[:] = folded(children)
        else:
            nest[-1].append(["#", "1", 0 if side else len(value), zlib.crc32(value.encode()), []])
    return folded(top)


def joined(a: list, b: list, count: str) -> list:
    return [a[0], count, a[2] + b[2], a[3] if a[3] == b[3] else None, aligned(a[4], b[4])]


def folded(nodes: list) -> list:
    """Neighbours of one name become one repeated node."""
    out: list = []
    for node in nodes:
        if out and out[-1][0] == node[0]:
            out[-1] = joined(out[-1], node, "*" if {out[-1][1], node[1]} <= {"?", "*"} else "+")
        else:
            out.append(node)
    return out


def optional(nodes: list) -> list:
    return [[n[0], {"1": "?", "+": "*"}.get(n[1], n[1]), *n[2:]] for n in nodes]


def aligned(a: list, b: list) -> list:
    """One template that both sequences match.

    Where names differ, the side that comes back to the other's name sooner gets an optional group; nodes
    that meet are aligned inside.
    """
    out: list = []
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i][0] == b[j][0]:
            kinds = {a[i][1], b[j][1]}
            count = "*" if "*" in kinds or {"+", "?"} <= kinds else "+" if "+" in kinds else "?" if "?" in kinds else "1"
            out.append(joined(a[i], b[j], count))
            i, j = i + 1, j + 1
            continue
        skip_a = next((k for k in range(i, len(a)) if a[k][0] == b[j][0]), len(a))
        skip_b = next((k for k in range(j, len(b)) if b[k][0] == a[i][0]), len(b))
        if skip_a - i <= skip_b - j:
            out += optional(a[i:skip_a])
            i = skip_a
        else:
            out += optional(b[j:skip_b])
            j = skip_b
    return folded(out + optional(a[i:]) + optional(b[j:]))


def weight(node: list) -> int:
    """Characters of main text under a node, those that never change left out."""
    own = node[2] if node[0] == "#" and (node[3] is None or node[1] in "+*") else 0
    return 0 if node[0][0] == "!" else own + sum(map(weight, node[4]))


def main_path(nodes: list) -> str:
    """Where the template holds the main text, as names from the outside in.

    That is the article or main element with the most text. Without one it is the innermost container
    with at least ``MAIN_SHARE`` of the text that differs between pages.
    """
    marked: list[tuple[int, int, str]] = []

    def search(children: list, path: str) -> None:
        for n in children:
            if n[0][0] not in "!#":
                here = f"{path}>{n[0]}"
                if n[0].split(".")[0] in MAIN or n[0].endswith(".main"):
                    marked.append((sum(c[2] for c in n[4]) + weight(n), -here.count(">"), here))
                search(n[4], here)

    search(nodes, "")
    if marked:
        return max(marked)[2]
    path, whole = "", sum(map(weight, nodes))
    while whole:
        inner = [n for n in nodes if n[0] != "#" and weight(n) >= MAIN_SHARE * whole]
        if not inner:
            break
        path, nodes = f"{path}>{inner[0][0]}", inner[0][4]
    return path


def main_text(page: str | None, path: str | None) -> str:
    """The page's text blocks under ``path``; a page without that container is judged by its own template."""
    found, nest = [], [""]
    under = False
    for kind, value, side in events(page):
        if kind == "open":
            nest.append(f"{nest[-1]}>{value}")
            under = under or nest[-1] == path
        elif kind == "close":
            nest.pop()
        elif not side:
            found.append((nest[-1], value))
    if path is None or path and not under:
        path = main_path(template(page))
    return "\n".join(value for at, value in found if f"{at}>".startswith(f"{path}>") or not path)


def merged(groups: DataFrame, *keys: str) -> DataFrame:
    """One template per value of ``keys`` from the rows' templates."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole: list | None = None
        for t in rows["template"]:
            whole = json.loads(t) if whole is None else aligned(whole, json.loads(t))
        return rows.head(1).assign(template=json.dumps(whole))

    return groups.groupBy(*keys).applyInPandas(merge, groups.schema)


def host_templates(pages: DataFrame, spread: int = 64) -> DataFrame:
    """``(host, template)`` over all pages ``(host, html)``.

    Each task aligns its own pages host by host. The partial templates of a host then meet in ``spread``
    groups and at last in one, so a host with most of the pages is no task's burden.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hosts: dict[str | None, list] = {}
        for rows in batches:
            for host, page in zip(rows["host"], rows["html"]):
                own = template(page)
                hosts[host] = aligned(hosts[host], own) if host in hosts else own
        yield pd.DataFrame({"host": list(hosts), "template": [json.dumps(t) for t in hosts.values()]}, dtype=object)

    parts = pages.select("host", "html").mapInPandas(partial, "host string, template string")
    parts = parts.withColumn("part", F.pmod(F.xxhash64("template"), F.lit(spread)).cast("int"))
    return merged(merged(parts, "host", "part"), "host").select("host", "template")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every row of ``pages (page_id, url, html)``.

    The pages of a host are aligned to a template of fixed parts, optional and repeated groups and text
    slots, which shows the container of the main text. Blocks are joined by line breaks. Null, empty and
    text-free pages give an empty text; pages whose url names no host share one template; repeated rows
    give repeated results.
    """
    @F.udf("string")
    def container(of_host):
        return main_path(json.loads(of_host))

    @F.pandas_udf("string")
    def text_of(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(page, path)], dtype=object)

    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    pages = pages.select("page_id", "url", "html", F.lower(host).alias("host"))
    paths = checkpointed(host_templates(pages).select("host", container("template").alias("path")))
    paths, _ = checked_broadcast(paths)
    return matched(pages, paths, "host", how="left").select("page_id", "url", text_of("html", "path").alias("text"))
