"""Main text of web pages, with one wrapper for each host inferred from the structure of its pages.

A wrapper is a union-free regular expression over tags and text slots: a sequence with optional and
repeated groups, but no alternatives.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that hold raw text up to their end tag, whatever it looks like; without one, up to the end of the page.
RAW_TEXT = "script|style|noscript|template|iframe|textarea|title"
#: Elements whose content is never part of an article. One that isn't closed before the article or the next of its kind hides nothing.
HIDDEN = "svg|math|object|canvas|select|button"
DROPPED = "nav footer aside form menu dialog"
#: Words in a class, id or role that mark what surrounds an article.
ASIDE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising sponsor sponsored banner promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header masthead cookie cookies consent notice alert popup modal newsletter subscribe comment comments disqus "
    "reply replies share sharing social related recommended widget login search toolbar contentinfo complementary".split()
)
CONTAINERS = frozenset(
    "html body article main section div nav header footer aside form menu dialog ul ol dl table details figure fieldset".split()
)
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption pre blockquote address hr figcaption summary legend title".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW_TEXT})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?:svg|math)(?=[\s/>])[^>]*/>"
    rf"|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*+>(?:(?:[^<]++|<(?!/?(?:(?P=hidden)|article|main)[\s>]))*+</(?P=hidden)\s*+>)?"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.S | re.I,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Longest group of tokens that is looked at as a repetition.
LONGEST_GROUP = 12
#: Structures that one task aligns at a time, on average.
ALIGNED = 32

Expression = tuple  # of tags, text slots "#path", and groups ("+", Expression) or ("?", Expression)


def _marked(attributes: str) -> bool:
    labels = " ".join("".join(m) for m in _LABEL.findall(attributes)) if attributes else ""
    return bool(labels) and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", labels.lower()))


def page_tokens(html: str) -> Iterator[tuple[str, str]]:
    """(tag, "") for tags that shape the page, and ("#path", text) for texts with the containers they lie in.

    A path ends in "a" inside a link. Containers that hold no article text are marked with "!".
    """
    path: list[str] = []
    link = False
    for m in _TOKEN.finditer(html):
        if m["text"]:
            yield "#" + "/".join(path) + ("/a" if link else ""), m["text"]
            continue
        name = (m["name"] or "").lower()
        if name == "a":
            link = not m["close"]
        elif name == "br":
            yield "", " "
        elif name in BLOCKS:
            link = False
            yield f"{m['close']}{name}", ""
            if name in CONTAINERS and m["close"]:
                names = [p.rstrip("!") for p in path]
                if name in names:
                    del path[len(names) - 1 - names[::-1].index(name) :]
            elif name in CONTAINERS:
                if name in ("article", "main") and "/".join(path).find("!") >= 0 and "article" not in path:
                    path = [p for p in path if p in ("html", "body")]  # an aside that was never closed
                inside = "article" in path or "main" in path
                aside = name in DROPPED.split() or (name == "header" and not inside)
                path.append(name + "!" * (aside or (name not in ("html", "body", "article", "main") and _marked(m["more"]))))


def folded(items: list) -> list:
    """The sequence with runs of equal groups as one repeated group each, short groups first."""
    for size in range(1, LONGEST_GROUP + 1):
        out, i = [], 0
        while i < len(items):
            group, times = items[i : i + size], 1
            while len(group) == size and items[i + times * size : i + (times + 1) * size] == group:
                times += 1
            repeated = size == 1 and isinstance(items[i], tuple)
            if times > 1 and any(isinstance(x, tuple) or x[0] != "/" for x in group):
                out.append(items[i] if repeated else ("+", tuple(group)))
                i += times * size
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def aligned(wrapper: list, page: list) -> list:
    """The wrapper, made general enough for the page too.

    Where they differ, a repeated group may stand for one instance of it. Otherwise the shorter way to the next common
    token is taken, and what it skips becomes optional.
    """
    out, i, j = [], 0, 0

    def skip(items: list) -> None:
        if items:
            out.append(items[0] if len(items) == 1 and items[0][0] == "?" else ("?", tuple(items)))

    while i < len(wrapper) and j < len(page):
        own, other = wrapper[i], page[j]
        if own == other:
            out.append(own)
            i, j = i + 1, j + 1
        elif own[0] == "+" and tuple(page[j : j + len(own[1])]) == own[1]:
            out.append(own)
            i, j = i + 1, j + len(own[1])
        elif other[0] == "+" and tuple(wrapper[i : i + len(other[1])]) == other[1]:
            out.append(other)
            i, j = i + len(other[1]), j + 1
        elif own[0] == "?" and tuple(page[j : j + len(own[1])]) == own[1]:
            out.append(own)
            i, j = i + 1, j + len(own[1])
        else:
            ahead = wrapper.index(other, i) - i if other in wrapper[i:] else len(wrapper) + len(page)
            behind = page.index(own, j) - j if own in page[j:] else len(wrapper) + len(page)
            if ahead == behind:
                skip([own])
                skip([other])
                i, j = i + 1, j + 1
            elif ahead < behind:
                skip(wrapper[i : i + ahead])
                i += ahead
            else:
                skip(page[j : j + behind])
                j += behind
    skip(wrapper[i:])
    skip(page[j:])
    return folded(out)


def page_structure(html: str) -> list:
    """The tags and text slots of a page, with repetitions folded."""
    return folded([token for token, text in page_tokens(html) if token and (token[0] != "#" or text.strip())])


def infer_wrapper(structures: list[list]) -> list:
    """One expression for all the structures, aligned one after another."""
    wrapper: list = []
    for items in structures:
        wrapper = aligned(wrapper, items) if wrapper else items
    return wrapper


def _unpacked(text: str) -> list:
    """An expression from its JSON text."""

    def frozen(item: list | str) -> tuple | str:
        return tuple(map(frozen, item)) if isinstance(item, list) else item

    return [frozen(item) for item in json.loads(text)]


def slots(wrapper: Expression) -> set[str]:
    """All text slots of an expression."""
    return {x for item in wrapper for x in (slots(item[1]) if isinstance(item, tuple) else {item} if item[0] == "#" else ())}


def menu_slots(wrapper: Expression) -> set[str]:
    """Slots of repeated groups that hold nothing but links and lie outside an article."""
    found = set()
    for item in wrapper:
        if isinstance(item, tuple):
            own = slots(item[1])
            if item[0] == "+" and own and all(x.endswith("/a") and "article" not in x and "main" not in x for x in own):
                found |= own
            found |= menu_slots(item[1])
    return found


def left_out(wrapper: Expression) -> list[str]:
    """The slots that hold no article text: marked ones, menus, and all outside an article where the host has articles."""
    every = slots(wrapper)
    inside = {x for x in every if "!" not in x and re.search(r"/(article|main)(/|$)", x)}
    return sorted({x for x in every if "!" in x} | menu_slots(wrapper) | (every - inside if inside else set()))


def main_text(html: str, dropped: frozenset[str]) -> str:
    """The page's texts in slots that are not dropped, one block after another.

    On a page with no text in the wrapper's article, all but marked slots count.
    """
    tokens = list(page_tokens(html))
    if not any(t[:1] == "#" and t not in dropped and "!" not in t and text.strip() for t, text in tokens):
        dropped = frozenset()
    blocks, part = [], []
    for token, text in [*tokens, ("/html", "")]:
        if token and token[0] != "#":
            block = " ".join(unescape("".join(part)).split())
            blocks += [block] if block else []
            part = []
        elif not token or (token not in dropped and "!" not in token):
            part.append(text)
    return "\n\n".join(blocks)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One ``wrapper`` (as JSON text) for each ``host``, inferred from the structures of all its pages (``host``, ``html``).

    Pages are reduced to their structures where they are, and only different ones are exchanged. These are aligned in groups of about
    :data:`ALIGNED`, then the results of the groups, until each host has one; so a host with very many structures spreads over many tasks.
    """

    def reduce_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(host, json.dumps(page_structure(html or ""))) for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True)}
            yield pa.record_batch([pa.array(column, pa.string()) for column in zip(*sorted(found), strict=True)] or [pa.array([], pa.string())] * 2, names=names)

    def merge(group: pa.Table) -> pa.Table:
        texts = sorted(group["wrapper"].to_pylist(), key=lambda text: (-len(text), text))
        return pa.table([group["host"][:1], pa.array([json.dumps(infer_wrapper([_unpacked(text) for text in texts]))])], names=names)

    names = ["host", "wrapper"]
    wrappers = pages.select("host", "html").mapInArrow(reduce_pages, "host string, wrapper string").distinct().checkpoint()
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        lot = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // ALIGNED)))
        wrappers = wrappers.groupBy("host", lot.alias("lot")).applyInArrow(merge, "host string, wrapper string").checkpoint()
    return wrappers


def extract_text(pages: DataFrame, broadcast_hosts: int = 20_000) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page (``page_id``, ``url``, ``html``).

    All pages of a host give its wrapper, which tells text slots of the article from
    menus, headers, footers, sidebars, notices, adverts, forms and comments. It is then applied to all pages. Character
    references are decoded, white space in a block becomes one blank, blocks are joined by an empty line. A null or empty page has an
    empty text; a null or odd url counts as one host. Repeated pages are each extracted.

    Pages are not shuffled while the wrappers of at most ``broadcast_hosts`` hosts can go to them; beyond
    that both sides are joined by host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html").withColumn("host", host)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dropped = [left_out(tuple(_unpacked(text))) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(dropped, pa.list_(pa.string()))], names=["host", "dropped"])

    wrappers = host_wrappers(pages).mapInArrow(drop, "host string, dropped array<string>").checkpoint()
    small = wrappers.count() <= broadcast_hosts
    joined = pages.join(F.broadcast(wrappers) if small else wrappers, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(html or "", frozenset(dropped or ()))
                for html, dropped in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            ]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return joined.select(F.col("page_id").cast("long"), "url", "html", "dropped").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
