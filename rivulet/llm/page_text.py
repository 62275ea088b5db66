"""The main text of web pages, by wrappers learned from each host's pages.

Pages of a host come from few templates.  A wrapper is a regular expression without
alternatives that all of them match.  It starts as one page and is aligned with one
page after another.  Where a text differs, it becomes a slot; an element that stands
in some pages only becomes optional; elements that recur become a repeated group.
A text that all pages have at the same place belongs to the template, not to the
article.

Tasks learn a wrapper from each host's pages that they read, and these are then
aligned with each other, so no task sees all pages of a large host.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.markup import Element, Text, parsed
from rivulet.llm.rows import stored

#: Different pages that a text must stand on to count as part of the template.
ALIKE = 10
#: Wrappers that a task holds at once.
HELD = 2_000
#: The label of a line of text, beside those of elements.
LINE = "#"


def host(url: Column) -> Column:
    """The host of an address in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def label(child: Element | Text) -> str:
    """What a child is recognised by.  Elements without a name of their own go by
    their first child, as templates tell their parts apart by content."""
    if isinstance(child, Text):
        return LINE
    if "." in child.name or child.tag not in ("div", "section", "table", "td", "tr", "tbody"):
        return child.name
    first = next((c for c in child.children if isinstance(c, Element) or str(c)), None)
    return f"{child.name}>{'' if first is None else LINE if isinstance(first, Text) else first.tag}"


def align(groups: list, others: list) -> None:
    """Align a sequence of groups, ``[repeats, labels]`` each, with another.

    Each label occurs once.  One that is missing here is put in where the other
    sequence has it; what comes again, or in another order, is joined with all
    between into a repeated group.
    """
    place, at = {x: i for i, (_, labels) in enumerate(groups) for x in labels}, 0
    for repeats, labels in others:
        known = [place[x] for x in labels if x in place]
        if known:
            first, last = min(known), max(known)
            last = max(last, at - 1) if first < at else last
            if first < at or first < last or repeats:
                joined = [x for _, group in groups[first:last + 1] for x in group]
                groups[first:last + 1] = [[True, joined]]
        else:
            first = at
            groups.insert(at, [repeats, []])
        new = [x for x in labels if x not in place]
        groups[first][1].extend(new)
        at = first + 1
        if new or known and first < last:
            place = {x: i for i, (_, group) in enumerate(groups) for x in group}


def merge(mine: dict, other: dict) -> dict:
    """``mine`` after aligning it with another wrapper of the same element."""
    shared = set(other["texts"])
    mine["texts"] = [t for t in mine["texts"] if t in shared]
    mine["pages"] |= other["pages"]
    align(mine["groups"], other["groups"])
    for x, part in other["parts"].items():
        mine["parts"][x] = merge(mine["parts"][x], part) if x in mine["parts"] else part
    return mine


def beside_each_other(mine: dict, other: dict) -> dict:
    """One wrapper for two elements of the same page.  It has the texts of both."""
    for x, part in other["parts"].items():
        mine["parts"][x] = beside_each_other(mine["parts"][x], part) if x in mine["parts"] else part
    mine["texts"] += other["texts"]
    align(mine["groups"], other["groups"])
    return mine


def wrapper(element: Element, page: int) -> dict:
    """The wrapper of one element of a page: its ``groups`` of children, their own
    wrappers by label (``parts``), the ``texts`` that a line has on every page (none:
    a slot) and the ``pages`` it was seen on, one bit each of 64, some of which may
    share a bit."""
    out = {"texts": [], "pages": page, "groups": [], "parts": {}}
    order = []
    for child in element.children:
        if isinstance(child, Text):
            if not (text := str(child)):
                continue
            part = {"texts": [digest(text)], "pages": page, "groups": [], "parts": {}}
        else:
            part = wrapper(child, page)
        x = label(child)
        order.append([False, [x]])
        out["parts"][x] = beside_each_other(out["parts"][x], part) if x in out["parts"] else part
    align(out["groups"], order)
    return out


def digest(text: str) -> str:
    return hashlib.md5(text.encode("utf-8", "replace")).hexdigest()[:16]


def template(found: dict) -> dict | list:
    """What is the same on all pages of a wrapper: the texts of a line, or those of an
    element's children by label.  Headings are never template: sites repeat titles."""
    if not found["parts"]:
        return found["texts"] if found["pages"].bit_count() >= ALIKE else []
    parts = {x: template(part) for x, part in found["parts"].items() if x[:2] not in ("h1", "h2")}
    return {x: t for x, t in parts.items() if t}


def holds(element: Element, tags: tuple[str, ...]) -> bool:
    return any(isinstance(c, Element) and c.role != "comments" and (c.tag in tags or holds(c, tags)) for c in element.children)


def beside(element: Element, in_article: bool) -> bool:
    """Whether an element is no part of the article.  What holds the article itself
    is never beside it, whatever its name."""
    if element.role != "aside":
        return element.role == "comments"
    if element.tag == "header" and in_article:
        return False
    return not holds(element, ("article", "main", "h1") if element.tag == "form" else ("article", "main"))


def pruned(element: Element, fixed: dict, in_article: bool = False) -> Element:
    """The element without template texts and all that stands beside the article."""
    out = Element(element.tag, element.name, element.role)
    in_article = in_article or element.tag == "article"
    for child in element.children:
        known = fixed.get(label(child)) if fixed else None
        if isinstance(child, Text):
            if str(child) and not (known and digest(str(child)) in known):
                out.children.append(child)
        elif not beside(child, in_article):
            if element.tag == "header" and in_article and child.tag not in ("h1", "h2", "h3", "hgroup", "div"):
                continue  # by-lines and dates
            out.children.append(pruned(child, known or {}, in_article))
    return out


def lines(element: Element) -> Iterator[Text]:
    for child in element.children:
        if isinstance(child, Text):
            yield child
        else:
            yield from lines(child)


def prose(element: Element | Text) -> int:
    """Characters outside links."""
    return sum(len(str(t)) - min(t.linked, len(str(t))) for t in ([element] if isinstance(element, Text) else lines(element)))


def outermost(element: Element, tag: str) -> list[Element]:
    found = []
    for child in element.children:
        if isinstance(child, Element):
            found += [child] if child.tag == tag else outermost(child, tag)
    return found


def main_part(body: Element) -> list[Element | Text]:
    """Where the article is: its own element, or else the innermost one with more
    than half of the text around it, with the headings before it."""
    for tag in ("article", "main"):
        found = outermost(body, tag)
        if any(prose(e) for e in found):
            longest = max(found, key=prose)
            if tag == "article":
                return [e for e in found if e.name == longest.name]
            body = longest
    before = []
    while True:
        children = [c for c in body.children if isinstance(c, Text) or 2 * prose(c) >= sum(len(str(t)) for t in lines(c))]
        inner = [c for c in children if isinstance(c, Element) and c.tag not in ("p", "ul", "ol", "dl", "blockquote", "pre")
                 and 2 * prose(c) > sum(map(prose, children))]
        if not inner or not any(isinstance(c, Element) for c in inner[0].children):
            return before + children
        before += [c for c in children[:children.index(inner[0])] if isinstance(c, Element) and c.tag == "h1"]
        body = inner[0]


def main_text(html: str | None, fixed: dict | None = None) -> str:
    """The article on a page, without the ``fixed`` template texts of its host."""
    page = parsed(html or "")
    body = pruned(page, fixed or {})
    if fixed:
        whole = pruned(page, {})
        if 2 * sum(map(prose, outermost(body, "article"))) < sum(map(prose, outermost(whole, "article"))):
            body = whole  # the pages of the host hold copies of one article
    found = main_part(body)
    return " ".join(s for part in found for t in ([part] if isinstance(part, Text) else lines(part)) if (s := str(t)))


def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper per host of the pages that a task reads."""
    held: dict[str, dict] = {}
    for batch in batches:
        for name, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = parsed(html or "")
            new = wrapper(page, 1 << int(digest(" ".join(map(str, lines(page)))), 16) % 64)
            held[name] = merge(held[name], new) if name in held else new
            if len(held) >= HELD:
                yield wrappers(held)
                held = {}
    yield wrappers(held)


def wrappers(held: dict[str, dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(map(json.dumps, held.values()), pa.string())],
                                      ["host", "wrapper"])


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from rows sorted by host."""
    name, found = None, None
    for batch in batches:
        for other, text in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist()):
            if other != name and found is not None:
                yield wrappers({name: found})
            found = merge(found, json.loads(text)) if other == name else json.loads(text)
            name = other
    if found is not None:
        yield wrappers({name: found})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` of the pages' hosts, as JSON."""
    schema = "host string, wrapper string"
    found = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(learned, schema)
    some = F.pmod(F.xxhash64("wrapper"), F.lit(64))
    for by in ([F.col("host"), some], [F.col("host")]):  # in two steps, as a host may be spread over very many tasks
        found = found.repartition(*by).sortWithinPartitions("host", "wrapper").mapInArrow(merged, schema)
    return stored(found, "host_wrappers")


@lru_cache(maxsize=1000)
def template_of(text: str | None) -> dict:
    return (template(json.loads(text)) or {}) if text else {}


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per row of ``pages`` (``page_id, url, html``).  Pages
    without an article, NULL and empty ones give an empty text.  Pages without an
    address are taken to be of one host."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, template_of(w)) for h, w in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host"))
    return rows.join(host_wrappers(pages), "host", "left").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page of the pages table, with its length."""
    pages = with_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
