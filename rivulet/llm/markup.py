"""Web pages as trees of blocks, read the way browsers read careless markup."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop|hidden|style|aria-hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that are part of a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = {tag: re.compile(rf"</{tag}(?![a-zA-Z0-9])[^>]*(?:>|\Z)", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "xmp")}
#: Elements that end where one of the same kind begins, and what they can't end across.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
            "option": ({"option"}, {"select"})}
#: Browsers nest elements no deeper than this either.
DEEPEST = 250

#: Elements that never hold the text of an article.
ASIDE_TAGS = set("head nav header footer aside form button select menu dialog template noscript svg object".split())
#: Words in the class, id or role of such elements.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright footer form gdpr header hidden login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toc toolbar widget widgets complementary contentinfo".split())
COMMENT_WORDS = set("comment comments commentlist disqus replies reply respond".split())


class Text:
    """A line of text, as pieces, and how many of its characters are links."""

    __slots__ = ("pieces", "linked")

    def __init__(self):
        self.pieces, self.linked = [], 0

    def __str__(self) -> str:
        return " ".join("".join(self.pieces).split())


class Element:
    """A block.  ``role`` says that it stands beside the article (``aside``) or
    holds readers' comments (``comments``)."""

    __slots__ = ("tag", "name", "role", "children")

    def __init__(self, tag: str, name: str = "", role: str = ""):
        self.tag, self.name, self.role, self.children = tag, name, role, []

    def text(self) -> Text:
        if not self.children or not isinstance(self.children[-1], Text):
            self.children.append(Text())
        return self.children[-1]


@lru_cache(maxsize=10_000)
def described(tag: str, attributes: str) -> tuple[str, str]:
    """The name that elements of one kind share, and their role."""
    role, names = "aside" if tag in ASIDE_TAGS else "", []
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (
                key == "style" and re.search(r"display\s*:\s*none", value)):
            role = "aside"
        if key in ("class", "id", "role", "itemprop"):
            names += value.split()
    for name in names:
        words = {w.lower() for w in WORD.findall(name)}
        if words & COMMENT_WORDS:
            role = "comments"
        elif words & ASIDE_WORDS and not words & {"has", "with", "no", "without"} and tag not in ("html", "body"):
            role = role or "aside"
    return ".".join([tag, *sorted({re.sub(r"\d+", "0", n) for n in names})]), role


def parsed(html: str) -> Element:
    """The blocks of a page.  Inline elements become part of their line, unless
    their names say that they don't belong to it."""
    top = Element("body", "body")
    stack, is_open, too_deep = [top], Counter(), Counter()
    link, at = 0, 0  # link: how deep the open link stands, or 0

    def close(i: int) -> None:
        nonlocal link
        is_open.subtract(e.tag for e in stack[i:])
        del stack[i:]
        link = 0 if link > len(stack) else link

    def add(text: str) -> None:
        if text:
            line = stack[-1].text()
            line.pieces.append(unescape(text))
            line.linked += len(text.strip()) if link else 0

    while m := TOKEN.search(html, at):
        add(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if m["end"] or m["end2"]:
            if tag == "a":
                link = 0
            if too_deep[tag] > 0:
                too_deep[tag] -= 1
            elif is_open[tag] > 0:
                close(next(i for i in reversed(range(1, len(stack))) if stack[i].tag == tag))
            continue
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            if tag == "br":
                add(" ")
            elif tag == "hr":
                stack[-1].children.append(Text())
            continue
        name, role = described(tag, m["attributes"] or "")
        if tag in INLINE:
            if not role:
                link = len(stack) if tag == "a" else link
                continue
        else:
            while len(stack) > 1 and (stack[-1].tag in INLINE or stack[-1].tag == "p"):
                close(len(stack) - 1)
            ends, within = SIBLINGS.get(tag, ((), ()))
            for i in reversed(range(1, len(stack))) if ends else ():
                if stack[i].tag in ends:
                    close(i)
                    break
                if stack[i].tag in within:
                    break
        if tag in ("html", "body"):
            continue
        if len(stack) > DEEPEST:
            too_deep[tag] += 1
            continue
        element = Element(tag, name, role)
        stack[-1].children.append(element)
        stack.append(element)
        is_open[tag] += 1
    add(html[at:])
    return top
