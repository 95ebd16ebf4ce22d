"""The text blocks of a web page, with what the page's markup says about each.

A page is read once from front to back, without building a tree: markup that starts or ends a
block-level element ends the present block of text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that begin and end blocks of text; all others are part of a line.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav object ol optgroup option p pre search section select summary "
    "svg table tbody td template tfoot th thead tr ul video audio canvas".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements whose content is not markup; none of it is shown as text of the page.
RAW = frozenset("script style title textarea iframe noembed noframes noscript xmp".split())

# An open element of the second kind ends where one of the first begins right inside it.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "optgroup": {"option", "optgroup"}}

# What elements are for, by name and by the words of their class, id and role.
ASIDE = frozenset("nav aside footer form dialog menu search select button template svg video audio canvas object".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer masthead comment comments reply replies respond disqus discussion cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations widget search copyright "
    "disclaimer toolbar pagination pager complementary contentinfo".split())
TEXT_NAMES = frozenset("article articlebody post story entry content main text body".split())
# Class names that begin so tell what a page has, not what the element is.
_ABOUT = re.compile(r"(?:has|no|not|with|without|hide|show)[-_]")

# How much an element's markup says that it holds the main text.
BESIDE, UNKNOWN, NAMED, ARTICLE = -1, 0, 1, 2

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_REST = re.compile(r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>""")
_HINTS = re.compile(r"""(?<![^\s"'/])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW}


class Block(NamedTuple):
    """A block's text in one line, its words, those of them in links, and what its markup says."""

    text: str
    words: int
    linked: int
    mark: int
    heading: bool


def _hint(name: str, rest: str, outer: int) -> int:
    """The mark of an element inside one with the mark ``outer``."""
    if outer == BESIDE or name in ASIDE:
        return BESIDE
    own = ARTICLE if name == "article" else NAMED if name == "main" else UNKNOWN
    words = set()
    if "=" in rest:
        for values in _HINTS.findall(rest):
            for value in "".join(values).split():
                if not _ABOUT.match(value):
                    words.update(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower()), [value.lower()])
    # A heading of the page is no part of its text, one of the article is.
    if outer < ARTICLE and (name == "header" or "header" in words) and name not in ("html", "body", "main", "article"):
        return BESIDE
    if name not in ("html", "body", "main"):
        if words & ASIDE_NAMES:
            return BESIDE
        if words & TEXT_NAMES:
            own = max(own, ARTICLE if "articlebody" in words else NAMED)
    return max(own, outer)


def text_blocks(page: str) -> list[Block]:
    """The blocks of ``page`` in order, those without text left out."""
    found: list[Block] = []
    line: list[str] = []
    linked, in_link, heading = 0, False, False
    stack, opened = [("", UNKNOWN)], Counter()

    def end_block() -> None:
        nonlocal linked
        words = "".join(line).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(linked, len(words)), stack[-1][1], heading))
        line.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            line.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    while (start := page.find("<", at)) >= 0:
        tag = _NAME.match(page, start)
        if not tag:
            if page.startswith(("<!", "<?", "</"), start):
                add(page[at:start])
                mark = "-->" if page.startswith("<!--", start) else ">"
                end = page.find(mark, start + 2)
                at = end + len(mark) if end >= 0 else len(page)
            else:
                add(page[at:start + 1])
                at = start + 1
            continue
        add(page[at:start])
        rest = _REST.match(page, tag.end())
        if not rest:  # the page ends within this tag
            at = len(page)
            break
        closing, name, at = tag[1], tag[2].lower(), rest.end()
        if name in RAW:
            if not closing:
                end = _RAW_END[name].search(page, at)
                at = end.start() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            line.append(" ")
        elif name in BLOCKS:
            end_block()
            if closing:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            else:
                for ended in ({"p"}, ENDED_BY.get(name, ())):
                    while stack[-1][0] in ended:
                        opened[stack.pop()[0]] -= 1
                if name != "hr":
                    stack.append((name, _hint(name, rest[0], stack[-1][1])))
                    opened[name] += 1
            heading = name in HEADINGS and not closing
    add(page[at:])
    end_block()
    return found
