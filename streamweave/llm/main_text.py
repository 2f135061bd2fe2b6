"""Extract the main text of web pages from the distribution of text over their lines.

Markup is stripped first. Every block of text becomes a line, links count for nothing, and
borders between parts of a page leave blank lines. Then the characters in a window that
slides over the lines are summed. Where the sum surges, the main text has begun after the
last blank line; it ends at the blank line where the sum dives, or after lines that are
mostly links. All lines between, short ones too, belong to it. What lies outside `article`
or `main` counts only on pages without text in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3
# Characters in a window that make a surge; half of the page's fullest window if that is less.
SURGE = 80
# A further stretch of text belongs to the main text from this share of the longest one on.
SHARE = 0.2

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^<>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]{0,1000}>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)

# Elements that end a line, and those among them that separate parts of a page.
_PARTS = {"body", "div", "section", "table", "td", "hr"}
_LISTS = {"ul", "ol", "dl"}
_BLOCKS = _PARTS | _LISTS | {"address", "blockquote", "caption", "center", "dd", "details", "dt", "fieldset", "figcaption", "figure",
                    "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "summary", "tbody", "tfoot", "th", "thead", "tr"}
_ARTICLES = {"article", "main"}
# Elements that hold no main text, whatever they are called.
_OTHER = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "header", "menu", "nav", "noscript", "object",
          "select", "svg", "template", "video"}
# Words in the class, id or role of elements that hold no main text.
_OTHER_NAMES = {
    "ad", "ads", "adsense", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "commentlist", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "disqus",
    "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Names such as `with-sidebar` or `article-header` speak of the main text.
_ABOUT = {"has", "no", "with", "without"}
_TITLE_OF = {"article", "content", "entry", "post", "story"}
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def _named_other(attributes: str) -> bool:
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(re.split(r"[^a-z0-9]+", name))
            other = words & _OTHER_NAMES
            if other and not words & _ABOUT and not (other == {"header"} and words & _TITLE_OF):
                return True
    return False


def text_lines(html: str, strict: bool = True) -> list[tuple[str, int]]:
    """(text, characters outside links) of every line of a page; blank lines between its parts.

    The blank lines around lists have -1 characters: they separate lists of links only.
    Elements are left out by what they are and, if `strict`, by their class, id or role.
    Pages with all their text in one form, or with misleading names, need it off.
    An element that is never closed is not left out.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    opened: Counter[str] = Counter()
    last_end: dict[str, int] = {}
    left_out: tuple[str, int] | None = None  # name and depth of the element that is left out
    article: tuple[str, int] | None = None
    links = linked = at = 0
    lower = html.lower()
    if len(lower) != len(html):  # some letters have a longer lower case
        lower = html.translate(_LOWER)

    def end_line(blank: int = 0, weight: int = 0) -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, max(0, len(text) - linked), article is not None))
        lines.extend([("", weight, article is not None)] * blank)
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(html):
        if left_out is None and tag.start() > at:
            text = unescape(html[at : tag.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            depth = opened[name]
            opened[name] = max(0, depth - 1)
            if left_out:
                left_out = None if left_out == (name, depth) else left_out
                continue
            if article == (name, depth):
                end_line()
                article = None
                end_line(WINDOW)
            links -= name == "a" and links > 0
        else:
            opened[name] += 1
            if left_out:
                continue
            attributes = tag["attributes"]
            other = name in _OTHER and not (name == "header" and opened["article"]) and (strict or name != "form")
            if name not in ("html", "body", "main") and attributes:
                other = other or bool(_HIDDEN.search(attributes)) or (strict and _named_other(attributes))
            if other:
                if name not in last_end:
                    last_end[name] = lower.rfind("</" + name)
                if last_end[name] >= at and not attributes.endswith("/"):
                    left_out = name, opened[name]
                    end_line(article is None)
                    continue
            if name in _ARTICLES and article is None:
                end_line(WINDOW)
                article = name, opened[name]
            links += name == "a"
        if name == "br":
            parts.append(" ")
        elif name in _BLOCKS or name in _ARTICLES or name in _OTHER:
            end_line(name in _PARTS | _LISTS and article is None, -(name in _LISTS))
    if left_out is None:
        parts.append(unescape(html[at:]))
    end_line()
    marked = any(weight > 0 for _, weight, inside in lines if inside)
    return [(text, weight) if inside or not marked else ("", 0) for text, weight, inside in lines]


def between_surge_and_dive(lines: list[tuple[str, int]]) -> list[str]:
    """The lines of the main text."""
    weights = [max(0, weight) for _, weight in lines]
    if not any(weights):  # all text is in links
        weights = [len(text) for text, _ in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(len(lines))]
    level = min(SURGE, max(sums, default=0) / 2)
    stretches: list[list[int]] = []
    inside = False
    unlinked = 0  # characters outside links, less those in them, in the last stretch
    for i, (text, weight) in enumerate(lines):
        if text and not inside:
            stretches.append([])
            unlinked = 0
        if text:
            stretches[-1].append(i)
            unlinked += 2 * weights[i] - len(text)
        goes_on = sums[i] >= level or (weight < 0 and i + 1 < len(lines) and 2 * weights[i + 1] >= max(1, len(lines[i + 1][0])))
        inside = bool(text) or (inside and unlinked >= 0 and goes_on)
    stretches = [stretch for stretch in stretches if max(sums[i] for i in stretch) >= level]
    totals = [sum(weights[i] for i in stretch) for stretch in stretches]
    least = SHARE * max(totals, default=0)
    return [lines[i][0] for stretch, total in zip(stretches, totals, strict=True) if total >= least for i in stretch]


def page_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line feeds; empty if there is none."""
    return "\n".join(between_surge_and_dive(text_lines(html or "")) or between_surge_and_dive(text_lines(html or "", strict=False)))


@F.pandas_udf(StringType())
def _page_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(page_text)


def main_text(html: Column) -> Column:
    """The main text of a column of pages.

    Character references are decoded, and white space within a block becomes one space.
    Null and empty pages, and those without text, give an empty text. A page is read whole,
    however long it is; equal pages give equal texts.
    """
    return _page_texts(F.coalesce(html, F.lit("")))
