"""Extracts the main text of web pages, with the pages of a host agreeing on where it stands.

Each page is cut into blocks of text.  It votes for the innermost container outside which only links and boilerplate stand, named by
the tags and classes on the way to it with digits taken out.  The votes are added up per host, and each page is then read again at the
path that won on its host.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.columns import unused, url_host

#: Elements whose content is no text.
RAW = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "title")
#: Elements that hold no main text.
BOILERPLATE = frozenset(("nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "head"))
#: Elements that can hold a page's article.
CONTAINERS = frozenset(("body", "main", "article", "section", "div", "td"))
#: Elements that stand inside a line of text.
INLINE = frozenset((
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
#: Words in a class, id or role that mark boilerplate.
MARKERS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "pagination", "popup", "promo", "promotion",
    "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
))
#: Opening tags that end an open element of the kinds on the right.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I)
OPENING = re.compile(r"<(?!!--)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[^a-z0-9]+")
WORD = re.compile(r"\w")
#: A path that leads into an article.
ARTICLE = re.compile(r"(?:^|/)article(?:[./]|$)")
#: A short word alone, such as "more" or "top".
LABEL = re.compile(r"\W*[0-9A-Za-z\u00c0-\u024f]{1,12}\W*")


@dataclass
class Block:
    """Text between two block tags and the containers around it, outermost first.

    ``aside`` tells whether an element around it is called just like boilerplate, as in ``class="ad"``.
    """

    text: str
    unlinked: int
    paths: tuple[str, ...]
    aside: bool


def _value(found: re.Match) -> str:
    return next((x for x in found.groups() if x), "").lower()


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a word in the names of an element says that it is boilerplate.  A form is, whatever its names."""
    if tag == "form":
        return True
    if tag in ("body", "html", "main", "article") or not attributes:
        return False
    return any(word in MARKERS for found in NAMES.finditer(attributes) for word in WORDS.split(_value(found)))


def _is_called_boilerplate(attributes: str) -> bool:
    return any(name in MARKERS for found in NAMES.finditer(attributes) for name in _value(found).split())


def _step(tag: str, attributes: str) -> str:
    """A tag with its classes, digits taken out, so that ``post-12`` and ``post-13`` are one."""
    found = CLASS.search(attributes) if attributes else None
    classes = sorted(set(re.sub(r"\d+", "", _value(found)).split())) if found else []
    return ".".join([tag, *classes])


def blocks(html: str) -> list[Block]:
    """The blocks of text outside boilerplate, in page order; references are decoded and white space is one space.

    Names such as ``has-sidebar`` also stand on the wrapper of a whole page, and some pages stand in a form, so a form or an element that only
    its names mark as boilerplate stays if it holds most of the page's unlinked text.
    """
    # Behind the last ">" no tag ends, so a "<" there is text.  Searching for its end each time would take quadratic time.
    end = html.rfind(">") + 1
    html = html[:end] + OPENING.sub("&lt;", html[end:])
    # Tag, whether inside boilerplate, the marked elements around, and the containers around.
    stack: list[tuple[str, bool, tuple[int, ...], tuple[str, ...]]] = []
    paths: tuple[str, ...] = ()
    marks: tuple[int, ...] = ()
    skipping, in_link, at = False, False, 0
    pieces: list[tuple[str, int, tuple[int, ...]]] = []  # text, how much of it is unlinked, the marked elements around
    found: list[tuple[list[tuple[str, int, tuple[int, ...]]], tuple[str, ...]]] = []
    total, held, called = 0, Counter(), set()

    def add(text: str) -> None:
        nonlocal total
        text = unescape(text)
        unlinked = 0 if in_link or not WORD.search(text) else len(text.strip())
        pieces.append((text, unlinked, marks))
        total += unlinked
        for around in marks:
            held[around] += unlinked

    def mark(attributes: str) -> None:
        nonlocal marks
        marks = (*marks, at)
        if _is_called_boilerplate(attributes):
            called.add(at)

    def leave(depth: int) -> None:
        nonlocal paths, marks, skipping
        del stack[depth:]
        _, skipping, marks, paths = stack[-1] if stack else ("", False, (), ())

    for token in TOKEN.finditer(html):
        if not skipping and token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append((" ", 0, marks))
            if tag == "a":
                in_link = not token[2]
            if token[2] or tag in VOID or not _is_marked(tag, token[4]):
                if token[2] and stack and stack[-1][0] == tag:  # an inline element that was marked
                    leave(len(stack) - 1)
                continue
            mark(token[4])
            stack.append((tag, skipping, marks, paths))
            continue
        if pieces:
            found.append((pieces, paths))
            pieces = []
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                leave(depth)
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in ENDS and stack and stack[-1][0] in ENDS[tag]:
                leave(len(stack) - 1)
            if stack and stack[-1][0] == "p":  # any block ends a paragraph
                leave(len(stack) - 1)
            if tag == "p" and not _is_marked(tag, token[4]):
                continue
            skipping = skipping or tag in BOILERPLATE
            if not skipping and _is_marked(tag, token[4]):
                mark(token[4])
            if tag in CONTAINERS:
                paths = (*paths, (paths[-1] + "/" if paths else "") + _step(tag, token[4]))
            stack.append((tag, skipping, marks, paths))
    if not skipping and at < len(html):
        add(html[at:])
    found.append((pieces, paths))

    kept = {around for around, unlinked in held.items() if 2 * unlinked > total}
    page = []
    for pieces, paths in found:
        own = [piece for piece in pieces if kept.issuperset(piece[2])]
        text = " ".join("".join([piece[0] for piece in own]).split())
        if text:
            page.append(Block(text, sum(piece[1] for piece in own), paths, any(not called.isdisjoint(piece[2]) for piece in own)))
    return page


def _counted(page: list[Block]) -> list[Block]:
    """The blocks that tell where the article is: unlinked text, and none called boilerplate where an article element has text."""
    unlinked = [block for block in page if block.unlinked]
    own = [block for block in unlinked if not block.aside]
    return own if any(block.paths and ARTICLE.search(block.paths[-1]) for block in own) else unlinked


def best_path(page: list[Block]) -> tuple[str, int] | None:
    """The innermost container that holds all of the page's unlinked text, and the amount of it.

    An article is never taken apart.  Outside articles, a lone word that ends the page in a container of its own doesn't count.
    """
    article = _counted(page)
    while (len(article) > 1 and article[-1].paths and LABEL.fullmatch(article[-1].text) and not ARTICLE.search(article[-1].paths[-1])
           and article[-1].paths[-1] not in article[-2].paths):
        article.pop()
    if not article:
        return None
    first, last = min(block.paths for block in article), max(block.paths for block in article)
    shared = [path for path, other in zip(first, last) if path == other]
    if not shared:
        return None
    path = next((path for path in shared if ARTICLE.search(path)), shared[-1])
    return path, sum(block.unlinked for block in article)


def main_text(page: list[Block], path: str | None) -> str:
    """The blocks inside ``path``, or in the page's own best container where it has no such path."""
    chosen = [b.text for b in page if path in b.paths]
    if not chosen:
        own = best_path(page)
        chosen = [b.text for b in page if own is None or own[0] in b.paths]
    return "\n".join(chosen)


def extract_text(df: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its code points.

    Blocks are joined by one line feed.  A null or empty page, and one without main text, gives an empty text.  Pages with a null URL
    or one without a host vote together.  Repeated rows vote each.  Input columns named like a result are replaced.
    """
    host, path = unused(df, "_host"), unused(df, "_path")

    @F.pandas_udf("path string, score bigint")
    def votes(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_path(blocks(page or "")) or (None, 0) for page in pages], columns=["path", "score"])

    @F.pandas_udf("string")
    def texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(blocks(page or ""), path) for page, path in zip(pages, paths)], dtype=object)

    cast = df.select(url_host(F.col(url)).alias(host), votes(F.col(html)).alias("vote")).where("vote.path is not null")
    counted = cast.groupBy(host, F.col("vote.path").alias(path)).agg(F.count(F.lit(1)).alias("n"), F.sum("vote.score").alias("score"))
    won = counted.groupBy(host).agg(F.max(F.struct("n", "score", path))[path].alias(path))
    read = df.withColumn(host, url_host(F.col(url))).join(won, host, "left")
    text = read.withColumn("text", texts(F.col(html), F.col(path))).drop(host, path)
    return text.withColumn("n_chars", F.char_length("text").cast("long"))
