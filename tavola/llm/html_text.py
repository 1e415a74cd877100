"""Main text of web pages.

A page is cut into blocks (paragraphs, headings, list items and so on). Elements that are marked as
navigation, notices, forms, adverts or reader comments exclude their blocks, however long, unless
they hold the page's article. In the first pass all other blocks are decided by their share of link
text, their length and their share of stop words. Short blocks have too few words to tell. In the
second pass they follow the nearest decided blocks on both sides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tavola.llm.batches import schema_with, with_columns

SHORT, LONG = 70, 200
MOST_LINKS = 0.33
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.2, 0.3
# With a smaller share, a page is in no language of the list. Blocks are then compared with its longest one.
NO_STOP_WORDS = 0.05
LARGE_PART = 0.2

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which who with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa
se ses son sur un une vous
als am auch auf aus bei das dem den der die ein eine einer es für hat ich im ist mit nach nicht noch oder sich sie sind so
und von war werden wie wird zu zum zur
al con del el ella ellos era esta este fue ha las lo los más no para pero por se sin su sus también una y
""".split())

# Elements that end the block before them and start a new one.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Elements whose content is no text of the page.
UNSEEN = "script style title noscript template textarea iframe svg object canvas select button audio video".split()
ALWAYS_OUT = frozenset("nav aside menu dialog fieldset form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUT_AROUND_ARTICLES = frozenset("header footer".split())
# Names of these tell nothing about their blocks.
WHOLE_PAGE = frozenset("html body".split())
VOID = frozenset("hr".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(?P<unseen>{'|'.join(UNSEEN)})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_OUT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebar|cookies?|consent|notices?|alert|"
    r"newsletter|subscri\w*|popup|modal|comments?|disqus\w*|repl(?:y|ies)|related|share|sharing|social|breadcrumbs?|"
    r"login|signup|search|pagination|pager|complementary)(?:[\s_-]|$)", re.I)
_AROUND = re.compile(r"(?:^|[\s_-])(?:(?:site|page)?-?header|(?:site|page)?-?footer|masthead|copyright|contentinfo)(?:[\s_-]|$)", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Element(NamedTuple):
    """An open element and what it says about its blocks."""

    number: int
    tag: str
    sign: str  # 'hidden', 'out', 'around' (out unless inside an article), 'article' or nothing


class Block(NamedTuple):
    text: str
    holders: tuple[Element, ...]
    tag: str
    links: int
    linked: float  # Share of the text inside links
    loose: bool  # Whether words stand outside links


def _sign(tag: str, more: str) -> str:
    if tag in WHOLE_PAGE:
        return ""
    if more and _HIDDEN.search(more):
        return "hidden"
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(more)) if "=" in more else ""
    if tag in ALWAYS_OUT or (names and _OUT.search(names)):
        return "out"
    if tag in ("article", "main"):
        return "article"
    return "around" if tag in OUT_AROUND_ARTICLES or (names and _AROUND.search(names)) else ""


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks in order."""
    held: list[Element] = []
    parts: list[str] = []
    outside: list[str] = []
    linked, links, in_link, at, number, kind = 0, 0, False, 0, 0, ""

    def finish() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            loose = any(map(str.isalnum, html.unescape("".join(outside))))
            yield Block(text, tuple(held), kind or (held[-1].tag if held else ""), links, min(1.0, linked / len(text)), loose)

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)
        else:
            outside.append(text)

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag["tag"] or "").lower()
        if name == "a":
            in_link = not tag["close"]
            links += in_link
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            yield from finish()
            parts, outside, linked, links, kind = [], [], 0, int(in_link), ""
            if tag["close"]:
                for i in range(len(held) - 1, -1, -1):
                    if held[i].tag == name:
                        del held[i:]
                        break
            elif name == "p":  # Paragraphs are often left open and hold no blocks.
                kind = "p"
            elif name not in VOID:
                number += 1
                held.append(Element(number, name, _sign(name, tag["more"])))
    add(page[at:])
    yield from finish()


def _wrappers(found: list[Block]) -> set[int]:
    """Elements around the page's article, which is the article element with the most text.

    On a page without one, it is what holds more than half of the text.
    """
    articles, holders, around, total = Counter(), Counter(), {}, 0
    for block in found:
        if any(e.sign == "hidden" for e in block.holders):
            continue
        total += len(block.text)
        for i, element in enumerate(block.holders):
            holders[element.number] += len(block.text)
            if element.sign == "article":
                articles[element.number] += len(block.text)
                around.setdefault(element.number, {e.number for e in block.holders[:i]})
    if articles:
        return around[max(articles, key=lambda number: (articles[number], -number))]
    return {number for number, size in holders.items() if 2 * size > total}


def _place(block: Block, wrappers: set[int]) -> str:
    """Where a block stands: 'out', 'in' an article, or nothing."""
    signs = [e.sign for e in block.holders if e.number not in wrappers or e.sign == "hidden"]
    if "hidden" in signs or "out" in signs:
        return "out"
    if "article" in signs:
        return "in"
    return "out" if "around" in signs else ""


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _is_link_list(block: Block) -> bool:
    """Whether a block in an article is an entry of a list of links, or links without words between them."""
    if block.linked <= MOST_LINKS or block.tag in HEADINGS:
        return False
    return block.tag in ("li", "dd", "dt", "td") or (block.links > 1 and not block.loose)


def _decide(block: Block, place: str, longest: int) -> bool | None:
    """``longest`` is the length of the page's longest block if its language has no stop words here, else 0."""
    if place:
        return place == "in" and not _is_link_list(block)
    if block.linked > MOST_LINKS:
        return False
    size = len(block.text)
    if longest:
        return True if size >= longest * LARGE_PART else None
    if size < SHORT:
        return None
    stops = _stop_share(block.text)
    if stops >= MANY_STOP_WORDS or (stops >= FEW_STOP_WORDS and size >= LONG):
        return True
    return None if stops >= FEW_STOP_WORDS else False


def main_text(page: str | None) -> str:
    """The main text: kept blocks in page order, with an empty line between them."""
    found = list(blocks(page or ""))
    wrappers = _wrappers(found)
    places = [_place(block, wrappers) for block in found]
    open_text = [b.text for b, place in zip(found, places) if not place and b.linked <= MOST_LINKS]
    longest = max(map(len, open_text), default=0)
    if longest < SHORT // 2 or _stop_share(" ".join(open_text)) >= NO_STOP_WORDS:
        longest = 0
    first = [_decide(block, place, longest) for block, place in zip(found, places)]
    before, after, last = [], [], False
    for verdict in first:
        last = last if verdict is None else verdict
        before.append(last)
    last = False
    for verdict in reversed(first):
        last = last if verdict is None else verdict
        after.append(last)
    kept = [b and a if verdict is None else verdict for verdict, b, a in zip(first, before, reversed(after))]
    return "\n\n".join(block.text for block, keep in zip(found, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, for every row of ``pages``.

    Other columns stay, except that one named text is replaced. A null or empty page, and one
    without main text, gives an empty string.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield with_columns(batch, kept, {"text": pa.array(map(main_text, batch["html"].to_pylist()), pa.string())})

    return pages.select(*kept, "html").mapInArrow(run, schema_with(pages, kept, "text string"))
