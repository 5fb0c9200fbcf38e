"""Extract the main text of web pages by the distribution of text over their blocks.

Markup is stripped to one line per block of the page that has text. Lines of page furniture (menus, footers, adverts, forms,
comments and the like, told by element, role, class or id) count as empty. The text lengths of the lines are
summed over a sliding window: the sum surges where a stretch of text begins and dives to zero where it ends.
The heaviest stretch is the core of the main text, and others that weigh enough beside it or hold paragraphs like it
belong to it too, as do headings and short blocks of the same element. Article and main elements are evidence: their text weighs double, furniture in them doesn't end it,
and a stretch ends where they do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm import tables

WINDOW = 4  # lines; gaps of fewer empty lines don't end a stretch
MARKED_WEIGHT = 2  # of text in an article or main element
JOINED_SHARE = 0.2  # of the heaviest stretch's weight, from which another one belongs to the text
PARAGRAPH = 80  # characters; shorter lines may be labels and links
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text for other programs.
RAW = "script|style|noscript|template|iframe|title|textarea|svg|noembed|noframes"
FURNITURE = frozenset("nav footer aside menu dialog button select head object canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words of a class or id that mark page furniture.
CUES = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion disqus dropdown footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices notification pager pagination paywall popup promo promotion recommended related replies reply
    respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Words that say nothing about what an element holds, beside a word that does.
PLAIN = frozenset("""area articles bar block body bottom box btn button buttons center col column container content dialog footer form
    global group header holder icon icons inner item items left link links list main mobile module outer overlay panel post posts
    primary right row secondary section site sticky stories the top unit wrap wrapper""".split())
#: Elements that a new block of the same kind closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body html td th li blockquote form nav aside footer".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)|</?\Z""", re.S | re.I)
_ATTR = re.compile(r"""\b(class|id|role|hidden|itemprop)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Line(NamedTuple):
    """A block of the page."""

    text: str  # empty for furniture
    article: bool  # whether it lies in an article or main element
    within: tuple[int, ...]  # the block elements around it, from the outermost
    tag: str
    doubtful: tuple[int, ...] = ()  # elements around it that are furniture unless they hold the page's text


def _is_cue(name: str) -> bool:
    """Whether a class or id names furniture: ``site-menu`` does, ``has-menu`` and ``menu-prices`` don't."""
    found = _WORD.findall(_CAMEL.sub(" ", name).lower())
    return not CUES.isdisjoint(found) and CUES.union(PLAIN).issuperset(found)


def _is_furniture(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or not attrs:
        return False
    for name, value in _ATTR.findall(attrs):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "role" and value.lower() in ROLES:
            return True
        if name in ("class", "id") and any(map(_is_cue, value.split())):
            return True
    return False


def page_lines(html: str) -> list[Line]:
    """One line per block with text or furniture."""
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, tuple, tuple]] = []  # tag, in furniture, in an article, block elements, forms
    skip, article, within, forms, at, count = False, False, (), (), 0, 0

    def close_line() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if skip or text:
            tag = next((s[0] for s in reversed(stack) if s[0] in BLOCKS), "")
            lines.append(Line("" if skip else text, article, within, tag, forms))

    def pop(to: int) -> None:
        nonlocal skip, article, within, forms
        del stack[to:]
        _, skip, article, within, forms = stack[-1] if stack else ("", False, False, (), ())

    for m in _TOKEN.finditer(html):
        if m.start() > at and not skip:
            text = html[at:m.start()]
            parts.append(unescape(text) if "&" in text else text)
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            parts.append(" ")
            continue
        if tag in BLOCKS:
            close_line()
        if m["end"] or m["end2"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    pop(i)
                    break
            continue
        if tag in BLOCKS:  # a block ends an open paragraph, with what is open in it
            closed = CLOSED_BY_NEXT.get(tag, frozenset()) | {"p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in closed:
                    pop(i)
                    if tag not in CLOSED_BY_NEXT:
                        break
                elif stack[i][0] in SCOPES:
                    break
            count += 1
            within += (count,)
        attrs = m["attrs"] or m["attrs2"] or ""
        skip = skip or _is_furniture(tag, attrs, article)
        if tag == "form":
            forms += (count,)
        if not article and not skip and (tag in ("article", "main") or "articlebody" in attrs.lower()
                                         or re.search(r"role\s*=\s*[\"']?main", attrs, re.I)):
            article = True
        stack.append((tag, skip, article, within, forms))
    if at < len(html) and not skip:
        parts.append(unescape(html[at:]))
    close_line()
    return _without_forms(lines)


def _without_forms(lines: list[Line]) -> list[Line]:
    """Empty the lines of forms, but for a form that is wrapped around the page: it holds half of the text or more."""
    weights = Counter()
    for line in lines:
        for form in line.doubtful:
            weights[form] += len(line.text)
    half = sum(len(line.text) for line in lines) / 2
    small = {form for form, weight in weights.items() if weight < half}
    return [line if small.isdisjoint(line.doubtful) else line._replace(text="") for line in lines]


def _stretches(weights: list[int]) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch over which the sum of ``WINDOW`` weights stays above zero."""
    begin, window = None, sum(weights[:WINDOW])
    for i in range(len(weights) + 1):  # window: the sum of weights i .. i + WINDOW - 1
        if window and begin is None:
            begin = i
        if begin is not None and (not window or i == len(weights)):
            yield begin, i
            begin = None
        if i < len(weights):
            window += (weights[i + WINDOW] if i + WINDOW < len(weights) else 0) - weights[i]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, joined by newlines."""
    lines = page_lines(html)
    runs: list[tuple[int, bool]] = []  # where text in articles and other text take turns
    for i, line in enumerate(lines):
        if line.text and (not runs or line.article != runs[-1][1]):
            runs.append((i, line.article))
    if not runs:
        return ""
    found = []
    for (a, marked), (b, _) in zip(runs, [*runs[1:], (len(lines), False)], strict=True):
        # Furniture in an article weighs little, but more than nothing.
        weights = [len(line.text) * MARKED_WEIGHT + 1 if line.article else len(line.text) for line in lines[a:b]]
        found += [(sum(weights[i:j]), marked, a + i, a + j) for i, j in _stretches(weights)]
    core = max(found, key=lambda s: (s[0], -s[2]))
    joined = [(begin, end) for weight, marked, begin, end in found if weight >= JOINED_SHARE * core[0]
              or marked == core[1] and any(len(line.text) >= PARAGRAPH for line in lines[begin:end])]
    begin, end = joined[0][0], joined[-1][1]
    home = _container(lines[core[2]:core[3]])
    return "\n".join(line.text for i, line in enumerate(lines)
                     if line.text and (begin <= i < end or _belongs(line, home, lines[core[2]].article)))


def _container(lines: list[Line]) -> tuple[int, ...]:
    """The element that holds most of the text of these lines as its blocks, with the elements around it."""
    weights = Counter()
    for line in lines:
        weights[line.within[:-1]] += len(line.text)
    return max(weights, key=weights.get)


def _belongs(line: Line, home: tuple[int, ...], marked: bool) -> bool:
    """Whether a line that furniture parts from the text belongs to it all the same.

    Short blocks in the element of the text do. Directly in the page's body, they have to be headings or sentences.
    """
    if line.article != marked or line.within[:len(home)] != home:
        return False
    return len(home) > 2 or line.tag in HEADINGS or line.text.endswith((".", "!", "?", "\u2026", ".\"", ".\u201d"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text, one row per input row.

    White space within a block becomes one blank; blocks are joined by a newline. A null or empty page, or one with
    nothing but furniture, has the empty text. Other columns of ``pages`` are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html or "") for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string")).mapInArrow(extract, "page_id long, url string, text string")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_main_text(tables.read_pages(spark, data_dir)).withColumn("n_chars", F.char_length("text").cast("long"))
