"""Main text of web pages, found by rules over their text blocks in two passes.

A page is cut into blocks at its block-level tags. The first pass decides every
block that speaks for itself: one that stands in a menu, footer, advert, form or
among reader comments goes; a list item that is mostly links goes; a long block
with the stop words of running prose stays. What is left is short or unusual, and
the second pass gives it the label of the nearest decided blocks around it.

A page that marks its article says more than prose statistics do. There only the
blocks of the article can stay, and an undecided one goes only if the decided
blocks on both sides go, so that tables, code and unknown languages are kept.

Defined results: a null or empty page, and one without an article, has the empty
text. Markup that breaks off or is nested wrongly is read as far as it goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables

#: From this many characters on, the stop words of a block tell whether it is prose.
LONG = 70
#: Share of stop words among the words of running prose, at least.
PROSE_STOP_WORDS = 0.25
#: Share of a block's characters inside links from which it is a menu entry.
MENU_LINKS = 0.5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more not of on one or our she so some than that the their them there they this to was we were what when which
    who will with would you
    aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer es für hat ich
    ihr im in ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wir wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
    pour que qui sa se ses son sont sur un une vous
    al como con de del el ella en es esta este ha la las lo los más no o para pero por que se ser sin sobre son su sus
    también un una y
    """.split()
)

MARKUP = re.compile(
    r"""<!--.*?(?:-->|--!>|\Z)
      | <[!?][^>]*(?:>|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""",
    re.S | re.X,
)
#: Their content is not text of the page.
UNSEEN = frozenset("script style template noscript iframe object svg canvas audio video select textarea title".split())
#: Without an end tag, these run to the end of the page.
RAW = frozenset("script style textarea title".split())
#: Tags that start a new block of text.
BLOCKS = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul
    """.split()
)
#: Block tags that are never left open around other blocks.
LEAVES = frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of a page that never belong to its article, by tag and by words of their class, id or role.
GONE_TAGS = frozenset("nav footer aside dialog menu button".split())
GONE = frozenset(
    """
    comment comments commentlist disqus recommended related replies reply respond
    complementary contentinfo dialog alertdialog navigation search
    """.split()
)
#: Words for parts that may also stand around the whole layout, and so around an article.
FURNITURE = frozenset(
    """
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies gdpr
    masthead menu menubar modal nav navbar newsletter notice overlay pager pagination popup promo promotion share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
    """.split()
)
COMMENTS_HEADING = re.compile(
    r"\W*\d*\s*(reader comments?|comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)\W*\d*\W*", re.I
)
NAMES = re.compile(
    r"""\b(class|id|role|itemprop|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""", re.I
)


@dataclass
class Place:
    """An open element around blocks, and what it says about them."""

    tag: str
    article: int = 0  # number of the article that the element belongs to, 0 outside of any
    nested: bool = False  # in an article inside that article
    furniture: bool = False  # goes unless an article begins inside
    gone: bool = False  # goes in any case


@dataclass
class Block:
    place: Place
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def names_of(attributes: str) -> tuple[set[str], bool]:
    """Words of an element's class, id, role and item property, and whether the element is hidden."""
    words: set[str] = set()
    hidden = False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden":
            hidden = True
        elif name == "aria-hidden":
            hidden = hidden or value.lower() == "true"
        elif name == "style":
            hidden = hidden or re.search(r"display\s*:\s*none", value, re.I) is not None
        elif name == "itemprop":
            words.add(value)
        else:
            words.update(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value))
    return words, hidden


def entered(tag: str, attributes: str, around: Place, articles: Iterator[int]) -> Place:
    """The place that an opening tag makes inside ``around``."""
    if tag in ("html", "body"):
        return Place(tag)
    words, hidden = names_of(attributes) if attributes.strip() else (set(), False)
    gone = around.gone or hidden or tag in GONE_TAGS or bool(words & GONE)
    if tag == "article" or "articleBody" in words:
        if around.article:
            return Place(tag, around.article, around.nested or tag == "article", around.furniture, gone)
        return Place(tag, next(articles), gone=gone)
    furniture = around.furniture or tag == "form" or bool(words & FURNITURE)
    if not around.article and not words & {"article", "post", "entry", "content", "story"}:
        furniture = furniture or tag == "header" or bool(words & {"header", "footer"})
    return Place(tag, around.article, around.nested, furniture, gone)


def blocks_of(html: str) -> list[Block]:
    """The blocks that hold text and may belong to an article, in page order."""
    numbers = count(1)
    places, open_tags, endless = [Place("")], Counter(), set()
    block = Block(places[0], "")
    found = []
    link = False
    at = 0

    def write(chunk: str) -> None:
        block.parts.append(unescape(chunk) if "&" in chunk else chunk)
        if link:
            block.linked += len(block.parts[-1].strip())

    def close() -> None:
        block.text = " ".join("".join(block.parts).split())
        if block.tag in HEADINGS and COMMENTS_HEADING.fullmatch(block.text):
            places[-1].gone = True  # and with it all that follows in the same place
        elif block.text and not (block.place.gone or block.place.furniture):
            found.append(block)

    while m := MARKUP.search(html, at):
        if m.start() > at:
            write(html[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, ends = m["tag"].lower(), bool(m["end"])
        if tag in UNSEEN:
            if not ends and tag not in endless:
                over = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                if over:
                    at = over.end()
                elif tag in RAW:
                    at = len(html)
                else:
                    endless.add(tag)
        elif tag == "a":
            link = not ends
        elif tag == "br":
            write(" ")
        elif tag in BLOCKS:
            close()
            place = places[-1]
            if tag in LEAVES:
                if not ends and m["attributes"].strip():
                    place = entered(tag, m["attributes"], place, numbers)
            elif not ends:
                place = entered(tag, m["attributes"], place, numbers)
                places.append(place)
                open_tags[tag] += 1
            elif open_tags[tag]:
                last = ""
                while last != tag:
                    last = places.pop().tag
                    open_tags[last] -= 1
                place = places[-1]
            block = Block(place, "" if ends else tag)
    write(html[at:])
    close()
    return found


def is_prose(text: str) -> bool:
    if len(text) < LONG:
        return False
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words) >= PROSE_STOP_WORDS * len(words)


def first_pass(blocks: list[Block], marked: bool) -> list[bool | None]:
    """True for blocks that stay, False for those that go, None where undecided."""
    prose = [is_prose(b.text) for b in blocks]
    known_language = any(prose)
    labels: list[bool | None] = []
    for block, reads_well in zip(blocks, prose):
        menu = block.linked >= MENU_LINKS * len(block.text)
        if menu and not (marked and (block.tag in HEADINGS or block.tag == "p")):
            labels.append(False)
        elif reads_well and not menu:
            labels.append(True)
        elif len(block.text) >= LONG and not marked and not menu:
            labels.append(not known_language)
        else:
            labels.append(None)
    return labels


def second_pass(blocks: list[Block], labels: list[bool | None], marked: bool) -> list[bool]:
    """Undecided blocks take the label of the nearest decided ones; a heading looks ahead first.

    Where the article is marked, its own edges count as blocks that stay.
    """
    n = len(blocks)
    before, after = [(n, marked)] * n, [(n, marked)] * n
    for near, order in ((before, range(n)), (after, range(n - 1, -1, -1))):
        last = (n, marked)
        for k in order:
            last = (0, labels[k]) if labels[k] is not None else (last[0] + 1, last[1])
            near[k] = last
    kept = []
    for block, label, (back, left), (ahead, right) in zip(blocks, labels, before, after):
        if label is not None:
            kept.append(label)
        elif block.tag in HEADINGS:
            kept.append(right)
        elif marked or back == ahead:
            kept.append(left or right)
        else:
            kept.append(left if back < ahead else right)
    return kept


def main_text(html: str | None) -> str:
    """Text of a page's article, its blocks joined by line feeds."""
    blocks = blocks_of(html or "")
    sizes: Counter[int] = Counter()
    for b in blocks:
        if b.place.article and not b.place.nested:
            sizes[b.place.article] += len(b.text) - b.linked
    marked = bool(sizes) and max(sizes.values()) > 0
    if marked:
        longest = max(sizes.values())
        articles = {a for a, size in sizes.items() if size == longest or size >= 10 * LONG}
        blocks = [b for b in blocks if b.place.article in articles and not b.place.nested]
    labels = first_pass(blocks, marked)
    return "\n".join(b.text for b, kept in zip(blocks, second_pass(blocks, labels, marked)) if kept)


def extract(html: Column) -> Column:
    """Main text of a column of whole web pages."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for k in range(0, len(batch), 200):  # each part leaves the task's memory before the next one
                yield pa.array([main_text(page.as_py()) for page in batch.slice(k, 200)], pa.string())

    return texts(html)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = tables.read(spark, base, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
