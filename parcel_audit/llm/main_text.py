"""Main text of web pages by two passes of block rules.

The page is cut into blocks at block-level tags. The first pass judges each
block by itself: places that hold navigation, notices or comments, and blocks
that are mostly links, are boilerplate; long blocks with enough stop words are
content. Short blocks and long ones with few stop words stay undecided; but if
no block has enough of them, the page is in another language, and all its long
blocks are content, or those of several words if none is long. A heading belongs
to what follows it. In the second pass undecided blocks inside an article are
content. Elsewhere they take the label of the nearest decided block, content if
two are equally near, and are boilerplate if no block is decided.

Names and forms mark places as boilerplate, but may also enclose a whole page. A place
with an article, a main heading or other parts of a page in it, and with more long text
than all that is not marked, is such a wrapper and doesn't count.

If a page marks an article and has no long content outside it, only what stands
inside is judged. Other pages mark comments or teasers as articles.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.tables import table

LONG_CHARS = 70
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5

# Frequent function words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """the of and to in is that it for was on are as with be by this from or an at not have which
    le la les des et en un une du est que qui dans pour pas sur par au avec plus se
    der die das und den von zu mit ist im für nicht ein eine auf sich dem auch als wie
    el los las de y por con para una su al lo como más pero sus
    il di che per non sono della si da o do em os não uma com""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table
    tbody td tfoot th thead title tr ul""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
PART_TAGS = frozenset("article main h1 nav header footer aside".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog button select textarea".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset("article main".split())
# Words in class, id or role that mark a place as something other than the article.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsored promo cookie cookies consent notice notices
    alert popup modal newsletter subscribe sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead
    comment comments disqus respond replies share sharing social related recommended widget login signup search
    complementary contentinfo""".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond replies".split())
# With one of these words, a name tells about the page and not what stands in the place: has-sidebar.
ABOUT_WORDS = frozenset("has no with without enabled disabled".split())
_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    boilerplate: bool
    in_article: bool
    heading: bool
    marks: tuple[int, ...]  # numbers of the marked places around it, outermost first


@dataclass
class Marked:
    """A place that its name, or being a form, marks as boilerplate."""

    comments: bool
    has_parts: bool = False


class _Blocks(HTMLParser):
    """Cuts a page into blocks and notes where each one stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []  # tag, kind of place
        self.places: dict[str, list[int]] = defaultdict(list)  # by tag, where it stands in `open`
        self.count = {"hidden": 0, "boilerplate": 0, "marked": 0, "article": 0, "link": 0, "": 0}
        self.marked: list[Marked] = []
        self.marks: list[int] = []  # those that are open
        self.parts: list[str] = []
        self.linked = 0
        self.heading = False

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.count["boilerplate"] > 0, self.count["article"] > 0, self.heading, tuple(self.marks)))
        self.parts, self.linked = [], 0

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in HIDDEN_TAGS:
            return "hidden"
        if tag in BOILERPLATE_TAGS or tag == "header" and not self.count["article"]:
            return "boilerplate"
        if tag in ARTICLE_TAGS:
            return "article"
        if tag == "a":
            return "link"
        if tag == "form":
            self.marked.append(Marked(False))
            return "marked"
        if tag not in ("html", "body"):
            for name, value in attrs:
                if name in ("hidden",) or name == "style" and value and "display:none" in value.replace(" ", "").lower():
                    return "hidden"
                if name in ("class", "id", "role") and value:
                    names = [words for part in value.lower().split() if ABOUT_WORDS.isdisjoint(words := _NAME.findall(part))]
                    words = {w for words in names for w in words}
                    if not BOILERPLATE_NAMES.isdisjoint(words):
                        self.marked.append(Marked(not COMMENT_NAMES.isdisjoint(words)))
                        return "marked"
        return ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.heading = tag in HEADING_TAGS
        elif tag == "br":
            self.parts.append(" ")
        if tag in PART_TAGS:
            for mark in self.marks:
                self.marked[mark].has_parts = True
        if tag not in VOID_TAGS:
            kind = self._kind(tag, attrs)
            if kind == "marked":
                self.marks.append(len(self.marked) - 1)
            self.places[tag].append(len(self.open))
            self.open.append((tag, kind))
            self.count[kind] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self.heading = False
        if self.places[tag]:
            depth = self.places[tag][-1]
            for name, kind in self.open[depth:]:
                self.count[kind] -= 1
                self.places[name].pop()
                if kind == "marked":
                    self.marks.pop()
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.count["hidden"]:
            self.parts.append(data)
            if self.count["link"]:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def _settle_marks(blocks: list[Block], marked: list[Marked]) -> None:
    """Blocks in marked places become boilerplate, unless all places around them are wrappers of the page."""
    wrappers: set[int] = set()
    long = [b for b in blocks if not b.boilerplate and len(b.text) >= LONG_CHARS and b.linked <= LINK_SHARE * len(b.text)]
    while True:
        held: Counter[int] = Counter()
        free = 0
        for b in long:
            around = next((m for m in b.marks if m not in wrappers), None)
            if around is None:
                free += len(b.text)
            elif marked[around].has_parts and not marked[around].comments:
                held[around] += len(b.text)
        found = {m for m, chars in held.items() if chars > free}
        if not found:
            break
        wrappers |= found
    for b in blocks:
        b.boilerplate = b.boilerplate or not wrappers.issuperset(b.marks)


def _first_pass(block: Block) -> bool | None:
    """True for content, False for boilerplate, None if the block alone doesn't tell."""
    if block.boilerplate or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words) > 0 else None


def _first_labels(blocks: list[Block]) -> list[bool | None]:
    labels = [_first_pass(b) for b in blocks]
    for counts in (lambda text: len(text) >= LONG_CHARS, lambda text: " " in text):
        if True not in labels:
            labels = [True if label is None and counts(b.text) else label for b, label in zip(blocks, labels, strict=True)]
    following = None
    for i in range(len(blocks) - 1, -1, -1):
        if labels[i] is not None:
            following = labels[i]
        elif blocks[i].heading and not blocks[i].in_article:
            labels[i] = following
    return labels


def _distances(labels: list[bool | None], wanted: bool) -> list[float]:
    """How many blocks back the last one with the wanted label is."""
    out, distance = [], math.inf
    for label in labels:
        distance = 0 if label is wanted else distance + 1
        out.append(distance)
    return out


def main_text(html: str) -> str:
    """The blocks of the article, one to a line; empty if the page has none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    _settle_marks(blocks, parser.marked)
    labels = _first_labels(blocks)
    outside = any(label and len(b.text) >= LONG_CHARS and not b.in_article for b, label in zip(blocks, labels, strict=True))
    if any(b.in_article for b in blocks) and not outside:  # the marks tell the whole article from the rest
        labels = [label for b, label in zip(blocks, labels, strict=True) if b.in_article]
        blocks = [b for b in blocks if b.in_article]
    to_content = [min(d) for d in zip(_distances(labels, True), reversed(_distances(labels[::-1], True)), strict=True)]
    to_boilerplate = [min(d) for d in zip(_distances(labels, False), reversed(_distances(labels[::-1], False)), strict=True)]
    kept = []
    for block, label, content, boilerplate in zip(blocks, labels, to_content, to_boilerplate, strict=True):
        if label is None:
            label = block.in_article or content <= boilerplate and content < math.inf
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract(html: Column) -> Column:
    """Main text of an HTML page; a null page has an empty text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.fillna("").map(main_text)

    return run.asNondeterministic()(html)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = table(spark, source_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
