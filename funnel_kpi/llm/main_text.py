"""Main text of web pages: block rules on stop words, length and links, then context."""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from funnel_kpi.llm.text import STOP_WORDS, map_texts

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav "
    "ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never text of the page.
HIDDEN_TAGS = frozenset(
    "head script style noscript template svg math iframe object canvas audio video form button "
    "select textarea dialog".split()
)
PAGE_FRAME_TAGS = frozenset("nav footer aside menu".split())
MAIN_TAGS = frozenset(["article", "main"])
# Words in class, id or role attributes that name parts around the article.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination popup promo promotion related replies "
    "reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget widgets complementary contentinfo search".split()
)
MAIN_NAMES = frozenset(["article", "main"])
# After one of these words, as in has-sidebar, a name tells what the page has, not what a part is.
MENTIONS = re.compile(r"(?<![a-z])(has|with|without|no)[-_]\S*")
# Parts whose names tell that they hold articles other than the page's own.
OTHER_ARTICLES = frozenset(
    "ad ads advert adverts advertisement comment comments disqus promo promotion related replies "
    "reply respond sponsored widget widgets".split()
)
# How surely an element is a part around the article: its name holds a word for one, its whole
# name is that word or tells of other articles, or its tag says so.
OPEN, MENTIONED, NAMED, TAGGED = range(4)
# A new element of the first kind ends an open one of the second.
IMPLIED_ENDS = {"li": {"li", "p"}, "dd": {"dt", "dd", "p"}, "dt": {"dt", "dd", "p"},
                "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}
# A comment, up to the end of the page if nothing ends it.
COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>|.*)", re.DOTALL)

ALL_STOP_WORDS = frozenset(w for words in STOP_WORDS.values() for w in words.split())
SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.15, 0.30
MOSTLY_LINKS = 0.5
GOOD, BAD, UNSURE = 1, 0, -1


class _Blocks(HTMLParser):
    """Collects blocks ``(text, characters in links, region)``; region: 1 main, 0 frame, -1 open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int]] = []  # tag, region, hidden, how surely frame
        self.blocks: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.link_chars, self.open[-1][1] if self.open else UNSURE))
        self.parts, self.link_chars = [], 0

    def _pop(self) -> None:
        tag = self.open.pop()[0]
        self.links -= tag == "a"

    def parse_comment(self, i: int, report: bool = True) -> int:
        return COMMENT.match(self.rawdata, i).end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            ends = IMPLIED_ENDS.get(tag, {"p"} if tag != "br" else set())
            while self.open and self.open[-1][0] in ends:
                self._pop()
        if tag in VOID_TAGS:
            return
        region, hidden, frame = self.open[-1][1:] if self.open else (UNSURE, False, OPEN)
        names = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        named = set(re.split(r"[^a-z]+", MENTIONS.sub("", names)))
        is_main = tag == "main" or ("role", "main") in attrs
        if tag in PAGE_FRAME_TAGS or tag == "header" and region != GOOD:
            region, frame = BAD, TAGGED
        elif named & FRAME_NAMES and tag not in ("html", "body", "article") and not is_main:
            sure = named & OTHER_ARTICLES or FRAME_NAMES.intersection(names.split())
            region, frame = BAD, max(frame, NAMED if sure else MENTIONED)
        elif is_main and frame < TAGGED or tag == "article" and frame < NAMED:
            region, frame = GOOD, OPEN
        elif region != BAD and named & MAIN_NAMES:
            region = GOOD
        self.open.append((tag, region, hidden or tag in HIDDEN_TAGS, frame))
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if any(tag == name for name, *_ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if self.links > 0:
                self.link_chars += len(data.strip())

    def finish(self) -> list[tuple[str, int, int]]:
        self.close()
        self._end_block()
        return self.blocks


def _first_pass(text: str, link_chars: int, region: int) -> int:
    """Decide a block by itself, or leave a short or borderline one unsure."""
    if region == BAD or link_chars > MOSTLY_LINKS * len(text):
        return BAD
    if len(text) < SHORT_CHARS:
        return UNSURE
    if region == GOOD:
        return GOOD
    words = text.lower().split()
    density = sum(w.strip(".,;:!?\"'()") in ALL_STOP_WORDS for w in words) / len(words)
    if density >= MANY_STOP_WORDS or density >= FEW_STOP_WORDS and len(text) >= LONG_CHARS:
        return GOOD
    return UNSURE if density >= FEW_STOP_WORDS else BAD


def _second_pass(labels: list[int], regions: list[int]) -> list[int]:
    """Unsure blocks take the label of the nearest decided block of their own region.

    At equal distance a good neighbour wins. With no decided block in the region, the
    article's blocks are good and all others bad.
    """
    far = len(labels) + 1
    nearest = [[(far, BAD)] * len(labels) for _ in range(2)]
    for side, order in enumerate((range(len(labels)), range(len(labels) - 1, -1, -1))):
        last: dict[int, tuple[int, int]] = {}
        for i in order:
            if labels[i] != UNSURE:
                last[regions[i]] = (i, labels[i])
            elif regions[i] in last:
                at, label = last[regions[i]]
                nearest[side][i] = (abs(i - at), label)
    out = []
    for i, label in enumerate(labels):
        if label == UNSURE:
            (d, a), (e, b) = nearest[0][i], nearest[1][i]
            if d == e == far:
                label = GOOD if regions[i] == GOOD else BAD
            else:
                label = max(a, b) if d == e else a if d < e else b
        out.append(label)
    return out


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space; empty if there are none."""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[/!a-zA-Z]", html[last : last + 2]):
        html = html[:last]  # a tag cut off by the end of the page
    parser = _Blocks()
    parser.feed(html)
    blocks = parser.finish()
    regions = [region for _, _, region in blocks]
    labels = _second_pass([_first_pass(*block) for block in blocks], regions)
    return " ".join(block[0] for block, label in zip(blocks, labels) if label == GOOD)


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Append the main text of every page: no menus, headers, footers, sidebars, notices,
    adverts, forms, scripts or reader comments.

    First, blocks are judged by themselves from the share of stop words, their length, the
    share of text inside links and the page part that holds them; short or borderline blocks
    then follow their nearest decided neighbours. Missing and empty pages give an empty text;
    pages cut off in a tag, comment or script are read up to there. Every row is kept.
    """
    return map_texts(
        pages,
        html_col,
        f"`{into}` string",
        {into: lambda pages: [main_text((page or b"").decode()) for page in pages]},
    )
