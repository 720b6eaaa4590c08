"""Main text of web pages as the maximum-scoring stretch of their content.

A page is read as a sequence of blocks. Words of running text score positive; words of
links and the tags around them score negative. One scan finds the contiguous stretch with
the highest total. The weights are the log odds of each kind inside and outside the main
content, counted on pages that label it themselves with an ``article`` or ``main`` element.
Where the stretch lies in such elements, the outermost ones are the content as a whole.

Elements that never belong to an article (menus, forms, adverts, comments and so on),
named by their tag, class, id or role, are left out wherever they stand. A form that a whole page
stands in is no such element.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Elements whose content is never text of the article.
_LEFT_OUT = set("head nav aside footer form script style noscript template iframe object svg canvas "
                "button select textarea dialog menu audio video".split())
# Words in the class, id or role of elements that hold no text of the article.
_LEFT_OUT_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments comment-list commentlist respond disqus consent contentinfo cookie cookies "
    "cookie-banner cookie-notice footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice popup promo promoted related related-posts search share sharing sidebar "
    "site-footer site-header social sponsor sponsored subscribe toolbar widget".split())
# Parts of such names, as in "ad-slot" or "post-comments", but not in "with-sidebar".
_LEFT_OUT_PARTS = set("ad ads advert comment comments cookie newsletter promo related share sidebar "
                      "social sponsor".split())
_LAYOUT = {"has", "with", "no", "without"}
# Ids are often made from headings, as in "related-work" or "ad-hoc-queries". There, and within an
# article, such a part counts only if all others are these words or numbers.
_PLACE_WORDS = set("area article banner bar block bottom box button buttons container content entry form google "
                   "icons inner left link links list main media page post posts right section site slot slots "
                   "thread top unit widget wrap wrapper".split())
# Of sections within an article, whose ids are headings' too, only these single words count.
_SECTION_IDS = {"comment", "comments", "disqus", "respond"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINERS = {"article", "main"}
_BLOCKS = _CONTAINERS | set(
    "address blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li ol p pre section summary table tbody tfoot thead tr ul caption".split())
_ENDS_PARAGRAPH = _BLOCKS - {"html", "body"} | {"nav", "aside", "footer", "form", "menu"}
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_SPACES = {"br", "td", "th", "img"}
# Tags that running text has anyway.
_TEXT_TAGS = _ENDS_PARAGRAPH - {"li", "ul", "ol", "div", "tr", "table"} | set("b i em strong br html body".split())

_TAG_START = re.compile("<[a-zA-Z/!?]")
# What a form holds if the page stands in it, and not a search or a login.
_PAGE_PARTS = re.compile(r"<(?:main|article|h1|nav|header|footer)\b", re.IGNORECASE)
_FORM_END = re.compile("</form", re.IGNORECASE)

#: Scores of a word, a word of a link and a tag, for pages that no labelled pages stand for.
DEFAULT_WEIGHTS = (1.0, -1.0, -0.5)


def _is_compound(name: str) -> bool:
    """Whether a name says where something left out stands, as "ad-slot" and "comment-12" do."""
    parts = [p for p in name.split("-") if p]
    return (len(parts) > 1 and not _LEFT_OUT_PARTS.isdisjoint(parts)
            and all(p in _LEFT_OUT_PARTS or p in _PLACE_WORDS or p.isdigit() for p in parts))


class _Page(HTMLParser):
    """Blocks of a page: text, words, words of links, tags, containers they stand in, and whether they are headings."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, tuple[int, ...], bool]] = []
        self.outside = [0, 0, 0]  # words, words of links and tags in what is left out
        self._open: list[tuple[str, bool]] = []
        self._count: dict[str, int] = {}
        self._inside: list[int] = []
        self._dropped = self._links = self._tags = self._linked = self._containers = self._headings = 0
        self._text: list[str] = []
        self._html = html
        broken_off = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(html[:broken_off.start()] if broken_off else html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        words = " ".join("".join(self._text).split())
        if words:
            n = words.count(" ") + 1
            self.blocks.append((words, max(0, n - self._linked), self._linked, self._tags,
                                tuple(self._inside), self._headings > 0))
            self._tags = self._linked = 0
        self._text.clear()

    def _holds_page(self) -> bool:
        """Whether the form that starts here goes around parts of the page."""
        line, column = self.getpos()
        start = 0
        for _ in range(line - 1):
            start = self._html.index("\n", start) + 1
        end = _FORM_END.search(self._html, start + column)
        return bool(_PAGE_PARTS.search(self._html, start + column, end.start() if end else len(self._html)))

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "form" and self._holds_page():
            return False
        if tag in _LEFT_OUT or tag == "header" and not self._inside:
            return True
        if tag in ("html", "body", "main"):
            return False
        sections = tag == "section" and self._inside or "section" in (dict(attrs).get("class") or "").split()
        for name, value in attrs:
            if name == "id" and self._headings:
                continue  # the heading's own
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and value and tag not in _HEADINGS:
                names = value.lower().replace("_", "-").split()
                parts = {p for n in names for p in n.split("-") if n.partition("-")[0] not in _LAYOUT}
                if tag == "article" and not self._inside:
                    return "comment" in parts or "comments" in parts
                known = _SECTION_IDS if name == "id" and sections else _LEFT_OUT_NAMES
                if not known.isdisjoint(names):
                    return True
                if name == "id" or self._inside:
                    if any(_is_compound(n) for n in names):
                        return True
                elif not _LEFT_OUT_PARTS.isdisjoint(parts):
                    return True
            elif name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._count.get("head") and tag in _BLOCKS:
            self.handle_endtag("head")
        if self._open and self._open[-1][0] == "p" and tag in _ENDS_PARAGRAPH:
            self._pop()
        elif self._open and self._open[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "option"):
            self._pop()
        self._tag(tag)
        if tag in _EMPTY:
            return
        if tag == "main" and self._dropped:  # what holds it is named for the layout, not for its text
            self._open = [(t, d and t in _LEFT_OUT) for t, d in self._open]
            self._dropped = sum(d for _, d in self._open)
        dropped = self._left_out(tag, attrs)
        self._open.append((tag, dropped))
        self._count[tag] = self._count.get(tag, 0) + 1
        self._dropped += dropped
        self._links += tag == "a"
        self._headings += tag in _HEADINGS
        if tag in _CONTAINERS and not self._dropped:
            self._containers += 1
            self._inside.append(self._containers)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def _tag(self, tag: str) -> None:
        if tag in _BLOCKS and not self._dropped:
            self._flush()
        elif tag in _SPACES and not self._dropped:
            self._text.append(" ")
        if tag not in _TEXT_TAGS:
            if self._dropped:
                self.outside[2] += 1
            else:
                self._tags += 1

    def _pop(self) -> None:
        tag, dropped = self._open[-1]
        if tag in _CONTAINERS and not self._dropped:
            self._flush()
            self._inside.pop()
        elif tag in _BLOCKS and not self._dropped:
            self._flush()
        self._open.pop()
        self._count[tag] -= 1
        self._dropped -= dropped
        self._links -= tag == "a"
        self._headings -= tag in _HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if not self._count.get(tag):
            return
        while self._open[-1][0] != tag:
            self._pop()
        self._pop()

    def handle_data(self, data: str) -> None:
        if self._dropped:
            self.outside[1 if self._links else 0] += len(data.split())
            return
        self._text.append(data)
        if self._links:
            self._linked += len(data.split())


def _best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last place, exclusive, of the contiguous stretch with the highest sum."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str | None, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> str:
    """Blocks of the main content, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    blocks = _Page(html).blocks
    start, end = _best_stretch([sum(w * n for w, n in zip(weights, block[1:4])) for block in blocks])
    best = blocks[start:end]
    held = {block[4][0] for block in best if block[4]}  # the outermost elements that hold any of it
    inside = sum(sum(block[1:3]) * (1 if block[4] else -1) for block in best)
    if inside > 0:
        content = [block for block in blocks if block[4] and block[4][0] in held]
    else:  # with the headings right before it, which few words and many tags leave without a score
        while best and start and blocks[start - 1][5]:
            start -= 1
        content = blocks[start:end]
    return "\n\n".join(b[0] for b in content)


@F.arrow_udf(ArrayType(LongType()))
def _counts(pages: pa.Array) -> pa.Array:
    """Words, words of links and tags inside a page's own container, then those outside."""
    rows = []
    for html in pages:
        page = _Page(html.as_py() or "")
        inside, outside = [0, 0, 0], page.outside
        for block in page.blocks:
            to = inside if block[4] else outside
            for i in range(3):
                to[i] += block[1 + i]
        rows.append([*inside, *outside] if any(inside) else None)
    return pa.array(rows, pa.list_(pa.int64()))


def fit_weights(pages: DataFrame, html: str = "html") -> tuple[float, float, float]:
    """Weights from the pages that label their main content; the default ones if none does.

    Only six sums reach the driver. A word never scores below 0.1, nor do the others above
    -0.1, so that the signs hold on any pages; nothing scores below -2.
    """
    counts = pages.select(_counts(html).alias("c"))
    found = counts.select(*(F.sum(F.col("c")[i]) for i in range(6))).first()
    if found is None or found[0] is None:
        return DEFAULT_WEIGHTS
    inside, outside = [n + 1 for n in found[:3]], [n + 1 for n in found[3:]]
    odds = [math.log(a / sum(inside) / (b / sum(outside))) for a, b in zip(inside, outside)]
    return max(odds[0], 0.1), min(max(odds[1], -2.0), -0.1), min(max(odds[2], -2.0), -0.1)


def extract_text(df: DataFrame, html: Column | str = "html", text: str = "text",
                 weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """``df`` with the main ``text`` of each whole page; a column of that name is replaced.

    Null and empty pages and pages without content give an empty text. Pages that break off
    or leave elements open are read to their end. Every page is treated alone.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return df.withColumn(text, extract(html))
