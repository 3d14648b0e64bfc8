"""Main text of web pages by the ratio of text to tags.

The parser's events are read once, in order. They yield the page's lines (the
text of one block each) with the characters and tags in them. Menus, forms,
adverts and the like, known by their tag, role or class, count as lines
without text. The ratio of text to tags per line is smoothed with a Gaussian
over the lines; those above a threshold are the content. Layout boxes whose name
only mentions such a part ("has-sidebar"), and forms, count as content after
all if they hold most of the page. If nearly all of it
lies in an article or main element, all text of such elements is returned,
otherwise the smallest region of the page that holds all of the content. So
titles, closing lines and short sections are not lost.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import read_texts

#: Elements that begin a new line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend
    li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
#: Blocks that can be the region of the content.
REGIONS = frozenset("article body div main section td".split())
#: Elements without an end tag.
VOID = frozenset("""area base br col embed hr img input link meta param source track
    wbr""".split())
#: Elements whose text is never content.
LEFT_OUT = frozenset("""aside button datalist dialog footer head iframe menu nav noscript
    object script search select style svg template textarea title""".split())
ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split())
#: Words that mark such elements, if they are a whole class or id. As a part of
#: one, they mark boxes that do not hold most of the page.
NAMES = re.compile(r"""(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent
    |disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*
    |recommended|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)
    (?:$|[^a-z])""", re.VERBOSE)
#: Boxes of readers' comments are left out however much they hold.
COMMENTS = re.compile("comment|disqus|replies")
BOXES = frozenset("div section ul ol dl table fieldset form".split())
#: Width of the smoothing in lines; the content's share of the mean ratio;
#: and the share of the content that marks an article or main element as its place.
SIGMA, THRESHOLD, HELD = 2.0, 0.5, 0.8


class PageLines(HTMLParser):
    """Collects the lines of one page from the parser's events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        #: the doubtful box around each doubtful box; box 0 is the page
        self.around = [0]
        #: the region around each region, and how many there are
        self.outer, self.depth = [0], [0]
        #: whether each region is in an article or main element, or is one
        self.article = [False]
        self.lines: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags + 1, *self.stack[-1][2:]))
            self.tags = 0
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if "head" in [t for t, *_ in self.stack[1:3]]:  # its end tag may be missing
                self.close_open("head")
            if tag == "li" or self.stack[-1][0] == "p":
                self.close_open(tag if tag == "li" else "p")
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        _, out, region, box = self.stack[-1]
        doubtful = tag == "form"
        if not out and (tag in LEFT_OUT or tag == "header" and not any(
                t in ("article", "main") for t, *_ in self.stack)):
            out = True
        elif not out and attrs:
            marks = {k: (v or "").lower() for k, v in attrs if k in (
                "class", "id", "role", "hidden", "aria-hidden", "style")}
            out = (marks.get("role") in ROLES or "hidden" in marks
                   or marks.get("aria-hidden") == "true"
                   or "display:none" in marks.get("style", "").replace(" ", ""))
            if not out and tag not in ("html", "body", "article", "main"):
                named = [n for n in f"{marks.get('class', '')} {marks.get('id', '')}".split() if NAMES.search(n)]
                out = any(NAMES.fullmatch(n) or COMMENTS.search(n) for n in named)
                doubtful |= bool(named) and tag in BOXES
        if doubtful and not out:
            self.around.append(box)
            box = len(self.around) - 1
        if tag in REGIONS:
            self.outer.append(region)
            self.depth.append(self.depth[region] + 1)
            self.article.append(self.article[region] or tag in ("article", "main"))
            region = len(self.outer) - 1
        self.stack.append((tag, out, region, box))

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.close_open(tag)

    def close_open(self, tag: str) -> None:
        """End the innermost open ``tag``; the end of an inline element or a
        paragraph doesn't reach over the block around it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if (tag not in BLOCKS or tag in ("p", "li")) and self.stack[i][0] in BLOCKS:
                return

    def handle_data(self, data):
        if not self.stack[-1][1]:
            self.parts.append(data)

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_marked_section(self, i, report=1):
        """Marked sections are no text; the standard parser fails on some."""
        return self.rawdata.find(">", i) + 1 or -1


def smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    total = np.convolve(ratios, weights)[reach:reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]


def _kept_boxes(page: PageLines) -> list[bool]:
    """Whether each doubtful box counts: it holds half of the page's text or
    more, no article is outside it, and the box around it counts too."""
    text, article = [0] * len(page.around), [0] * len(page.around)
    for line, _, region, box in page.lines:
        text[box] += len(line)
        article[box] += len(line) * page.article[region]
    for box in range(len(text) - 1, 0, -1):
        text[page.around[box]] += text[box]
        article[page.around[box]] += article[box]
    kept = [True]
    for box in range(1, len(text)):
        kept.append(kept[page.around[box]] and 2 * text[box] >= text[0] and article[box] == article[0])
    return kept


def main_text(html: str | None) -> str:
    """The content's lines, one line break apart; empty if there are none."""
    html, page = html or "", PageLines()
    # a tag that the page's end cuts off is no text
    cut = re.compile(r"<[/!?A-Za-z]").search(html, html.rfind(">") + 1)
    page.feed(html[:cut.start()] if cut else html)
    page.close()
    page.end_line()
    kept = _kept_boxes(page)
    lines = [(text, tags, region) for text, tags, region, box in page.lines if kept[box]]
    if not lines:
        return ""
    size = np.array([len(text) for text, _, _ in lines])
    ratio = smoothed(size / np.array([tags for _, tags, _ in lines]))
    chars = np.where(ratio >= THRESHOLD * ratio.mean(), size, 0)
    weight = [0] * len(page.outer)
    for (_, _, region), n in zip(lines, chars.tolist()):
        weight[region] += n
    for region in range(len(weight) - 1, 0, -1):
        weight[page.outer[region]] += weight[region]

    def deepest(share):
        return max((r for r, n in enumerate(weight) if n >= share * weight[0]), key=page.depth.__getitem__)
    inside = page.article
    if not inside[deepest(HELD)]:
        chosen = deepest(1)
        inside = [r == chosen for r in range(len(weight))]
        for region in range(chosen + 1, len(weight)):
            inside[region] = inside[page.outer[region]]
    return "\n".join(text for text, _, region in lines if inside[region])


def content(html: Column | str) -> Column:
    """Main text of each page; a null or empty page has an empty one."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return extract(html)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_texts(spark, root, "pages")
    return pages.select("page_id", "url", content("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
