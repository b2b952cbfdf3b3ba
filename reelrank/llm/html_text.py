"""Main text of web pages by text-to-tag ratio.

A streaming parser turns a page into lines, one per block element, with their
tags counted.  The ratio of text to tags is smoothed over neighbouring lines
(Gaussian) and split by a threshold.  The lines above it show where the
content is; every block of that region belongs to the text, short ones too,
except for the page furniture that element names and class names give away.
A class name can also describe a wrapper of the whole page, and some pages are
one large form.  Such a mark counts only if the dense text stands elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.common import slices, spread
from reelrank.sources.tables import load_table

SIGMA = 2.0
# Elements that start and end a line of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
# Blocks that others can stand in; only these are tracked until their end tag.
SCOPES = BLOCKS - {"p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "dd", "dt", "li", "td", "th", "tr", "html", "body"}
ARTICLES = {"article", "main"}
HIDDEN = set("audio button canvas iframe noscript object script select style svg template textarea title video".split())
FURNITURE = {"aside", "dialog", "footer", "head", "menu", "nav", "search"}
# Words in class, id or role that mark furniture, as a form does; the second set only outside articles.
MARKS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion related
    replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
HEAD_MARKS = {"header", "masthead", "topbar", "banner"}
# Furniture that is prose itself and often longer than the text: density says little against these marks.
PROSE_MARKS = set("""comment comments consent cookie cookies disqus gdpr promo promoted promotion related replies sponsor
    sponsored""".split())
PROSE_EXCESS = 9
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageLines(HTMLParser):
    """Lines of a page: text, tags in it, the article it stands in (0: none), its innermost mark (0: none), and
    whether its element's name makes it furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.marks: list[tuple[int, bool]] = [(0, False)]  # the mark around each mark, and whether it is for prose
        self.articles: list[tuple[str, int]] = []  # element and innermost mark of articles that are no comments
        self._text: list[str] = []
        self._tags = 0
        self._line_mark = 0  # of the line's own element
        self._scopes: list[tuple[str, int, int, bool]] = []  # element, article, mark, furniture
        self._articles = 0
        self._hidden: list[str] = []

    def _scope(self) -> tuple[str, int, int, bool]:
        return self._scopes[-1] if self._scopes else ("", 0, 0, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, article, mark, furniture = self._scope()
            self.lines.append((text, max(self._tags, 1), article, self._line_mark or mark, furniture))
            self._tags = 0
        self._text.clear()
        self._line_mark = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self._hidden.append(tag)
        elif tag in BLOCKS:
            self._end_line()
            _, article, mark, furniture = self._scope()
            if tag == "body":  # a head may lack its end tag
                self._scopes.clear()
                self._hidden.clear()
            elif tag not in SCOPES:
                self._line_mark = 0 if tag == "html" else self._mark(tag, attrs, article, mark)
            else:
                if tag in ARTICLES and not article and not furniture:
                    self._articles += 1
                    article = self._articles
                own = self._mark(tag, attrs, article, mark)
                if tag in ARTICLES and own == mark and not furniture:
                    self.articles.append((tag, mark))
                furniture = furniture or tag in FURNITURE or tag == "header" and not article
                self._scopes.append((tag, article, own, furniture))
        elif tag == "br":
            self._text.append(" ")
        self._tags += 1

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]], article: int, around: int) -> int:
        """The innermost mark within an element: its own, if it has one, or the one around it."""
        words = {w.lower() for name, value in attrs if name in ("class", "id", "role") for w in WORD.findall(value or "")}
        if tag in ARTICLES:
            words &= {"comment", "comments"}
        else:
            words &= MARKS if article else MARKS | HEAD_MARKS
        if not words and tag != "form":
            return around
        self.marks.append((around, bool(words & PROSE_MARKS)))
        return len(self.marks) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag):]
        elif tag in BLOCKS:
            self._end_line()
            for k in range(len(self._scopes) - 1, -1, -1):
                if self._scopes[k][0] == tag:
                    del self._scopes[k:]
                    break
        self._tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian average over neighbours; the weights at the edges add up to one too."""
    reach = int(3 * sigma)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma ** 2))
    full = lambda x: np.convolve(x, kernel)[reach:reach + len(x)]
    return full(values) / full(np.ones(len(values)))


def dense_lines(ratios: np.ndarray) -> list[int]:
    """Lines above the threshold of the smoothed ratio; a ratio of zero stands for furniture."""
    dense = smooth(ratios)
    return [k for k in np.flatnonzero(dense >= min(dense.std(), dense.max())).tolist() if ratios[k]]


def furniture_marks(page: PageLines, dense: list[int]) -> list[bool]:
    """Whether what stands under each mark is furniture.

    It is not where the element holds the page's main element or only article,
    or more dense text than all that stands outside of furniture.
    """
    own = [0] * len(page.marks)
    for k in dense:
        own[page.lines[k][3]] += len(page.lines[k][0])
    held = own.copy()
    for mark in range(len(held) - 1, 0, -1):  # a mark comes after the one around it
        held[page.marks[mark][0]] += held[mark]
    counts = [True] * len(held)
    counts[0] = False
    outside = own[0]

    def drop(mark: int) -> int:
        """Ignore a mark and those around it; returns the text that this sets free."""
        free = 0
        while counts[mark]:
            counts[mark] = False
            free += own[mark]
            mark = page.marks[mark][0]
        return free

    only = sum(tag == "article" for tag, _ in page.articles) == 1
    for tag, mark in page.articles:
        if tag == "main" or only and not page.marks[mark][1]:
            outside += drop(mark)
    weight = [n / PROSE_EXCESS if prose else n for n, (_, prose) in zip(held, page.marks)]
    for mark in sorted(range(1, len(held)), key=lambda m: -weight[m]):
        if weight[mark] <= outside:
            break
        outside += drop(mark)
    for mark in range(1, len(held)):
        counts[mark] = counts[mark] or counts[page.marks[mark][0]]
    return counts


def main_text(html: str | None) -> str:
    """The blocks of the main text in page order, one a line; ``""`` if there are none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    if not page.lines:
        return ""
    ratios = np.array([0.0 if furniture else len(text) / tags for text, tags, _, _, furniture in page.lines])
    if len(page.marks) > 1:
        marked = furniture_marks(page, dense_lines(ratios))
        ratios[[marked[mark] for _, _, _, mark, _ in page.lines]] = 0
    chosen = dense_lines(ratios)
    if not chosen:
        return ""
    articles = Counter()
    for k in chosen:
        articles[page.lines[k][2]] += len(page.lines[k][0])
    best = max(articles, key=lambda a: (a > 0, articles[a]))
    inside = ((lambda k: page.lines[k][2] == best) if best else (lambda k: chosen[0] <= k <= chosen[-1]))
    return "\n".join(line[0] for k, line in enumerate(page.lines) if ratios[k] and inside(k))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) of every page; null html is an empty page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(h) for h in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"].combine_chunks(), part["url"].combine_chunks(), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return spread(pages.select("page_id", "url", "html")).mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the table."""
    return extract(load_table(spark, data_dir, "pages"))
