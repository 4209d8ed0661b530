"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events. They are cut into lines at block
elements, and each line gets a ratio of its characters outside links to its tags. The
ratios are smoothed with a Gaussian and clustered by a threshold; lines above it mark the
content. The region returned is every article element that holds marked lines, else the
main element, else the smallest container around all marked lines. So short lines inside an
article stay. Elements that are never article text (menus, footers, adverts, forms, comments
and the like) are left out by their tag, role or class, however long they are, unless the
page's first article is inside them.

A null or empty page, or one without text, gives an empty text. Repeated rows each give a
row."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Elements whose content is not article text, unless they wrap the article.
NEVER = frozenset("head title script style noscript template button select textarea iframe object svg canvas audio "
                  "video nav footer aside form dialog menu".split())
#: Elements that a head can hold; anything else ends it.
IN_HEAD = frozenset("title base link meta script style noscript template".split())
#: Words in a class, id or role that mark a part around the article.
AROUND = frozenset("ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner "
                   "nav navigation navbar menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo "
                   "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe subscription "
                   "signup login share sharing social related recommended comment comments disqus replies respond "
                   "search pagination pager skip hidden".split())
#: The same for what stands above an article; inside one, it is the article's own header.
ABOVE = frozenset("header masthead".split())
#: Words that can stand beside those in a name with hyphens. With any other word, as in "entry-header"
#: or "has-sidebar", the name says something else.
BESIDE = frozenset("site page global top bottom left right primary secondary sticky wrapper wrap container inner outer box "
                   "bar list item items body area block panel widget unit slot links link posts form buttons icons "
                   "text message policy".split())
BLOCKS = frozenset("address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 "
                   "h4 h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr "
                   "ul".split()) | NEVER
CONTAINERS = frozenset("html body main article section div td blockquote".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
WHOLE_PAGE = frozenset("html body main".split())


def _is_around(names: str, in_article: bool) -> bool:
    """Whether a class, id or role names a part around the article."""
    marks = AROUND if in_article else AROUND | ABOVE
    for name in names.lower().split():
        words = set(re.split("[_-]+", name)) - {""}
        if words & marks and words <= marks | BESIDE:
            return True
    return False


class _Lines(HTMLParser):
    """Collects a page's lines as (text, tags, link characters, containers around it)."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        """``wrappers`` are elements, by their number in the page, that are not left out."""
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.elements = 0
        self.left_out: list[tuple[int, str]] = []
        self.around_article: frozenset[int] | None = None
        self.around_title: frozenset[int] | None = None
        self.lines: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.kinds: list[str] = []
        self.open: list[tuple[str, bool]] = []
        self.around: tuple[int, ...] = ()
        self.skipping = 0
        self.text: list[str] = []
        self.tags = self.linked = self.in_link = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.around))
        self.text, self.tags, self.linked = [], 0, 0

    def wrapping(self) -> frozenset[int]:
        """Elements left out that the page's first article is in, or forms that its title is in."""
        return (self.around_article or frozenset()) | (self.around_title or frozenset())

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.elements += 1
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self.flush()
            self.in_link = 0
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self._close(1)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "a":
            self.in_link = 1
        in_article = any(self.kinds[c] in ("article", "main") for c in self.around)
        skip = tag in NEVER or tag == "header" and not in_article
        if not skip and attrs and tag not in WHOLE_PAGE:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            skip = _is_around(names, in_article) or any(
                k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if tag in ("article", "main") and not skip and self.around_article is None:
            self.around_article = frozenset(element for element, _ in self.left_out)
        if tag == "h1" and self.around_title is None:
            self.around_title = frozenset(element for element, kind in self.left_out if kind == "form")
        skip = skip and self.elements not in self.wrappers
        if skip:
            self.left_out.append((self.elements, tag))
        if skip or tag in CONTAINERS or tag in SELF_CLOSING:
            self.open.append((tag, skip))
            self.skipping += skip
            if tag in CONTAINERS:
                self.around += (len(self.kinds),)
                self.kinds.append(tag)
        elif tag == "header" or tag in NEVER:
            self.open.append((tag, False))

    def _close(self, count: int) -> None:
        for _ in range(count):
            tag, skip = self.open.pop()
            self.skipping -= skip
            if skip:
                self.left_out.pop()
            if tag in CONTAINERS:
                self.around = self.around[:-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        if tag == "a":
            self.in_link = 0
        for depth, (name, _) in enumerate(reversed(self.open), 1):
            if name == tag:
                self._close(depth)
                break
            if name in NEVER:  # a stray end tag inside does not end what is left out
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.skipping:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def smoothed(ratios: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing over neighbouring lines, weighted anew at the edges."""
    reach = math.ceil(2 * sigma)
    kernel = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(ratios)):
        near = [(kernel[d + reach], ratios[i + d]) for d in range(-reach, reach + 1) if 0 <= i + d < len(ratios)]
        out.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    return out


def _parsed(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def main_text(html: str | None, *, sigma: float = 1.0) -> str:
    """The article's blocks, joined by an empty line. ``sigma`` is the smoothing width in lines."""
    parser = _parsed(html or "")
    if wrappers := parser.wrapping():
        parser = _parsed(html or "", wrappers)
    lines, kinds = parser.lines, parser.kinds
    if not lines:
        return ""
    ratios = smoothed([max(0, len(t) - linked) / max(1, tags) for t, tags, linked, _ in lines], sigma)
    mean = sum(ratios) / len(ratios)
    threshold = min(mean, math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)))
    marked = [i for i, r in enumerate(ratios) if r >= threshold]
    for kind in ("article", "main"):
        # The outermost such elements that hold marked lines.
        regions = {next((c for c in lines[i][3] if kinds[c] == kind), None) for i in marked} - {None}
        if regions:
            return "\n\n".join(text for text, _, _, around in lines if not regions.isdisjoint(around))
    # Otherwise it is the smallest container around all content; links beside it are marked only by smoothing.
    content = [set(lines[i][3]) for i in marked if len(lines[i][0]) > lines[i][2]]
    region = max(set.intersection(*content), default=None) if content else None
    return "\n\n".join(text for text, _, _, around in lines if region is None or region in around)


def extract_main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"))
    return (rows.mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
