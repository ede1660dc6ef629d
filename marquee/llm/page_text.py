"""Render the visible text of web pages as a browser without style sheets would lay it out.

Tags open and close elements of a tree, with the end tags that HTML lets
authors leave out. Hidden elements are skipped. Blocks start new lines,
paragraphs and headings stand apart, list items get their markers, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import TextBlock, map_blocks
from marquee.sources.files import read_table

HIDDEN = frozenset("head script style template noscript title iframe object svg math canvas select "
                   "datalist audio video textarea".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may stand in a head; anything else ends it, as its own end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements on lines of their own, and those with an empty line around them.
BLOCKS = frozenset("html body div section article aside nav header footer main address form fieldset li ul ol "
                   "dl dt dd figcaption legend details summary hr center".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table figure".split())
#: What an opening tag ends, and the elements beyond which it ends nothing.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "tr": ("tr td th", "table"), "tbody": ("thead tbody tfoot tr td th", "table"),
        "tfoot": ("thead tbody tfoot tr td th", "table"), "thead": ("tbody tfoot tr td th", "table"),
        "body": ("head", "html")}
ENDS = {tag: (frozenset(ended.split()), frozenset(limit.split())) for tag, (ended, limit) in ENDS.items()}
PARAGRAPH = frozenset({"p"}), frozenset("button td th caption".split())
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
#: First numbers of ordered lists; longer ones are ignored.
LIST_START = re.compile(r"[0-9]{1,9}")
SPACE = re.compile(r"[ \t\n\r\f]+")


class Canvas:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.indent, self.marker = 0, 0, ""

    def write(self, text: str, as_is: bool = False) -> None:
        """Add text to the current line; white space shrinks to one space unless kept as it is."""
        if as_is:
            first, *others = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for line in others:
                self.end_line(keep_empty=True)
                self.line.append(line)
            return
        text = SPACE.sub(" ", text)
        if text.startswith(" ") and (not self.line or self.line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        text = "".join(self.line).rstrip()
        self.line = []
        if text or keep_empty:
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.gap = 0
            self.lines.append(" " * (self.indent - len(self.marker)) + self.marker + text if text else "")
            self.marker = ""

    def apart(self, lines: int) -> None:
        """End the line and leave at least so many empty ones before the next text."""
        self.end_line()
        self.gap = max(self.gap, lines)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def align(rows: list[list[str]]) -> list[str]:
    """Lay out a table: cells of a column start at the same place; cells may have several lines."""
    cells = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    columns = max(map(len, cells), default=0)
    width = [max((len(line) for row in cells if c < len(row) for line in row[c]), default=0)
             for c in range(columns)]
    return ["  ".join((cell[i] if i < len(cell) else "").ljust(w) for cell, w in zip(row, width)).rstrip()
            for row in cells for i in range(max(map(len, row)))]


class Page(HTMLParser):
    """Follows the tree of a page and writes its visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count: Counter[str] = Counter()
        self.hidden_from: int | None = None
        self.canvases, self.tables = [Canvas()], []
        self.numbers: list[int | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1] == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            self._close(len(self.open) - 1)
        if tag in ENDS:
            self._end_implied(*ENDS[tag])
        if tag in BLOCKS or tag in SPACED:
            self._end_implied(*PARAGRAPH)
        canvas = self.canvases[-1]
        if tag in EMPTY:
            if self.hidden_from is None and tag in ("br", "hr"):
                canvas.end_line(keep_empty=tag == "br" and not canvas.line and bool(canvas.lines))
            return
        self.open.append(tag)
        self.count[tag] += 1
        if self.hidden_from is not None:
            return
        seen = dict(attrs) if attrs else {}
        if tag in HIDDEN or "hidden" in seen or UNSEEN.search(seen.get("style") or ""):
            self.hidden_from = len(self.open)
            return
        if tag in SPACED or tag in BLOCKS:
            canvas.apart(int(tag in SPACED))
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.canvases.append(Canvas())
        elif tag in ("ul", "ol"):
            start = seen.get("start") or ""
            self.numbers.append((int(start) if LIST_START.fullmatch(start) else 1) if tag == "ol" else None)
        elif tag == "li":
            number = self.numbers[-1] if self.numbers else None
            marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.numbers[-1] = number + 1
            canvas.marker = marker
            canvas.indent += len(marker)
            self.numbers.append(len(marker))

    def _end_implied(self, ended: frozenset[str], limit: frozenset[str]) -> None:
        if not any(self.count[tag] for tag in ended):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in limit:
                return
            if self.open[at] in ended:
                self._close(at)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == tag:
                self._close(at)
                return
            if self.open[at] in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def _close(self, at: int) -> None:
        """Close the elements from place ``at`` of the open ones on, innermost first."""
        while len(self.open) > at:
            tag = self.open.pop()
            self.count[tag] -= 1
            if self.hidden_from is not None:
                if len(self.open) < self.hidden_from:
                    self.hidden_from = None
                continue
            canvas = self.canvases[-1]
            if tag in ("td", "th") and self.tables:
                if not self.tables[-1]:
                    self.tables[-1].append([])
                self.tables[-1][-1].append(self.canvases.pop().text())
                continue
            if tag in BLOCKS or tag in SPACED:
                canvas.apart(int(tag in SPACED))
            if tag == "table":
                canvas.write("\n".join(align(self.tables.pop())), as_is=True)
                canvas.apart(1)
            elif tag in ("ul", "ol"):
                self.numbers.pop()
            elif tag == "li":
                canvas.indent -= self.numbers.pop()
                canvas.marker = ""

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and SPACE.sub("", data):
            self._close(len(self.open) - 1)
        if self.hidden_from is None:
            self.canvases[-1].write(data, as_is=self.count["pre"] > 0)


def visible_text(html: str) -> str:
    """The visible text of one page."""
    page = Page()
    page.feed(html)
    page.close()
    page._close(0)
    return page.canvases[0].text()


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``visible_text``, the laid-out text that a reader of each page sees.

    NULL, empty and fully hidden pages give the empty text; broken markup is
    read as far as it goes. A column of the same name is replaced.
    """
    def compute(block: TextBlock, _: pa.RecordBatch) -> list[pa.Array]:
        data = block.data.tobytes()
        return [pa.array([visible_text(data[a:b].decode())
                          for a, b in zip(block.offsets[:-1], block.offsets[1:])], pa.string())]

    return map_blocks(pages, html_col, "visible_text string", compute)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return extract_text(pages).select("page_id", F.col("visible_text").alias("text"),
                                      F.length("visible_text").cast("bigint").alias("n_chars"))
