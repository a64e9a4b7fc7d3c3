"""The visible text of web pages, laid out as a reader sees it.

A small tree builder keeps the open elements, closes those that HTML lets authors
leave open, and renders while it goes: blocks start new lines, paragraphs are set
apart, list items carry markers, and table cells are aligned in columns. Hidden
elements give no text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import bound_python_batches, text_slices

# Element names by their role in the layout.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote ul ol dl pre table figure hr".split())
LINES = frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html legend li "
    "main nav option section summary tbody tfoot thead tr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title".split())
UNSEEN = frozenset("head script style template title iframe object canvas svg audio video datalist".split())
#: Elements that may stand in the head; any other one ends it, as does text.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Start tags that end open elements, and the elements beyond which they don't look.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"td", "th", "tr", "thead", "tbody", "tfoot"}, {"table"})),
    "body": ({"head"}, set()),
}
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S
)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPANS = re.compile(r"(?:^|\s)(col|row)span\s*=\s*[\"']?\s*(\d{1,5})", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
STYLE_ATTRIBUTE = re.compile(r"(?:^|\s)style\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*)", re.I)
#: Wider cells are not padded, so one long cell can't widen every row.
WIDEST = 40
#: Columns that one cell can cover, as in browsers.
MOST_COLUMNS = 1000


class Cell(NamedTuple):
    text: str
    columns: int = 1
    rows: int = 1


class Element(NamedTuple):
    """An open element: ``hidden`` takes no part in the layout, ``unseen`` keeps its place but shows no text."""

    name: str
    hidden: bool
    unseen: bool
    spans: tuple[int, int] = (1, 1)


class Canvas:
    """Text with collapsed white space and at least the asked-for line breaks between blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.blank = 0, False
        self.marker = ""  # of a list item whose first text is still to come
        self.lists: list[int | None] = []

    def newline(self, n: int = 1) -> None:
        if not self.marker:
            self.breaks, self.blank = max(self.breaks, n), False

    def write(self, text: str, keep_space: bool = False) -> None:
        words = text if keep_space else " ".join(text.split())
        if not words:
            self.blank = self.blank or bool(text)
            return
        if self.breaks or self.marker:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(self.marker)
            self.marker = ""
        elif self.parts and (self.blank or (not keep_space and text[0].isspace())):
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.blank = 0, not keep_space and text[-1].isspace()

    def text(self) -> str:
        return "".join(self.parts)


def lay_out(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """The cells of each row with their first column, past the columns that cells of earlier rows cover."""
    covered: dict[int, int] = {}  # columns, and for how many rows more
    laid = []
    for row in rows:
        column, places, below = 0, [], {}
        for cell in row:
            while column in covered:
                column += 1
            places.append((column, cell))
            if cell.rows > 1:
                below.update(dict.fromkeys(range(column, column + cell.columns), cell.rows))
            column += cell.columns
        covered = {c: n - 1 for c, n in (covered | below).items() if n > 1}
        laid.append(places)
    return laid


def align(rows: list[list[Cell]]) -> str:
    """Table rows as lines with aligned columns; the lines of a cell stay in its column."""
    laid = lay_out(rows)
    longest = lambda cell: min(WIDEST, max(map(len, cell.text.split("\n"))))
    widths: Counter[int] = Counter()
    for column, cell in (place for row in laid for place in row):
        if cell.columns == 1:
            widths[column] = max(widths[column], longest(cell))
    for column, cell in (place for row in laid for place in row):
        if cell.columns > 1:  # the last column it covers grows if all together are too narrow
            inner = [widths[c] for c in range(column, column + cell.columns) if widths[c]]
            widths[column + cell.columns - 1] += max(0, longest(cell) - sum(inner) - 2 * max(0, len(inner) - 1))
    starts, at = {}, 0
    for column in range(max((c for row in laid for c, _ in row), default=-1) + 1):
        starts[column] = at
        at += widths[column] + 2 if widths[column] else 0
    lines = []
    for row in laid:
        for texts in zip_longest(*(cell.text.split("\n") for _, cell in row), fillvalue=""):
            line = ""
            for (column, _), text in zip(row, texts):
                if text:
                    line = (line + "  " if line else "").ljust(starts[column]) + text
            lines.append(line.rstrip())
    return "\n".join(x for x in lines if x)


class Page:
    """Open elements, with the canvases and tables they opened."""

    def __init__(self) -> None:
        self.open: list[Element] = []
        self.counts: Counter[str] = Counter()  # of open elements, so that most tags needn't search them
        self.canvases = [Canvas()]
        self.tables: list[list[list[Cell]]] = []

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1].hidden

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close()

    def text(self, raw: str) -> None:
        if self.counts["head"] and raw.strip():
            self.leave_head()
        if not self.open or not (self.open[-1].hidden or self.open[-1].unseen):
            keep = self.counts["pre"] > 0
            self.canvases[-1].write(unescape(raw) if "&" in raw else raw, keep)

    def start(self, name: str, attributes: str) -> None:
        if self.counts["head"] and name not in HEAD_PARTS:
            self.leave_head()
        ends, scope = IMPLIED_ENDS.get(name, ((), ()))
        if name in PARAGRAPHS or name in LINES:
            self.end_all({"p"}, {"table", "td", "th", "button"})
        if ends:
            self.end_all(ends, scope)
        if name in ("td", "th") and self.tables and (not self.open or self.open[-1][0] != "tr"):
            self.start("tr", "")
        style = STYLE_ATTRIBUTE.search(attributes) if "style" in attributes.lower() else None
        hidden = self.hidden() or name in UNSEEN or bool(
            attributes and (HIDDEN_ATTRIBUTE.search(re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)) or style and HIDDEN_STYLE.search(style[1]))
        )
        shown = VISIBILITY.search(style[1]) if style else None
        unseen = shown[1].lower() != "visible" if shown else bool(self.open) and self.open[-1].unseen
        canvas = self.canvases[-1]
        if not hidden:
            if name == "br":
                canvas.newline(canvas.breaks + 1 if canvas.breaks < 2 else 2)
            elif name in PARAGRAPHS and not (name in ("ul", "ol") and canvas.lists):
                canvas.newline(2)
            elif name in PARAGRAPHS or name in LINES:
                canvas.newline()
        if name in EMPTY:
            return
        spans = {k.lower(): int(n) for k, n in SPANS.findall(attributes)} if name in ("td", "th") and attributes else {}
        self.open.append(Element(name, hidden, unseen, (min(max(1, spans.get("col", 1)), MOST_COLUMNS), max(1, spans.get("row", 1)))))
        self.counts[name] += 1
        if name in ("ul", "ol"):
            canvas.lists.append(1 if name == "ol" else None)
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables and not hidden:
            self.tables[-1].append([])
        elif name in ("td", "th"):
            self.canvases.append(Canvas())
        elif name == "li" and not hidden:
            number = canvas.lists[-1] if canvas.lists else None
            if number is not None:
                canvas.lists[-1] = number + 1
            indent = "  " * max(len(canvas.lists) - 1, 0)
            canvas.marker = "" if unseen else f"{indent}- " if number is None else f"{indent}{number}. "

    def end_all(self, names: set[str], scope: set[str]) -> None:
        """Closes the outermost open element of ``names`` that lies inside ``scope``, with all that it holds."""
        if not any(self.counts[n] for n in names):
            return
        found = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in names:
                found = i
            elif self.open[i][0] in scope:
                break
        while found is not None and len(self.open) > found:
            self.close()

    def end(self, name: str) -> None:
        """An end tag closes the innermost such element, but reaches out of a table cell only for table parts."""
        if not self.counts[name]:
            return
        scope = {"table"} if name in ("td", "th", "tr", "thead", "tbody", "tfoot") else {"td", "th"}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                while len(self.open) > i:
                    self.close()
                return
            if self.open[i][0] in scope and name != "table":
                return

    def close(self) -> None:
        name, hidden, _, spans = self.open.pop()
        self.counts[name] -= 1
        canvas = self.canvases[-1]
        if name in ("ul", "ol"):
            canvas.lists.pop()
        elif name == "li":
            canvas.marker = ""
        elif name in ("td", "th"):
            cell, canvas = self.canvases.pop().text(), self.canvases[-1]
            if not hidden and self.tables and self.tables[-1]:
                self.tables[-1][-1].append(Cell(cell, *spans))
            elif not hidden:
                canvas.write(f" {cell} ")
        elif name == "table":
            text = align(self.tables.pop())
            if text and not hidden:
                canvas.newline(2)
                canvas.write(text, keep_space=True)
        if not hidden and (name in PARAGRAPHS or name in LINES):
            canvas.newline(2 if name in PARAGRAPHS and not (name in ("ul", "ol") and canvas.lists) else 1)


def visible_text(html: str | None) -> str:
    """All text that a browser without scripts would show, in reading order; empty for null."""
    page, at, html = Page(), 0, html or ""
    while at < len(html):
        tag = TAG.search(html, at)
        if tag is None:
            page.text(html[at:])
            break
        if tag.start() > at:
            page.text(html[at : tag.start()])
        at = tag.end()
        if not (name := tag[2]):
            continue
        name = name.lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if name in RAW:  # no tags inside
            end = re.compile(rf"</{name}\b[^>]*>|\Z", re.I).search(html, at)
            page.text(html[at : end.start()])
            page.end(name)
            at = end.end()
    while page.open:
        page.close()
    return page.canvases[0].text().rstrip()


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``; any other column ``text`` is replaced.

    Null and empty pages give an empty text; repeated rows stay.
    """
    bound_python_batches(pages.sparkSession)
    rest = pages.select(*[c for c in pages.columns if c not in (html, text)], F.col(html).alias(text))
    at = len(rest.columns) - 1

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at):
            texts = [visible_text(x) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string())], batch.schema.names)

    return rest.mapInArrow(render, rest.schema)
