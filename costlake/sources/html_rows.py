"""Tolerant HTML table-row and script-array extraction, run per page inside tasks.

Spark has no HTML parser (``xpath`` rejects ordinary HTML), so table rows are read
with the standard library's ``html.parser`` inside tasks; everything after
that (header mapping, positional fields, dates, money, merges) is native Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _RowParser(HTMLParser):
    """Collects (table_idx, row_idx, cells, href, raw_html) for every <tr>."""

    def __init__(self, source: str, sep: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.sep = sep
        self.place = 0                     # characters read so far
        self.tables: list[int] = []       # stack of open table indexes
        self.table_rows: dict[int, int] = {}
        self.n_tables = 0
        self.rows: list[tuple[int, int, list[str], str | None, str]] = []
        self.row = None                    # current row state
        self.cell = None                   # list of text pieces of the open cell
        self.outer = []                    # (row, cell, open tables) around nested tables

    def updatepos(self, i, j):
        """Count characters only. Rows are cut out by their place, and lines matter once a page fails."""
        if i < j:
            self.place += j - i
        return j

    def getpos(self):
        """Line, from 1, and column, from 0."""
        return self.source.count("\n", 0, self.place) + 1, self.place - self.source.rfind("\n", 0, self.place) - 1

    def _close_cell(self):
        if self.row is not None and self.cell is not None:
            self.row["cells"].append(self.sep.join(p for p in self.cell if p))
        self.cell = None

    def _close_row(self, end: int):
        if self.row is None:
            return
        self._close_cell()
        r = self.row
        self.rows.append((r["table"], r["idx"], r["cells"], r["href"], self.source[r["start"]:end]))
        self.row = None

    def parse_marked_section(self, i, report=1):
        """Skip a section such as ``<![if ...]>``; one without a known name ends at the next '>', as in browsers."""
        place = self.place
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self.place = place
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag == "table":
            if self.cell is not None:
                self.outer.append((self.row, self.cell, len(self.tables)))
                self.row = self.cell = None
            self._close_row(self.place)
            self.tables.append(self.n_tables)
            self.table_rows[self.n_tables] = 0
            self.n_tables += 1
        elif tag == "tr":
            self._close_row(self.place)
            if not self.tables:
                # A row outside any table opens an implicit one.
                self.tables.append(self.n_tables)
                self.table_rows[self.n_tables] = 0
                self.n_tables += 1
            t = self.tables[-1]
            self.row = {"table": t, "idx": self.table_rows[t], "cells": [], "href": None,
                        "start": self.place}
            self.table_rows[t] += 1
        elif tag in ("td", "th"):
            if self.row is not None:
                self._close_cell()
                self.cell = []
        elif tag == "a":
            href = next((v for k, v in attrs if k.lower() == "href" and v is not None), None)
            for row in (self.row, *(row for row, _, _ in self.outer)):
                if row is not None and row["href"] is None:
                    row["href"] = href

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            end = self.source.find(">", self.place)
            self._close_row(end + 1 if end >= 0 else len(self.source))
        elif tag == "table":
            self._close_row(self.place)
            if self.tables:
                self.tables.pop()
            if self.outer and self.outer[-1][2] == len(self.tables):
                self.row, self.cell, _ = self.outer.pop()

    def handle_data(self, data):
        for cell in (self.cell, *(cell for _, cell, _ in self.outer)):
            if cell is not None:
                cell.append(data.strip())


def table_rows(html: str, sep: str = " ") -> tuple[list[tuple[int, int, list[str], str | None, str]], str | None]:
    """All table rows of a page: (table_idx, row_idx, cells, first href, row HTML), and why the page
    could not be read to its end, if so.

    A table inside a cell has rows of its own; its text and links count for that cell and row too.
    """
    parser, reason = _RowParser(html, sep), None
    try:
        parser.feed(html)
        parser.close()
    except Exception as error:
        line, column = parser.getpos()
        reason = f"unreadable from line {line}, column {column}: {type(error).__name__}: {error}"
    parser._close_row(len(html))
    while parser.outer:
        parser.row, parser.cell, _ = parser.outer.pop()
        parser._close_row(len(html))
    return parser.rows, reason


def _skip_string(text: str, i: int) -> int:
    """Index just past the double-quoted string starting at ``i``."""
    j = i + 1
    n = len(text)
    while j < n:
        ch = text[j]
        if ch == "\\":
            j += 2
            continue
        if ch == '"':
            return j + 1
        j += 1
    return n


def balanced_span(text: str, start: int, open_ch: str = "[", close_ch: str = "]") -> str | None:
    """The bracket-balanced span starting at ``start`` (quote-aware), else None."""
    depth = 0
    i = start
    n = len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            i = _skip_string(text, i)
            continue
        if ch == open_ch:
            depth += 1
        elif ch == close_ch:
            depth -= 1
            if depth == 0:
                return text[start:i + 1]
        i += 1
    return None


def top_level_objects(array_text: str) -> list[str]:
    """Each top-level {...} object of an array literal, as text (quote-aware)."""
    out = []
    i = 1
    n = len(array_text)
    while i < n:
        ch = array_text[i]
        if ch == '"':
            i = _skip_string(array_text, i)
            continue
        if ch == "{":
            span = balanced_span(array_text, i, "{", "}")
            if span is None:
                out.append(array_text[i:])
                break
            out.append(span)
            i += len(span)
            continue
        i += 1
    return out


def assigned_array(body: str, var: str | None = None) -> str | None:
    """The array assigned last in the body (``= [``), or assigned to ``var``; else the
    first bracketed span."""
    import re
    if var:
        m = re.search(re.escape(var) + r"\s*=\s*\[", body)
        starts = [m.end() - 1] if m else []
    else:
        starts = [m.end() - 1 for m in re.finditer(r"=\s*\[", body)][-1:]
    for s in starts:
        span = balanced_span(body, s)
        if span is not None:
            return span
    if var:
        return None
    first = body.find("[")
    return balanced_span(body, first) if first >= 0 else None


def script_objects(body: str, var: str | None = None) -> list[str]:
    arr = assigned_array(body or "", var)
    return top_level_objects(arr) if arr else []
