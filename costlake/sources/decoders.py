"""Per-file decoders run inside Spark tasks.

Spark has no reader for bytes held in a column, for Big5 CSV, for XLSX without
extra libraries, or for row order inside a file. These helpers decode one file's
bytes with the standard library only; Spark distributes the files over tasks and
does everything after decoding with native operators.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
import xml.etree.ElementTree as ET

CSV_ENCODINGS = ("utf-8-sig", "utf-8", "big5", "latin-1")

# A cell may be as long as its file; the default limit would lose the whole file.
csv.field_size_limit(sys.maxsize)


class Unreadable(Exception):
    """A file that cannot be decoded as its kind."""


def decode_text(content: bytes, encodings=CSV_ENCODINGS) -> tuple[str, str]:
    """Decode with the first encoding that decodes the whole content."""
    for enc in encodings:
        try:
            return content.decode(enc), enc
        except (UnicodeDecodeError, LookupError):
            continue
    raise Unreadable("no encoding decodes the file")


def csv_rows(content: bytes) -> tuple[list[list[str | None]], str]:
    """Records of a headerless CSV: empty lines skipped, empty fields None, padded."""
    text, enc = decode_text(content)
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    except csv.Error as exc:
        raise Unreadable(f"csv parse error: {exc}") from exc
    width = max((len(r) for r in records), default=0)
    rows = [[(v if v != "" else None) for v in r] + [None] * (width - len(r)) for r in records]
    return rows, enc


_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _col_number(ref: str) -> int:
    letters = re.match(r"[A-Za-z]+", ref)
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0).upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_NS_MAIN}t"))
    v = cell.find(f"{_NS_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        try:
            return shared[int(v.text)]
        except (ValueError, IndexError):
            return None
    return v.text


def xlsx_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet, row 1 to the last row holding a non-empty cell."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
        sheet_path = None
        if "xl/workbook.xml" in names:
            wb = ET.fromstring(zf.read("xl/workbook.xml"))
            first = wb.find(f"{_NS_MAIN}sheets/{_NS_MAIN}sheet")
            rels_name = "xl/_rels/workbook.xml.rels"
            if first is not None and rels_name in names:
                rid = first.get(f"{_NS_REL}id")
                rels = ET.fromstring(zf.read(rels_name))
                for rel in rels.iter(f"{_NS_PKG_REL}Relationship"):
                    if rel.get("Id") == rid:
                        target = rel.get("Target", "")
                        sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        if sheet_path is None or sheet_path not in names:
            candidates = sorted(n for n in names if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
            if not candidates:
                raise Unreadable("workbook has no worksheet")
            sheet_path = candidates[0]
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.iter(f"{_NS_MAIN}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS_MAIN}t")))
        sheet = ET.fromstring(zf.read(sheet_path))
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, EOFError, LookupError,
            NotImplementedError, RuntimeError) as exc:
        raise Unreadable(f"unreadable workbook: {exc}") from exc
    cells: dict[tuple[int, int], str] = {}
    next_row = 0
    for row in sheet.iter(f"{_NS_MAIN}row"):
        r = row.get("r")
        row_no = int(r) - 1 if r and r.isdigit() else next_row
        next_row = row_no + 1
        next_col = 0
        for cell in row.iter(f"{_NS_MAIN}c"):
            ref = cell.get("r")
            col_no = _col_number(ref) if ref else next_col
            next_col = col_no + 1
            value = _cell_text(cell, shared)
            if value is not None and value != "":
                cells[(row_no, col_no)] = value
    if not cells:
        return []
    last_row = max(r for r, _ in cells)
    width = max(c for _, c in cells) + 1
    return [[cells.get((r, c)) for c in range(width)] for r in range(last_row + 1)]


def zip_members(content: bytes) -> list[tuple[str, bytes]]:
    """(name, bytes) of every file member, directories excluded."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        return [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, ValueError, KeyError,
            NotImplementedError, RuntimeError) as exc:
        raise Unreadable(f"unreadable archive: {exc}") from exc


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def xml_root(content: bytes) -> ET.Element:
    """The root element. The parser knows few encodings, so a file that declares another one is
    decoded first."""
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)["'][^>]*\?>""", content)
    try:
        if declared and declared[1].lower() not in (b"utf-8", b"utf-16", b"us-ascii", b"iso-8859-1"):
            return ET.fromstring(content[declared.end():].decode(declared[1].decode()))
        return ET.fromstring(content)
    except (ET.ParseError, LookupError, ValueError) as exc:
        raise Unreadable(f"malformed xml: {exc}") from exc


def xml_items(content: bytes) -> list[dict[str, str | None]]:
    """Every <item> element at any depth, in document order, as child-tag -> text."""
    root = xml_root(content)
    items = []
    for el in root.iter():
        if _local(el.tag) == "item":
            fields: dict[str, str | None] = {}
            for child in el:
                fields[_local(child.tag)] = child.text if child.text is not None else ""
            items.append(fields)
    return items
