"""Cell-level decoding of ``.xlsx`` workbooks, used inside executor tasks.

Only what the territorial sheets need is decoded: sheet names and order, shared
and inline strings, numbers, booleans and cached formula values.  Styles,
formulas and layout are ignored.  Cells are streamed with ``iterparse`` so a
large sheet is never held as a full tree.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_M = "{%s}" % MAIN_NS
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class NotAWorkbook(ValueError):
    """The bytes are not a readable ``.xlsx`` package."""


class Cell(NamedTuple):
    row: int          # 1-based sheet row number
    col: int          # 0-based column index (A = 0)
    text: str | None  # string cells, exactly as stored
    num: float | None  # numeric and boolean cells


def column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def column_letters(idx: int) -> str:
    out = ""
    idx += 1
    while idx:
        idx, rem = divmod(idx - 1, 26)
        out = chr(65 + rem) + out
    return out


def open_workbook(content: bytes) -> zipfile.ZipFile:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        zf.getinfo("xl/workbook.xml")
    except (zipfile.BadZipFile, KeyError, ValueError) as exc:
        raise NotAWorkbook(str(exc)) from exc
    return zf


def _part(zf: zipfile.ZipFile, name: str) -> ET.Element:
    """One XML part; a missing, damaged or malformed one means that the file is no workbook."""
    try:
        return ET.fromstring(zf.read(name))
    except (ET.ParseError, KeyError, zipfile.BadZipFile, zlib.error, ValueError) as exc:
        raise NotAWorkbook(f"{name}: {exc}") from exc


def _sheet_targets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(name, part path)`` of every sheet, in workbook order."""
    workbook = _part(zf, "xl/workbook.xml")
    rels = {}
    if "xl/_rels/workbook.xml.rels" in zf.namelist():
        for rel in _part(zf, "xl/_rels/workbook.xml.rels"):
            target = rel.get("Target", "")
            target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            rels[rel.get("Id")] = target
    out = []
    sheets = workbook.find(f"{_M}sheets")
    for pos, sheet in enumerate(sheets if sheets is not None else []):
        rid = sheet.get(f"{{{REL_NS}}}id")
        out.append((sheet.get("name"), rels.get(rid, f"xl/worksheets/sheet{pos + 1}.xml")))
    return out


def sheet_names(content: bytes) -> list[str]:
    return [name for name, _ in _sheet_targets(open_workbook(content))]


def _text_of(elem: ET.Element) -> str:
    # Concatenate <t> runs, skipping phonetic runs (<rPh>).
    parts = []
    for child in elem:
        if child.tag == f"{_M}t":
            parts.append(child.text or "")
        elif child.tag == f"{_M}r":
            for t in child.iter(f"{_M}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == f"{_M}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def iter_cells(content: bytes, sheet: str | int = 0) -> Iterator[Cell]:
    """Non-empty cells of one sheet, by name or position; nothing if it is absent.

    A damaged part, such as a sheet cut short, raises ``NotAWorkbook``.
    """
    try:
        yield from _cells(content, sheet)
    except (ET.ParseError, KeyError, IndexError, EOFError, zipfile.BadZipFile, zlib.error, NotImplementedError) as exc:
        raise NotAWorkbook(f"{sheet}: {exc}") from exc


def _cells(content: bytes, sheet: str | int) -> Iterator[Cell]:
    zf = open_workbook(content)
    targets = _sheet_targets(zf)
    if isinstance(sheet, int):
        if not 0 <= sheet < len(targets):
            return
        part = targets[sheet][1]
    else:
        matches = [p for n, p in targets if n == sheet]
        if not matches:
            return
        part = matches[0]
    if part not in zf.namelist():
        return
    strings = _shared_strings(zf)
    row_number = 0
    next_col = 0
    with zf.open(part) as fh:
        for event, elem in ET.iterparse(fh, events=("start", "end")):
            if event == "start":
                if elem.tag == f"{_M}row":
                    r = elem.get("r")
                    row_number = int(r) if r else row_number + 1
                    next_col = 0
                continue
            if elem.tag == f"{_M}c":
                ref = elem.get("r")
                if ref:
                    m = _CELL_REF.fullmatch(ref)
                    col = column_index(m.group(1)) if m else next_col
                else:
                    col = next_col
                next_col = col + 1
                cell = _decode_cell(elem, strings)
                if cell is not None:
                    yield Cell(row_number, col, cell[0], cell[1])
                elem.clear()
            elif elem.tag == f"{_M}row":
                elem.clear()


def _decode_cell(elem: ET.Element, strings: list[str]) -> tuple[str | None, float | None] | None:
    kind = elem.get("t", "n")
    v = elem.find(f"{_M}v")
    raw = v.text if v is not None else None
    if kind == "inlineStr":
        is_ = elem.find(f"{_M}is")
        text = _text_of(is_) if is_ is not None else None
        return None if text is None or text == "" else (text, None)
    if raw is None or raw == "":
        return None
    if kind == "s":
        if not raw.isdecimal():
            raise NotAWorkbook(f"string number {raw!r}")
        text = strings[int(raw)]
        return None if text == "" else (text, None)
    if kind in ("str", "e"):
        return (raw, None)
    if kind == "b":
        return (None, float(raw in ("1", "true")))
    try:
        return (None, float(raw))
    except ValueError:
        return (raw, None)
