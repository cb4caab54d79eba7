"""Per-file parsers for uploaded tables: CSV, JSON and XLSX bytes to header + rows.

These run inside Spark tasks (see :mod:`tablesight.sources.uploads`), one file
at a time; everything after parsing (typing, counting, analysis) is Spark's.
Each parser returns a :class:`Parsed` table or raises :class:`ParseError`.
"""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from dataclasses import dataclass
from xml.etree import ElementTree

# Cell texts read as missing (the common NA spellings, matched exactly and case-sensitively).
NA_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

SPREADSHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
FORMAT_BY_TYPE = (("text/csv", "csv"), (SPREADSHEET_TYPE, "xlsx"), ("application/json", "json"))


csv.field_size_limit(2**31 - 1)  # a cell may hold a whole document


class ParseError(ValueError):
    pass


@dataclass
class Parsed:
    header: list[str | None]
    rows: list[list[str | None]]   # each row at least as wide as the header


def format_of(file_name: str | None, content_type: str | None) -> str | None:
    """csv, xlsx or json by lower-cased extension, else by content type, else None."""
    name = (file_name or "").lower()
    for ext in ("csv", "xlsx", "json"):
        if name.endswith("." + ext):
            return ext
    plain_type = (content_type or "").split(";")[0].strip().lower()  # without its charset
    return dict(FORMAT_BY_TYPE).get(plain_type)


def watcher_format(file_name: str | None) -> str:
    """The folder watcher's choice: case-sensitive .csv, .json, else a workbook."""
    name = file_name or ""
    if name.endswith(".csv"):
        return "csv"
    if name.endswith(".json"):
        return "json"
    return "xlsx"


def _text(content: bytes) -> str:
    if not content:
        raise ParseError("empty file")
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise ParseError(f"not valid UTF-8: {exc.reason}") from None
    return text[1:] if text.startswith("\ufeff") else text


def parse_csv(content: bytes) -> Parsed:
    """Short rows miss their last cells; long rows keep the cells beyond the header."""
    text = _text(content)
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except csv.Error as exc:
        raise ParseError(f"bad CSV: {exc}") from None
    if not records:
        raise ParseError("no header")
    header = records[0]
    width = len(header)
    rows = [[None if v in NA_TOKENS else v for v in r] + [None] * (width - len(r)) for r in records[1:]]
    return Parsed(header, rows)


def _json_value(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return str(v)


def parse_json(content: bytes) -> Parsed:
    """An array of records, or an object of columns mapping row labels to values.
    Numbers keep the text they were written with."""
    text = _text(content)
    try:
        doc = json.loads(text, parse_float=str, parse_int=str,
                         parse_constant=lambda c: c)
    except (json.JSONDecodeError, RecursionError) as exc:
        raise ParseError(f"bad JSON: {exc}") from None
    if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
        header: list[str] = []
        seen: set[str] = set()
        for rec in doc:
            for key in rec:
                if key not in seen:
                    seen.add(key)
                    header.append(key)
        rows = [[_json_value(rec.get(k)) for k in header] for rec in doc]
        return Parsed(header, rows)
    if isinstance(doc, dict) and all(isinstance(c, dict) for c in doc.values()):
        header = list(doc.keys())
        labels: list[str] = []
        seen = set()
        for column in doc.values():
            for label in column:
                if label not in seen:
                    seen.add(label)
                    labels.append(label)
        rows = [[_json_value(doc[c].get(label)) for c in header] for label in labels]
        return Parsed(header, rows)
    raise ParseError("JSON is neither an array of records nor an object of columns")


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def parse_xlsx(content: bytes) -> Parsed:
    """First sheet of a workbook; first row is the header; text cells as their
    string, numeric cells in their stored decimal form."""
    if not content:
        raise ParseError("empty file")
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, OSError) as exc:
        raise ParseError(f"not a workbook: {exc}") from None
    table: list[dict[int, str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            cells[idx] = value
        table.append(cells)
    if not table:
        raise ParseError("empty sheet")
    head = table[0]
    width = max(head) + 1 if head else 0
    header = [head.get(i) for i in range(width)]
    rows = [[r.get(i) for i in range(width)] for r in table[1:]]
    return Parsed(header, rows)


PARSERS = {"csv": parse_csv, "json": parse_json, "xlsx": parse_xlsx}


def parse(fmt: str | None, content: bytes | None) -> Parsed:
    """Parse one file; whatever a damaged file makes a parser raise is a :class:`ParseError`."""
    if fmt is None:
        raise ParseError("unknown format")
    try:
        return PARSERS[fmt](bytes(content or b""))
    except ParseError:
        raise
    except Exception as exc:
        raise ParseError(f"damaged {fmt} file: {exc}") from exc
