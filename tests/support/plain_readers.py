"""Slow, simple reference readers for the export formats, independent of the library's parsers."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from html.parser import HTMLParser
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

from tests.support.exports import SNAPSHOT_HEADER
from tests.support.tables import SCHEMAS, create_arrow_table

_MT4_COLUMN_MAP = {
    "Ticket": "ticket",
    "Item": "symbol",
    "Type": "type",
    "Open Time": "open_time",
    "Close Time": "close_time",
    "Volume": "volume",
    "Profit": "profit",
}
_MT5_COLUMN_MAP = {
    "Position": "ticket",
    "Symbol": "symbol",
    "Type": "type",
    "Time": "open_time",
    "Profit": "volume",
}


class _FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.finished = False
        self._text = None
        self._span = 1

    def handle_starttag(self, tag, attrs):
        if tag == "tr" and not self.finished:
            self.rows.append([])
        elif tag in ("td", "th") and not self.finished:
            self._text, self._span = "", int(dict(attrs).get("colspan", 1))

    def handle_data(self, data):
        if self._text is not None:
            self._text += data

    def handle_endtag(self, tag):
        self.finished |= tag == "table"
        if tag in ("td", "th") and self._text is not None:
            text, self._text = self._text.strip(), None
            if set(text) <= set("0123456789+-.,"):
                text = text.replace(",", "")
            self.rows[-1] += [text or None] * self._span


def html_grid(text: str) -> list[list]:
    parser = _FirstTableParser()
    parser.feed(text)
    return parser.rows if parser.finished else []


def csv_grid(text: str) -> list[list]:
    return [
        [field or None for field in row]
        for row in csv.reader(io.StringIO(text, ""))
        if row
    ]


def _decode(content: bytes) -> str:
    return content.decode(
        "utf-16" if content.startswith(b"\xff\xfe") else "utf-8-sig", "replace"
    )


def read_statement(name: str, content: bytes) -> tuple[tuple, list[dict]]:
    """Parse a statement into a (file name, layout, status, missing columns) tuple and its rows."""
    if not name.endswith((".htm", ".html", ".csv")):
        return (name, None, "unknown_suffix", None), []
    is_mt4 = name.endswith(".htm")
    platform, header_idx, column_map = (
        ("mt4", 2, _MT4_COLUMN_MAP) if is_mt4 else ("mt5", 8, _MT5_COLUMN_MAP)
    )
    grid = (csv_grid if name.endswith(".csv") else html_grid)(_decode(content))
    if len(grid) <= header_idx:
        return (name, platform, "no_header", None), []
    header, *body = grid[header_idx:]
    if missing := [column for column in column_map if column not in header]:
        return (name, platform, "missing_columns", ",".join(missing)), []
    field_indices = {
        field: header.index(column) for column, field in column_map.items()
    }
    field_indices |= {} if is_mt4 else {"close_time": 16, "profit": 20}
    rows = [
        {"statement_id": name, "row_idx": row_idx, "platform": platform, "cells": cells}
        | {
            field: cells[col_idx]
            for field, col_idx in field_indices.items()
            if col_idx < len(cells)
        }
        for row_idx, cells in enumerate(body)
    ]
    return (name, platform, "ok", None), rows


def _build_string_table(columns: list[str], rows: list[tuple]) -> pa.Table:
    schema = pa.schema([(name, pa.string()) for name in columns])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def build_statement_views(files: dict[str, bytes]) -> dict[str, pa.Table]:
    """Parse the files into the ``statement_rows`` and ``statement_statuses`` views."""
    parsed = [read_statement(name, content) for name, content in files.items()]
    columns = ["file_name", "layout", "status", "missing_columns"]
    return {
        "statement_rows": create_arrow_table(
            "statement_rows", [row for _, rows in parsed for row in rows]
        ),
        "statement_statuses": _build_string_table(
            columns, [status for status, _ in parsed]
        ),
    }


def _extract_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    return "".join(map(_extract_text, node.childNodes))


def _read_sheet_rows(content: bytes) -> list[dict]:
    workbook = ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str):
        xml = workbook.read("xl/" + part.removeprefix("/xl/"))
        return minidom.parseString(xml).getElementsByTagName(tag)

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _extract_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]

    def get_cell_value(cell):
        text = _extract_text(cell)
        return (
            shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
        ) or None

    sheet_path = targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    return [
        {
            cell.getAttribute("r").strip("0123456789"): get_cell_value(cell)
            for cell in row.childNodes
        }
        for row in find_elements(sheet_path, "row")
    ]


def _parse_decimal(text: str | None) -> Decimal | None:
    try:
        number = Decimal(text or "")
    except InvalidOperation:
        return None
    return number if number.is_finite() else None


def _cast_snapshot_row(sid, login, group, lots, profit) -> tuple:
    login, lots, profit = map(_parse_decimal, (login, lots, profit))
    return (
        sid,
        None if login is None or login % 1 else int(login),
        group,
        None if lots is None else lots.quantize(Decimal("0.0001"), ROUND_HALF_UP),
        None if profit is None else profit.quantize(Decimal("0.01"), ROUND_HALF_UP),
    )


def read_snapshot(name: str, content: bytes) -> tuple[str, list[tuple]]:
    """Return a snapshot's parse status and typed rows, with the file name as the first column."""
    try:
        if name.endswith(".xlsx") or not content:
            grid = _read_sheet_rows(content)
        else:
            grid = [dict(enumerate(row)) for row in csv_grid(_decode(content))]
    except BadZipFile:
        return "unreadable", []
    header = (
        {column: position for position, column in reversed(grid[0].items())}
        if grid
        else {}
    )
    if not header.keys() >= set(SNAPSHOT_HEADER):
        return "missing_columns", []
    raw_rows = (
        [row.get(header[column]) for column in SNAPSHOT_HEADER] for row in grid[1:]
    )
    return "ok", [(name, *_cast_snapshot_row(*row)) for row in raw_rows if any(row)]


def build_workbook_views(
    files: dict[str, bytes], suffix: str = ".xlsx"
) -> dict[str, pa.Table]:
    """Build the ``workbook_files`` and ``workbook_rows`` views that some SQL queries require."""
    parsed = {
        name: read_snapshot(name, files[name])
        for name in files
        if name.endswith(suffix)
    }
    schema = SCHEMAS["client_snapshot"].set(0, pa.field("file_path", pa.string()))
    rows = [
        dict(zip(schema.names, row))
        for _, file_rows in parsed.values()
        for row in file_rows
    ]
    statuses = [(name, status) for name, (status, _) in parsed.items()]
    return {
        "workbook_files": _build_string_table(["file_path", "status"], statuses),
        "workbook_rows": pa.Table.from_pylist(rows, schema),
    }
