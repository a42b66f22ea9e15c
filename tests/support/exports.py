"""Builders for synthetic statement exports and snapshot workbooks."""

import csv
import io
from html import escape
from zipfile import ZIP_DEFLATED, ZipFile

MT4_HEADER = ["Ticket", "Open Time", "Type", "Volume", "Item", "Close Time", "Profit"]
MT5_HEADER = "Time,Position,Symbol,Type,Volume,,,,Time,,,,Profit".split(",")
SNAPSHOT_HEADER = ["SID", "Login", "Group", "Volume - Lots", "Net Profit"]

_SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def mt4_cells(fields: dict) -> list:
    """Return the seven trade fields in ``MT4_HEADER`` column order."""
    column_order = (
        "ticket",
        "open_time",
        "type",
        "volume",
        "symbol",
        "close_time",
        "profit",
    )
    return [fields.get(name) for name in column_order]


def mt5_cells(fields: dict) -> list:
    """Return an MT5 row with the seven trade fields at their shifted column positions."""
    field_by_index = {0: "open_time", 1: "ticket", 2: "symbol", 3: "type"}
    field_by_index |= {12: "volume", 16: "close_time", 20: "profit"}
    return [fields.get(field_by_index.get(col_idx)) for col_idx in range(21)]


def html_row(cells: list) -> str:
    return (
        "<tr>" + "".join(f"<td>{escape(cell or '')}</td>" for cell in cells) + "</tr>\n"
    )


def _render_html_table(rows: list[str]) -> bytes:
    return f"<html><body><table>\n{''.join(rows)}</table></body></html>".encode()


def mt4_html(rows: list[dict | str], header: list[str] = MT4_HEADER) -> bytes:
    """Render an MT4 HTML statement. Each row is either a dict of trade fields or raw HTML."""
    body = [row if isinstance(row, str) else html_row(mt4_cells(row)) for row in rows]
    return _render_html_table(
        [html_row(["Account"]), html_row(["Closed"]), html_row(header), *body]
    )


def _build_mt5_grid(rows: list[dict], header: list[str]) -> list[list]:
    return [*[["Preamble", "orders"]] * 8, header, *map(mt5_cells, rows)]


def mt5_html(rows: list[dict], header: list[str] = MT5_HEADER) -> bytes:
    return _render_html_table([*map(html_row, _build_mt5_grid(rows, header))])


def to_csv_bytes(grid: list[list]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(grid)
    return buffer.getvalue().encode()


def mt5_csv(rows: list[dict], header: list[str] = MT5_HEADER) -> bytes:
    return to_csv_bytes(_build_mt5_grid(rows, header))


def build_edge_case_statements() -> dict[str, bytes]:
    """Build synthetic statements with content that could be mistaken for row delimiters."""
    # In UTF-16, the first three characters contain the bytes of "<tr", misaligned by one byte.
    symbols = ["㱁琀爀一", 'a"\r\n\r\n,b', "😀\n", '""', "<tr>", "期迹"]
    trades = [
        {"ticket": str(n), "symbol": symbols[n % 6], "type": "buy"} for n in range(18)
    ]
    html_comment = "<!-- <tr><td>no row</td></tr> </table> -->"
    texts = {
        ".htm": mt4_html([*trades, html_comment, *trades]).decode()
        + "<table><tr></table>",
        ".html": f"<!-- <table><tr> -->{mt5_html(trades).decode()}",
        ".csv": mt5_csv(trades).decode() + '\n\n1,5" nail,x\r2,"open to\nthe end\n',
    }
    codecs = {"plain": "utf-8", "marked": "utf-8-sig", "wide": "utf-16"}
    files = {
        stem + suffix: texts[suffix].encode(codecs[stem])
        for stem in codecs
        for suffix in texts
    }
    return files | {"cut off.htm": files["plain.htm"][:2000], "header.csv": mt5_csv([])}


def zip_workbook(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build a workbook with these ``row`` elements in its first sheet, stored as ``sheet2.xml``."""
    parts = {
        "xl/workbook.xml": f"""<workbook {_SHEET_NS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Clients" sheetId="2" r:id="b"/><sheet name="About" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_NS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_SHEET_NS}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SHEET_NS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as workbook:
        for name, xml in parts.items():
            workbook.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(grid: list[list], shared: bool = True) -> bytes:
    """Build a workbook of numbers and shared or inline strings, omitting ``None`` cells."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows = "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(ord('A') + col_idx)}{row_number}", v)
            for col_idx, v in enumerate(values)
        )
        + "</row>"
        for row_number, values in enumerate(grid, 1)
    )
    return zip_workbook(rows, "".join(shared_strings))
