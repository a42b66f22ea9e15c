"""Read the rows of an XLSX workbook's first sheet in batches.

Spark cannot open ZIP archives, so this step runs in Python on the executors. Each sheet is
decompressed and parsed as a stream, so its rows are held in memory one batch at a time. Column
resolution, validation and type casting are left to Spark.
"""

import posixpath
import sys
import zlib
from array import array
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from deskwatch.sources.files import FileSet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions that reading a truncated, encrypted or malformed workbook can raise.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_COLUMNS = 16384
_XML_BYTES_PER_STEP = 64 << 10
# A batch is flushed once its combined row, cell and character count reaches this threshold.
_BATCH_SIZE = 1 << 18

Cells = list[str | None]


class _SharedStrings:
    """A workbook's shared string table, packed into one buffer to minimize memory overhead."""

    def __init__(self, texts: Iterable[str]) -> None:
        self._packed = bytearray()
        self._offsets = array("q", [0])
        for text in texts:
            self._packed += text.encode()
            self._offsets.append(len(self._packed))

    def __getitem__(self, index: int) -> str:
        if index < 0:
            raise IndexError(index)
        return self._packed[self._offsets[index] : self._offsets[index + 1]].decode()


SharedStringLookup = _SharedStrings | dict[int, str]


def _iter_children(
    markup: BinaryIO, parent_path: str, is_whole: bool
) -> Iterator[ElementTree.Element]:
    """Stream the children of an element in an XML part, releasing them once they are yielded.

    If ``is_whole`` is false, the XML may be truncated after any child.
    """
    builder = ElementTree.TreeBuilder()
    # A synthetic root element gives access to the tree while it is still being parsed.
    root = builder.start("above", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := markup.read(_XML_BYTES_PER_STEP):
        parser.feed(chunk)
        for parent in root.findall(parent_path):
            yield from parent[:-1]
            del parent[:-1]
    if is_whole:
        parser.close()
    else:
        parser.flush()
    yield from root.findall(f"{parent_path}/*")


def _read_relationships(workbook: ZipFile) -> list[tuple[str, str, str]]:
    """Return the ID, type and archive path of each part that the workbook references."""
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    return [
        (
            rel.attrib["Id"],
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip("/"),
        )
        for rel in relationships
    ]


def _first_sheet_id(workbook: ZipFile) -> str:
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    return {name.rpartition("}")[2]: value for name, value in sheets[0].items()}["id"]


def _rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic guides."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        [_rich_text(child) for child in item if not child.tag.endswith("}rPh")]
    )


def _cell_text(cell: ElementTree.Element, shared: SharedStringLookup) -> str:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return _rich_text(cell)
    value = cell.findtext(cell.tag.removesuffix("c") + "v", "")
    if value and cell_type == "s":
        return shared[int(value)]
    if value and cell_type == "b":
        return "FALSE" if value == "0" else "TRUE"
    return value


def _column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= column_number <= _MAX_COLUMNS:
        raise ValueError(f"not a cell address: {address}")
    return column_number - 1


def _parse_row(row: ElementTree.Element, shared: SharedStringLookup) -> Cells:
    values: Cells = []
    for cell in row:
        if address := cell.get("r"):
            values += [None] * (_column_index(address) - len(values))
        values.append(_cell_text(cell, shared) or None)
    return values


def find_parts(workbook: ZipFile) -> tuple[str, list[str]]:
    """Return the archive paths of the first sheet and the shared string tables."""
    parts = _read_relationships(workbook)
    sheet_path = {part_id: path for part_id, _, path in parts}[
        _first_sheet_id(workbook)
    ]
    return sheet_path, [
        path for _, part_type, path in parts if part_type == "sharedStrings"
    ]


def iter_shared_strings(markup: BinaryIO, is_whole: bool = True) -> Iterator[str]:
    """Iterate over a shared string table, which may be truncated if ``is_whole`` is false."""
    return map(_rich_text, _iter_children(markup, "*", is_whole))


def iter_sheet_rows(
    markup: BinaryIO, shared: SharedStringLookup, is_whole: bool = True
) -> Iterator[Cells]:
    """Iterate over the rows of a sheet, which may be truncated if ``is_whole`` is false."""
    return (
        _parse_row(row, shared)
        for row in _iter_children(markup, "*/{*}sheetData", is_whole)
    )


def _iter_first_sheet_rows(source: BinaryIO) -> Iterator[Cells]:
    with ZipFile(source) as workbook:
        sheet_path, string_paths = find_parts(workbook)
        shared = _SharedStrings(
            text
            for path in string_paths
            for text in iter_shared_strings(workbook.open(path))
        )
        yield from iter_sheet_rows(workbook.open(sheet_path), shared)


def _iter_batches(source: BinaryIO) -> Iterator[dict]:
    rows = _iter_first_sheet_rows(source)
    header = next(rows, [])
    first_row = 0
    records = []
    size = 0
    for cells in rows:
        if size >= _BATCH_SIZE:
            yield {"header": header, "first_row": first_row, "records": records}
            first_row = first_row + len(records)
            records = []
            size = 0
        records.append(cells)
        size += 1 + len(cells) + sum(map(len, filter(None, cells)))
    yield {"header": header, "first_row": first_row, "records": records}


def read_sheet_batches(source: BinaryIO | None) -> Iterable[dict]:
    """Return a workbook's row batches, or a single empty batch if it is missing or corrupt.

    Corruption may only be detected at the end of the file, and no rows may be emitted before then.
    A sheet with multiple batches is therefore parsed twice: once to validate it, once to read it.
    """
    if source is None:
        return [{}]
    try:
        batches = _iter_batches(source)
        first_batch = next(batches)
        remaining_count = sum(1 for _ in batches)
    except CORRUPT_WORKBOOK_ERRORS:
        return [{}]
    return _iter_batches(source) if remaining_count else [first_batch]


def read_whole_sheets(workbooks: FileSet, entries: DataFrame) -> DataFrame:
    """Run ``read_sheet_batches`` on each workbook in ``entries``, in the task that opens it."""
    schema = "header array<string>, first_row long, records array<array<string>>"
    return workbooks.read(entries, lambda _, source: read_sheet_batches(source), schema)
