"""Read the first sheet of workbooks of any size, decoding large workbooks in parallel.

A zip stream is not splittable, but decompression is fast compared with decoding:

1. One task unzips a large workbook and splits its sheet and shared string table into chunks.
2. Chunks are decoded in parallel. Cells that reference a shared string get a placeholder.
3. Running sums index the rows and strings, and a join gives each chunk only the strings it needs.

No task holds more than one chunk, and the resulting rows are independent of the chunk size.
"""

import io
import sys
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO
from xml.parsers import expat
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.operators.skew import broadcast_if_small
from deskwatch.scratch import materialize
from deskwatch.sources.files import FileSet
from deskwatch.sources.workbooks import (
    CORRUPT_WORKBOOK_ERRORS,
    find_parts,
    read_whole_sheets,
    iter_shared_strings,
    iter_sheet_rows,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_KEY = ["file_name", "piece"]
# ``items`` is the number of data rows or shared strings, or null if the chunk is corrupt.
_DECODED_SCHEMA = """
    file_name string, length long, piece long, is_sheet boolean, items long, texts array<string>,
    rows array<array<string>>, wanted array<long>, last_wanted long
"""
# NUL is illegal in XML, so a cell value can never be mistaken for a placeholder.
_PLACEHOLDER_PREFIX = "\0"
_BYTES_PER_STEP = 64 << 10
_BYTES_PER_INDEX = 64


def split_xml_part(
    xml_stream: BinaryIO, item_name: str, num_header_items: int, piece_bytes: int
) -> Iterator[bytes]:
    """Validate an XML part and split it before ``item_name`` elements into standalone chunks.

    Each chunk repeats the start of the part, through the first ``num_header_items`` items. The
    element handler is only set while a split is due, so nearly all XML is parsed at native speed.
    """
    parser, item_counter = expat.ParserCreate(namespace_separator="}"), count()
    buffer, buffer_offset, split_offsets, prefix, item_tag = (
        bytearray(),
        0,
        [],
        None,
        None,
    )

    def find_split_point(tag: str, _attributes: dict) -> None:
        nonlocal item_tag
        item_tag = item_tag or tag[: tag.rfind("}") + 1] + item_name
        if tag == item_tag and next(item_counter) >= num_header_items:
            split_offsets.append(parser.CurrentByteIndex)
            parser.StartElementHandler = None

    while data := xml_stream.read(min(piece_bytes, _BYTES_PER_STEP)):
        if prefix is None or len(buffer) >= piece_bytes:
            parser.StartElementHandler = find_split_point
        buffer += data
        parser.Parse(data)
        if split_offsets:
            chunk = bytes(buffer[: split_offsets.pop() - buffer_offset])
            del buffer[: len(chunk)]
            buffer_offset += len(chunk)
            if prefix is None:
                prefix = chunk
            else:
                yield prefix + chunk
    parser.Parse(b"", True)
    yield (prefix or b"") + buffer


def _split_workbook(
    piece_bytes: int, _entry: dict, source: BinaryIO | None
) -> Iterator[dict]:
    chunk_ids = count()
    try:
        with ZipFile(source or io.BytesIO()) as workbook:
            sheet_path, string_tables = find_parts(workbook)
            for path, *split_args in [
                (sheet_path, "row", 1),
                *((table, "si", 0) for table in string_tables),
            ]:
                with workbook.open(path) as xml_stream:
                    for chunk in split_xml_part(xml_stream, *split_args, piece_bytes):
                        yield {
                            "piece": next(chunk_ids),
                            "is_sheet": path == sheet_path,
                            "markup": chunk,
                        }
    except (*CORRUPT_WORKBOOK_ERRORS, expat.ExpatError):
        yield {"piece": next(chunk_ids), "is_sheet": True}


class _SharedStringPlaceholders(dict[int, str]):
    """Map a shared string index to a placeholder holding its chunk-local index."""

    def __missing__(self, index: int) -> str:
        if not 0 <= index <= sys.maxsize:
            raise IndexError(index)
        return self.setdefault(index, f"{_PLACEHOLDER_PREFIX}{len(self)}")


def _decode_chunk(xml_bytes: bytes | None, is_sheet: bool) -> dict:
    if xml_bytes is None:
        return {}
    if not is_sheet:
        shared_strings = list(
            iter_shared_strings(io.BytesIO(xml_bytes), is_whole=False)
        )
        return {"items": len(shared_strings), "texts": shared_strings}
    placeholders = _SharedStringPlaceholders()
    try:
        rows = list(
            iter_sheet_rows(io.BytesIO(xml_bytes), placeholders, is_whole=False)
        ) or [[]]
    except CORRUPT_WORKBOOK_ERRORS:
        return {}
    max_string_index = max(placeholders, default=-1)
    return {
        "items": len(rows) - 1,
        "rows": rows,
        "wanted": [*placeholders],
        "last_wanted": max_string_index,
    }


def _decode_workbook_chunks(workbooks: FileSet) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (chunk,) in (batch[i : i + 1].to_pylist() for i in range(len(batch))):
                decoded = chunk | _decode_chunk(chunk["markup"], chunk["is_sheet"])
                yield pa.RecordBatch.from_pylist([decoded], schema)

    splitter = partial(_split_workbook, workbooks.reading.block_bytes)
    chunks = workbooks.read(
        workbooks.entries, splitter, "piece long, is_sheet boolean, markup binary"
    )
    return materialize(
        chunks.repartition(*_CHUNK_KEY).mapInArrow(decode_batches, _DECODED_SCHEMA)
    )


def _with_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``first`` item index and a workbook-level ``is_intact`` flag."""
    item_count = F.col("items")
    file_window = Window.partitionBy("file_name")
    first_index = (
        F.sum(item_count).over(
            Window.partitionBy("file_name", "is_sheet").orderBy("piece")
        )
        - item_count
    )
    string_count = F.sum(F.when(F.col("is_sheet"), 0).otherwise(item_count)).over(
        file_window
    )
    has_valid_refs = F.max("last_wanted").over(file_window) < string_count
    is_intact = F.bool_and(item_count.isNotNull()).over(file_window) & has_valid_refs
    offsets = chunks.select(
        *_CHUNK_KEY, is_intact.alias("is_intact"), first_index.alias("first")
    )
    row_bytes = F.octet_length("file_name") + _BYTES_PER_INDEX
    return chunks.join(broadcast_if_small(offsets, row_bytes), _CHUNK_KEY)


def _lookup_shared_strings(chunks: DataFrame) -> DataFrame:
    """Collect the shared strings each chunk references into ``fetched``.

    A string is shuffled once per chunk, regardless of how many cells reference it.
    """
    exploded = chunks.select(
        "file_name", "first", F.posexplode("texts").alias("at", "text")
    )
    shared_strings = exploded.selectExpr(
        "file_name", "first + at AS number", "nullif(text, '') AS text"
    )
    return (
        chunks.select(*_CHUNK_KEY, F.posexplode("wanted").alias("slot", "number"))
        .join(shared_strings.hint("merge"), ["file_name", "number"])
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "text")))["text"].alias(
                "fetched"
            )
        )
    )


def _resolve_placeholders(cells: Column) -> Column:
    def resolve_cell(cell: Column) -> Column:
        shared_string = F.get("fetched", F.substr(cell, F.lit(2)).cast("int"))
        return F.when(cell.startswith(_PLACEHOLDER_PREFIX), shared_string).otherwise(
            cell
        )

    return F.transform(cells, resolve_cell)


def _read_in_chunks(workbooks: FileSet) -> DataFrame:
    chunks = _with_chunk_offsets(_decode_workbook_chunks(workbooks))
    is_intact = F.col("is_intact")
    records = F.transform(F.slice("rows", 2, F.size("rows")), _resolve_placeholders)
    return (
        chunks.where("is_sheet")
        .join(_lookup_shared_strings(chunks).hint("merge"), _CHUNK_KEY, "left")
        .select(
            "file_name",
            "length",
            F.when(is_intact, _resolve_placeholders(F.get("rows", 0))).alias("header"),
            F.col("first").alias("first_row"),
            F.when(is_intact, records).alias("records"),
        )
    )


def read_first_sheets(workbooks: FileSet) -> DataFrame:
    """Read each first sheet as one or more rows of ``records``, ``first_row`` and ``header``.

    The header and each record are arrays of cell strings. Empty and omitted cells are null, which
    preserves column positions. Row numbers are zero-based and exclude the header. A workbook with
    any corruption has a null header and no records.
    """
    batches = read_whole_sheets(
        workbooks, workbooks.entries.where(~workbooks.is_large())
    )
    if not workbooks.has_large_files:
        return batches
    return batches.unionByName(_read_in_chunks(workbooks.large))
