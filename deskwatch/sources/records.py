"""Read and number the data records of CSV and HTML files, processing blocks in parallel.

A file that fits in one block is read in a single pass. Larger files take three steps:

1. Read up to the header and validate it in Spark. Rejected files are not read any further.
2. Scan each block for record boundaries from every possible initial state. Chaining these
   summaries gives each block its actual state, and a running sum gives its first row number.
3. Read the byte ranges between those boundaries.

Only names, offsets and counts are shuffled. The resulting rows are independent of the block size.
"""

import io
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.scratch import materialize
from deskwatch.sources.borders import DIALECTS, ENDED, LOOKAHEAD, Scan
from deskwatch.sources.charsets import (
    DECLARATION_BYTES,
    codec_name,
    decode_all,
    detect_encoding,
    narrow_code_units,
    code_unit_size,
)
from deskwatch.sources.files import FileSet, read_range, require_source

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HINT_COLUMNS = ("dialect", "header_row", "fallback")
_HEADER_SCHEMA = "encoding string, header string, is_complete boolean"
_OUTCOMES_SCHEMA = (
    "outcomes map<string, struct<borders: long, last_border: long, state: string>>"
)

# Takes one row per file with ``header`` (null if the file has too few records), ``encoding`` (null
# if it cannot be opened) and ``is_complete``. Adds at least a ``status`` column, which is ``ok`` if
# the file's records should be read.
HeaderValidator = Callable[[DataFrame], DataFrame]


def _make_block_scanner(
    file_info: dict, source: BinaryIO, start: int, stop: int
) -> Callable[[str], Scan]:
    """Read a block once and return a scanner for any initial state. Boundaries are file offsets."""
    unit_size = code_unit_size(file_info["encoding"])
    content = read_range(
        source, start, min(stop + LOOKAHEAD * unit_size, file_info["length"])
    )
    text = narrow_code_units(content, file_info["encoding"])

    def scan(state: str) -> Scan:
        boundaries, state = DIALECTS[file_info["dialect"]].scan(
            text, (stop - start) // unit_size, state
        )
        return Scan([start + boundary * unit_size for boundary in boundaries], state)

    return scan


def _read_records_between(
    source: BinaryIO, boundaries: list[int], encoding: str
) -> list[str]:
    if not boundaries:
        return []
    content = read_range(source, boundaries[0], boundaries[-1])
    offsets = pairwise(boundaries)
    return decode_all(
        (content[a - boundaries[0] : b - boundaries[0]] for a, b in offsets), encoding
    )


def _scan_header(
    entry: dict, source: BinaryIO, read_size: int, max_read_size: int
) -> tuple[dict, list[int]]:
    """Scan past the header in growing reads. Return its info and the boundaries found after it."""
    prefix = read_range(source, 0, DECLARATION_BYTES)
    encoding, start = detect_encoding(
        prefix, entry["dialect"] == "html", entry["fallback"]
    )
    file_info = entry | {"encoding": encoding}
    header_row = entry["header_row"]
    boundaries = []
    state = DIALECTS[entry["dialect"]].opening_state
    while (
        start < entry["length"] and state != ENDED and len(boundaries) <= header_row + 1
    ):
        stop = min(start + min(read_size, max_read_size), entry["length"])
        new_boundaries, state = _make_block_scanner(file_info, source, start, stop)(
            state
        )
        boundaries, start, read_size = (
            boundaries + new_boundaries,
            stop,
            2 * (stop - start),
        )
    header, *_ = (
        *_read_records_between(
            source, boundaries[header_row : header_row + 2], encoding
        ),
        None,
    )
    header_info = {
        "encoding": encoding,
        "header": header,
        "is_complete": state == ENDED,
    }
    return header_info, boundaries[header_row + 1 :]


def _read_small_files(
    files: FileSet, entries: DataFrame, with_content: bool
) -> DataFrame:
    def read_whole_file(entry: dict, source: BinaryIO | None) -> Iterator[dict]:
        length = entry["length"]
        content = source and read_range(source, 0, length)
        result = {"content": content} if with_content else {}
        if source and entry["dialect"]:
            header_info, boundaries = _scan_header(
                entry, buffer := io.BytesIO(content), length, length
            )
            result |= header_info | {
                "records": _read_records_between(
                    buffer, boundaries, header_info["encoding"]
                )
            }
        yield result

    return files.read(
        entries,
        read_whole_file,
        f"{_HEADER_SCHEMA}, records array<string>, content binary",
    )


def _read_file_headers(files: FileSet, entries: DataFrame) -> DataFrame:
    block_bytes = files.reading.block_bytes

    def read_header(entry: dict, source: BinaryIO | None) -> Iterator[dict]:
        if source and entry["dialect"]:
            header_info, boundaries = _scan_header(
                entry, source, DECLARATION_BYTES, block_bytes
            )
            # Truncation can only be detected after the file's blocks have been scanned.
            yield header_info | {
                "is_complete": True,
                "body_start": min(boundaries, default=None),
            }
        else:
            yield {}

    return files.read(entries, read_header, f"{_HEADER_SCHEMA}, body_start long")


def _summarize_block(block: dict, source: BinaryIO | None) -> Iterator[dict]:
    scan = _make_block_scanner(
        block, require_source(block, source), block["start"], block["stop"]
    )
    scans = {
        start_state: scan(start_state)
        for start_state in DIALECTS[block["dialect"]].inner_states
    }
    outcomes = {
        start_state: (len(boundaries), max(boundaries, default=None), end_state)
        for start_state, (boundaries, end_state) in scans.items()
    }
    yield {"outcomes": outcomes | {ENDED: (0, None, ENDED)}}


def _propagate_scan_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each block's initial ``state``. Summaries must be sorted by file and offset."""
    current_file = state = None
    for batch in batches:
        states = []
        for block in batch.select(["file_name", "dialect", "outcomes"]).to_pylist():
            if block["file_name"] != current_file:
                current_file = block["file_name"]
                state = DIALECTS[block["dialect"]].inner_states[0]
            states.append(state)
            state = dict(block["outcomes"])[state]["state"]
        yield batch.append_column("state", pa.array(states, pa.string()))


def _compute_record_ranges(files: FileSet, valid_files: DataFrame) -> DataFrame:
    """Compute ``start``, ``stop`` and ``first_row`` for the records that end in each block.

    ``is_complete`` indicates whether the file's last record is terminated.
    """
    bodies = valid_files.select(
        "file_name", "length", "dialect", "encoding", "body_start"
    )
    summaries = files.read(
        files.with_blocks(bodies, F.col("body_start")),
        _summarize_block,
        _OUTCOMES_SCHEMA,
    )
    sorted_summaries = summaries.repartition("file_name").sortWithinPartitions(
        "file_name", "start"
    )
    with_states = sorted_summaries.mapInArrow(
        _propagate_scan_states, summaries.withColumn("state", F.lit("")).schema
    )

    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    outcome = F.col("outcomes")[F.col("state")]
    return with_states.select(
        "file_name",
        F.coalesce(
            F.max(outcome["last_border"]).over(preceding_window), "body_start"
        ).alias("start"),
        outcome["last_border"].alias("stop"),
        F.greatest(
            F.sum(outcome["borders"]).over(preceding_window) - 1, F.lit(0)
        ).alias("first_row"),
        F.max(outcome["state"] == ENDED).over(file_window).alias("is_complete"),
    )


def _read_block(block: dict, source: BinaryIO | None) -> Iterator[dict]:
    buffer = io.BytesIO(
        read_range(require_source(block, source), block["start"], block["stop"])
    )
    size = block["stop"] - block["start"]
    state = DIALECTS[block["dialect"]].inner_states[0]
    boundaries = sorted(
        {*_make_block_scanner(block, buffer, 0, size)(state).borders, size}
    )
    yield {"records": _read_records_between(buffer, boundaries, block["encoding"])}


def _read_large_files(
    files: FileSet, entries: DataFrame, validator: HeaderValidator
) -> DataFrame:
    """Return one metadata-only row per file, plus one row per range of records."""
    headers = materialize(validator(_read_file_headers(files, entries)))
    valid_files = headers.filter(F.col("status") == "ok").drop("header", "is_complete")
    ranges = materialize(_compute_record_ranges(files, valid_files))
    completeness = ranges.select("file_name", "is_complete").distinct()
    file_metadata = (
        headers.drop("is_complete").join(completeness, "file_name", "left").fillna(True)
    )
    readable_ranges = ranges.filter(
        F.col("is_complete") & (F.col("start") < F.col("stop"))
    )
    blocks = files.read(
        readable_ranges.join(valid_files, "file_name"),
        _read_block,
        "records array<string>",
    )
    return validator(file_metadata).unionByName(blocks, allowMissingColumns=True)


def _with_hints(files: FileSet, dialect: Column, header_row: Column) -> DataFrame:
    fallback = files.reading.encoding
    if codec_name(fallback.lower()) is None:
        raise ValueError(f"files cannot be read as {fallback}")
    return files.entries.withColumns(
        dict(zip(_HINT_COLUMNS, (dialect, header_row, F.lit(fallback))))
    )


def read_headers(
    files: FileSet, dialect: Column, header_row: Column, validator: HeaderValidator
) -> DataFrame:
    """Apply ``validator`` to each file's header, reading little beyond the header itself."""
    return validator(
        _read_file_headers(files, _with_hints(files, dialect, header_row))
    ).drop(*_HINT_COLUMNS)


def read_records(
    files: FileSet,
    dialect: Column,
    header_row: Column,
    validator: HeaderValidator,
    keep_rejected: bool = False,
) -> DataFrame:
    """Read blocks of ``records``, each with a zero-based ``first_row`` that excludes the header.

    ``dialect`` is ``csv``, ``html``, or null to skip parsing a file. Each block includes its file's
    ``file_name``, ``length`` and ``encoding``, plus the columns added by ``validator``.
    Exactly one row per file has ``is_head`` set. It holds all records of a small file and none of
    a large one. With ``keep_rejected``, rejected small files retain their ``content``.
    """
    entries = _with_hints(files, dialect, header_row)
    is_ok = F.col("status") == "ok"
    small_file_blocks = validator(
        _read_small_files(files, entries.filter(~files.is_large()), keep_rejected)
    )
    blocks = small_file_blocks.withColumn("first_row", F.lit(None).cast("long"))
    if files.has_large_files:
        large_entries = _with_hints(files.large, dialect, header_row)
        large_file_blocks = _read_large_files(files.large, large_entries, validator)
        blocks = blocks.unionByName(large_file_blocks, allowMissingColumns=True).select(
            blocks.columns
        )
    return blocks.drop(*_HINT_COLUMNS, "header", "is_complete").withColumns(
        {
            "is_head": F.isnull("first_row"),
            "first_row": F.coalesce("first_row", F.lit(0)),
            "records": F.when(is_ok, F.col("records")),
            "content": F.when(~is_ok, F.col("content")),
        }
    )
