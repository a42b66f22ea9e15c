"""Tests for block-based file reading: record boundaries, encodings, headers and workbook batches."""

import io
import tracemalloc
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskwatch.settings import FileReading
from deskwatch.sources import workbooks
from deskwatch.sources.borders import DIALECTS, ENDED, LOOKAHEAD
from deskwatch.sources.charsets import DECLARATION_BYTES, decode_all, detect_encoding
from deskwatch.sources.files import FileSet, find_files
from deskwatch.sources.folders import Folder, MountedFolder, list_folder, stored_name
from deskwatch.sources.snapshots import (
    parse_snapshots,
    read_snapshots_csv,
    read_snapshots_xlsx,
    extract_snapshot_rows,
    summarize_snapshot_statuses,
)
from deskwatch.sources.statements import read_statements
from tests.support import exports
from tests.support.compare import assert_same_rows, read_stored_rows, collect_tuples
from tests.support.plain_readers import csv_grid, read_snapshot, read_statement
from tests.support.tables import write_files

hypothesis_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
MARKUP_TOKENS = [
    "<table>",
    "</TABLE>",
    "<tr>",
    "<TR a>",
    "<track>",
    "<!--",
    "-->",
    "<!-->",
    "-",
    "<",
    "x",
]


def scan_in_blocks(
    dialect: str, content: bytes, block_size: int
) -> tuple[list[int], str]:
    boundaries = []
    state = DIALECTS[dialect].opening_state
    for start in range(0, len(content), block_size):
        buffer = content[start : start + block_size + LOOKAHEAD]
        length = min(block_size, len(content) - start)
        offsets, state = DIALECTS[dialect].scan(buffer, length, state)
        boundaries += [start + offset for offset in offsets]
    return boundaries, state


@hypothesis_settings
@given(st.text('a,""\r\n', min_size=1, max_size=30), st.integers(1, 12))
def test_csv_records_match_csv_module_for_any_block_size(text, block_size):
    boundaries, state = scan_in_blocks("csv", text.encode(), block_size)
    records = [csv_grid(text[start:stop]) for start, stop in pairwise(boundaries)]
    assert state == ENDED and records == [[row] for row in csv_grid(text)]


@hypothesis_settings
@given(
    st.lists(st.sampled_from(MARKUP_TOKENS), min_size=1, max_size=30),
    st.integers(1, 12),
)
def test_html_row_boundaries_are_independent_of_block_size(tokens, block_size):
    content = "".join(tokens).encode()
    assert scan_in_blocks("html", content, block_size) == scan_in_blocks(
        "html", content, len(content)
    )


@pytest.mark.parametrize(
    ("opening", "expected"),
    [
        (b"\xff\xfe<\0", ("utf-16le", 2)),
        (b"\xfe\xff\0<", ("utf-16be", 2)),
        (b'\xef\xbb\xbf<meta charset="gbk">', ("utf-8", 3)),
        (b"<META Charset = 'Big5'><meta charset=gbk>", ("big5", 0)),
        (
            b'<meta http-equiv="Content-Type" content="text/html; charset=KOI8-R">',
            ("koi8-r", 0),
        ),
        (
            b"<!-- <meta charset=gbk> --><meta charset=nonsense><meta charset=sjis>",
            ("sjis", 0),
        ),
        (
            b"<meta charset=utf-16><meta charset=zlib><meta charset=iso-2022-jp>",
            ("latin2", 0),
        ),
    ],
)
def test_encodings_are_detected(opening, expected):
    assert detect_encoding(opening, True, "Latin2") == expected


def test_legacy_charsets_map_to_supersets_and_meta_charset_applies_only_to_html():
    assert decode_all([b"\x80"], "iso-8859-1") == ["€"]
    assert decode_all(["黃".encode("gbk")], "gb2312") == ["黃"]
    assert detect_encoding(b"<meta charset=gbk>", False, "utf-8") == ("utf-8", 0)


@pytest.mark.parametrize("block_bytes", [14, 1000])
def test_statement_rows_and_row_numbers_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    files = exports.build_edge_case_statements()
    folder = write_files(tmp_path / "in", files)
    rejected_dir = tmp_path / "rejected"
    df = read_statements(spark, folder, str(rejected_dir), FileReading(block_bytes))
    expected = [row for name in files for row in read_statement(name, files[name])[1]]
    assert_same_rows(
        collect_tuples(df), [tuple(map(row.get, df.columns)) for row in expected]
    )
    assert read_stored_rows(rejected_dir) == [("cut off.htm", "no_header", None)]


def test_rejected_snapshot_is_not_read_past_header(spark, tmp_path):
    data_rows = [["s\n1", login, 'g,"', "0.5", "-1"] for login in range(12_000)]
    contents = {
        "good.csv": exports.to_csv_bytes([exports.SNAPSHOT_HEADER, *data_rows]),
        "renamed.csv": exports.to_csv_bytes(
            [["SID", "Login", "Group", "Lots", "Net Profit"], *data_rows]
        ),
    }
    folder = write_files(tmp_path, contents)
    rejected_bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def read(self, size: int = -1) -> bytes:
            rejected_bytes_read.add(len(content := super().read(size)))
            return content

    class InstrumentedFolder(MountedFolder):
        def open(self, file_name: str):
            return (ByteCountingFile if file_name == "renamed.csv" else io.FileIO)(
                f"{folder}/{file_name}"
            )

    files = FileSet(
        list_folder(spark, folder), InstrumentedFolder(folder), FileReading(20_000)
    )
    parsed_df = (
        parse_snapshots(files, ".csv")
        .withColumn("task", F.spark_partition_id())
        .cache()
    )
    expected = read_snapshot("good.csv", contents["good.csv"])[1]
    assert_same_rows(collect_tuples(extract_snapshot_rows(parsed_df)), expected)
    statuses = collect_tuples(summarize_snapshot_statuses(parsed_df))
    assert ("renamed.csv", "missing_columns", "Volume - Lots", 0) in statuses
    assert parsed_df.filter("has_data").select("task").distinct().count() > 1
    assert (
        0
        < rejected_bytes_read.value
        < 3 * DECLARATION_BYTES
        < len(contents["renamed.csv"]) / 5
    )
    parsed_df.unpersist()


def test_file_listing_escapes_non_utf8_names_without_collisions(spark, tmp_path):
    names = {
        "\udca7a%": "./%A7a%25",
        "%A7a%25": "%A7a%25",
        "é + x": "é + x",
        "empty": "empty",
    }
    folder = write_files(
        tmp_path, {name: listed_name.encode() for name, listed_name in names.items()}
    )
    write_files(tmp_path, {"empty": b""})
    write_files(tmp_path / "folder", {"inner": b"x"})
    (tmp_path / "dangling").symlink_to(tmp_path / "nothing")
    files = find_files(spark, folder)
    assert_same_rows(
        collect_tuples(files.entries.select(stored_name(F.col("file_name")), "length")),
        [("%A7a%25", 9), ("%25A7a%2525", 7), ("%C3%A9 + x", 6), ("empty", 0)],
    )
    expected = [(name, 0, name.encode()) for name in names.values() if name != "empty"]
    assert_same_rows(collect_tuples(files.contents(files.entries)), expected)
    pytest.raises(FileNotFoundError, list_folder, spark, f"{tmp_path}/nothing")


def test_uri_folder_supports_bulk_listing_and_range_reads(tmp_path):
    folder = Folder(f"file:{write_files(tmp_path / 'in', {'a b': b'12345'})}")
    write_files(tmp_path / "in/folder", {"inner": b"x"})
    assert list(folder.entries()) == [(b"a b", 5)]
    assert list(map(folder.size, ["a b", "folder", "folder/inner", "absent"])) == [
        5,
        *[None] * 3,
    ]
    with folder.open("a b") as source:
        source.seek(3)
        assert source.read(9) == b"45" and folder.open("absent") is None


def build_large_workbook(num_rows: int, trailing_xml: str = "") -> bytes:
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>'
        for name in exports.SNAPSHOT_HEADER
    )
    data_rows = (
        f'<row><c t="s"><v>{n % 2}</v></c><c><v>{n}</v></c></row>'
        for n in range(num_rows)
    )
    shared_strings = "<si><t>even</t></si><si><t>ödd</t></si>"
    return exports.zip_workbook(
        f"<row>{header_cells}</row>{''.join(data_rows)}{trailing_xml}", shared_strings
    )


def test_peak_memory_does_not_grow_with_sheet_size(monkeypatch):
    monkeypatch.setattr(workbooks, "_BATCH_SIZE", 5000)
    peak_bytes = []
    for num_rows in (4000, 40_000):
        source = io.BytesIO(build_large_workbook(num_rows))
        tracemalloc.start()
        assert (
            sum(len(batch["records"]) for batch in workbooks.read_sheet_batches(source))
            == num_rows
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_large_sheet_is_read_in_batches_and_rejected_if_tail_is_malformed(
    spark, tmp_path
):
    # The second workbook's sheet XML is intentionally malformed.
    contents = {
        "long.xlsx": build_large_workbook(50_000),
        "broken.xlsx": build_large_workbook(50_000, "<row><c>"),
    }
    folder = write_files(tmp_path / "in", contents)
    assert (
        len(list(workbooks.read_sheet_batches(io.BytesIO(contents["long.xlsx"])))) > 2
    )
    df = read_snapshots_xlsx(spark, folder, f"{tmp_path}/rejected")
    expected = [
        ("long.xlsx", ("even", "ödd")[n % 2], n, None, None, None)
        for n in range(50_000)
    ]
    assert_same_rows(collect_tuples(df), expected)
    assert read_stored_rows(tmp_path / "rejected") == [
        ("broken.xlsx", "unreadable", None)
    ]


def test_files_without_declared_encoding_use_configured_fallback(spark, tmp_path):
    text = exports.to_csv_bytes(
        [exports.SNAPSHOT_HEADER, ["s", 1, "黃金", 1, 1]]
    ).decode()
    folder = write_files(
        tmp_path, {"a.csv": text.encode("big5"), "b.csv": text.encode("utf-16")}
    )
    df = read_snapshots_csv(spark, folder, reading=FileReading(encoding="Big5"))
    assert collect_tuples(df.select("account_group")) == [("黃金",)] * 2
    pytest.raises(
        ValueError, read_snapshots_csv, spark, folder, reading=FileReading(encoding="x")
    )
    pytest.raises(ValueError, FileReading, block_bytes=7)
