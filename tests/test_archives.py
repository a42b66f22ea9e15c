"""Tests for parallel reads of large archived files, stored as a single value or in blocks."""

import io
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskwatch.plans.screening import parse_statement_files
from deskwatch.plans.statement_folders import statement_folder_screening
from deskwatch.plans.statement_folders_sql import FILE_STATUS_SQL
from deskwatch.scratch import scratch_dir
from deskwatch.settings import FileReading, ScalpingRules
from deskwatch.sources.files import find_files, find_files_by_name, read_range
from deskwatch.sources.snapshots import (
    parse_snapshots,
    extract_snapshot_rows,
    summarize_snapshot_statuses,
)
from deskwatch.sources.statements import read_statements
from deskwatch.streaming.final_tables_sql import STATEMENT_FINDINGS_SQL
from deskwatch.streaming.statement_intake import statement_intake_stream
from tests.support import exports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_stored_rows,
    collect_tuples,
)
from tests.support.plain_readers import (
    read_snapshot,
    read_statement,
    build_statement_views,
)
from tests.support.plans import get_shuffled_columns
from tests.support.tables import create_df, load_files


def whole(files: dict[str, bytes]) -> list[dict]:
    return [{"file_name": name, "content": content} for name, content in files.items()]


def in_blocks(files: dict[str, bytes], size: int = 333) -> list[dict]:
    return [
        {"file_name": name, "start": start, "content": content[start : start + size]}
        for name, content in files.items()
        for start in range(0, len(content) or 1, size)
    ]


def write_archive(output_dir: Path, rows: list[dict]) -> str:
    path = f"{output_dir}/archive.parquet"
    pq.write_table(pa.Table.from_pylist(Random(1).sample(rows, len(rows))), path)
    return path


@pytest.mark.parametrize("kept", [whole, in_blocks])
def test_parallel_read_of_archived_statements_matches_reference(spark, tmp_path, kept):
    files = exports.build_edge_case_statements()
    files["../outside/a.htm"] = files["wide.htm"]
    archive_path = write_archive(tmp_path, kept(files))
    rejected_dir = tmp_path / "rejected"
    rows_df = read_statements(spark, archive_path, str(rejected_dir), FileReading(1000))
    expected = [row for name in files for row in read_statement(name, files[name])[1]]
    assert_same_rows(
        collect_tuples(rows_df),
        [tuple(map(row.get, rows_df.columns)) for row in expected],
    )
    assert read_stored_rows(rejected_dir) == [("cut off.htm", "no_header", None)]
    part_files_df = (
        rows_df.filter("statement_id = 'wide.htm'")
        .select(F.input_file_name())
        .distinct()
    )
    assert part_files_df.count() > 1


@pytest.mark.parametrize(("kept", "suffix"), [(whole, ".csv"), (in_blocks, ".xlsx")])
def test_extracts_only_requested_snapshots(spark, tmp_path, kept, suffix):
    grid = [
        exports.SNAPSHOT_HEADER,
        *(["s\n1", n, f'g,"{n % 7}', 0.5, -n] for n in range(300)),
    ]
    content = (
        exports.to_csv_bytes(grid) if suffix == ".csv" else exports.build_workbook(grid)
    )
    names = [f"{stem}{suffix}" for stem in "abc"]
    archive_path = write_archive(
        tmp_path, kept(dict(zip(names, [content, content, b""])))
    )
    requested_df = create_df(spark, "name string", [(names[0],), (names[2],)])
    files = find_files_by_name(requested_df, archive_path, FileReading(2000))
    assert collect_tuples(files.large.entries) == [(names[0], len(content))]
    assert files.large.folder.open(names[1]) is None
    parsed = parse_snapshots(files, suffix)
    assert_same_rows(
        collect_tuples(extract_snapshot_rows(parsed)),
        read_snapshot(names[0], content)[1],
    )
    expected_statuses = [(names[0], "ok", None, 300), (names[2], "unreadable", None, 0)]
    assert_same_rows(
        collect_tuples(summarize_snapshot_statuses(parsed)), expected_statuses
    )


def test_large_rejected_files_can_be_reprocessed_from_quarantine(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "statement_files")
    # Deliberately truncate the file for this test.
    files["cut off.htm"] = exports.build_edge_case_statements()["wide.htm"][:5000]
    archive_path = write_archive(tmp_path, whole(files))
    read_options = FileReading(2000)
    statuses_df = statement_folder_screening(
        spark, archive_path, f"{tmp_path}/out", reading=read_options
    )
    assert_matches_sql(
        statuses_df, FILE_STATUS_SQL, awkward_dir, **build_statement_views(files)
    )

    quarantined_files = find_files(spark, f"{tmp_path}/out/quarantine_blocks.parquet")
    assert quarantined_files.folder.open("cut off.htm").read() == files["cut off.htm"]
    parsed_df = parse_statement_files(quarantined_files, ScalpingRules())
    assert get_shuffled_columns(parsed_df).isdisjoint(
        {"content", "archived", "records"}
    )
    assert ("cut off.htm", "no_header") in collect_tuples(
        parsed_df.select("file_name", "status")
    )


def test_stream_cleans_up_temp_copies_of_large_archived_files(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "statement_files")
    archive_dir = tmp_path / "parts.parquet"
    archive_dir.mkdir()
    write_archive(archive_dir, whole(files))
    scratch_root = Path(urlparse(scratch_dir(spark, "probe")).path).parent
    paths_before = set(scratch_root.iterdir())
    stream = statement_intake_stream(
        spark, str(archive_dir), f"{tmp_path}/out", reading=FileReading(2000)
    )
    views = build_statement_views(files)
    assert (
        assert_matches_sql(
            stream.finish(), STATEMENT_FINDINGS_SQL, awkward_dir, **views
        )
        > 0
    )
    assert set(scratch_root.iterdir()) == paths_before


def test_reads_arbitrary_byte_ranges_across_blocks(spark, tmp_path):
    rng = Random(2)
    contents = {
        f"{length} bytes": rng.randbytes(length) for length in (0, 1, 7, 8, 56, 57, 200)
    }
    null_content_row = {"file_name": "lost", "start": 0, "content": None}
    files = find_files(
        spark, write_archive(tmp_path, [*in_blocks(contents, 7), null_content_row])
    )
    lengths = [(name, len(content)) for name, content in contents.items()]
    assert_same_rows(collect_tuples(files.entries), [*lengths, ("lost", 0)])
    assert files.folder.open("lost") is None
    for name, content in contents.items():
        with files.folder.open(name) as source:
            assert source.seek(0, io.SEEK_END) == len(content)
            for start in rng.choices(range(len(content) + 1), k=30):
                stop = start + rng.randrange(30)
                assert read_range(source, start, stop) == content[start:stop]


@pytest.mark.parametrize(
    "starts", [(4, 8), (0, 8), (0, 4, 4), (0, 0, 8), (0, 3, 8)], ids=str
)
def test_missing_or_overlapping_blocks_raise_error(spark, tmp_path, starts):
    rows = [
        {"file_name": "a.csv", "start": start, "content": b"1234"} for start in starts
    ]
    with pytest.raises(
        PySparkException, match="the blocks of a.csv do not fit together"
    ):
        find_files(spark, write_archive(tmp_path, rows))
