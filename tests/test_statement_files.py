"""Tests for reading statement exports from a directory and building scalping reports from them."""

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from deskwatch.operators.scalping import ReasonLabels
from deskwatch.plans.statement_archive_sql import BIG_WINS_SQL, PROFIT_SHARES_SQL
from deskwatch.plans.statement_folders import (
    legacy_statement_import,
    scalping_report_mt4,
    scalping_report_mt5,
    statement_folder_screening,
)
from deskwatch.plans.statement_folders_sql import (
    FILE_STATUS_SQL,
    MT4_REPORT_SQL,
    MT5_REPORT_SQL,
)
from deskwatch.schemas import STATEMENT_FIELDS
from deskwatch.session import session_settings
from deskwatch.settings import FileReading, ScalpingRules
from deskwatch.sources import folders, statements
from tests.support import exports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_stored_rows,
    collect_tuples,
)
from tests.support.plain_readers import read_statement, build_statement_views
from tests.support.tables import load_files, write_files


@pytest.fixture(scope="module")
def files(sample_dir, awkward_dir) -> dict[str, bytes]:
    return load_files(sample_dir, "statement_files") | load_files(
        awkward_dir, "statement_files"
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, files) -> str:
    return write_files(tmp_path_factory.mktemp("statements"), files)


def make_scalp_trade(ticket: int, profit: str) -> dict:
    times = {"open_time": "2025.09.01 10:00:00", "close_time": "2025.09.01 10:00:30"}
    return {
        "ticket": str(ticket),
        "symbol": "AAA",
        "type": "buy",
        "profit": profit,
    } | times


@pytest.mark.parametrize(
    ("reader", "suffixes"),
    [
        (statements.read_mt4_statements, (".htm",)),
        (statements.read_mt5_statements, (".html",)),
        (statements.read_csv_statements, (".csv",)),
        (statements.read_statements, (".htm", ".html", ".csv")),
    ],
)
def test_readers_match_reference_parsers(
    spark, files, folder, tmp_path, reader, suffixes
):
    parsed = [
        read_statement(name, files[name]) for name in files if name.endswith(suffixes)
    ]
    df = reader(spark, folder, f"{tmp_path}/rejected")
    expected = [
        row | {"cell_count": len(row["cells"])}
        for _, file_rows in parsed
        for row in file_rows
    ]
    assert_same_rows(
        collect_tuples(df), [tuple(map(row.get, df.columns)) for row in expected]
    )
    rejected = [
        (name, status, missing)
        for (name, _, status, missing), _ in parsed
        if status != "ok"
    ]
    assert_same_rows(read_stored_rows(tmp_path / "rejected"), rejected)


def test_archive_and_directory_inputs_return_same_rows(spark, awkward_dir, tmp_path):
    input_dir = write_files(tmp_path, load_files(awkward_dir, "statement_files"))
    archive_df = statements.read_statements(
        spark, f"{awkward_dir}/statement_files.parquet"
    )
    assert_same_rows(
        collect_tuples(archive_df),
        collect_tuples(statements.read_statements(spark, input_dir)),
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    trades = [make_scalp_trade(ticket, str(ticket)) for ticket in range(20_000)]
    contents = {
        "large.htm": exports.mt4_html(trades),
        "small.htm": exports.mt4_html(trades[:3]),
    }
    df = statements.read_mt4_statements(spark, write_files(tmp_path, contents))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = collect_tuples(
            df.select("statement_id", "row_idx", "ticket", F.spark_partition_id())
        )
    assert len(rows) == 20_003 and all(str(idx) == ticket for _, idx, ticket, _ in rows)
    assert (
        len({partition_id for name, _, _, partition_id in rows if name == "large.htm"})
        > 1
    )


def test_corrupt_files_do_not_fail_the_job(spark, tmp_path):
    valid_html = exports.mt4_html([make_scalp_trade(1, "5")])
    # Synthetic exports, deliberately corrupted for this test.
    contents = {
        "good.htm": valid_html,
        "bad_utf8.htm": valid_html.replace(b"Account", b"\xff\xc3("),
        "odd_utf16.htm": valid_html.decode().encode("utf-16") + b"\x00\xd8\x41",
        "cut_off.htm": valid_html[:-30],
        "noise.csv": bytes(range(256)) * 20,
        "huge_span.htm": exports.mt4_html(
            ['<tr><td colspan="99999999999">x</td></tr>']
        ),
    }
    result = statement_folder_screening(spark, write_files(tmp_path, contents))
    assert {row.file_name: (row.status, row.trades) for row in result.collect()} == {
        "good.htm": ("ok", 1),
        "bad_utf8.htm": ("ok", 1),
        "odd_utf16.htm": ("ok", 1),
        "cut_off.htm": ("no_header", None),
        "noise.csv": ("missing_columns", None),
        "huge_span.htm": ("ok", 0),
    }


def test_paginated_listing_includes_all_file_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_NAMES_PER_PAGE", 3)
    names = [
        "_a.htm",
        ".b.htm",
        "c 10:30.htm",
        "d[1]{2}*%20+.htm",
        "期迹.htm",
        "e.gz.htm",
    ]
    contents = dict.fromkeys(names, exports.mt4_html([make_scalp_trade(1, "5")])) | {
        "empty.htm": b""
    }
    result = statement_folder_screening(
        spark, write_files(tmp_path / "in 100%", contents)
    )
    expected = dict.fromkeys(names, ("ok", 1)) | {"empty.htm": ("no_header", None)}
    assert {
        row.file_name: (row.status, row.trades) for row in result.collect()
    } == expected


def test_colspan_cell_fills_all_spanned_columns(spark, tmp_path):
    contents = {
        "wide.htm": exports.mt4_html(["<tr><td colspan=1500>x</td><td>y</td></tr>"])
    }
    (row,) = statements.read_mt4_statements(
        spark, write_files(tmp_path, contents)
    ).collect()
    assert (row.profit, row.cell_count) == ("x", 1501)


def test_large_colspan_in_any_position_does_not_drop_trades(spark, tmp_path):
    wide_row = "<tr><td colspan=2000000>x</td></tr>"
    valid_html = exports.mt4_html([make_scalp_trade(1, "900")])
    shifted_html = valid_html.replace(b"<tr>", b"<tr><td colspan=3000000000></td>")
    contents = {
        "among_trades.htm": exports.mt4_html(
            [*[wide_row] * 500, make_scalp_trade(1, "900")]
        ),
        "second_table.htm": valid_html + f"<table>{wide_row}</table>".encode(),
        "comment.htm": f"<!-- {wide_row} -->".encode() + valid_html,
        "every_row.htm": shifted_html,
    }
    input_dir = write_files(tmp_path, contents)
    expected = [(name, "mt4", "ok", None, 1, 1, 1) for name in contents]
    assert_same_rows(
        collect_tuples(statement_folder_screening(spark, input_dir)), expected
    )
    df = statements.read_statement_rows(spark, input_dir, ["trades.htm"]).filter(
        "row_idx = 0"
    )
    cell_spans = df.select("cells", "first_places", "spans", "width")
    assert collect_tuples(cell_spans) == [(["x"], [0], [2_000_000], 2_000_000)]


def test_screening_in_blocks_matches_reference_and_preserves_quarantined_bytes(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "statement_files")
    input_dir = write_files(tmp_path / "in", files)
    views = build_statement_views(files)
    statuses = statement_folder_screening(
        spark, input_dir, str(tmp_path), reading=FileReading(300)
    )
    assert_matches_sql(statuses, FILE_STATUS_SQL, awkward_dir, **views)
    for table, sql in (("mt4_report", MT4_REPORT_SQL), ("mt5_report", MT5_REPORT_SQL)):
        expected = run_sql(sql, awkward_dir, **views)
        assert_same_rows(
            [row[:-1] for row in read_stored_rows(tmp_path / table)],
            collect_tuples(expected),
        )
    quarantined = {
        name: content or b""
        for name, *_, content in read_stored_rows(tmp_path / "quarantine.parquet")
    }
    for name, _, content in sorted(
        read_stored_rows(tmp_path / "quarantine_blocks.parquet")
    ):
        quarantined[name] += content
    assert quarantined == {
        row[0]: files[row[0]] for row in collect_tuples(statuses) if row[2] != "ok"
    }


def test_legacy_import_keeps_file_names_and_symbols_distinct_across_encodings(
    spark, tmp_path
):
    symbols = ["黃金", "白銀", "Öl€", None]
    trades = [make_scalp_trade(1, "900") | {"symbol": symbol} for symbol in symbols]
    html_by_suffix = {
        ".htm": exports.mt4_html(trades).decode(),
        ".html": exports.mt5_html(trades).decode(),
    }
    prefixes = {"gbk": "%A1%EC", "big5": "%A1%B1", "windows-1252": "%A7"}
    contents = {"\udcff.htm": b"<p>No table</p>", "é.txt": b""}
    for encoding, (suffix, html) in product(prefixes, html_by_suffix.items()):
        name = f"§5%{suffix}".encode(encoding)
        html_with_charset = f'<meta charset="{encoding}">{html}'
        contents[os.fsdecode(name)] = html_with_charset.encode(
            encoding, "xmlcharrefreplace"
        )
    input_dir = write_files(tmp_path / "in", contents)

    expected = [
        (f"{prefixes[encoding]}5%25{suffix}", encoding, symbol, 1, 900, True)
        for encoding, suffix, symbol in product(prefixes, html_by_suffix, symbols)
    ]
    for read_options in (FileReading(), FileReading(200)):
        verdicts = legacy_statement_import(
            spark, input_dir, str(tmp_path), reading=read_options
        )
        assert_same_rows(collect_tuples(verdicts), expected)
    assert len(read_stored_rows(tmp_path / "legacy_trades")) == len(expected)
    rejected = [("%FF.htm", "no_header", None), ("%C3%A9.txt", "unknown_suffix", None)]
    assert_same_rows(read_stored_rows(tmp_path / "legacy_rejected_files"), rejected)


def test_mt4_report_and_output_tables(spark, files, folder, empty_dir, tmp_path):
    mt4_files = {
        name: content for name, content in files.items() if name.endswith(".htm")
    }
    views = build_statement_views(mt4_files)
    report = scalping_report_mt4(spark, folder, str(tmp_path))
    assert assert_matches_sql(report, MT4_REPORT_SQL, empty_dir, **views) > 0

    expected_big_wins = run_sql(
        f"SELECT * EXCLUDE (login) FROM ({BIG_WINS_SQL})", empty_dir, **views
    )
    assert_same_rows(
        read_stored_rows(tmp_path / "mt4_big_wins"), collect_tuples(expected_big_wins)
    )
    expected_shares = run_sql(PROFIT_SHARES_SQL, empty_dir, **views)
    assert_same_rows(
        read_stored_rows(tmp_path / "mt4_profit_share"), collect_tuples(expected_shares)
    )
    assert ("no bytes.htm", "no_header", None) in read_stored_rows(
        tmp_path / "mt4_rejected_files"
    )

    stored_ranks = [
        (row[0], row[-1]) for row in read_stored_rows(tmp_path / "mt4_report")
    ]
    for (previous_id, previous_rank), (statement_id, rank) in zip(
        stored_ranks, stored_ranks[1:]
    ):
        assert rank == (previous_rank + 1 if statement_id == previous_id else 1)


def test_mt5_report(spark, files, folder, empty_dir):
    report = scalping_report_mt5(spark, folder)
    assert (
        assert_matches_sql(
            report, MT5_REPORT_SQL, empty_dir, **build_statement_views(files)
        )
        > 0
    )


def test_screening_reports_status_for_every_file(
    spark, files, folder, empty_dir, tmp_path
):
    views = build_statement_views(files)
    statuses = statement_folder_screening(spark, folder, str(tmp_path))
    assert assert_matches_sql(statuses, FILE_STATUS_SQL, empty_dir, **views) == len(
        files
    )
    rejected = [
        (row[0], *row[2:4], files[row[0]])
        for row in collect_tuples(statuses)
        if row[2] != "ok"
    ]
    assert_same_rows(read_stored_rows(tmp_path / "quarantine.parquet"), rejected)
    for table, sql in (("mt4_report", MT4_REPORT_SQL), ("mt5_report", MT5_REPORT_SQL)):
        expected = run_sql(sql, empty_dir, **views)
        assert_same_rows(
            [row[:-1] for row in read_stored_rows(tmp_path / table)],
            collect_tuples(expected),
        )


def test_rerun_with_different_rules_overwrites_output(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.htm": exports.mt4_html([make_scalp_trade(1, "300")])}
    )
    output_dir = tmp_path / "out"
    scalping_report_mt4(spark, input_dir, str(output_dir))
    assert len(read_stored_rows(output_dir / "mt4_big_wins")) == 1

    labels = ReasonLabels(share_rule="Anteil", big_win_rule="Gewinn")
    report = scalping_report_mt4(
        spark, input_dir, str(output_dir), ScalpingRules(big_win=500), labels
    )
    assert [row.reason for row in report.collect()] == ["Anteil"]
    assert read_stored_rows(output_dir / "mt4_big_wins") == []


def test_empty_directory_returns_empty_results(spark, tmp_path):
    assert statement_folder_screening(spark, str(tmp_path)).count() == 0
    assert statements.read_csv_statements(spark, str(tmp_path)).columns[2:] == [
        *STATEMENT_FIELDS
    ]
