"""Tests for reading snapshot email attachments and for the jobs that consume them."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from deskwatch.plans.followup import leaderboard_scalping_followup
from deskwatch.plans.followup_sql import FOLLOWUP_SQL
from deskwatch.plans.leaderboards import (
    daily_leaderboard_report,
    snapshot_delivery_audit,
)
from deskwatch.plans.leaderboards_sql import DELIVERY_AUDIT_SQL, MORNING_BOARDS_SQL
from deskwatch.settings import SNAPSHOT_SENDER, SNAPSHOT_SUBJECT
from deskwatch.sources.files import find_files_by_name
from deskwatch.sources.snapshots import (
    read_snapshots_csv,
    read_snapshots_xlsx,
    snapshot_column_places,
)
from deskwatch.sources.snapshots_sql import COLUMN_POSITIONS_SQL
from tests.support import exports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    run_sql,
    read_stored_rows,
    collect_tuples,
)
from tests.support.plain_readers import read_snapshot, build_workbook_views
from tests.support.tables import load_files, make_trade, write_files, write_tables


@pytest.mark.parametrize(
    ("reader", "suffix"), [(read_snapshots_csv, ".csv"), (read_snapshots_xlsx, ".xlsx")]
)
def test_readers_match_reference_parsers(
    spark, sample_dir, awkward_dir, tmp_path, reader, suffix
):
    files = load_files(sample_dir, "attachment_files") | load_files(
        awkward_dir, "attachment_files"
    )
    parsed = {
        name: read_snapshot(name, files[name])
        for name in files
        if name.endswith(suffix)
    }
    df = reader(spark, write_files(tmp_path / "in", files), f"{tmp_path}/rejected")
    assert_same_rows(
        collect_tuples(df),
        [row for _, file_rows in parsed.values() for row in file_rows],
    )

    rejected = {name: status for name, (status, _) in parsed.items() if status != "ok"}
    assert set(rejected.values()) == {"unreadable", "missing_columns"}
    assert {
        name: status for name, status, _ in read_stored_rows(tmp_path / "rejected")
    } == rejected


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_column_positions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    positions = snapshot_column_places(spark, f"{data_dir}/attachment_files.parquet")
    assert assert_matches_sql(positions, COLUMN_POSITIONS_SQL, data_dir) > 0


def test_workbook_cell_types(spark, tmp_path):
    header_cells = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>'
        for name in exports.SNAPSHOT_HEADER
    )
    data_cells = """
        <c r="A2" t="s"><v>0</v></c><c r="B2"><v>1.2E1</v></c>
        <c r="C2" t="str"><f>UPPER("g")</f><v>G</v></c><c r="D2" t="b"><v>1</v></c>
        <c r="E2"><v>-0.28499999999999998</v></c><c r="AA2"><v>9</v></c>"""
    rich_text = (
        "<si><r><rPr><b/></rPr><t>mt4</t></r><r><t>_1</t></r><rPh><t>x</t></rPh></si>"
    )
    files = {
        "kinds.xlsx": exports.zip_workbook(
            f"<row>{header_cells}</row><row>{data_cells}</row>", rich_text
        ),
        "no_rows.xlsx": exports.zip_workbook(""),
        # Synthetic worksheets, deliberately malformed for this test.
        "bad_xml.xlsx": exports.zip_workbook(f"<row>{header_cells}</row><row><c>"),
        "bad_string.xlsx": exports.zip_workbook(
            f"<row>{header_cells}</row><row>{data_cells}</row>"
        ),
    }
    df = read_snapshots_xlsx(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/rejected"
    )
    assert collect_tuples(df) == [
        ("kinds.xlsx", "mt4_1", 12, "G", None, Decimal("-0.28"))
    ]
    assert sorted(read_stored_rows(tmp_path / "rejected")) == [
        ("bad_string.xlsx", "unreadable", None),
        ("bad_xml.xlsx", "unreadable", None),
        ("no_rows.xlsx", "missing_columns", ",".join(exports.SNAPSHOT_HEADER)),
    ]


def test_reads_only_requested_files_and_blocks_path_traversal(spark, tmp_path):
    write_files(tmp_path, {"outside": b"x"})
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(["a b", "_c", "d", "e:f"], b"x")
    )
    requested_names = [
        "a b",
        "_c",
        "_c",
        "e:f",
        None,
        "absent",
        "../outside",
        "..",
        "n" * 300,
    ]
    requested_names += ["./..%2Foutside", "a\0b"]
    names_df = spark.createDataFrame(
        [(name,) for name in requested_names], "name string"
    )
    files = find_files_by_name(names_df, input_dir)
    actual = collect_tuples(files.contents(files.entries))
    assert sorted(actual) == [(name, 0, b"x") for name in ("_c", "a b", "e:f")]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_delivery_audit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = build_workbook_views(load_files(data_dir, "attachment_files"))
    audit = snapshot_delivery_audit(spark, data_dir)
    assert_matches_sql(audit, DELIVERY_AUDIT_SQL, data_dir, **views)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_daily_leaderboard_from_archive(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = build_workbook_views(load_files(data_dir, "attachment_files"))
    report = daily_leaderboard_report(spark, data_dir)
    assert_matches_sql(report, MORNING_BOARDS_SQL, data_dir, **views)


def test_daily_leaderboard_from_directory_overwrites_only_its_partition(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "attachment_files")
    input_dir = write_files(tmp_path / "in", files)
    views = build_workbook_views(files)
    table_path = tmp_path / "daily_leaderboards"
    daily_leaderboard_report(spark, awkward_dir, str(tmp_path), date(2025, 9, 23))
    other_partition_files = list_data_files(table_path)

    for _ in range(2):
        report = daily_leaderboard_report(
            spark, awkward_dir, str(tmp_path), attachment_dir=input_dir
        )
    assert assert_matches_sql(report, MORNING_BOARDS_SQL, awkward_dir, **views) == 60
    assert other_partition_files < list_data_files(table_path)

    valid_deliveries = run_sql(
        f"FROM ({DELIVERY_AUDIT_SQL}) WHERE received_date = '2025-09-22' AND status = 'ok'",
        awkward_dir,
        **views,
    )
    missing = {
        row[0]
        for row in read_stored_rows(
            tmp_path / "missing_snapshots/report_date=2025-09-22"
        )
    }
    assert missing and missing == {f"desk{n}" for n in range(12)} - {
        r[0] for r in collect_tuples(valid_deliveries)
    }


def test_daily_leaderboard_from_csv_snapshots(spark, sample_dir):
    views = build_workbook_views(load_files(sample_dir, "attachment_files"), ".csv")
    report = daily_leaderboard_report(spark, sample_dir, attachment_type=".csv")
    csv_sql = MORNING_BOARDS_SQL.replace("%.xlsx", "%.csv")
    assert assert_matches_sql(report, csv_sql, sample_dir, **views) == 60


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_followup_report_and_output_tables(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    files = load_files(data_dir, "attachment_files")
    input_dir = write_files(tmp_path / "in", files)
    views = build_workbook_views(files, ".csv")
    followup = leaderboard_scalping_followup(
        spark, data_dir, str(tmp_path), attachment_dir=input_dir
    )
    assert (
        assert_matches_sql(followup, FOLLOWUP_SQL, data_dir, **views)
        or tables == "empty_dir"
    )

    statement_counts = set(
        collect_tuples(
            followup.select("statement_id", "flagged_symbols", "big_wins").dropna()
        )
    )
    verdicts = spark.read.parquet(f"{tmp_path}/followup_verdicts")
    assert verdicts.filter("is_scalping").count() == sum(
        row[1] for row in statement_counts
    )
    assert len(read_stored_rows(tmp_path / "followup_big_wins")) == sum(
        row[2] for row in statement_counts
    )
    assert len(read_stored_rows(tmp_path / "followup_profit_share")) == verdicts.count()
    assert (
        read_stored_rows(tmp_path / "followup_missing_snapshots")
        or tables == "empty_dir"
    )


def test_followup_uses_latest_statement_per_login(spark, tmp_path):
    """Login 1 has stopped scalping, login 2 has started, and login 3 has no statement."""

    def make_statement_row(login: int, day: int, close_time: str) -> dict:
        metadata = {
            "statement_id": f"{login}-{day}",
            "row_idx": 0,
            "platform": "mt4",
            "cells": [],
        }
        times = {
            "open_time": "2025.09.01 10:00",
            "close_time": f"2025.09.01 {close_time}",
        }
        fields = {"ticket": "1", "symbol": "AAA", "type": "buy", "profit": "900"}
        return (
            metadata
            | times
            | fields
            | {"login": login, "issued_at": datetime(2025, 9, day)}
        )

    snapshot = [exports.SNAPSHOT_HEADER, ["a", 1, "G", 9, 5], ["a", 3, "G", 2, 7]]
    snapshot += [["mt4_3", 4, "G", 99, 99]]
    message = {
        "message_id": 1,
        "mailbox": "desk",
        "subject": SNAPSHOT_SUBJECT,
        "sender": SNAPSHOT_SENDER,
        "received_time": datetime(2025, 9, 22, 7),
        "attachments": [{"file_name": "clients.csv", "file_path": "1.csv"}],
    }
    statement_specs = [
        (1, 2, "10:00:30"),
        (1, 9, "11:00"),
        (2, 2, "11:00"),
        (2, 9, "10:00:30"),
    ]
    data_dir = write_tables(
        tmp_path,
        mail_messages=[message],
        attachment_files=[
            {"file_path": "1.csv", "content": exports.to_csv_bytes(snapshot)}
        ],
        trade_ledger=[
            make_trade(1, "2025-09-22 09:00:00", login=2),
            make_trade(2, "2025-09-22 09:00:01"),
        ],
        statement_rows=[make_statement_row(*spec) for spec in statement_specs],
    )
    columns = ("board", "board_rank", "login", "statement_id", "big_wins", "status")
    assert sorted(
        collect_tuples(leaderboard_scalping_followup(spark, data_dir).select(*columns))
    ) == [
        ("fast_lots", 1, 2, "2-9", 1, "scalping"),
        ("fast_profit", 1, 2, "2-9", 1, "scalping"),
        ("snapshot_lots", 1, 1, "1-9", 0, "clear"),
        ("snapshot_lots", 2, 3, None, None, "no_statement"),
        ("snapshot_profit", 1, 3, None, None, "no_statement"),
        ("snapshot_profit", 2, 1, "1-9", 0, "clear"),
    ]
