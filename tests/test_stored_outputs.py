"""Tests for persisted job outputs: partial reruns, resuming interrupted runs, and exports."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskwatch.plans import (
    groups,
    leaderboards,
    robots,
    statement_archive,
)
from deskwatch.plans.leaderboards_sql import FAST_BOARDS_SQL
from deskwatch.plans.robots_sql import (
    COHORT_CASH_FLOWS_SQL,
    DAILY_RUNS_SQL,
    DAY_TOTALS_SQL,
    LOGIN_ACTIVITY_SQL,
    RESTATEMENT_SQL,
    ROBOT_LEADERBOARDS_SQL,
    TRADES_BY_COMMENT_SQL,
)
from deskwatch.plans.statement_archive_sql import TRADE_HISTORY_SQL
from deskwatch.plans.trading_days import DayRange
from deskwatch.sinks.reports import write_csv_report
from deskwatch.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    run_sql,
    read_stored_rows,
    collect_tuples,
)
from tests.support.tables import create_df, make_trade, write_tables


def read_csv(export_dir: Path) -> list[list[str]]:
    (csv_path,) = export_dir.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def get_rewritten_partitions(files_before: set[str], table_path: Path) -> set[str]:
    """Return the table partitions whose data files have changed."""
    return {name.split("/")[0] for name in files_before ^ list_data_files(table_path)}


def test_csv_export_preserves_whitespace_and_special_characters(spark, tmp_path):
    values = [" padded ", 'say "hi", twice', "two\nlines", "back\\slash", "南部"]
    write_csv_report(
        create_df(spark, "text string", zip(values)).coalesce(1), str(tmp_path / "x")
    )
    assert read_csv(tmp_path / "x") == [["text"], *([value] for value in values)]


def test_robot_report_writes_leaderboards_and_detail_tables(
    spark, awkward_dir, tmp_path
):
    empty_totals = robots.ea_activity_report(
        spark, awkward_dir, str(tmp_path), pattern="no such robot"
    )
    assert (
        collect_tuples(empty_totals) == [(0, 0, 0, 0)]
        and len(read_csv(tmp_path / "top_lots")) == 1
    )

    totals = robots.ea_activity_report(spark, awkward_dir, str(tmp_path)).first()
    expected_boards = run_sql(
        f"FROM ({ROBOT_LEADERBOARDS_SQL}) ORDER BY board_rank", awkward_dir
    )
    for board in ("lots", "profit"):
        rows = [row[2:] for row in collect_tuples(expected_boards) if row[0] == board]
        csv_rows = [
            ["" if value is None else str(value) for value in row] for row in rows
        ]
        assert read_csv(tmp_path / f"top_{board}") == [
            expected_boards.column_names[2:],
            *csv_rows,
        ]
    expected_cash_flows = run_sql(COHORT_CASH_FLOWS_SQL, awkward_dir)
    assert_same_rows(
        read_stored_rows(tmp_path / "robot_cash_flows"),
        collect_tuples(expected_cash_flows),
    )
    assert (
        sum(row[-2] or 0 for row in read_stored_rows(tmp_path / "robot_trades"))
        == totals.total_profit
    )


def test_login_report_for_single_login(spark, awkward_dir, tmp_path):
    summary = robots.ea_login_activity_report(
        spark, awkward_dir, str(tmp_path), login=1
    )
    assert_matches_sql(
        summary, f"FROM ({LOGIN_ACTIVITY_SQL}) WHERE login = 1", awkward_dir
    )
    assert (
        len(read_stored_rows(tmp_path / "login_trades")) == summary.first().trade_count
    )
    assert {row[2] for row in read_stored_rows(tmp_path / "login_cash_flows")} == {1}
    assert read_csv(tmp_path / "login_summary")[0] == summary.columns


def test_group_report_is_sorted_and_overwritten_on_rerun(spark, awkward_dir, tmp_path):
    groups.group_pnl_report(spark, awkward_dir, str(tmp_path))
    logins = [row[0] for row in read_stored_rows(tmp_path / "group_pnl")]
    assert len(logins) > 5 and logins == sorted(logins)
    assert (
        groups.group_pnl_report(
            spark, awkward_dir, str(tmp_path), "no such group"
        ).count()
        == 0
    )


def test_daily_runs_resume_and_rerun(spark, awkward_dir, tmp_path):
    def run_job(**options):
        return robots.ea_scheduled_daily_runs(
            spark, awkward_dir, str(tmp_path), **options
        )

    table_path = tmp_path / "robot_daily_runs"
    date_range_sql = f"FROM ({DAILY_RUNS_SQL}) WHERE trading_day BETWEEN '2025-09-19' AND '2025-09-22'"
    initial_result = run_job(days=DayRange(date(2025, 9, 19), date(2025, 9, 22)))
    assert assert_matches_sql(initial_result, date_range_sql, awkward_dir) >= 3
    initial_files = list_data_files(table_path)
    assert_matches_sql(run_job(resume=True), DAILY_RUNS_SQL, awkward_dir)
    assert {name[:22] for name in initial_files - list_data_files(table_path)} == {
        "trading_day=2025-09-22"
    }

    files_after_resume = list_data_files(table_path)
    one_day = DayRange(date(2025, 9, 21), date(2025, 9, 21))
    assert_matches_sql(run_job(days=one_day), DAILY_RUNS_SQL, awkward_dir)
    assert get_rewritten_partitions(files_after_resume, table_path) == {
        "trading_day=2025-09-21"
    }


def test_rerun_clears_partition_with_no_remaining_rows(
    spark, awkward_dir, empty_dir, tmp_path
):
    leaderboards.fast_daily_leaderboards(spark, awkward_dir, str(tmp_path))
    one_day = DayRange(date(2025, 9, 21), date(2025, 9, 21))
    result = leaderboards.fast_daily_leaderboards(
        spark, empty_dir, str(tmp_path), one_day
    )
    other_days_sql = f"FROM ({FAST_BOARDS_SQL}) WHERE trading_day <> '2025-09-21'"
    assert assert_matches_sql(result, other_days_sql, awkward_dir) > 0


def test_restatement_is_idempotent(spark, awkward_dir, tmp_path):
    table_path = tmp_path / "robot_day_totals"
    robots.late_trade_restatement(spark, awkward_dir, str(tmp_path))
    restated_files = list_data_files(table_path)
    rerun_result = robots.late_trade_restatement(spark, awkward_dir, str(tmp_path))
    assert list_data_files(table_path) == restated_files
    assert_matches_sql(rerun_result, RESTATEMENT_SQL, awkward_dir)
    totals = spark.read.parquet(str(table_path))
    reordered_totals = totals.select("trading_day", *totals.columns[:-1])
    assert_matches_sql(reordered_totals, DAY_TOTALS_SQL, awkward_dir)


def test_restatement_rewrites_only_partitions_with_late_rows(spark, tmp_path):
    on_time_trades = [
        make_trade(1, "2025-09-01 12:00:00"),
        make_trade(2, "2025-09-02 12:00:00"),
    ]
    late_trade = make_trade(
        3, "2025-09-01 13:00:00", recorded_at=datetime(2025, 9, 2, 10)
    )
    table_path = tmp_path / "robot_day_totals"
    before_dir = write_tables(tmp_path / "before", trade_ledger=on_time_trades)
    assert robots.late_trade_restatement(spark, before_dir, str(tmp_path)).count() == 0
    files_before = list_data_files(table_path)

    after_dir = write_tables(
        tmp_path / "after", trade_ledger=[*on_time_trades, late_trade]
    )
    changes = robots.late_trade_restatement(spark, after_dir, str(tmp_path))
    assert collect_tuples(changes) == [(date(2025, 9, 1), 1, 1, 1, 1, 2, 2, 2)]
    assert get_rewritten_partitions(files_before, table_path) == {
        "trading_day=2025-09-01"
    }


def test_big_win_trades_are_overwritten_per_platform_partition(
    spark, awkward_dir, empty_dir, tmp_path
):
    table_path = tmp_path / "big_win_trades"
    statement_archive.big_win_trades(spark, awkward_dir, str(tmp_path))
    files_before = list_data_files(table_path)
    remaining_trades = statement_archive.big_win_trades(
        spark, empty_dir, str(tmp_path), platform="mt5"
    )
    assert get_rewritten_partitions(files_before, table_path) == {"platform=mt5"}
    assert {row.platform for row in remaining_trades.collect()} == {"mt4"}


def test_merge_handles_out_of_order_and_replayed_statements(
    spark, awkward_dir, tmp_path
):
    statement_rows = read_table(spark, awkward_dir, "statement_rows")
    statement_archive.merge_statements(
        statement_rows.filter("issued_at::date > '2025-09-25'"), str(tmp_path)
    )
    history = statement_archive.merge_statements(statement_rows, str(tmp_path))
    assert_matches_sql(history, TRADE_HISTORY_SQL, awkward_dir)
