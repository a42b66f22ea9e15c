"""Test that streaming results match batch results across multiple micro-batches and restarts."""

import os
import time
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from deskwatch.sinks import versions
from deskwatch.streaming import final_tables_sql as sql
from deskwatch.streaming.fast_trades import fast_burst_stream, fast_trading_day_stream
from deskwatch.streaming.groups import group_pnl_stream
from deskwatch.streaming.mail_snapshots import (
    mail_snapshot_stream,
    read_rejected_workbooks,
)
from deskwatch.streaming.robots import ea_cash_flow_stream, ea_trading_day_stream
from deskwatch.streaming.runtime import LiveTable, TriggerOptions
from deskwatch.streaming.scalping import big_win_alert_stream, scalping_state_stream
from deskwatch.streaming.statement_intake import statement_intake_stream
from tests.support import exports
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    read_stored_rows,
    collect_tuples,
)
from tests.support.plain_readers import build_statement_views, build_workbook_views
from tests.support.plans import get_scan_metric
from tests.support.tables import (
    create_arrow_table,
    create_df,
    load_rows,
    load_files,
    make_trade,
    write_files,
    write_tables,
)


def split_into_batches(
    rows: list[dict], sort_column: str | None = None
) -> list[list[dict]]:
    """Split shuffled or time-sorted rows into three uneven batches. Ties may span batches."""
    rows = Random(1).sample(rows, len(rows))
    if sort_column is not None:
        rows.sort(key=lambda row: row[sort_column] or datetime.min)
    first_split = len(rows) // 5
    second_split = len(rows) * 3 // 5
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


def write_input_batch(input_dir: Path, table: str, rows: list[dict]) -> None:
    input_dir.mkdir(exist_ok=True)
    staging_path = input_dir / ".arriving"
    pq.write_table(create_arrow_table(table, rows), staging_path)
    staging_path.rename(
        input_dir / f"delivery-{len(list(input_dir.iterdir()))}.parquet"
    )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    (commits_dir,) = output_dir.glob("*_checkpoint/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def replay_batches(
    spark,
    tmp_path,
    job: Callable[..., LiveTable],
    input_batches: dict,
    *static_dirs: str,
):
    """Run the job after each input batch, deleting the second run's commit before the third run."""
    input_dirs = [tmp_path / table for table in input_batches]
    output_dir = tmp_path / "out"
    for batch_index, batches in enumerate(zip(*input_batches.values())):
        for input_dir, table, rows in zip(input_dirs, input_batches, batches):
            write_input_batch(input_dir, table, rows)
        if batch_index == 2:
            delete_last_commit(output_dir)
        result_df = job(
            spark, *map(str, input_dirs), *static_dirs, str(output_dir)
        ).finish()
    return result_df


@pytest.mark.parametrize(
    ("job", "order", "expected"),
    [
        (ea_trading_day_stream, "close_time", sql.PUBLISHED_DAYS_SQL),
        (fast_trading_day_stream, None, sql.FAST_DAY_TOTALS_SQL),
        (scalping_state_stream, "recorded_at", sql.SCALPING_STATE_SQL),
        (fast_burst_stream, "close_time", sql.FAST_BURSTS_SQL),
    ],
    ids=["robot days", "fast days", "scalping state", "bursts"],
)
def test_ledger_streams_match_sql(spark, awkward_dir, tmp_path, job, order, expected):
    input_batches = {
        "trade_ledger": split_into_batches(
            load_rows(awkward_dir, "trade_ledger"), order
        )
    }
    assert (
        assert_matches_sql(
            replay_batches(spark, tmp_path, job, input_batches), expected, awkward_dir
        )
        > 0
    )


def test_big_win_alerts_deduplicate_redelivered_rows(spark, awkward_dir, tmp_path):
    input_batches = {
        "trade_ledger": split_into_batches(
            load_rows(awkward_dir, "trade_ledger"), "recorded_at"
        )
    }
    input_batches["trade_ledger"][2] += input_batches["trade_ledger"][0]
    alerts_df = replay_batches(
        spark, tmp_path, big_win_alert_stream, input_batches, awkward_dir
    )
    assert assert_matches_sql(alerts_df, sql.BIG_WIN_ALERTS_SQL, awkward_dir) > 0


def test_cash_flow_join_matches_sql(spark, awkward_dir, tmp_path):
    input_batches = {
        t: split_into_batches(load_rows(awkward_dir, t))
        for t in ("trade_ledger", "deposits", "withdrawals")
    }
    matches_df = replay_batches(spark, tmp_path, ea_cash_flow_stream, input_batches)
    assert assert_matches_sql(matches_df, sql.ROBOT_DAY_CASH_FLOWS_SQL, awkward_dir) > 0


def test_group_report_matches_sql(spark, awkward_dir, tmp_path):
    input_batches = {
        "platform_trades": split_into_batches(load_rows(awkward_dir, "platform_trades"))
    }
    report_df = replay_batches(
        spark, tmp_path, group_pnl_stream, input_batches, awkward_dir
    )
    assert assert_matches_sql(report_df, sql.LIVE_GROUP_PNL_SQL, awkward_dir) > 0


def test_group_report_before_any_trade_arrives(spark, awkward_dir, tmp_path):
    input_dir = write_files(tmp_path / "in", {})
    report_df = group_pnl_stream(
        spark, input_dir, awkward_dir, f"{tmp_path}/out"
    ).finish()
    no_trades = {"platform_trades": create_arrow_table("platform_trades", [])}
    assert (
        assert_matches_sql(report_df, sql.LIVE_GROUP_PNL_SQL, awkward_dir, **no_trades)
        > 0
    )


def test_mail_snapshots_match_sql_and_reject_invalid_workbooks(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "attachment_files")
    input_batches = {
        "mail_messages": split_into_batches(load_rows(awkward_dir, "mail_messages"))
    }
    attachments_dir = write_files(tmp_path / "kept", files)
    views = build_workbook_views(files)
    snapshots_df = replay_batches(
        spark, tmp_path, mail_snapshot_stream, input_batches, attachments_dir
    )
    assert (
        assert_matches_sql(snapshots_df, sql.MAIL_SNAPSHOTS_SQL, awkward_dir, **views)
        > 0
    )

    rejected = read_rejected_workbooks(spark, f"{tmp_path}/out").collect()
    assert {row.status for row in rejected} == {
        "no_attachment",
        "unreadable",
        "missing_columns",
    }
    assert {row[:2] for row in rejected}.isdisjoint(
        row[:2] for row in collect_tuples(snapshots_df)
    )


def test_statement_intake_matches_sql_and_quarantines_invalid_files(
    spark, awkward_dir, tmp_path
):
    files = load_files(awkward_dir, "statement_files")
    output_dir = tmp_path / "out"
    for batch_index, names in enumerate(split_into_batches(list(files))):
        input_dir = write_files(
            tmp_path / "drop", {name: files[name] for name in names}
        )
        if batch_index == 2:
            delete_last_commit(output_dir)
        findings_df = statement_intake_stream(
            spark, input_dir, str(output_dir)
        ).finish()

    views = build_statement_views(files)
    assert (
        assert_matches_sql(
            findings_df, sql.STATEMENT_FINDINGS_SQL, awkward_dir, **views
        )
        > 0
    )
    statuses = collect_tuples(views["statement_statuses"])
    rejected = [
        (name, *reason, files[name])
        for name, _, *reason in statuses
        if reason[0] != "ok"
    ]
    assert_same_rows(
        read_stored_rows(output_dir / "intake_quarantine.parquet"), rejected
    )


def test_statement_intake_reads_parquet_archive(spark, awkward_dir, tmp_path):
    archive_dir = tmp_path / "statements.parquet"
    write_input_batch(
        archive_dir, "statement_files", load_rows(awkward_dir, "statement_files")
    )
    findings_df = statement_intake_stream(
        spark, str(archive_dir), f"{tmp_path}/out"
    ).finish()
    views = build_statement_views(load_files(awkward_dir, "statement_files"))
    assert (
        assert_matches_sql(
            findings_df, sql.STATEMENT_FINDINGS_SQL, awkward_dir, **views
        )
        > 0
    )


def test_trading_day_is_finalized_one_hour_after_end_and_ignores_late_rows(
    spark, tmp_path
):
    def run_batch(*rows: dict) -> list:
        write_input_batch(tmp_path / "in", "trade_ledger", list(rows))
        days_df = ea_trading_day_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).finish()
        return [(str(row.trading_day), row.trade_count) for row in days_df.collect()]

    assert (
        run_batch(
            make_trade(1, "2025-09-02 08:59:59"), make_trade(2, "2025-09-02 09:59:59")
        )
        == []
    )
    on_time_trade = make_trade(3, "2025-09-01 09:00:00")
    boundary_trade = make_trade(4, "2025-09-02 10:00:00")
    assert run_batch(on_time_trade, boundary_trade) == [("2025-09-01", 2)]
    assert run_batch(make_trade(5, "2025-09-01 12:00:00")) == [("2025-09-01", 2)]


def test_burst_uses_inclusive_session_gap_and_one_hour_watermark(spark, tmp_path):
    def run_batch(*rows: dict) -> list:
        write_input_batch(tmp_path / "in", "trade_ledger", list(rows))
        bursts_df = fast_burst_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).finish()
        return [(str(row.first_close), row.trade_count) for row in bursts_df.collect()]

    close_times = ["09:56:59", "10:00:00", "10:03:00"]
    assert (
        run_batch(
            *(
                make_trade(n, f"2025-09-01 {close_time}")
                for n, close_time in enumerate(close_times)
            )
        )
        == []
    )
    assert (
        run_batch(
            make_trade(7, "2025-09-01 10:06:00"),
            make_trade(8, "2025-09-01 11:08:59", login=2),
        )
        == []
    )
    assert run_batch(make_trade(9, "2025-09-01 11:09:00", login=3)) == [
        ("2025-09-01 10:00:00", 3)
    ]


def test_late_row_is_evaluated_with_accumulated_state(spark, tmp_path):
    slow_trades = [
        make_trade(n, f"2025-09-02 10:0{n}:00", hold=900, profit="50") for n in range(9)
    ]
    input_batches = {
        "trade_ledger": [slow_trades, [make_trade(9, "2025-09-01 10:00:00")]]
    }
    assert collect_tuples(
        replay_batches(spark, tmp_path, scalping_state_stream, input_batches)
    ) == [(1, "AAA", 10, 1, False, None)]


def test_late_row_preserves_first_flagged_timestamp(spark, tmp_path):
    scalp_trade = make_trade(1, "2025-09-02 10:00:00")
    input_batches = {
        "trade_ledger": [
            [scalp_trade],
            [make_trade(2, "2025-09-01 10:00:00", hold=900, profit="99")],
        ]
    }
    assert collect_tuples(
        replay_batches(spark, tmp_path, scalping_state_stream, input_batches)
    ) == [(1, "AAA", 2, 1, False, scalp_trade["recorded_at"])]


def test_small_batch_writes_only_changed_state_rows(spark, tmp_path):
    table_dir = tmp_path / "out/scalping_state"
    all_trades = [make_trade(n, "2025-09-01 10:00:00", login=n) for n in range(3000)]
    replay_batches(
        spark, tmp_path, scalping_state_stream, {"trade_ledger": [all_trades]}
    )
    files_before = list_data_files(table_dir)
    state_df = replay_batches(
        spark, tmp_path, scalping_state_stream, {"trade_ledger": [all_trades[::15]]}
    )
    assert (
        files_before < list_data_files(table_dir)
        and len(read_stored_rows(table_dir)) == 3200
    )
    assert dict(collect_tuples(state_df.groupBy("total_trades").count())) == {
        1: 2800,
        2: 200,
    }


def test_trades_outside_group_write_no_rows(spark, tmp_path):
    accounts = [{"login": n, "enable": 1, "account_group": "HD"} for n in range(50)]
    data_dir = write_tables(tmp_path / "data", accounts=accounts)

    def run_and_count_stored_rows(logins: range) -> int:
        input_batches = {
            "platform_trades": [[{"ticket": n, "login": n, "cmd": 0} for n in logins]]
        }
        assert (
            replay_batches(
                spark, tmp_path, group_pnl_stream, input_batches, data_dir
            ).count()
            == 50
        )
        return len(read_stored_rows(tmp_path / "out/live_group_pnl"))

    assert run_and_count_stored_rows(range(47, 60)) == 53
    assert run_and_count_stored_rows(range(100, 300)) == 53


def test_sparse_key_lookup_scans_small_fraction_of_state(spark, tmp_path):
    all_logins_df = spark.range(400_000).toDF("login").repartition(4, "login")
    table = versions.VersionedTable(str(tmp_path), ["login"], all_logins_df.schema)
    table.write(all_logins_df, 0)
    logins = [(0,), (123_456,), (399_999,)]
    matched_df = table.look_up(create_df(spark, "login long", logins), 1)
    assert get_scan_metric(matched_df, "version") <= 400_000 / 20
    assert_same_rows(collect_tuples(matched_df), logins)


def test_versioned_table_is_correct_after_compactions_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_DIGIT_BITS", 1)
    schema = "login long, batch long"
    table = versions.VersionedTable(
        str(tmp_path), ["login"], create_df(spark, schema, []).schema
    )
    all_logins_df = create_df(spark, schema, [(n, 0) for n in range(20)])
    expected = {}
    for batch_id in range(7):
        changes = dict.fromkeys((batch_id % 3, 10 + batch_id), batch_id)
        for _ in range(1 + batch_id % 2):
            table.write(create_df(spark, schema, changes.items()), batch_id)
        assert dict(collect_tuples(table.look_up(all_logins_df, batch_id))) == expected
        expected |= changes
    assert_same_rows(collect_tuples(table.read(spark)), expected.items())
    assert len(list(tmp_path.glob("level=*/digit=*"))) == 3


def test_statement_intake_accepts_hidden_and_special_file_names(spark, tmp_path):
    winning_trade = {"ticket": "1", "symbol": "AAA", "type": "buy", "profit": "500"}
    statement = exports.mt4_html([winning_trade])
    names = {"_a.htm", ".b.htm", "c 10:30.htm"}
    input_dir = write_files(tmp_path / "drop", {"empty.htm": b""})
    output_dir = tmp_path / "out"
    write_files(tmp_path / "upload", dict.fromkeys(names, statement))
    intake_stream = statement_intake_stream(
        spark, input_dir, str(output_dir), pace=TriggerOptions("1 second", 2)
    )
    try:
        for name in names:
            (tmp_path / "upload" / name).rename(tmp_path / "drop" / name)
        deadline = time.monotonic() + 60
        while spark.read.parquet(f"{output_dir}/intake_arrivals").count() < 4:
            assert time.monotonic() < deadline
        intake_stream.query.processAllAvailable()
    finally:
        intake_stream.query.stop()
    assert sorted(
        row.statement_id for row in intake_stream.finish().collect()
    ) == sorted(names)
    assert read_stored_rows(output_dir / "intake_quarantine.parquet") == [
        ("empty.htm", "no_header", None, b"")
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, empty_dir, tmp_path):
    input_dir = tmp_path / "in"
    for ticket, days_old in enumerate((0, 400)):
        write_input_batch(
            input_dir,
            "trade_ledger",
            [make_trade(ticket, "2025-09-01 10:00:00", profit="500")],
        )
        mtime = time.time() - days_old * 86_400
        os.utime(input_dir / f"delivery-{ticket + 1}.parquet", (mtime, mtime))
        alerts_df = big_win_alert_stream(
            spark, str(input_dir), empty_dir, f"{tmp_path}/out"
        ).finish()
    assert alerts_df.count() == 2


def test_running_stream_processes_one_file_per_batch(spark, empty_dir, tmp_path):
    input_dir = tmp_path / "in"
    for ticket in (1, 2):
        write_input_batch(
            input_dir,
            "trade_ledger",
            [make_trade(ticket, "2025-09-01 10:00:00", profit="500")],
        )
    trigger_options = TriggerOptions(interval="100 milliseconds", files_per_batch=1)
    alert_stream = big_win_alert_stream(
        spark, str(input_dir), empty_dir, f"{tmp_path}/out", pace=trigger_options
    )
    try:
        write_input_batch(
            input_dir,
            "trade_ledger",
            [make_trade(3, "2025-09-01 10:00:00", profit="500")],
        )
        alert_stream.query.processAllAvailable()
        assert alert_stream.query.isActive and alert_stream.read().count() == 3
    finally:
        alert_stream.query.stop()
    assert len(list(tmp_path.glob("out/big_win_alerts/batch_id=*"))) == 3
