"""Test jobs on small datasets against hand-calculated results. A dash represents null."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest

from deskwatch.plans import (
    groups,
    leaderboards,
    risk,
    robots,
    statement_archive,
    surveillance,
)
from tests.support.compare import collect_tuples
from tests.support.tables import SCHEMAS, make_trade, write_tables


def parse_rows(table: str, text: str) -> list[dict]:
    """Parse one row per line from whitespace-separated values in schema column order."""
    return [
        {
            field.name: (
                None if cell == "-" else pa.scalar(cell).cast(field.type).as_py()
            )
            for field, cell in zip(SCHEMAS[table], line.split())
        }
        for line in text.strip().splitlines()
    ]


def shown(cell: object) -> str:
    if isinstance(cell, Decimal | float):
        return f"{float(cell):g}"
    if isinstance(cell, datetime):
        return cell.isoformat(timespec="minutes")
    return "-" if cell is None else str(cell)


def make_mail_message(
    message_id: int, received_time: str, *file_names: str, **overrides
) -> dict:
    return {
        "message_id": message_id,
        "mailbox": "desk",
        "subject": "FW: All-client",
        "sender": "Reports@riskfeed.example",
        "received_time": datetime.fromisoformat(received_time),
        "attachments": [
            {"file_name": name, "file_path": f"{message_id}-{name}"}
            for name in file_names
        ],
    } | overrides


# 2025-09-22 is a Monday. The default reporting day ends at 09:00 on that date.
TABLES = {
    "trade_ledger": [
        make_trade(1, "2025-09-22 09:00", hold=30, profit="250"),
        make_trade(
            2, "2025-09-22 10:00", hold=600, profit="-50", business_group="South"
        ),
        make_trade(3, "2025-09-23 08:00", hold=150, profit="10", comment="Grid_v2"),
        make_trade(4, "2025-09-21 12:00", hold=90, profit="900", login=2),
        make_trade(
            4, "2025-09-21 12:00", 90, "2", login=2, recorded_at=datetime(2025, 9, 25)
        ),
        make_trade(5, "2025-09-30 12:00", hold=4000, profit="28", login=2, comment=""),
    ],
    "accounts": parse_rows(
        "accounts", "1 1 A-HD\n2 1 b-hd\n3 0 A-HD\n4 1 A-ZD\n5 1 A-HD"
    ),
    "platform_trades": parse_rows(
        "platform_trades",
        """
        1 1 0 150 10 -1 2025-10-20T00:00
        2 1 1 50 5 - 2025-10-19T23:59
        3 1 7 - 2 - 1970-01-01T00:00
        4 2 6 - 500 - 2025-10-20T10:00
        5 2 - 100 9 9 2025-10-20T10:00
        6 3 0 100 9 9 2025-10-20T10:00
        7 4 0 100 -4 0 2025-10-21T00:00
        """,
    ),
    "deposits": parse_rows(
        "deposits",
        "1 1 1 100 2025-09-22T09:00\n1 1 1 100 2025-09-22T09:00\n2 1 2 7 2025-09-22\n3 2 1 7 -",
    ),
    "withdrawals": parse_rows("withdrawals", "1 2 1 30 2025-09-01T10:00"),
    "account_reviews": parse_rows(
        "account_reviews",
        "1 2025-09-22T09:00 true\n2 2025-09-24 false\n4 2025-10-01 true\n5 2025-10-01 -",
    ),
    "minute_bars": parse_rows(
        "minute_bars",
        """
        AAA 2025-09-22T08:59 100.5 101
        AAA 2025-09-22T09:00 100 102
        AAA 2025-09-22T09:50 99 100
        AAA 2025-09-22T09:51 99 100
        """,
    ),
    "client_snapshot": parse_rows(
        "client_snapshot",
        """
        2025-09-01 mt4_1 1 G 5 10
        2025-09-01 - 2 G 5 -
        2025-09-01 mt4_3 3 G 99 99
        2025-09-04 mt4_1 1 G 2 14
        """,
    ),
    "mail_messages": [
        make_mail_message(1, "2025-09-22 07:00", "old.csv", "old.xlsx"),
        make_mail_message(3, "2025-09-22 08:00", "tied.csv"),
        make_mail_message(2, "2025-09-22 08:00", "a.CSV", "b.csv", "c.csv"),
        make_mail_message(4, "2025-09-22 09:00", "other.csv", subject="all-client"),
    ],
}

EXPECTED = {
    partial(robots.ea_weekly_retention, pattern="%"): """
        2025-09-15 0 1 1 1
        2025-09-15 2 1 1 1
        2025-09-22 0 1 1 1""",
    robots.ea_account_summary: """
        1 2 200 2 North 2025-09-22T09:00 2025-09-22T10:00 200 0
        2 2 902 2 North 2025-09-21T12:00 2025-09-21T12:00 0 30""",
    robots.robot_family_report: """
        期迹 2 4 4 1102 0.75 200 30
        grid 1 1 1 10 1 200 0""",
    partial(robots.ea_trades_by_login, login=1, start="2025-09-22 10:00"): """
        1 2025-09-22T09:50 1 AAA 1 100 2025-09-22T10:00 101 South -50 期迹-1
        1 2025-09-23T07:57 1 AAA 1 100 2025-09-23T08:00 101 North 10 Grid_v2""",
    robots.login_cash_flows: """
        deposit 1 1 1 100 2025-09-22T09:00
        deposit 1 1 1 100 2025-09-22T09:00""",
    partial(robots.ea_trading_day_rollup, pattern="grid%"): "2025-09-22 1 1 10 1",
    partial(robots.ea_trading_day_rollup, pattern="grid%", case_sensitive=True): "",
    leaderboards.latest_attachments: "desk 2025-09-22 .csv 2 2025-09-22T08:00 b.csv 2-b.csv",
    partial(leaderboards.latest_attachments, day=date(2025, 9, 23)): "",
    leaderboards.snapshot_leaderboards: """
        2025-09-01 lots 1 mt4_1 1 G 5 10
        2025-09-01 lots 2 - 2 G 5 -
        2025-09-01 profit 1 mt4_1 1 G 5 10
        2025-09-01 profit 2 - 2 G 5 -
        2025-09-04 lots 1 mt4_1 1 G 2 14
        2025-09-04 profit 1 mt4_1 1 G 2 14""",
    leaderboards.snapshot_daily_changes: """
        2025-09-01 mt4_1 1 5 10 - - -
        2025-09-01 - 2 5 - - - -
        2025-09-01 mt4_3 3 99 99 - - -
        2025-09-04 mt4_1 1 2 14 2025-09-01 -3 4""",
    leaderboards.fast_trade_totals: """
        1 North 1 1 250
        2 North 2 2 902""",
    leaderboards.leaderboard_streaks: """
        lots 1 2025-09-22 2025-09-22 1 1
        profit 1 2025-09-22 2025-09-22 1 1
        lots 2 2025-09-21 2025-09-21 1 1
        profit 2 2025-09-21 2025-09-21 1 1""",
    groups.inactive_accounts: """
        2 b-hd 1 500
        5 A-HD 0 0""",
    partial(groups.inactive_accounts, case_sensitive=True): "5 A-HD 0 0",
    groups.group_trades: """
        1 1 0 150 10 -1 2025-10-20T00:00
        2 1 1 50 5 - 2025-10-19T23:59
        3 1 7 - 2 - 1970-01-01T00:00""",
    groups.group_pnl_rollup: """
        group HD A-HD 2 1 2 17 -1 16 10
        group HD b-hd 1 0 0 0 0 0 0
        group ZD A-ZD 1 1 1 -4 0 -4 0
        suffix HD - 3 1 2 17 -1 16 10
        suffix ZD - 1 1 1 -4 0 -4 0
        all - - 4 2 3 13 -1 12 10""",
    groups.group_weekly_pnl: """
        1 2025-10-13 1 0.5 5 0 5
        1 2025-10-20 1 1.5 10 -1 14""",
    surveillance.hold_time_profile: """
        AAA under_1m 1 1 1 250 1 250 0.2
        AAA under_2m 1 1 1 2 1 2 0.2
        AAA to_3m 1 1 1 10 1 10 0.2
        AAA under_1h 1 1 1 -50 0 -50 0.2
        AAA longer 1 1 1 28 1 28 0.2""",
    surveillance.rolling_scalping_flags: """
        1 2025-09-22 3 210 1 250 1 True
        2 2025-09-21 1 2 1 2 0 True
        2 2025-09-30 1 28 0 0 0 False""",
    partial(
        surveillance.scalping_threshold_sweep,
        count_percents=[50],
        profit_percents=[5, 7],
    ): """
        60 50 5 0 0 0
        60 50 7 0 0 0
        120 50 5 1 1 2
        120 50 7 0 0 0
        180 50 5 2 2 262
        180 50 7 1 1 260""",
    surveillance.off_market_trades: "1 1 AAA 1 2025-09-22T08:59 100 100.5 101 -0.5 True 250",
    surveillance.account_watchlist: """
        1 A-HD 1 2 2 260 16 100 0
        2 b-hd 0 1 1 2 0 0 30
        4 A-ZD 0 0 0 0 -4 0 0
        5 A-HD 0 0 0 0 0 0 0""",
    partial(surveillance.account_markouts, horizons=[60, 120]): """
        1 60 3 2 25 0.5
        1 120 3 0 - -
        2 60 2 0 - -
        2 120 2 0 - -""",
    surveillance.scalping_rule_backtest: """
        rule_a 1 1 1 0 0.5 0.5
        rule_b 1 0 1 1 1 0.5
        is_scalping 1 1 1 0 0.5 0.5""",
    risk.account_daily_balance: """
        1 2025-09-22 100 0 210 310 310
        2 2025-09-01 0 30 0 -30 -30
        2 2025-09-21 0 0 2 2 -28
        2 2025-09-30 0 0 28 28 0""",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit all jobs concurrently, since scheduling overhead dominates on such small inputs."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(
                lambda job_fn: collect_tuples(job_fn(spark, data_dir)), job
            )
            for job in EXPECTED
        }


@pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(results, job):
    actual = [[*map(shown, row)] for row in results[job].result()]
    assert sorted(actual) == sorted(
        line.split() for line in EXPECTED[job].strip().splitlines()
    )


def test_top_symbols_without_limit_ranks_all_symbols(spark, awkward_dir):
    ranked_df = statement_archive.top_symbols(spark, awkward_dir, n=None)
    assert (
        ranked_df.count()
        == statement_archive.symbol_measures(spark, awkward_dir).count()
        > 0
    )
