"""Test time window boundaries against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from deskwatch.plans import risk, robots, surveillance
from tests.support.compare import collect_tuples
from tests.support.tables import make_trade, write_tables

parse_timestamp = datetime.fromisoformat


def make_cash_flows(flow_type: str, *times: str) -> list[dict]:
    """Build cash flow rows for login 1, with sequential IDs from 0 and an amount of 100 each."""
    common_fields = {"login": 1, "account_type": 1, "usd_amount": Decimal(100)}
    return [
        common_fields | {f"{flow_type}_id": n, "completion_time": parse_timestamp(t)}
        for n, t in enumerate(times)
    ]


def test_withdrawal_matches_big_wins_within_preceding_72_hours_inclusive(
    spark, tmp_path
):
    times = ["01 09:59:59", "01 10:00:00", "04 10:00:00", "04 10:00:01", "06 10:00:01"]
    data_dir = write_tables(
        tmp_path,
        trade_ledger=[
            make_trade(1, "2025-09-01 10:00:00", profit="300"),
            make_trade(2, "2025-09-03 10:00:00", profit="500"),
        ],
        withdrawals=make_cash_flows(
            "withdrawal", *(f"2025-09-{time}" for time in times)
        ),
    )
    flagged_df = surveillance.withdrawals_after_big_wins(spark, data_dir)
    actual = collect_tuples(
        flagged_df.select("withdrawal_id", "big_wins", "big_win_profit")
    )
    assert sorted(actual) == [(1, 1, 300), (2, 2, 800), (3, 1, 500)]


def test_turnover_window_excludes_deposit_time_and_includes_withdrawal_time(
    spark, tmp_path
):
    start_time = "2025-09-01 10:00"
    deposit_time = "2025-09-03 10:00"
    withdrawal_time = "2025-09-07 10:00"
    close_times = [
        start_time,
        deposit_time,
        "2025-09-05 10:00",
        withdrawal_time,
        "2025-09-07 10:00:01",
    ]
    data_dir = write_tables(
        tmp_path,
        trade_ledger=[
            make_trade(n, close_time, profit=str(10**n))
            for n, close_time in enumerate(close_times)
        ],
        deposits=make_cash_flows("deposit", deposit_time, deposit_time),
        withdrawals=make_cash_flows(
            "withdrawal", start_time, deposit_time, withdrawal_time
        ),
    )
    turnover_df = surveillance.withdrawal_turnover(spark, data_dir)
    actual = collect_tuples(
        turnover_df.select("withdrawal_id", "deposit_id", "total_profit")
    )
    assert sorted(actual) == [(0, None, 1), (1, 1, 0), (2, 1, 1100)]


def test_adoption_windows_include_start_and_exclude_end(spark, tmp_path):
    close_times = [
        "03 09:59:59",
        "03 10:00:00",
        "10 09:59:59",
        "17 09:59:59",
        "17 10:00:00",
    ]
    manual_trades = [
        make_trade(n, f"2025-09-{t}", profit=str(2**n), comment="")
        for n, t in enumerate(close_times)
    ]
    ledger = [*manual_trades, make_trade(9, "2025-09-10 10:00:00", profit="100")]
    effect_df = robots.ea_adoption_effect(
        spark, write_tables(tmp_path, trade_ledger=ledger)
    )
    assert collect_tuples(effect_df.select("profit_before", "profit_after")) == [
        (2 + 4, 100 + 8)
    ]


def test_drawdown_spans_days_and_breaks_ties_by_earliest_trough(spark, tmp_path):
    profit_by_time = {
        "01 10": 100,
        "01 11": -30,
        "02 10": 10,
        "02 11": -50,
        "04 10": 90,
        "04 11": -70,
    }
    ledger = [
        make_trade(n, f"2025-09-{t}:00", profit=str(p))
        for n, (t, p) in enumerate(profit_by_time.items())
    ]
    drawdown_df = risk.account_drawdown(
        spark, write_tables(tmp_path, trade_ledger=ledger)
    )
    assert collect_tuples(drawdown_df) == [
        (1, 6, 50, 120, 70, parse_timestamp("2025-09-02 11:00"))
    ]


def test_position_interval_includes_open_time_and_excludes_close_time(spark, tmp_path):
    ledger = [
        make_trade(1, "2025-09-02 00:00:00", hold=3600),
        make_trade(2, "2025-09-02 01:00:00", hold=3600, std_lots=Decimal(2), cmd=0),
        make_trade(3, "2025-09-02 01:00:01", hold=7200, std_lots=Decimal(4)),
    ]
    data_dir = write_tables(tmp_path, trade_ledger=ledger)
    assert collect_tuples(risk.peak_open_lots(spark, data_dir)) == [
        (1, 6, parse_timestamp("2025-09-02 00:00"), 2)
    ]
    assert sorted(collect_tuples(risk.symbol_hourly_exposure(spark, data_dir))) == [
        ("AAA", parse_timestamp("2025-09-01 23:00"), 1, 1, 0, 1),
        ("AAA", parse_timestamp("2025-09-02 00:00"), 2, 4, 2, 2),
        ("AAA", parse_timestamp("2025-09-02 01:00"), 1, 4, 0, 4),
    ]


def test_retracement_uses_bars_starting_during_trade(spark, tmp_path):
    price_ranges = {
        "2020-01-01 00:00": (50, 60),
        "2025-09-01 10:00": (98, 103),
        "2025-09-01 10:01": (101, 102),
    }
    bars = [
        {
            "symbol": "AAA",
            "bar_time": parse_timestamp(bar_time),
            "low": low,
            "high": high,
        }
        for bar_time, (low, high) in price_ranges.items()
    ]
    ledger = [
        make_trade(1, "2025-09-01 10:01:00", hold=60),
        make_trade(2, "2025-09-01 10:01:00", hold=60, cmd=0),
        make_trade(3, "2025-09-01 10:01:00", hold=59),
        make_trade(4, "2025-09-01 10:00:59", hold=58),
        make_trade(5, "2025-09-01 10:00:00", hold=-60),
        make_trade(6, "2030-01-01 00:00:00", open_time=parse_timestamp("1960-01-01")),
    ]
    data_dir = write_tables(tmp_path, trade_ledger=ledger, minute_bars=bars)
    retracement_df = risk.trade_retracement(spark, data_dir).select(
        "ticket", "bar_count", "retracement"
    )
    expected = [(1, 2, 2), (2, 2, 3), (3, 1, -1), (4, 0, 0), (5, 0, 0), (6, 3, 50)]
    assert sorted(collect_tuples(retracement_df)) == expected
