"""Test daily mark-to-market valuation of open trades against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from deskwatch.plans.risk import daily_mark_to_market
from tests.support.compare import assert_same_rows, read_stored_rows, collect_tuples
from tests.support.tables import make_trade, write_tables

SECONDS_PER_DAY = 86_400


def make_timestamp(day: int, hour: int = 9, minute: int = 0) -> datetime:
    return datetime(2025, 10, day, hour, minute)


def make_bar(bar_time: datetime, low: str | None, high: str) -> dict:
    return {
        "symbol": "AAA",
        "bar_time": bar_time,
        "low": low and Decimal(low),
        "high": Decimal(high),
    }


def test_values_open_positions_and_reports_unvalued_symbols(spark, tmp_path):
    sell_fields = {"cmd": 0, "std_lots": Decimal(3), "open_price": Decimal(102)}
    ledger = [
        # Included at the cutoff equal to its open time, excluded at the one equal to its close time.
        make_trade(1, "2025-10-07 09:00:00", hold=4 * SECONDS_PER_DAY, profit="10"),
        make_trade(2, "2025-10-05 09:00:01", hold=60, profit="30", **sell_fields),
        make_trade(
            3,
            "2025-10-05 10:00:00",
            hold=SECONDS_PER_DAY,
            symbol="BBB",
            close_price=Decimal(100),
        ),
        # The corrected version of this trade is not open at any cutoff.
        make_trade(4, "2025-10-04 10:00:00", hold=SECONDS_PER_DAY, profit="999"),
        make_trade(4, "2025-10-04 10:00:01", profit="-10"),
    ]
    bars = [
        make_bar(make_timestamp(3), "100", "103"),
        make_bar(make_timestamp(5, 8, 59), "90", "90.000001"),
    ]
    bars += [make_bar(make_timestamp(6, 8), None, "1")]
    data_dir = write_tables(
        tmp_path / "data", trade_ledger=ledger, minute_bars=bars * 2
    )
    daily_mark_to_market(spark, data_dir, str(tmp_path), cut_hour=0)
    positions_df = daily_mark_to_market(spark, data_dir, str(tmp_path))
    pricing_after_drop = (make_timestamp(5, 8, 59), Decimal("90.0000005"), 10.0)
    expected = [
        (1, "AAA", make_timestamp(3), 1, 1, None, None, 10.0, None),
        (
            1,
            "AAA",
            make_timestamp(4),
            1,
            1,
            make_timestamp(3),
            Decimal("101.5"),
            10.0,
            15.0,
        ),
        (1, "AAA", make_timestamp(5), 2, -2, *pricing_after_drop, 259.99999),
        (1, "AAA", make_timestamp(6), 1, 1, *pricing_after_drop, -99.999995),
        (1, "BBB", make_timestamp(5), 1, 1, None, None, None, None),
    ]
    assert_same_rows(collect_tuples(positions_df), expected)
    assert_same_rows(read_stored_rows(tmp_path / "valued_positions"), expected)
    assert_same_rows(
        read_stored_rows(tmp_path / "unvalued_symbols"),
        [
            ("AAA", "no_mark", 1, make_timestamp(3), make_timestamp(3)),
            ("BBB", "no_mark,no_point_value", 1, make_timestamp(5), make_timestamp(5)),
        ],
    )
