"""Tests for the persisted bar index and for pruning reads to the traded symbols and days."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from deskwatch.operators import bar_index
from deskwatch.operators.bar_index import BarIndex, index_traded_days
from deskwatch.operators.market import compute_daily_ranges
from deskwatch.plans.risk import (
    bar_index_repair,
    bar_index_update,
    lot_size_retracement_report,
    trade_retracement,
)
from deskwatch.plans.risk_sql import (
    CHANGED_BAR_DAYS_SQL,
    DAILY_RANGES_SQL,
    LOT_SIZE_STATS_SQL,
    RETRACEMENT_SQL,
)
from tests.support.compare import assert_matches_sql, list_data_files, collect_tuples
from tests.support.plans import get_scan_metric, get_shuffled_columns
from tests.support.tables import (
    create_arrow_table,
    load_rows,
    create_table_df,
    make_trade,
    write_tables,
)


def make_bars(hours: int, low: int = 1) -> list[dict]:
    """Generate a bar every six hours for three symbols, starting on 2025-09-01."""
    times = [
        datetime(2025, 9, 1) + timedelta(hours=hour) for hour in range(0, hours, 6)
    ]
    prices = {"low": Decimal(low), "high": Decimal(9)}
    return [
        {"symbol": symbol, "bar_time": ts} | prices for symbol in "ABC" for ts in times
    ]


def test_update_rewrites_only_open_and_corrected_partitions(spark, tmp_path):
    table_dir = tmp_path / "bar_index"

    def update_index(bars: list[dict], *corrected_dates: date) -> set[int]:
        files_before = list_data_files(table_dir)
        data_dir = write_tables(tmp_path / "data", minute_bars=bars)
        ranges_df = bar_index_update(spark, data_dir, str(tmp_path), *corrected_dates)
        assert_matches_sql(ranges_df, DAILY_RANGES_SQL, data_dir)
        return {
            int(name.partition("/")[0][-2:])
            for name in list_data_files(table_dir) - files_before
        }

    assert update_index(make_bars(60)) == {1, 2, 3}
    assert update_index(make_bars(120)) == {3, 4, 5}
    later_bars = [bar for bar in make_bars(120) if bar["bar_time"].day > 2]
    assert update_index(
        make_bars(24, low=0) + later_bars, date(2025, 9, 1), date(2025, 9, 2)
    ) == {1, 2, 5}


def test_repair_detects_all_change_types_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table_dir = tmp_path / "bar_index"
    indexed_bars = make_bars(10 * 24)
    bars = {
        (bar["symbol"], bar["bar_time"].day, bar["bar_time"].hour): bar
        for bar in indexed_bars
    }
    bars["B", 8, 0]["low"] = None
    bar_index_update(
        spark,
        write_tables(tmp_path / "before", minute_bars=indexed_bars),
        str(tmp_path),
    )

    # Neither of the first two corrections changes the daily low or high.
    bars["A", 1, 6] = bars["A", 1, 6] | {"low": Decimal("1.000001")}
    bars["B", 8, 0] = bars["B", 8, 0] | {"low": Decimal(9), "high": None}
    bars["B", 3, 1] = bars["B", 3, 0] | {"bar_time": datetime(2025, 9, 3, 23, 59)}
    bars["D", 3, 0] = bars["B", 3, 0] | {"symbol": "D"}
    bars["C", 12, 0] = bars["C", 1, 0] | {"bar_time": datetime(2025, 9, 12)}
    current_bars = [bar for (_, day, _), bar in reversed(bars.items()) if day != 5]
    files_before = list_data_files(table_dir)
    data_dir = write_tables(tmp_path / "after", minute_bars=current_bars)

    changes = bar_index_repair(spark, data_dir, str(tmp_path)).toArrow()
    actual = sorted(
        f"{symbol}{day.day} {change}"
        for symbol, day, change, *_ in collect_tuples(changes)
    )
    assert actual == sorted(
        ["A1 corrected", "B8 corrected", "B3 corrected", "D3 new", "C12 new"]
        + [f"{symbol}5 withdrawn" for symbol in "ABC"]
    )
    views = {"indexed_bars": create_arrow_table("minute_bars", indexed_bars)}
    assert_matches_sql(changes, CHANGED_BAR_DAYS_SQL, data_dir, **views)
    files_after = list_data_files(table_dir)
    index = BarIndex(spark, str(table_dir))
    assert {
        int(name.partition("/")[0][-2:]) for name in files_after - files_before
    } == {1, 3, 5, 8, 12}
    assert_matches_sql(compute_daily_ranges(index.read()), DAILY_RANGES_SQL, data_dir)
    assert index.open_date() == date(2025, 9, 12)
    assert bar_index_repair(spark, data_dir, str(tmp_path)).isEmpty()
    assert list_data_files(table_dir) == files_after


def test_change_detection_does_not_shuffle_bars_or_scan_arrays(spark, tmp_path):
    bars_df = create_table_df(spark, "minute_bars", make_bars(48))
    index = BarIndex(spark, str(tmp_path))
    assert index.repair(bars_df.limit(0)).isEmpty() and index.open_date() is None
    assert index.repair(bars_df).filter("change = 'new'").count() == 6
    diff_df = index.differences(bars_df)
    assert (
        get_scan_metric(diff_df, "checksum") == 6
        and get_scan_metric(diff_df, "bars_before") == 0
    )
    assert get_shuffled_columns(diff_df).isdisjoint({"bar_time", "low", "high"})


def test_only_traded_symbols_and_days_are_indexed_or_read(spark, tmp_path, monkeypatch):
    rows = [
        make_trade(1, "2025-09-04 01:00:00", hold=2 * 86_400, symbol="A"),
        make_trade(2, "2025-09-03 01:00:00", symbol="A"),
        make_trade(3, "2025-09-09 01:00:00", symbol="B"),
        make_trade(4, "2025-09-12 01:00:00", symbol="A"),
        make_trade(5, "2025-09-06 01:00:00", hold=-5, symbol="C"),
        make_trade(6, "2025-09-07 01:00:00", symbol=None),
    ]
    trades_df = create_table_df(spark, "trade_ledger", rows)
    bars_df = create_table_df(spark, "minute_bars", make_bars(288))
    index = BarIndex(spark, str(tmp_path))

    def collect_symbol_days(index_df) -> list[str]:
        return sorted(
            f"{symbol}{day.day}"
            for symbol, day, *_ in collect_tuples(compute_daily_ranges(index_df))
        )

    index.extend(bars_df)
    pruned_index_df = index_traded_days(trades_df, bars_df, index)
    assert collect_symbol_days(pruned_index_df) == ["A12", "A2", "A3", "A4", "B9"]
    assert get_scan_metric(pruned_index_df, "bars_before", "numFiles") == 4
    monkeypatch.setattr(bar_index, "_MOST_NAMED_SPANS", 0)
    assert collect_symbol_days(
        index_traded_days(trades_df, bars_df)
    ) == collect_symbol_days(pruned_index_df)


def test_reports_are_complete_with_stale_index(spark, awkward_dir, tmp_path):
    bars = sorted(
        load_rows(awkward_dir, "minute_bars"), key=lambda bar: bar["bar_time"]
    )
    partial_data_dir = write_tables(
        tmp_path / "data", minute_bars=bars[: len(bars) // 2]
    )
    bar_index_update(spark, partial_data_dir, str(tmp_path))
    reports = {
        trade_retracement: RETRACEMENT_SQL,
        lot_size_retracement_report: LOT_SIZE_STATS_SQL,
    }
    for job, sql in reports.items():
        report_df = job(spark, awkward_dir, index_dir=str(tmp_path))
        assert assert_matches_sql(report_df, sql, awkward_dir) > 0
