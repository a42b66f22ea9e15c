"""Tests for the scalping rules against manually calculated results."""

import csv
from decimal import Decimal

import pytest

from deskwatch.operators.profit_share import label_profit_shares, compute_profit_shares
from deskwatch.operators.scalping import (
    ReasonLabels,
    pick_top_symbols,
    build_scalping_report,
)
from deskwatch.operators.statement_trades import prepare_trades
from deskwatch.settings import ScalpingRules
from tests.support.compare import collect_tuples
from tests.support.tables import create_df, create_table_df

SHARE_REASON = "hold < 120s & count share >= 20% & profit share >= 10%"
SINGLE_PROFIT_REASON = "hold < 60s & single profit > 200"
COMBINED_REASON = f"{SHARE_REASON} + {SINGLE_PROFIT_REASON}"

# Every trade opens at 10:00:00.
STATEMENTS_CSV = """\
statement_id,row_idx,ticket,symbol,type,close_time,volume,profit
std,0,1,AAA,buy,10:00:59,1,200.01
std,1,2,AAA,sell,10:02:00,2,1 000.00
std,2,3,BBB,buy,10:01:00,1,500
std,3,4,BBB,sell,10:00:10,1,200.00
std,4,5,CCC,buy,10:00:30,1,300
std,5,6,CCC,buy,10:15:00,1,9700
std,6,7,DDD,buy,10:00:30,1,50
std,7,8,DDD,sell,10:15:00,1,-50
std,8,9,EEE,sell,bad,1,-10
std,9,10,FFF,buy,09:59:55,bad,bad
std,10,,III,buy,10:00:00,1,5000
std,11,12,XAUcent,buy limit,10:00:05,1,0
std,12,13,GGG,buy,10:00:05,1,999
std,13,closed p/l:,,,,,
std,14,14,HHHcent,buy,10:00:05,1,999
cent,0,2,AAA,buy,10:00:10,1,20000.00
cent,1,3,BBB,buy,10:00:10,1,20000.01
cent,70000,1,XAUUSD.Cent,buy,10:10:00,1,1
cent,120000,Closed P/L:,,,,,
cent,170000,4,CCC,buy,10:00:10,1,30000
edge,0,1,AAA,buy,10:01:59,1,10
edge,1,2,AAA,buy,10:10:00,1,22.50
edge,2,3,AAA,buy,10:10:00,1,22.50
edge,3,4,AAA,buy,10:10:00,1,22.50
edge,4,5,AAA,buy,10:10:00,1,22.50
"""


@pytest.fixture(scope="module")
def rows(spark):
    def to_statement_row(record: dict) -> dict:
        return {name: value or None for name, value in record.items()} | {
            "row_idx": int(record["row_idx"]),
            "platform": "mt4",
            "cells": list(record.values()),
            "open_time": "2024.01.02 10:00:00",
            "close_time": f"2024.01.02 {record['close_time']}",
        }

    records = csv.DictReader(STATEMENTS_CSV.splitlines())
    return create_table_df(spark, "statement_rows", [*map(to_statement_row, records)])


def get_flag_reasons(rows, rules: ScalpingRules) -> dict:
    report = build_scalping_report(prepare_trades(rows, rules), rules)
    return {(row.statement_id, row.symbol): row.reason for row in report.collect()}


def test_verdicts_with_default_rules(rows):
    report = build_scalping_report(prepare_trades(rows.repartition(5))).select(
        "statement_id",
        "symbol",
        "total_trades",
        "short_trades_2m",
        "profit_2m_percent",
        "reason",
    )
    assert sorted(collect_tuples(report)) == [
        ("cent", "AAA", 1, 1, 1.0, SHARE_REASON),
        ("cent", "BBB", 1, 1, 1.0, COMBINED_REASON),
        ("cent", "XAUUSD.Cent", 1, 0, 0.0, ""),
        ("edge", "AAA", 5, 1, 0.1, SHARE_REASON),
        ("std", "AAA", 2, 1, pytest.approx(200.01 / 1200.01), COMBINED_REASON),
        ("std", "BBB", 2, 2, 1.0, SHARE_REASON),
        ("std", "CCC", 2, 1, 0.03, SINGLE_PROFIT_REASON),
        ("std", "DDD", 2, 1, float("inf"), SHARE_REASON),
        ("std", "EEE", 1, 1, 1.0, SHARE_REASON),
        ("std", "FFF", 1, 1, 0.0, ""),
    ]


def test_custom_thresholds_change_verdicts_and_reason_labels(rows):
    rules = ScalpingRules(
        short_seconds=119, count_share=0.255, big_win=199.5, cent_factor=1
    )
    labels = ReasonLabels.describe(rules)
    assert labels == ReasonLabels(
        "hold < 119s & count share >= 25.5% & profit share >= 10%",
        "hold < 60s & single profit > 199.5",
    )
    reasons = get_flag_reasons(rows, rules)
    assert reasons["edge", "AAA"] == ""
    assert (
        reasons["std", "BBB"]
        == reasons["cent", "AAA"]
        == " + ".join(vars(labels).values())
    )


def test_keep_missing_tickets_includes_rows_with_null_ticket(rows):
    assert (
        get_flag_reasons(rows, ScalpingRules(keep_missing_tickets=True))["std", "III"]
        == COMBINED_REASON
    )


def test_validation_error_lists_missing_columns(rows):
    with pytest.raises(ValueError, match="missing required columns: symbol, profit"):
        prepare_trades(rows.drop("profit", "symbol"))


@pytest.mark.parametrize(
    ("by_abs_profit", "expected"), [(True, "CCC AAA"), (False, "BBB EEE")]
)
def test_top_symbols(rows, by_abs_profit, expected):
    top_symbols = pick_top_symbols(
        build_scalping_report(prepare_trades(rows)), 2, by_abs_profit
    )
    ranked = top_symbols.filter("statement_id = 'std'").orderBy("symbol_rank").collect()
    assert [row.symbol for row in ranked] == expected.split()


def test_profit_share_values_and_labels(spark):
    money_type = "decimal(28,2)"
    profit_totals = create_df(
        spark,
        f"""statement_id string, platform string, symbol string, total_profit {money_type},
        total_profit_long {money_type}, total_profit_short {money_type}""",
        [
            ("a", "mt4", "AAA", 20, 30, -10),
            ("b", "mt4", "AAA", 0, 5, -5),
            ("c", "mt5", "AAA", 0, 5, -5),
            ("d", "mt5", None, 0, 0, 0),
        ],
    )
    assert [
        row[-5:] for row in collect_tuples(compute_profit_shares(profit_totals))
    ] == [
        (True, 0.75, 0.25, 1.5, -0.5),
        (True, 0.5, 0.5, 0.0, 0.0),
        (True, 0.5, 0.5, 0.5, 0.5),
        (False, None, None, None, None),
    ]
    assert [row[2:] for row in collect_tuples(label_profit_shares(profit_totals))][
        ::3
    ] == [
        (
            "Buy 150.0% (+30.00)",
            "Sell -50.0% (-10.00)",
            "AAA | Total: +20.00 | Buy: +30.00 | Sell: -10.00",
        ),
        (None, None, "\nno profit data"),
    ]


def test_float_thresholds_are_converted_to_decimal():
    assert ScalpingRules(profit_share=0.1).profit_share == Decimal("0.1")
