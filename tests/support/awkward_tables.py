"""Synthetic tables with a high density of edge cases.

Values are sampled from short lists of boundary values for every threshold, so ties, exact limits
and zero-sum totals are frequent. The data is skewed (one login has a third of the rows), any
column may be null, and rows are duplicated.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import exports
from tests.support.tables import write_tables

_ANCHOR_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2025-09-14 09:00",
        "2025-09-19 09:00",
        "2025-09-21 09:00",
        "2025-09-22 00:00",
        "2025-09-22 09:00",
        "2025-09-23 09:00",
        "2025-09-28 09:00",
        "2025-10-01 00:00",
        "2025-10-05 02:30",
        "2025-10-05 03:00",
        "2025-10-20 00:00",
        "2025-10-21 00:00",
    )
]
_OFFSETS = [0, 0, 0, -1, 1, 2, 60, 180, 361, 3600]
_HOLD_SECONDS = [-5, 0, 10, 59, 60, 119, 120, 180, 181, 3599, 3600, 86_400, 260_000]
_PROFITS = [
    "0",
    "10",
    "-10",
    "90",
    "-90",
    "200",
    "200.01",
    "-200.01",
    "0.01",
    "1.25",
    "20000.01",
]
_LOT_SIZES = ["0", "0.09", "0.1", "0.2", "0.4", "0.8", "1", "2", "50", "50.01", "-1"]
_SYMBOLS = ["XAUUSD", "XAUUSD", "XAUUSD", "xauusd", "EURUSD", "指数"]
_COMMENTS = [
    "期迹-1",
    "期迹-1",
    "期迹Pro",
    "期迹",
    " 期迹",
    "x期迹",
    "",
    " ",
    "Grid_v2",
    "GRID #1",
    "[tp]",
]
_GROUPS = ["A-HD", "a-hd", "B_HD", "C-HD ", "D-HD-X", "real\\E-ZD", "D", ""]
_SERVERS = ["mt4_1", "mt4_3", "mt5_1", "MT4_3", "mt4_3 "]


class _RandomDataGenerator(Random):
    def login(self) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, 45)

    def moment(self) -> datetime:
        return self.choice(_ANCHOR_TIMES) + timedelta(seconds=self.choice(_OFFSETS))

    def amount(self, choices: list[str]) -> Decimal:
        return Decimal(self.choice(choices))

    def with_nulls(self, row: dict, *required: str) -> dict:
        return {
            k: None if k not in required and self.random() < 0.04 else v
            for k, v in row.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))


def _make_trade(rng: _RandomDataGenerator, ticket: int, **overrides) -> dict:
    close_time = rng.moment()
    hold_seconds = rng.choice(_HOLD_SECONDS)
    std_lots = rng.amount(_LOT_SIZES)
    row = {
        "ticket": ticket,
        "login": rng.login(),
        "open_time": close_time - timedelta(seconds=hold_seconds),
        "cmd": rng.choice([0, 1, 1, 0, 2]),
        "symbol": rng.choice(_SYMBOLS),
        "lots": rng.amount(["0.1", "0.2", "0.4", "0.8", "0"]),
        "std_lots": std_lots,
        "open_price": Decimal(rng.randint(95, 105)),
        "close_time": close_time,
        "close_price": Decimal(100),
        "business_group": rng.choice(["North"] * 5 + ["north", "南部"]),
        "profit_usd": rng.amount(_PROFITS),
        "comment": rng.choice(_COMMENTS),
        "ticket_time": rng.choice([hold_seconds] * 5 + _HOLD_SECONDS[:3]),
        "recorded_at": close_time + timedelta(hours=rng.choice([0, 0, 0, 1, 25, 60])),
    }
    return rng.with_nulls(row, "ticket", "recorded_at") | overrides


def _make_ledger(rng: _RandomDataGenerator) -> list[dict]:
    rows = [_make_trade(rng, ticket * 7919) for ticket in range(900)]
    for original in rng.sample(rows, 60):
        revised_at = original["recorded_at"] + timedelta(hours=rng.choice([1, 300]))
        rows.append(_make_trade(rng, original["ticket"], recorded_at=revised_at))

    # Two copy-trading chains (each account copies the previous one) and a simultaneous pair.
    chains = [
        ([2, 107, 103, 109, 101, 105, 104], 2),
        ([111, 110, 112], 2),
        ([120, 121], 0),
    ]
    for chain_idx, (logins, lag_seconds) in enumerate(chains):
        for signal_idx in range(7):
            signal_time = datetime(2025, 9, 10 + chain_idx, signal_idx)
            for position, login in enumerate(logins):
                overrides = {"login": login, "symbol": "EURUSD", "cmd": 1}
                open_time = signal_time + timedelta(seconds=position * lag_seconds)
                rows.append(
                    _make_trade(rng, -len(rows), open_time=open_time, **overrides)
                )
    return rng.with_repeats(rows)


def _make_cash_flows(rng: _RandomDataGenerator, id_column: str) -> list[dict]:
    rows = [
        {
            id_column: flow_id,
            "login": rng.login(),
            "account_type": rng.choice([1, 1, 1, 2]),
            "usd_amount": rng.amount(_PROFITS),
            "completion_time": rng.moment(),
        }
        for flow_id in range(300)
    ]
    return rng.with_repeats([rng.with_nulls(row, id_column) for row in rows])


def _make_platform_trade(rng: _RandomDataGenerator, ticket: int) -> dict:
    row = {
        "ticket": ticket,
        "login": rng.login(),
        "cmd": rng.choice([0, 1, 2, 6, 6, 6, 7]),
        "volume": rng.choice([0, 1, 150]),
        "profit": rng.amount(_PROFITS),
        "swaps": rng.choice([None, Decimal("-0.25")]),
        "close_time": rng.choice([rng.moment()] * 5 + [datetime(1970, 1, 1)]),
    }
    return rng.with_nulls(row, "ticket")


def _make_bars(rng: _RandomDataGenerator) -> list[dict]:
    near_trade_times = [
        a + timedelta(minutes=m) for a in _ANCHOR_TIMES for m in range(-62, 62)
    ]
    random_times = [
        _ANCHOR_TIMES[0] + timedelta(minutes=rng.randrange(50_000)) for _ in range(40)
    ]
    rows = [
        rng.with_nulls(
            {
                "symbol": symbol,
                "bar_time": bar_time,
                "low": Decimal(rng.randint(90_000_000, 99_999_999)) / 10**6,
                "high": Decimal(rng.randint(100_000_000, 110_000_000)) / 10**6,
            },
            "symbol",
            "bar_time",
        )
        for symbol, density in (("XAUUSD", 0.8), ("EURUSD", 0.1))
        for bar_time in sorted({*near_trade_times, *random_times})
        if rng.random() < density
    ]
    return rng.with_repeats(rows)


def _make_statement_trade(rng: _RandomDataGenerator) -> dict:
    close_time = rng.moment()
    open_time = close_time - timedelta(seconds=rng.choice(_HOLD_SECONDS))
    time_format = rng.choice(
        ["%Y.%m.%d %H:%M:%S"] * 4 + ["%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M"]
    )
    edge_case_times = [
        "2025.02.30 10:00",
        "2025.9.1 10:00",
        "2025.09.01",
        "2025.09.01 24:00",
        "n/a",
    ]
    edge_case_numbers = [
        "1 000.50",
        "+5",
        ".5",
        "0.125",
        "-0.005",
        "nan",
        "1e3",
        "−5",
        "1.2.3",
        "9" * 20,
    ]
    fields = {
        "ticket": str(rng.randrange(25)),
        "symbol": rng.choice(
            [*_SYMBOLS * 8, "B&L <x>", 'a,"b"', "XAU.CeNt", f"S{close_time.day}"]
        ),
        "type": rng.choice(["buy", "sell"] * 6 + ["Buy", "buy limit", "balance"]),
        "open_time": rng.choice(
            [open_time.strftime(time_format)] * 60 + edge_case_times
        ),
        "close_time": close_time.strftime(time_format),
        "volume": rng.choice(_LOT_SIZES * 3 + edge_case_numbers),
        "profit": rng.choice(_PROFITS[:3] * 9 + _PROFITS * 2 + edge_case_numbers),
    }
    return rng.with_nulls(fields)


def _make_statement_rows(rng: _RandomDataGenerator, platform: str) -> list[dict]:
    rows = [
        _make_statement_trade(rng)
        for _ in range(rng.choice([1, 2, 5, 9, 9, 20, 20, 20]))
    ]
    if rng.random() < 0.1:
        rows += [_make_statement_trade(rng) | {"symbol": f"W{i}"} for i in range(30)]
    marker = rng.choice([str, str.upper])(
        "Closed P/L: 5" if platform == "mt4" else "Orders"
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        rows += [{rng.choice(["ticket", "profit"]): marker}, _make_statement_trade(rng)]
    return rows


def _generate_statement_rows(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for i in range(90):
        platform = rng.choice(["mt4", "mt5"])
        metadata = {"statement_id": f"s{i}", "platform": platform, "login": rng.login()}
        metadata["issued_at"] = rng.choice(_ANCHOR_TIMES)
        for row_idx, fields in enumerate(_make_statement_rows(rng, platform)):
            comment = rng.choice([None] * 80 + ["closed p/l:", "orders"])
            rows.append(
                metadata
                | fields
                | {"row_idx": row_idx, "cells": [*fields.values(), comment]}
            )
    return rng.sample(rows, len(rows))


def _generate_statement_files(rng: _RandomDataGenerator) -> list[dict]:
    exporters = {
        ".htm": exports.mt4_html,
        ".html": exports.mt5_html,
        ".csv": exports.mt5_csv,
    }
    files = {}
    for suffix, export in exporters.items():
        for i in range(8):
            rows = _make_statement_rows(rng, "mt4" if suffix == ".htm" else "mt5")
            files[f"st {i}+%41é{suffix}"] = export(rows)
        files[f"wide{suffix}"] = export(rows).decode().encode("utf-16")
        files[f"marked{suffix}"] = b"\xef\xbb\xbf" + export(rows)
        files[f"shouting{suffix.upper()}"] = export(rows)
        files[f"renamed{suffix}"] = export(rows, ["Type", "Gewinn", "ticket"])
        files[f"no trades{suffix}"] = export([])
        files[f"no table{suffix}"] = b"<p>Nothing to report</p>"
        files[f"no bytes{suffix}"] = b""
    return [{"file_name": name, "content": content} for name, content in files.items()]


def _generate_snapshot_row(rng: _RandomDataGenerator) -> dict:
    row = {
        "sid": rng.choice(_SERVERS),
        "login": rng.login(),
        "account_group": rng.choice([*_GROUPS, 'G, "old" & <closed>']),
        "volume_lots": rng.amount(_LOT_SIZES),
        "net_profit": rng.amount(_PROFITS),
    }
    return rng.with_nulls(row)


def _generate_snapshot_file(rng: _RandomDataGenerator, suffix: str) -> bytes:
    grid = [
        list(_generate_snapshot_row(rng).values())
        for _ in range(rng.choice([0, 12, 25, 25]))
    ]
    edge_case_rows = [
        [None] * 5,
        ["mt4_1", 7.5, " x ", "n/a", -0.125],
        [None, "8.0", None, 5e-5, 1e-7],
    ]
    header = rng.choice(
        [exports.SNAPSHOT_HEADER] * 7 + [["SID", "Login", "group", "x", "y"]]
    )
    column_order = rng.sample(range(5), 5)
    grid = [
        ["other", *(row[i] for i in column_order)]
        for row in [header, *grid, *(grid and edge_case_rows)]
    ]
    if suffix == ".csv":
        return rng.choice([exports.to_csv_bytes(grid)] * 7 + [b""])
    content = exports.build_workbook(grid, shared=rng.random() < 0.5)
    return rng.choice([content] * 8 + [content[:300], b""])


def _generate_mail(rng: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    messages, files = [], []
    for message_id in rng.sample(range(1000), 150):
        attachments = []
        for attachment_idx in range(rng.choice([0, 1, 2, 3, 3])):
            suffix = rng.choice([".xlsx", ".xlsx", ".xlsx", ".csv", ".XLSX"])
            path = f"m{message_id}_{attachment_idx}{suffix}"
            attachments.append(
                rng.with_nulls({"file_name": f"all{suffix}", "file_path": path})
            )
            if rng.random() < 0.95:
                files.append(
                    {"file_path": path, "content": _generate_snapshot_file(rng, suffix)}
                )
        day = rng.choice([date(2025, 9, 19), date(2025, 9, 22), date(2025, 9, 23)])
        second = rng.choice([0, 30_000, 86_399, 86_399])
        message = {
            "message_id": message_id,
            "mailbox": f"desk{rng.randrange(12)}",
            "subject": rng.choice(
                ["All-client report"] * 5 + ["all-client", "FW: All-client"]
            ),
            "sender": rng.choice(
                ["reports@riskfeed.example"] * 4 + ["Reports@RiskFeed.example"]
            )
            + rng.choice([""] * 9 + [" "]),
            "received_time": datetime.combine(day, datetime.min.time())
            + timedelta(seconds=second),
            "attachments": attachments,
        }
        messages.append(
            rng.with_nulls(message, "message_id", "mailbox", "received_time")
        )
    return messages, files


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all tables to a data directory. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    messages, attachments = _generate_mail(rng)
    accounts = [
        {
            "login": login,
            "enable": rng.choice([1, 1, 1, 0]),
            "account_group": rng.choice(_GROUPS),
        }
        for login in [*range(2, 40), *range(50, 60)]
    ]
    decisions = {
        login: rng.choice([True, False, False, None]) for login in range(3, 50)
    }
    decisions |= {107: True, 105: True, 109: False}
    snapshot = [
        _generate_snapshot_row(rng) | {"snapshot_date": rng.moment().date()}
        for _ in range(600)
    ]
    return write_tables(
        data_dir,
        trade_ledger=_make_ledger(rng),
        accounts=[
            {"login": 1, "enable": 1, "account_group": "A-HD"},
            *(rng.with_nulls(row, "login") for row in accounts),
        ],
        deposits=_make_cash_flows(rng, "deposit_id"),
        withdrawals=_make_cash_flows(rng, "withdrawal_id"),
        platform_trades=[_make_platform_trade(rng, ticket) for ticket in range(160)],
        statement_rows=_generate_statement_rows(rng),
        statement_files=_generate_statement_files(rng),
        mail_messages=messages,
        attachment_files=attachments,
        client_snapshot=rng.with_repeats(snapshot),
        minute_bars=_make_bars(rng),
        account_reviews=[
            {"login": login, "reviewed_at": rng.moment(), "abusive": abusive}
            for login, abusive in decisions.items()
        ],
    )
