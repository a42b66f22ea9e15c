"""Report thresholds and default parameters. Every job lets the caller override them."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

# A trading day runs from this hour (broker time) to the same hour on the next calendar day.
DAY_START_HOUR = 9

# LIKE pattern for the order comment of the tracked trading robot (expert advisor, "EA").
TRACKED_ROBOT = "期迹%"

# Morning report defaults: the report date and the trading day it covers.
REPORT_DATE = date(2025, 9, 22)
REPORT_START = datetime(2025, 9, 21, 9, 0, 0)
REPORT_END = datetime(2025, 9, 22, 9, 0, 0)

# Group report defaults: a LIKE pattern for the account group and the "recent" time range.
GROUP_PATTERN = "%HD"
RECENT_START = datetime(2025, 10, 20, 0, 0, 0)
RECENT_END = datetime(2025, 10, 20, 23, 59, 59)

# Filters for the daily client snapshot email, and the servers excluded from its leaderboards.
SNAPSHOT_SENDER = "reports@riskfeed.example"
SNAPSHOT_SUBJECT = "All-client"
EXCLUDED_SERVERS = ("mt4_3", "mt5_1")

# Source system codes.
TRADING_ACCOUNT = 1
LEDGER_BUY = 1
LEDGER_SELL = 0
BALANCE_ENTRY = 6

# Models are trained on labels before this cutoff and evaluated on the rest.
HOLDOUT_START = datetime(2025, 10, 10, 0, 0, 0)


@dataclass(frozen=True)
class ScalpingRules:
    """Thresholds for classifying a set of trades as scalping.

    The share rule fires when trades held under ``short_seconds`` make up at least ``count_share``
    of the trades and ``profit_share`` of the profit. The big-win rule fires when any trade held
    under ``scalp_seconds`` earns more than ``big_win`` (multiplied by ``cent_factor`` for
    statements denominated in cents). Statement rows without a ticket are excluded unless
    ``keep_missing_tickets`` is set.
    """

    short_seconds: int = 120
    scalp_seconds: int = 60
    count_share: Decimal = Decimal("0.2")
    profit_share: Decimal = Decimal("0.1")
    big_win: Decimal = Decimal("200")
    cent_factor: int = 100
    keep_missing_tickets: bool = False

    def __post_init__(self) -> None:
        # Coerce to Decimal: float thresholds would make comparisons inexact at the boundary.
        for name in ("count_share", "profit_share", "big_win"):
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))


@dataclass(frozen=True)
class FileReading:
    """Options for reading input files.

    Files larger than ``block_bytes`` are split across tasks, which does not affect the parsed rows.
    ``encoding`` is the fallback for text files with no byte order mark or declared encoding.
    """

    block_bytes: int = 1 << 20
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if self.block_bytes < 2 or self.block_bytes % 2:
            raise ValueError(
                "block_bytes must be positive and even, so as not to cut UTF-16 units"
            )


@dataclass(frozen=True)
class FastTradeBands:
    """Inclusive bounds on size (standard lots) and hold time that define a fast trade."""

    min_lots: Decimal = Decimal("0.1")
    max_lots: Decimal = Decimal("50")
    min_seconds: int = 0
    max_seconds: int = 180


@dataclass(frozen=True)
class CopyRules:
    """Thresholds for detecting copy trading between two accounts.

    The follower must enter the same symbol and side at most ``lag_seconds`` after the leader, at
    least ``min_followed`` times, and in at least ``1 / one_in`` of each account's entries.
    """

    lag_seconds: int = 2
    min_followed: int = 5
    one_in: int = 5

    def __post_init__(self) -> None:
        if self.lag_seconds < 0 or self.min_followed < 3 or self.one_in < 1:
            raise ValueError(
                "copy rules need lag_seconds >= 0, min_followed >= 3 and one_in >= 1"
            )
