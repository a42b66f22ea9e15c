"""Daily leaderboards of the top client snapshot accounts and the top fast traders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.clock import HOUR, seconds_interval
from deskwatch.operators.ledger import is_fast_trade, with_trading_day
from deskwatch.operators.ranking import rank_boards
from deskwatch.settings import DAY_START_HOUR, EXCLUDED_SERVERS, FastTradeBands

SNAPSHOT_BOARD_SIZE = 20
FAST_BOARD_SIZE = 10

FAST_KEY = ("login", "business_group")
_SNAPSHOT_COLUMNS = ("sid", "login", "account_group", "volume_lots", "net_profit")


def exclude_servers(
    snapshot: DataFrame, servers: Sequence[str] = EXCLUDED_SERVERS
) -> DataFrame:
    """Drop rows whose ``sid`` exactly matches one of ``servers``. Null ``sid`` rows are kept."""
    return snapshot.filter(F.col("sid").isNull() | ~F.col("sid").isin(list(servers)))


def build_snapshot_boards(
    snapshot: DataFrame, top_n: int = SNAPSHOT_BOARD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ``lots`` and ``profit`` leaderboards from unaggregated snapshot rows."""
    board_metrics = {"lots": "volume_lots", "profit": "net_profit"}
    return rank_boards(
        snapshot.select(*by, *_SNAPSHOT_COLUMNS),
        board_metrics,
        _SNAPSHOT_COLUMNS,
        top_n,
        by,
    )


def summarize_fast_trades(fast_trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate count, standard lots and profit per login and business group.

    Total profit is null if every profit in the group is null.
    """
    return fast_trades.groupBy(*by, *FAST_KEY).agg(
        F.count("*").alias("trade_count"),
        F.sum("std_lots").alias("total_lots"),
        F.sum("profit_usd").alias("total_profit_usd"),
    )


def summarize_daily_fast_trades(
    ledger: DataFrame, bands: FastTradeBands = FastTradeBands()
) -> DataFrame:
    """Summarize fast trades for each trading day."""
    return summarize_fast_trades(
        with_trading_day(ledger.filter(is_fast_trade(bands))), ["trading_day"]
    )


def build_fast_boards(
    summary: DataFrame, top_n: int = FAST_BOARD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ``lots`` and ``profit`` leaderboards from ``summarize_fast_trades`` output."""
    board_metrics = {"lots": "total_lots", "profit": "total_profit_usd"}
    return rank_boards(summary.drop("trade_count"), board_metrics, FAST_KEY, top_n, by)


def build_daily_fast_boards(
    ledger: DataFrame,
    top_n: int = FAST_BOARD_SIZE,
    bands: FastTradeBands = FastTradeBands(),
) -> DataFrame:
    """Build the fast-trader leaderboards for each trading day."""
    return build_fast_boards(
        summarize_daily_fast_trades(ledger, bands), top_n, ["trading_day"]
    )


def summarize_morning_fast_trades(
    ledger: DataFrame, bands: FastTradeBands = FastTradeBands()
) -> DataFrame:
    """Summarize fast trades per ``report_date`` over the 24 hours up to that trading day's start.

    Both bounds are inclusive, so a trade closed exactly on the boundary counts in two reports.
    """
    day = F.col("trading_day")
    closed_at_day_start = F.col("close_time") == day.cast(
        "timestamp_ntz"
    ) + seconds_interval(DAY_START_HOUR * HOUR)
    report_dates = F.when(closed_at_day_start, F.array(day, day + 1)).otherwise(
        F.array(day + 1)
    )
    fast_trades = with_trading_day(ledger.filter(is_fast_trade(bands)))
    return summarize_fast_trades(
        fast_trades.withColumn("report_date", F.explode(report_dates)), ["report_date"]
    )


def build_morning_boards(
    snapshot: DataFrame, fast_summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union the four morning report leaderboards. ``sid`` is null for fast traders."""

    def standardize_boards(
        prefix: str, boards: DataFrame, **column_mapping: str
    ) -> DataFrame:
        board_name = F.concat(F.lit(f"{prefix}_"), "board")
        return boards.withColumn("board", board_name).withColumnsRenamed(column_mapping)

    ranked_snapshot = build_snapshot_boards(snapshot, by=by)
    snapshot_boards = standardize_boards(
        "snapshot", ranked_snapshot, volume_lots="lots", net_profit="profit"
    )
    fast_boards = standardize_boards(
        "fast",
        build_fast_boards(fast_summary, by=by),
        business_group="account_group",
        total_lots="lots",
        total_profit_usd="profit",
    )
    return snapshot_boards.unionByName(fast_boards, allowMissingColumns=True)


def find_board_streaks(daily_boards: DataFrame) -> DataFrame:
    """Find each login's streaks of consecutive dates on a board, with the best rank per streak."""
    window = Window.partitionBy("board", "login").orderBy("trading_day")
    # Gaps and islands: the date minus its dense rank is constant within a streak.
    streak_key = F.date_sub("trading_day", F.dense_rank().over(window))
    first_day = F.min("trading_day")
    last_day = F.max("trading_day")
    return (
        daily_boards.filter(F.col("login").isNotNull())
        .withColumn("streak", streak_key)
        .groupBy("board", "login", "streak")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            (F.datediff(last_day, first_day) + 1).alias("days"),
            F.min("board_rank").alias("best_rank"),
        )
        .drop("streak")
    )
