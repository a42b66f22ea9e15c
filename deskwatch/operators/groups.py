"""P&L per account and account group, computed from trading server records."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    count_or_zero,
    lots_or_zero,
    money_or_zero,
    sum_lots,
    sum_money,
)
from deskwatch.functions.clock import (
    EPOCH,
    TimestampLike,
    in_time_range,
    timestamp_ntz_literal,
    week_start,
)
from deskwatch.functions.text import matches_like_pattern
from deskwatch.operators.ordered import find_runs
from deskwatch.operators.skew import salted_join
from deskwatch.scratch import materialize
from deskwatch.settings import BALANCE_ENTRY

_PNL_AMOUNTS = ("total_profit", "total_swaps", "net_profit", "recent_week_net_profit")


def filter_enabled_accounts(
    accounts: DataFrame, pattern: str | None = None, case_sensitive: bool = False
) -> DataFrame:
    """Return login and group for enabled accounts, optionally filtered by a group LIKE pattern."""
    enabled_accounts = accounts.filter(F.col("enable") == 1)
    if pattern is not None:
        enabled_accounts = enabled_accounts.filter(
            matches_like_pattern("account_group", pattern, case_sensitive)
        )
    return enabled_accounts.select("login", "account_group")


def is_order() -> Column:
    """Return whether a server row is an order: any non-null command except a balance entry."""
    return F.col("cmd") != BALANCE_ENTRY


def _sum_volume_as_lots() -> Column:
    return lots_or_zero(F.sum("volume") * Decimal("0.01"))


def lifetime_pnl() -> list[Column]:
    """Return lifetime aggregates: trade count, lots, profit, swaps, and profit plus swaps."""
    profit = sum_money("profit")
    swaps = sum_money("swaps")
    return [
        F.count("*").alias("trades"),
        _sum_volume_as_lots().alias("total_lot"),
        profit.alias("total_profit"),
        swaps.alias("total_swaps"),
        money_or_zero(profit + swaps).alias("net_profit"),
    ]


def recent_profit(start: TimestampLike, end: TimestampLike) -> Column:
    """Return the ``recent_week_net_profit`` aggregate. Despite its name, it excludes swaps."""
    in_range = in_time_range("close_time", start, end)
    return sum_money("profit", in_range).alias("recent_week_net_profit")


def aggregate_account_pnl(
    platform_trades: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Aggregate lifetime and recent P&L per login with orders, in one pass. Supports streaming."""
    orders = platform_trades.filter(is_order())
    return orders.groupBy("login").agg(*lifetime_pnl(), recent_profit(start, end))


def zero_fill_accounts(pnl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join ``accounts`` to ``aggregate_account_pnl`` output, zero-filling missing totals.

    Joining after the aggregation avoids skew from high-volume logins.
    """
    return accounts.join(pnl, "login", "left").withColumns(
        {"trades": count_or_zero("trades"), "total_lot": lots_or_zero("total_lot")}
        | {name: money_or_zero(name) for name in _PNL_AMOUNTS}
    )


def filter_account_orders(platform_trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the orders that make up the given accounts' P&L."""
    orders = platform_trades.filter(is_order())
    account_orders = salted_join(orders, accounts.select("login"), "login", "left_semi")
    return account_orders.select(*platform_trades.columns)


def find_accounts_without_orders(
    accounts: DataFrame, platform_trades: DataFrame
) -> DataFrame:
    """Return accounts that have no orders, with the count and sum of their balance entries."""
    is_balance = F.col("cmd") == BALANCE_ENTRY
    activity = platform_trades.groupBy("login").agg(
        F.count_if(is_order()).alias("orders"),
        F.count_if(is_balance).alias("balance_entries"),
        sum_money("profit", is_balance).alias("balance_total"),
    )
    return (
        accounts.join(activity, "login", "left")
        .filter(count_or_zero("orders") == 0)
        .select(
            *accounts.columns,
            count_or_zero("balance_entries").alias("balance_entries"),
            money_or_zero("balance_total").alias("balance_total"),
        )
    )


def roll_up_groups(report: DataFrame) -> DataFrame:
    """Roll up a zero-filled report by account group, by two-letter group suffix and overall."""
    totals = [
        F.count("*").alias("accounts"),
        F.count_if(F.col("trades") > 0).alias("traded_accounts"),
        sum_lots("total_lot").alias("total_lot"),
        *(sum_money(name).alias(name) for name in _PNL_AMOUNTS),
    ]
    level = (
        F.when(F.grouping("suffix") == 1, "all")
        .when(F.grouping("account_group") == 1, "suffix")
        .otherwise("group")
    )
    rollup = (
        report.withColumn("suffix", F.upper(F.right("account_group", F.lit(2))))
        .rollup("suffix", "account_group")
        .agg(level.alias("level"), *totals)
    )
    # A rollup of empty input has no grand total, so union a row of zeros and re-aggregate.
    zero_total = report.limit(0).agg(F.lit("all").alias("level"), *totals)
    group_keys = ["level", "suffix", "account_group"]
    sums = (
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in zero_total.schema
        if f.name not in group_keys
    )
    return (
        rollup.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*sums)
    )


def aggregate_weekly_pnl(platform_trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate the accounts' closed orders by calendar week, with cumulative profit plus swaps."""
    # The server uses 1970-01-01 as a sentinel close time for open orders.
    closed_orders = platform_trades.filter(
        is_order() & (F.col("close_time") > timestamp_ntz_literal(EPOCH))
    )
    cumulative_window = Window.partitionBy("login").orderBy("week_start")
    running_net_profit = F.sum(F.col("week_profit") + F.col("week_swaps")).over(
        cumulative_window
    )
    return (
        closed_orders.groupBy(
            "login", week_start(F.to_date("close_time")).alias("week_start")
        )
        .agg(
            F.count("*").alias("trades"),
            _sum_volume_as_lots().alias("week_lot"),
            sum_money("profit").alias("week_profit"),
            sum_money("swaps").alias("week_swaps"),
        )
        .join(accounts.select("login"), "login")
        .withColumn("running_net_profit", money_or_zero(running_net_profit))
    )


def build_business_group_periods(
    trades: DataFrame, segments: int | None = None
) -> DataFrame:
    """Build each account's business group history as numbered validity periods (SCD Type 2)."""
    periods = find_runs(
        trades.dropna(subset=["login", "close_time", "business_group"]),
        keys=["login"],
        order=["close_time", "ticket"],
        value="business_group",
        continues=lambda previous, current: current == previous,
        segments=segments,
    )
    periods = materialize(periods)

    # An account may change group on every trade, so numbering is also segmented to avoid skew.
    login_window = Window.partitionBy("login").orderBy("segment")
    segment_window = Window.partitionBy("login", "segment").orderBy(
        "close_time", "ticket"
    )
    segment_offsets = (
        periods.groupBy("login", "segment")
        .agg(F.count("*").alias("periods"), F.min("close_time").alias("starts_at"))
        .select(
            "login",
            "segment",
            (F.sum("periods").over(login_window) - F.col("periods")).alias(
                "periods_before"
            ),
            F.lead("starts_at").over(login_window).alias("next_segment_at"),
        )
    )
    return periods.join(segment_offsets, ["login", "segment"]).select(
        "login",
        (F.col("periods_before") + F.row_number().over(segment_window))
        .cast("int")
        .alias("period_no"),
        F.col("first_value").alias("business_group"),
        F.col("close_time").alias("valid_from"),
        F.coalesce(F.lead("close_time").over(segment_window), "next_segment_at").alias(
            "valid_to"
        ),
        F.col("length").alias("trades"),
    )
