"""Aggregate trades, profit and cash flows for users of trading robots (expert advisors, "EAs").

A robot is identified by the comment it sets on its orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import sum_counts, sum_lots, sum_money
from deskwatch.functions.clock import DAY, HOUR, seconds_interval, trading_day
from deskwatch.operators.cash import CASH_TOTALS, attach_cash_totals, cash_flow_totals
from deskwatch.operators.ledger import (
    close_time_bounds,
    comment_family,
    has_comment,
    matches_login,
    trade_totals,
    roll_up_trading_days,
    with_trading_day,
)
from deskwatch.operators.ranking import rank_boards
from deskwatch.settings import DAY_START_HOUR

BOARD_SIZE = 30


def filter_commented_trades(ledger: DataFrame, login: int | None = None) -> DataFrame:
    """Return trades that have a comment, for the given login or all known logins."""
    return ledger.filter(matches_login(login) & has_comment())


def first_business_group() -> Column:
    """Return an aggregate expression for the ``business_group`` of the earliest closed trade.

    Ties are broken by open time and then by group, both ascending with nulls last.
    """
    sort_key = F.struct(
        "close_time",
        F.isnull("open_time").alias("no_open_time"),
        "open_time",
        F.isnull("business_group").alias("no_group"),
        "business_group",
    )
    first_trade = F.min(F.when(F.col("close_time").isNotNull(), sort_key))
    return first_trade["business_group"].alias("business_group")


def summarize_accounts(trades: DataFrame) -> DataFrame:
    """Aggregate lots, profit, trade count, first business group and close time range per login."""
    account_trades = trades.filter(F.col("login").isNotNull())
    return account_trades.groupBy("login").agg(
        *trade_totals(), first_business_group(), *close_time_bounds()
    )


def build_robot_boards(summary: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """Build the ``lots`` and ``profit`` leaderboards from the output of ``summarize_accounts``."""
    boards = {"lots": "total_lots", "profit": "total_profit"}
    return rank_boards(summary.drop("first_close", "last_close"), boards, ["login"], n)


def aggregate_activity_totals(trades: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Return one row of total lots, profit, deposits and withdrawals, each defaulting to 0."""
    activity = trades.unionByName(cash_flows, allowMissingColumns=True)
    return activity.agg(*trade_totals(), *cash_flow_totals()).drop("trade_count")


def aggregate_activity_by_login(trades: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Aggregate activity totals, trade count and first business group per login in either input."""
    return (
        trades.unionByName(cash_flows, allowMissingColumns=True)
        .groupBy("login")
        .agg(
            F.count_if(F.col("flow").isNull()).alias("trade_count"),
            sum_lots("lots").alias("total_lots"),
            sum_money("profit_usd").alias("total_profit"),
            first_business_group(),
            *cash_flow_totals(),
        )
    )


def _cohort_totals() -> list[Column]:
    return [
        F.count("login").alias("accounts"),
        sum_counts("trade_count").alias("trade_count"),
        sum_lots("total_lots").alias("total_lots"),
        sum_money("total_profit").alias("total_profit"),
    ]


def _cohort_cash_totals() -> list[Column]:
    return [sum_money(name).alias(name) for name in CASH_TOTALS]


def aggregate_activity_by_day(trades: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Aggregate a robot's trades per trading day, with its active users' same-day cash flows."""
    dated_flows = cash_flows.withColumn("trading_day", trading_day("completion_time"))
    return (
        roll_up_trading_days(trades, ["login"])
        .transform(attach_cash_totals, dated_flows, "trading_day", "login")
        .groupBy("trading_day")
        .agg(*_cohort_totals(), *_cohort_cash_totals())
    )


def aggregate_activity_by_family(ledger: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Aggregate totals and win rate per comment family; user cash flows count once per family."""
    win_rate = F.sum("wins") / F.sum("trade_count")
    return (
        ledger.filter(has_comment())
        .groupBy(comment_family().alias("family"), "login")
        .agg(*trade_totals(), F.count_if(F.col("profit_usd") > 0).alias("wins"))
        .filter(F.col("family").isNotNull())
        .transform(attach_cash_totals, cash_flows, "login")
        .groupBy("family")
        .agg(*_cohort_totals(), win_rate.alias("win_rate"), *_cohort_cash_totals())
    )


def compare_published_and_final_totals(
    trades: DataFrame, delay_hours: int
) -> DataFrame:
    """Compare published totals with totals including late-arriving rows, per trading day and login.

    A day is published ``delay_hours`` after it ends, using the rows recorded before that cutoff.
    """
    midnight = F.col("trading_day").cast("timestamp_ntz")
    is_on_time = F.col("recorded_at") < midnight + seconds_interval(
        DAY + (DAY_START_HOUR + delay_hours) * HOUR
    )
    return (
        with_trading_day(trades.filter(F.col("login").isNotNull()))
        .groupBy("trading_day", "login")
        .agg(
            F.count_if(is_on_time).alias("published_trades"),
            sum_lots("lots", is_on_time).alias("published_lots"),
            sum_money("profit_usd", is_on_time).alias("published_profit"),
            F.count("*").alias("trade_count"),
            sum_lots("lots").alias("total_lots"),
            sum_money("profit_usd").alias("total_profit"),
        )
    )
