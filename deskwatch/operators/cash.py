"""Deposits and withdrawals, and how they relate to an account's trading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    count_or_zero,
    lots_or_zero,
    money_or_zero,
    sum_money,
)
from deskwatch.functions.clock import HOUR, TimestampLike, seconds_interval, trading_day
from deskwatch.operators.ledger import filter_time_range, matches_login
from deskwatch.operators.ordered import with_running_totals, with_totals_as_of
from deskwatch.operators.skew import salted_join
from deskwatch.scratch import materialize
from deskwatch.settings import TRADING_ACCOUNT

CASH_TOTALS = ("total_deposit", "total_withdraw")

_FLOW_COLUMNS = ("login", "account_type", "usd_amount", "completion_time")


def filter_completed_flows(
    df: DataFrame, flow_type: str, account_type: int = TRADING_ACCOUNT
) -> DataFrame:
    """Return the completed rows of the ``deposit`` or ``withdrawal`` table for one account type.

    ``flow`` and ``flow_id`` identify a transaction. Duplicates and amount signs are preserved.
    """
    is_completed = (F.col("account_type") == account_type) & F.col(
        "completion_time"
    ).isNotNull()
    return df.filter(is_completed).select(
        F.lit(flow_type).alias("flow"),
        F.col(f"{flow_type}_id").alias("flow_id"),
        *_FLOW_COLUMNS,
    )


def union_cash_flows(
    deposits: DataFrame, withdrawals: DataFrame, account_type: int = TRADING_ACCOUNT
) -> DataFrame:
    """Apply ``filter_completed_flows`` to deposits and withdrawals and union the results."""
    return filter_completed_flows(deposits, "deposit", account_type).unionByName(
        filter_completed_flows(withdrawals, "withdrawal", account_type)
    )


def cash_flow_totals() -> list[Column]:
    """Return the ``total_deposit`` and ``total_withdraw`` aggregates. They are not netted."""
    return [
        sum_money("usd_amount", F.col("flow") == flow_type).alias(name)
        for flow_type, name in zip(("deposit", "withdrawal"), CASH_TOTALS)
    ]


def attach_cash_totals(summary: DataFrame, flows: DataFrame, *keys: str) -> DataFrame:
    """Left-join ``cash_flow_totals`` on ``keys``, filling missing totals with 0.

    Flows are aggregated before the join to avoid row fan-out.
    """
    totals = flows.groupBy(*keys).agg(*cash_flow_totals())
    joined = summary.join(totals, list(keys), "left")
    return joined.withColumns({name: money_or_zero(name) for name in CASH_TOTALS})


def filter_account_flows(
    flows: DataFrame,
    start: TimestampLike,
    end: TimestampLike | None = None,
    login: int | None = None,
) -> DataFrame:
    """Filter flows by completion time and optionally by login, regardless of trading activity."""
    return filter_time_range(flows, "completion_time", start, end).filter(
        matches_login(login)
    )


def filter_cohort_flows(
    flows: DataFrame,
    trades: DataFrame,
    start: TimestampLike,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return flows completed in a time range by the logins in ``trades``.

    The semi join neither adds nor removes duplicates.
    """
    in_range = filter_account_flows(flows, start, end)
    cohort = trades.select("login").distinct()
    return salted_join(in_range, cohort, "login", "left_semi").select(*flows.columns)


def _select_withdrawal_columns(
    flows: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    withdrawal_id = F.col("flow_id").alias("withdrawal_id")
    return flows.select(
        withdrawal_id, "login", "completion_time", "usd_amount", *extra_cols
    )


def match_withdrawals_to_wins(
    withdrawals: DataFrame, wins: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return withdrawals made 0 to ``lookback_hours`` after winning trades, with the win totals.

    Each win is added to its account's running total at close and subtracted just after the window
    ends, so each withdrawal needs only an as-of lookup of that total.
    """
    close_time = F.col("close_time")
    profit = F.col("profit_usd")
    expires_at = (
        close_time
        + seconds_interval(lookback_hours * HOUR)
        + F.expr("INTERVAL 1 MICROSECOND")
    )
    is_start = F.col("sign") == 1
    deltas = (
        wins.dropna(subset=["login", "close_time"])
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            "login",
            F.when(is_start, close_time).otherwise(expires_at).alias("completion_time"),
        )
        .agg(
            F.sum("sign").alias("big_wins"),
            F.sum(F.when(is_start, profit).otherwise(-profit)).alias("big_win_profit"),
            F.max(close_time).alias("last_win_time"),
        )
    )
    matched = with_totals_as_of(
        withdrawals.dropna(subset=["login"]),
        deltas,
        "login",
        "completion_time",
        sums=["big_wins", "big_win_profit"],
        maxima=["last_win_time"],
    )
    win_profit = money_or_zero("big_win_profit").alias("big_win_profit")
    return _select_withdrawal_columns(
        matched.filter("big_wins > 0"), "big_wins", win_profit, "last_win_time"
    )


def compute_turnover_since_deposit(flows: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each withdrawal with the account's latest deposit and the turnover between the two.

    Each flow gets its account's cumulative trade totals as of its completion time. Turnover is the
    withdrawal's totals minus the deposit's. ``flows`` must already be deduplicated.
    """
    null_fillers = {
        "trades": count_or_zero,
        "total_lots": lots_or_zero,
        "total_profit": money_or_zero,
    }
    trade_totals = (
        trades.dropna(subset=["login", "close_time"])
        .groupBy("login", F.col("close_time").alias("completion_time"))
        .agg(
            F.count("*").alias("trades"),
            F.sum("std_lots").alias("total_lots"),
            F.sum("profit_usd").alias("total_profit"),
        )
    )
    valid_flows = flows.dropna(subset=["login"])
    flows_with_totals = with_totals_as_of(
        valid_flows, trade_totals, "login", "completion_time", sums=list(null_fillers)
    )
    deposit = F.when(
        F.col("flow") == "deposit",
        F.struct("completion_time", "flow_id", *null_fillers),
    )
    timeline = materialize(flows_with_totals).withColumn("deposit", deposit)
    flows_with_deposit = with_running_totals(
        timeline,
        ["login"],
        "completion_time",
        F.to_date("completion_time"),
        maxima=["deposit"],
    )
    latest_deposit = F.col("running_deposit")
    return _select_withdrawal_columns(
        flows_with_deposit.filter(F.col("flow") == "withdrawal"),
        latest_deposit["flow_id"].alias("deposit_id"),
        latest_deposit["completion_time"].alias("deposit_time"),
        *(
            fill(fill(name) - fill(latest_deposit[name])).alias(name)
            for name, fill in null_fillers.items()
        ),
    )


def compute_daily_balance(trades: DataFrame, flows: DataFrame) -> DataFrame:
    """Sum cash flows and trading profit per account and trading day, with a running net change."""
    profit_flows = trades.select(
        "login",
        F.lit("profit").alias("flow"),
        F.col("profit_usd").alias("usd_amount"),
        F.col("close_time").alias("completion_time"),
    )
    flow_types = {"deposited": "deposit", "withdrawn": "withdrawal", "profit": "profit"}
    net_change = F.col("deposited") - F.col("withdrawn") + F.col("profit")
    running_window = Window.partitionBy("login").orderBy("trading_day")
    return (
        profit_flows.unionByName(flows.select(*profit_flows.columns))
        .dropna(subset=["login", "completion_time"])
        .groupBy("login", trading_day("completion_time").alias("trading_day"))
        .agg(
            *(
                sum_money("usd_amount", F.col("flow") == f).alias(c)
                for c, f in flow_types.items()
            )
        )
        .withColumn("net_change", money_or_zero(net_change))
        .withColumn(
            "running_change", money_or_zero(F.sum("net_change").over(running_window))
        )
    )
