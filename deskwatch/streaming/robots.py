"""Streaming jobs that monitor the tracked trading robot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import trading_day
from deskwatch.operators.cash import union_cash_flows
from deskwatch.operators.ledger import is_robot_trade, trade_totals, with_trading_day
from deskwatch.operators.skew import salted_join
from deskwatch.scratch import staged
from deskwatch.settings import DAY_START_HOUR, TRACKED_ROBOT, TRADING_ACCOUNT
from deskwatch.sinks.reports import read_stored
from deskwatch.sinks.upsert import upsert
from deskwatch.streaming.runtime import (
    LiveTable,
    TriggerOptions,
    append_batch,
    append_stream,
    as_broker_time,
    as_event_time,
    read_parquet_stream,
    with_batch_id,
)

_MATCH_COLUMNS = (
    "flow",
    "flow_id",
    "trading_day",
    "login",
    "usd_amount",
    "completion_time",
)


def _read_robot_trades(
    spark: SparkSession, ledger_dir: str, by_robot: Column, pace: TriggerOptions
) -> DataFrame:
    ledger = read_parquet_stream(spark, ledger_dir, "trade_ledger", pace)
    return ledger.dropna(subset=["login", "close_time"]).filter(by_robot)


def trading_day_rollup_stream(
    trades: DataFrame, keys: Sequence[str], lots: str = "lots", lateness: str = "1 hour"
) -> DataFrame:
    """Streaming version of ``roll_up_trading_days``. A day is finalized ``lateness`` after it ends."""
    day_window = F.window("closed_at", "1 day", startTime=f"{DAY_START_HOUR} hours")
    return (
        trades.withColumn("closed_at", as_event_time("close_time"))
        .withWatermark("closed_at", lateness)
        .groupBy(day_window, *keys)
        .agg(*trade_totals(lots))
        .select(as_broker_time("window.start").cast("date").alias("trading_day"), "*")
        .drop("window")
    )


def ea_trading_day_stream(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str,
    pattern: str = TRACKED_ROBOT,
    lateness: str = "1 hour",
    pace: TriggerOptions = TriggerOptions(),
    case_sensitive: bool = False,
) -> LiveTable:
    """Append each trading day's per-account robot totals to ``robot_days`` exactly once.

    Rows that arrive after their day is finalized are handled by ``late_trade_restatement``.
    """
    trades = _read_robot_trades(
        spark, ledger_dir, is_robot_trade(pattern, case_sensitive), pace
    )
    daily_totals = trading_day_rollup_stream(trades, ["login"], lateness=lateness)
    return append_stream(daily_totals, f"{output_dir}/robot_days", pace)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*events.drop("batch_id").columns).agg(
        F.min("batch_id").alias("batch_id")
    )


def _find_new_matches(seen: DataFrame, batch_id: int) -> DataFrame:
    """Join cash flows to robot trading days, keeping matches whose later side arrived in this batch."""
    flows = seen.filter(F.col("flow").isNotNull())
    robot_days = seen.filter(F.col("flow").isNull()).select(
        "login", "trading_day", F.col("batch_id").alias("robot_batch_id")
    )
    return (
        salted_join(flows, robot_days, "login", and_on=["trading_day"])
        .filter(F.greatest("batch_id", "robot_batch_id") == batch_id)
        .select(*_MATCH_COLUMNS)
    )


def ea_cash_flow_stream(
    spark: SparkSession,
    ledger_dir: str,
    deposits_dir: str,
    withdrawals_dir: str,
    output_dir: str,
    pattern: str = TRACKED_ROBOT,
    account_type: int = TRADING_ACCOUNT,
    pace: TriggerOptions = TriggerOptions(),
    case_sensitive: bool = False,
) -> LiveTable:
    """Append deposits and withdrawals with same-day robot trades to ``robot_day_cash_flows``.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state.
    Events are instead stored in a table partitioned by trading day, and each micro-batch reads only
    the partitions it affects.
    """
    path = f"{output_dir}/robot_day_cash_flows"
    state_path = f"{output_dir}/robot_day_events"
    robot_filter = is_robot_trade(pattern, case_sensitive)
    trades = with_trading_day(_read_robot_trades(spark, ledger_dir, robot_filter, pace))
    deposits = read_parquet_stream(spark, deposits_dir, "deposits", pace)
    withdrawals = read_parquet_stream(spark, withdrawals_dir, "withdrawals", pace)
    events = (
        union_cash_flows(deposits, withdrawals, account_type)
        .dropna(subset=["login"])
        .withColumn("trading_day", trading_day("completion_time"))
        .select(*_MATCH_COLUMNS)
        .unionByName(trades.select("trading_day", "login"), allowMissingColumns=True)
    )

    def merge_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _deduplicate_events(existing.unionByName(incoming))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(_deduplicate_events(with_batch_id(batch, batch_id))) as incoming:
            affected_days = upsert(incoming, state_path, "trading_day", merge_events)
        stored_events = read_stored(batch.sparkSession, state_path, incoming.schema)
        matches = _find_new_matches(
            stored_events.filter(F.col("trading_day").isin(affected_days)), batch_id
        )
        append_batch(matches, path, batch_id)

    query = pace.start(events.writeStream.foreachBatch(process_batch), path)
    return LiveTable(query, lambda: read_stored(spark, path, events.schema))
