"""Jobs that read ``statement_rows``, the archive of statements already parsed into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import TimestampLike
from deskwatch.operators.ledger import split_by_time
from deskwatch.operators.profit_share import label_profit_shares, compute_profit_shares
from deskwatch.operators.scalping import (
    SYMBOL_KEY,
    compare_invalid_time_verdicts,
    measure_symbols,
    order_scalping_report,
    pick_top_symbols,
    build_scalping_report,
    summarize_cases,
)
from deskwatch.operators.statement_history import (
    build_trade_history,
    deduplicate_statement_trades,
)
from deskwatch.operators.statement_trades import select_big_win_evidence, prepare_trades
from deskwatch.scratch import resolve_output_dir, staged
from deskwatch.settings import REPORT_END, ScalpingRules
from deskwatch.sinks.reports import (
    read_stored,
    refresh_partitions,
    write_partitions,
    write_report_table,
)
from deskwatch.sinks.upsert import ticket_bucket, upsert
from deskwatch.sources.tables import read_table


def _read_trades(spark: SparkSession, data_dir: str, rules: ScalpingRules) -> DataFrame:
    return prepare_trades(read_table(spark, data_dir, "statement_rows"), rules)


def _compute_chart_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measure_symbols(
        _read_trades(spark, data_dir, ScalpingRules()), [*SYMBOL_KEY, "platform"]
    )


def statement_trades(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Return all closed statement trades with typed columns, hold times and scalping flags."""
    trades = _read_trades(spark, data_dir, rules)
    flag_columns = [
        "is_short",
        "is_scalping",
        "is_cent_account",
        "is_1m_big_win",
        "profit_volume",
    ]
    return trades.select(
        *trades.drop("platform", "login", "issued_at", *flag_columns).columns,
        *flag_columns,
    )


def big_win_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platform: str | None = None,
    rules: ScalpingRules = ScalpingRules(),
) -> DataFrame:
    """Select high-profit statement trades held for under a minute as compliance evidence.

    Writes ``big_win_trades`` partitioned by platform. Set ``platform`` to overwrite one partition.
    """
    evidence = select_big_win_evidence(_read_trades(spark, data_dir, rules))
    if platform is not None:
        evidence = evidence.filter(F.col("platform") == platform)
    path = f"{resolve_output_dir(spark, output_dir)}/big_win_trades"
    return refresh_partitions(
        evidence, path, "platform", lambda partition: platform in (None, partition)
    )


def symbol_measures(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Compute the sixteen base measures per statement and symbol."""
    return measure_symbols(_read_trades(spark, data_dir, rules))


def scalping_verdicts(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Return each symbol's scalping verdict, reason and rank within its statement."""
    report = build_scalping_report(_read_trades(spark, data_dir, rules), rules)
    ratio_columns = (
        "avg_holding_seconds",
        "profit_per_lot",
        "trades_2m_percent",
        "profit_2m_percent",
    )
    return order_scalping_report(
        report.select(*SYMBOL_KEY, *ratio_columns, "is_scalping", "reason")
    )


def top_symbols(
    spark: SparkSession, data_dir: str, n: int | None = 12, by_abs_profit: bool = True
) -> DataFrame:
    """Return the ``n`` symbols with the largest profit or loss per statement, for charting.

    If ``n`` is ``None``, all symbols are ranked.
    """
    report = build_scalping_report(_read_trades(spark, data_dir, ScalpingRules()))
    return pick_top_symbols(report, n, by_abs_profit).select(
        "statement_id", "symbol_rank", "symbol", "total_trades", "total_profit"
    )


def profit_share_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down each symbol's profit by buy and sell side. Writes ``profit_share``."""
    breakdown = compute_profit_shares(_compute_chart_measures(spark, data_dir))
    return write_report_table(
        breakdown, f"{resolve_output_dir(spark, output_dir)}/profit_share"
    )


def profit_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the labels and caption for each symbol's buy/sell profit chart."""
    return label_profit_shares(_compute_chart_measures(spark, data_dir))


def statement_case_summary(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Return one summary row per statement for the compliance queue, even if it has no trades."""
    rows = read_table(spark, data_dir, "statement_rows")
    statements = rows.select("statement_id", "platform", "login").distinct()
    return summarize_cases(statements, prepare_trades(rows, rules), rules)


def scalping_bad_time_check(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Find verdicts based on unparseable or reversed timestamps to catch false positives."""
    return compare_invalid_time_verdicts(_read_trades(spark, data_dir, rules), rules)


def merge_statements(rows: DataFrame, output_root: str) -> DataFrame:
    """Upsert statements into the trade history under ``output_root`` and return the full history.

    The ``trade_sightings`` table records which statements contain each trade, making the merge
    idempotent. The ``trade_history`` table is rebuilt from it for the affected buckets only.
    """

    def add_bucket(trades: DataFrame) -> DataFrame:
        return trades.withColumn("bucket", ticket_bucket())

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return add_bucket(deduplicate_statement_trades(existing.unionByName(updates)))

    path = f"{output_root}/trade_sightings"
    with staged(
        add_bucket(deduplicate_statement_trades(prepare_trades(rows)))
    ) as incoming_trades:
        affected_buckets = upsert(incoming_trades, path, "bucket", merge)
    stored_trades = read_stored(rows.sparkSession, path, incoming_trades.schema)
    history = add_bucket(
        build_trade_history(
            stored_trades.filter(F.col("bucket").isin(affected_buckets))
        )
    )
    return write_partitions(history, f"{output_root}/trade_history", "bucket").drop(
        "bucket"
    )


def statement_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[TimestampLike] = (REPORT_END,),
) -> DataFrame:
    """Merge overlapping and reissued statements into a deduplicated trade history.

    The archive is split into batches by ``issued_at`` at the given ``cutoffs``. Each batch is
    committed before the next begins, and the result does not depend on the batch boundaries.
    """
    output_root = resolve_output_dir(spark, output_dir)
    for batch in split_by_time(
        read_table(spark, data_dir, "statement_rows"), "issued_at", cutoffs
    ):
        history = merge_statements(batch, output_root)
    return history
