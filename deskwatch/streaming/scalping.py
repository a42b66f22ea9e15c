"""Streams that apply the scalping rules to ledger rows as they are recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.operators.ledger_scalping import (
    flag_account_trades,
    filter_ledger_big_wins,
)
from deskwatch.operators.ordered import with_running_totals
from deskwatch.operators.ranking import top_n
from deskwatch.operators.scalping import (
    RULE_MEASURES,
    rule_measures,
    meets_scalping_rules,
)
from deskwatch.operators.skew import salted_join
from deskwatch.scratch import staged
from deskwatch.settings import ScalpingRules
from deskwatch.sinks.reports import read_stored
from deskwatch.sinks.versions import VersionedTable
from deskwatch.sources.tables import read_table
from deskwatch.streaming.runtime import (
    LiveTable,
    TriggerOptions,
    append_new_keys,
    read_parquet_stream,
)

_ALERT_SCHEMA = """
    ticket bigint, login bigint, account_group string, symbol string, close_time timestamp_ntz,
    hold_seconds double, profit_usd decimal(18,2), recorded_at timestamp_ntz
"""
_VERDICT_SCHEMA = """
    login bigint, symbol string, total_trades bigint, short_trades_2m bigint, is_scalping boolean,
    first_flagged_at timestamp_ntz
"""
_VERDICT_KEY = ("login", "symbol")


def big_win_alert_stream(
    spark: SparkSession,
    ledger_dir: str,
    data_dir: str,
    output_dir: str,
    rules: ScalpingRules = ScalpingRules(),
    pace: TriggerOptions = TriggerOptions(),
) -> LiveTable:
    """Append one alert to ``big_win_alerts`` for each big sub-minute win as it arrives.

    An alert contains the ticket's first qualifying row and the group from the ``accounts`` table in
    ``data_dir``. Duplicates and corrections never repeat, update or retract an alert.
    """
    path = f"{output_dir}/big_win_alerts"
    big_wins = filter_ledger_big_wins(
        read_parquet_stream(spark, ledger_dir, "trade_ledger", pace), rules
    ).select(
        "ticket",
        "login",
        "symbol",
        "close_time",
        "hold_seconds",
        "profit_usd",
        "recorded_at",
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        account_groups = read_table(batch_df.sparkSession, data_dir, "accounts").drop(
            "enable"
        )
        earliest_wins = top_n(
            batch_df, [F.asc("recorded_at")], 1, by=["ticket"], rank="version"
        )
        with staged(earliest_wins.drop("version")) as staged_wins:
            append_new_keys(
                salted_join(staged_wins, account_groups, "login", "left"),
                path,
                batch_id,
                "ticket",
            )

    query = pace.start(big_wins.writeStream.foreachBatch(write_alerts), path)
    return LiveTable(query, lambda: read_stored(spark, path, _ALERT_SCHEMA))


def compute_verdict_deltas(trades: DataFrame, rules: ScalpingRules) -> DataFrame:
    """Aggregate rule measures by login, symbol and ``recorded_at``, in the state table's schema."""
    return (
        flag_account_trades(trades, rules)
        .groupBy(*_VERDICT_KEY, "recorded_at")
        .agg(*rule_measures())
        .withColumns(
            {
                "is_scalping": F.lit(None).cast("boolean"),
                "first_flagged_at": F.lit(None).cast("timestamp_ntz"),
            }
        )
    )


def apply_verdict_deltas(
    stored_verdicts: DataFrame, steps: DataFrame, rules: ScalpingRules
) -> DataFrame:
    """Apply deltas to the stored verdicts in time order, evaluating the rules after each one.

    ``steps`` is the output of ``compute_verdict_deltas``. A stored verdict is treated as a single
    cumulative delta at its latest ``recorded_at``. Late-arriving rows are evaluated together with
    it, never on their own.
    """
    recorded_at = F.col("recorded_at")
    flagged_at = F.col("first_flagged_at")
    timeline = stored_verdicts.unionByName(steps).withColumn(
        "is_stored", F.isnotnull("is_scalping")
    )
    carry_forward_cols = ["is_stored", "first_flagged_at"]
    running_totals = with_running_totals(
        timeline,
        _VERDICT_KEY,
        "recorded_at",
        F.to_date(recorded_at),
        RULE_MEASURES,
        carry_forward_cols,
    )
    is_flagged = meets_scalping_rules(rules, "running_")
    recomputed_flagged_at = F.when(
        F.bool_or("is_stored"),
        F.min(F.when(is_flagged & F.col("running_is_stored"), recorded_at)),
    ).otherwise(F.min(F.when(is_flagged, recorded_at)))
    # A flag set at the latest stored timestamp is re-evaluated only if new rows share that timestamp.
    needs_reevaluation = F.bool_or(
        ~F.col("is_stored") & recorded_at.eqNullSafe(F.col("running_first_flagged_at"))
    )
    retained_flagged_at = F.when(~needs_reevaluation, F.min(flagged_at))
    return (
        running_totals.groupBy(*_VERDICT_KEY)
        .agg(
            F.max(recorded_at).alias("recorded_at"),
            *(F.sum(m).cast(steps.schema[m].dataType).alias(m) for m in RULE_MEASURES),
            F.coalesce(retained_flagged_at, recomputed_flagged_at).alias(
                "first_flagged_at"
            ),
        )
        .withColumn("is_scalping", meets_scalping_rules(rules))
    )


def _get_state_table(output_dir: str, schema: StructType) -> VersionedTable:
    return VersionedTable(f"{output_dir}/scalping_state", _VERDICT_KEY, schema)


def read_scalping_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current verdicts maintained by ``scalping_state_stream``."""
    return _get_state_table(output_dir, StructType.fromDDL(_VERDICT_SCHEMA)).read(spark)


def scalping_state_stream(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str,
    rules: ScalpingRules = ScalpingRules(),
    pace: TriggerOptions = TriggerOptions(),
) -> LiveTable:
    """Maintain a running verdict per account and symbol in ``scalping_state``.

    ``first_flagged_at`` is when the running totals first met the scalping rules. It is retained
    even if they no longer do. Each micro-batch upserts verdicts only for the keys it contains.
    """
    trades = read_parquet_stream(spark, ledger_dir, "trade_ledger", pace).select(
        *_VERDICT_KEY, "open_time", "close_time", "profit_usd", "recorded_at"
    )

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        with staged(compute_verdict_deltas(batch_df, rules)) as deltas:
            state_table.write(
                apply_verdict_deltas(
                    state_table.look_up(deltas, batch_id), deltas, rules
                ),
                batch_id,
            )

    state_table = _get_state_table(
        output_dir, compute_verdict_deltas(trades, rules).schema
    )
    query = pace.start(
        trades.writeStream.foreachBatch(upsert_verdicts), state_table.path
    )
    return LiveTable(query, lambda: read_scalping_state(spark, output_dir))
