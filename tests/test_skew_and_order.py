"""Tests that skew-resistant operators match reference implementations and balance partitions."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskwatch.operators import skew
from deskwatch.operators.groups import build_business_group_periods
from deskwatch.operators.ledger import is_robot_trade
from deskwatch.operators.market import with_retracement
from deskwatch.operators.ordered import find_runs, with_running_totals
from deskwatch.operators.robot_behaviour import find_martingale_runs
from deskwatch.plans.groups_sql import GROUP_HISTORY_SQL
from deskwatch.plans.inputs import read_current_trades
from deskwatch.plans.risk import trade_retracement
from deskwatch.plans.risk_sql import RETRACEMENT_SQL
from deskwatch.plans.robots_sql import DOUBLING_RUNS_SQL
from deskwatch.plans.surveillance import account_markouts, off_market_trades
from deskwatch.plans.surveillance_sql import MARKOUTS_SQL, OFF_MARKET_SQL
from deskwatch.session import session_settings
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.tables import create_df


@pytest.fixture
def always_shuffling(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 60% of rows have key 0 and 20% have a null key."""
    bucket = F.col("id") % 5
    key = F.when(bucket < 3, 0).when(bucket == 3, F.col("id"))
    return spark.range(0, 4000, 1, 32).withColumn("key", key)


def collect_with_partition_id(df) -> list[tuple]:
    return collect_tuples(df.withColumn("task", F.spark_partition_id()))


def assert_balanced_partitions(rows: list[tuple]) -> None:
    partition_ids = [row[-1] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.35 * len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, facts, always_shuffling, how):
    lookup = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    rows = collect_with_partition_id(skew.salted_join(facts, lookup, "key", how))
    assert_same_rows(
        [row[:-1] for row in rows], collect_tuples(facts.join(lookup, "key", how))
    )
    assert_balanced_partitions(rows)


def test_salted_join_balances_skewed_null_keys(spark, facts, always_shuffling):
    mostly_null = facts.withColumn("key", F.nullif("key", F.lit(0)))
    lookup = create_df(spark, "key long, name string", [(3, "c")])
    assert_balanced_partitions(
        collect_with_partition_id(skew.salted_join(mostly_null, lookup, "key", "left"))
    )


def test_group_values(facts, always_shuffling):
    non_null_facts = facts.dropna()
    aggregations = {"top": (F.max, F.col("id")), "size": (F.sum, F.lit(1))}
    rows = collect_with_partition_id(
        skew.with_group_values(
            non_null_facts, ["key"], skew.hash_salt("id"), aggregations
        )
    )
    window = Window.partitionBy("key")
    expected = non_null_facts.select(
        "key", "id", F.max("id").over(window), F.count("*").over(window)
    )
    assert_same_rows([row[:-1] for row in rows], collect_tuples(expected))
    assert_balanced_partitions(rows)


def test_running_totals(facts, always_shuffling):
    events = facts.withColumns(
        {"at": F.floor(F.col("id") / 7), "amount": F.nullif(F.hash("id") % 9, F.lit(0))}
    )
    totals = with_running_totals(
        events, ["key"], "at", F.floor(F.col("at") / 10), ["amount"], ["id"]
    )
    window = Window.partitionBy("key").orderBy("at")
    expected = events.select(
        "*", F.sum("amount").over(window), F.max("id").over(window)
    )
    rows = collect_with_partition_id(totals)
    assert_same_rows([row[:-1] for row in rows], collect_tuples(expected))
    assert_balanced_partitions(rows)


@pytest.mark.parametrize("segments", [1, 7, 60])
def test_runs_are_merged_across_segments(spark, segments):
    rng = Random(segments)
    chunks = [[rng.randrange(3)] * rng.choice([1, 1, 2, 5, 40]) for _ in range(40)]
    values = [value for chunk in chunks for value in chunk]
    rows = [
        (key, position, value, 2)
        for key in (1, 2)
        for position, value in enumerate(values)
    ]
    df = create_df(
        spark, "key long, at long, value long, weight long", rng.sample(rows, len(rows))
    )
    runs = find_runs(
        df, ["key"], ["at"], "value", lambda a, b: a == b, ["weight"], segments
    )

    run_lengths = [(value, len(list(run))) for value, run in groupby(values)]
    run_starts = accumulate([0, *(length for _, length in run_lengths)])
    expected = [
        (start, v, v, length, 2 * length)
        for start, (v, length) in zip(run_starts, run_lengths)
    ]
    assert_same_rows(
        collect_tuples(runs.drop("segment")),
        [(k, *run) for k in (1, 2) for run in expected],
    )


def test_run_reports_are_independent_of_segment_count(spark, awkward_dir):
    trades = read_current_trades(spark, awkward_dir)
    assert_matches_sql(
        build_business_group_periods(trades, segments=40),
        GROUP_HISTORY_SQL,
        awkward_dir,
    )
    martingale_runs = find_martingale_runs(trades.filter(is_robot_trade()), segments=40)
    assert_matches_sql(martingale_runs, DOUBLING_RUNS_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (trade_retracement, RETRACEMENT_SQL),
        (off_market_trades, OFF_MARKET_SQL),
        (account_markouts, MARKOUTS_SQL),
    ],
    ids=["retracement", "off market", "markouts"],
)
def test_results_are_unchanged_when_bars_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, capsys, job, sql
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    result = job(spark, awkward_dir)
    result.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert assert_matches_sql(result, sql, awkward_dir) > 0


def test_skewed_symbol_day_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    time_exprs = [
        f"timestamp_ntz'2025-09-01 10:00' AS {prefix}_time"
        for prefix in ("open", "close", "bar")
    ]
    trades = spark.range(8000, numPartitions=16).selectExpr(
        "'AAA' AS symbol", "1 AS cmd", *time_exprs
    )
    bars = trades.selectExpr(
        "symbol", "bar_time", "1.0 AS low", "3.0 AS high"
    ).distinct()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = with_retracement(trades.withColumn("open_price", F.expr("2.5")), bars)
        partition_counts = collect_tuples(
            result.groupBy(F.spark_partition_id(), "retracement").count()
        )
    assert {retracement for _, retracement, _ in partition_counts} == {1.5}
    assert (
        sum(count for *_, count in partition_counts)
        == 8000
        >= 2 * max(count for *_, count in partition_counts)
    )
