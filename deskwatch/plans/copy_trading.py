"""Graph analysis jobs for accounts that copy each other's trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.amounts import count_or_zero, money_or_zero
from deskwatch.operators.copy_trading import find_copy_links
from deskwatch.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from deskwatch.operators.skew import hash_salt, with_group_values
from deskwatch.plans.inputs import read_current_trades
from deskwatch.scratch import materialize
from deskwatch.settings import CopyRules
from deskwatch.sources.tables import read_table


def copy_trade_links(
    spark: SparkSession, data_dir: str, rules: CopyRules = CopyRules()
) -> DataFrame:
    """Find pairs of accounts that repeatedly open the same trades within seconds of each other."""
    return find_copy_links(read_table(spark, data_dir, "trade_ledger"), rules)


def _build_copy_edges(
    spark: SparkSession, data_dir: str, rules: CopyRules
) -> DataFrame:
    links = copy_trade_links(spark, data_dir, rules)
    return links.select("follower", "leader", "followed").toDF("src", "dst", "weight")


def copy_trade_rings(
    spark: SparkSession, data_dir: str, rules: CopyRules = CopyRules()
) -> DataFrame:
    """Group accounts into copy-trading rings (connected components) and sum each ring's profit."""
    members = connected_components(_build_copy_edges(spark, data_dir, rules)).toDF(
        "login", "ring_id"
    )
    trades = read_current_trades(spark, data_dir)
    profits = trades.groupBy("login").agg(F.sum("profit_usd").alias("profit"))
    totals = {"ring_size": (F.sum, F.lit(1)), "ring_profit": (F.sum, F.col("profit"))}
    rings = with_group_values(
        materialize(members.join(profits, "login", "left")),
        ["ring_id"],
        hash_salt("login"),
        totals,
    )
    profit = money_or_zero("ring_profit").alias("ring_profit")
    return rings.select("login", "ring_id", "ring_size", profit)


def abuse_link_distance(
    spark: SparkSession, data_dir: str, rules: CopyRules = CopyRules()
) -> DataFrame:
    """Find accounts linked to a confirmed abuser by copy trading, with the shortest hop count."""
    abusers = (
        read_table(spark, data_dir, "account_reviews").filter("abusive").select("login")
    )
    distances = find_nearest_sources(_build_copy_edges(spark, data_dir, rules), abusers)
    return distances.withColumnRenamed("node", "login")


def signal_leader_rank(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    rules: CopyRules = CopyRules(),
) -> DataFrame:
    """Score accounts by PageRank on the copy-trading graph to find where signals originate."""
    edges = materialize(_build_copy_edges(spark, data_dir, rules))
    follower_counts = edges.groupBy(F.col("dst").alias("node")).count()
    return (
        page_rank(edges, damping)
        .join(follower_counts, "node", "left")
        .select(
            F.col("node").alias("login"),
            count_or_zero("count").alias("followers"),
            "score",
        )
    )
