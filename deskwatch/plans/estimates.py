"""Approximate dashboard metrics, computed in one pass over the ledger with small, bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.operators import sketches
from deskwatch.operators.ledger import is_fast_trade, is_robot_trade
from deskwatch.settings import TRACKED_ROBOT
from deskwatch.sources.tables import read_table


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Estimate daily and trailing-week counts of active, robot-using and fast-trading accounts."""
    is_robot = is_robot_trade(pattern, case_sensitive)
    segments = {"all": F.lit(True), "robot": is_robot, "fast": is_fast_trade()}
    return sketches.estimate_active_accounts(
        read_table(spark, data_dir, "trade_ledger"), segments
    )


def approx_hold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hold-time percentiles per symbol and month, to evaluate the scalping thresholds."""
    return sketches.estimate_hold_quantiles(read_table(spark, data_dir, "trade_ledger"))


def approx_frequent_comments(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent order comments, as candidates for the next robot to track.

    Every comment that appears in at least ``min_share`` of commented rows is returned. A few just
    below the threshold may also be included.
    """
    return sketches.find_frequent_comments(
        read_table(spark, data_dir, "trade_ledger"), min_share
    )


def approx_robot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account overlap for each pair of robots, to detect one running under two names."""
    return sketches.estimate_family_overlap(read_table(spark, data_dir, "trade_ledger"))
