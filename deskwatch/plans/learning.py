"""ML jobs for patterns that fixed rules cannot capture. Trades are deduplicated by ticket."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.clock import TimestampLike
from deskwatch.models.abuse import score_accounts
from deskwatch.models.anomalies import (
    aggregate_daily_signals,
    rank_account_days,
    score_account_days,
)
from deskwatch.models.hidden_robot import score_trades
from deskwatch.models.robot_discovery import discover_families
from deskwatch.models.styles import cluster_styles, build_style_features
from deskwatch.operators.ledger import is_robot_trade
from deskwatch.plans.inputs import read_current_trades, read_distinct_flows
from deskwatch.settings import HOLDOUT_START, TRACKED_ROBOT
from deskwatch.sources.tables import read_tables


def abusive_account_classifier(
    spark: SparkSession, data_dir: str, holdout_start: TimestampLike = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on past compliance decisions and score accounts for review."""
    accounts, decisions = read_tables(spark, data_dir, "accounts", "account_reviews")
    return score_accounts(
        accounts, decisions, read_current_trades(spark, data_dir), holdout_start
    )


def hidden_robot_trades(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    holdout_start: TimestampLike = HOLDOUT_START,
    case_sensitive: bool = False,
) -> DataFrame:
    """Train a classifier to detect a robot's trades when the comment is blank."""
    is_robot = is_robot_trade(pattern, case_sensitive)
    return score_trades(read_current_trades(spark, data_dir), is_robot, holdout_start)


def trading_style_clusters(
    spark: SparkSession,
    data_dir: str,
    styles: int = 5,
    min_trades: int = 5,
    pattern: str = TRACKED_ROBOT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Cluster accounts by trading style to guide group assignment."""
    is_robot = is_robot_trade(pattern, case_sensitive)
    features = build_style_features(
        read_current_trades(spark, data_dir), is_robot, min_trades
    )
    return cluster_styles(features, styles)


def robot_family_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order comments into families by name and trading behaviour, and flag robot families."""
    return discover_families(read_current_trades(spark, data_dir))


def account_day_anomalies(
    spark: SparkSession, data_dir: str, unusual_from: float = 5.0
) -> DataFrame:
    """Rank accounts per trading day by deviation from their own trading and cash flow baselines.

    Returns every account-day, flagging those with an anomaly score of at least ``unusual_from``.
    """
    signals = aggregate_daily_signals(
        read_current_trades(spark, data_dir), read_distinct_flows(spark, data_dir)
    )
    return rank_account_days(score_account_days(signals), unusual_from)
