"""Tests for the ML jobs: holdout accuracy, label leakage and synthetic scenarios."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from deskwatch.models.anomalies import aggregate_daily_signals
from deskwatch.operators.ledger import get_current_trades
from deskwatch.plans import learning, learning_sql
from deskwatch.plans.inputs import read_distinct_flows
from deskwatch.settings import HOLDOUT_START
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.plans import get_shuffle_row_counts
from tests.support.tables import load_rows, create_table_df, make_trade, write_tables


def compute_holdout_auc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    holdout_pdf = scored_pdf[scored_pdf.role == "test"]
    is_positive = holdout_pdf[label_col].astype(bool)
    mann_whitney_u = (
        holdout_pdf.score.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return mann_whitney_u / (is_positive.sum() * (~is_positive).sum())


def get_scores_by_key(df, key_col: str) -> dict:
    return dict(collect_tuples(df.select(key_col, "score")))


def test_abuse_classifier(spark, sample_dir, tmp_path):
    result_df = learning.abusive_account_classifier(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("score"), learning_sql.ACCOUNT_ROLES_SQL, sample_dir
    )
    scored_pdf = result_df.toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and compute_holdout_auc(scored_pdf, "abusive") >= 0.8
    )

    flipped_reviews = [
        (
            row | {"abusive": not row["abusive"]}
            if row["reviewed_at"] >= HOLDOUT_START
            else row
        )
        for row in load_rows(sample_dir, "account_reviews")
    ]
    unchanged_tables = {
        name: load_rows(sample_dir, name) for name in ("accounts", "trade_ledger")
    }
    flipped_dir = write_tables(
        tmp_path, account_reviews=flipped_reviews, **unchanged_tables
    )
    rerun_df = learning.abusive_account_classifier(spark, flipped_dir)
    assert get_scores_by_key(rerun_df, "login") == pytest.approx(
        get_scores_by_key(result_df, "login"), abs=1e-7
    )


def test_hidden_robot_trades(spark, sample_dir, tmp_path):
    result_df = learning.hidden_robot_trades(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("score"), learning_sql.TRADE_ROLES_SQL, sample_dir
    )
    scored_pdf = result_df.toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and compute_holdout_auc(scored_pdf, "is_robot") >= 0.85
    )

    masked_trades = [
        (
            row | {"comment": None}
            if (row["close_time"] or datetime.min) >= HOLDOUT_START
            else row
        )
        for row in load_rows(sample_dir, "trade_ledger")
    ]
    rerun_df = learning.hidden_robot_trades(
        spark, write_tables(tmp_path, trade_ledger=masked_trades)
    )
    assert get_scores_by_key(rerun_df, "ticket") == pytest.approx(
        get_scores_by_key(result_df, "ticket"), abs=1e-7
    )


def test_trading_styles(spark, sample_dir):
    result_df = learning.trading_style_clusters(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("cluster"), learning_sql.STYLE_FEATURES_SQL, sample_dir
    )

    accounts_pdf = result_df.toPandas()
    features = accounts_pdf.drop(columns=["login", "cluster"])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(accounts_pdf.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == accounts_pdf.cluster).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), accounts_pdf.cluster].sum()
        <= 0.5 * features.size
    )


def test_robot_discovery_groups_variants_and_separates_lookalikes(spark, tmp_path):
    rng = Random(5)
    # Map each comment to the mean and standard deviation of its trades' log hold time.
    hold_distributions = {
        None: (6, 2.5),
        "mobile": (6, 2.5),
        "GridOtter_v{} #3[tp]": (5, 0.4),
        "GRIDOTTER {}": (5, 0.4),
        "GridOter-{}": (5, 0.4),
        "gridotter by hand": (6, 2.5),
        "青岚-{}": (8, 0.5),
        "青岚Pro {}": (8, 0.5),
    }
    rows = [
        make_trade(
            len(hold_distributions) * iteration + comment_index,
            "2025-09-10 12:00:00",
            hold=int(rng.lognormvariate(*hold_params)),
            login=rng.randrange(30),
            comment=comment and comment.format(rng.randrange(9)),
        )
        for iteration in range(150)
        for comment_index, (comment, hold_params) in enumerate(
            hold_distributions.items()
        )
        if iteration < 100 or comment_index in (2, 6)
    ]
    families_df = learning.robot_family_discovery(
        spark, write_tables(tmp_path, trade_ledger=rows)
    )
    assert {
        row.template: (row.family, row.is_robot) for row in families_df.collect()
    } == {
        "gridotter_vN #N": ("gridotter_vN #N", True),
        "gridotter N": ("gridotter_vN #N", True),
        "gridoter-N": ("gridotter_vN #N", True),
        "gridotter by hand": ("gridotter by hand", False),
        "mobile": ("mobile", False),
        "青岚-N": ("青岚-N", True),
        "青岚pro N": ("青岚-N", True),
    }


def test_robot_discovery_groups_by_distinctive_token_or_numeric_id(spark, tmp_path):
    families = [
        {"gridotter", "ea gridotter", "my gridotter", "gridotter professional"},
        {"ea lumorix"},
        {"ea"},
        {"20240901"},
        {"20240902"},
    ]
    comments = [comment for family in families for comment in family] * 5
    rows = [
        make_trade(n, "2025-09-10 12:00", comment=text.upper())
        for n, text in enumerate(comments)
    ]
    families_df = learning.robot_family_discovery(
        spark, write_tables(tmp_path, trade_ledger=rows)
    )
    templates_by_family = families_df.toPandas().groupby("family").template.agg(set)
    assert sorted(map(sorted, templates_by_family)) == sorted(map(sorted, families))


def test_detects_robot_that_trades_only_a_rare_symbol(spark, tmp_path):
    symbols = [f"S{rank}" for rank in range(1, 16) for _ in range(60 - rank)]
    training_trades = [
        make_trade(
            n,
            "2025-09-10 12:00",
            symbol=symbol,
            comment="期迹" if symbol == "S15" else "web",
        )
        for n, symbol in enumerate(symbols)
    ]
    masked_trades = [
        make_trade(-n, "2025-10-15 12:00", symbol=f"S{n}", comment="") for n in (14, 15)
    ]
    data_dir = write_tables(tmp_path, trade_ledger=training_trades + masked_trades)
    scores = get_scores_by_key(learning.hidden_robot_trades(spark, data_dir), "ticket")
    assert scores[-15] > 0.9 and scores[-14] < 0.1


def test_ranks_all_account_days_and_flags_every_anomaly(spark, tmp_path):
    account_days = [(login, day) for login in range(150) for day in range(1, 16)]
    ledger = [
        make_trade(n, f"2025-09-{day:02} 12:00", login=login)
        | {"profit_usd": Decimal(10**6 if day == 7 and login < 100 else n % 7)}
        for n, (login, day) in enumerate(account_days)
    ]
    result_df = learning.account_day_anomalies(
        spark, write_tables(tmp_path, trade_ledger=ledger)
    )
    rows = sorted(
        result_df.collect(), key=lambda row: (row.trading_day, -row.score, row.login)
    )
    assert [row.anomaly_rank for row in rows] == [*range(1, 151)] * 15
    anomalies = {(row.login, row.trading_day.day) for row in rows if row.is_unusual}
    assert anomalies == {(login, 7) for login in range(100)}


def test_daily_signals_shuffle_one_aggregate_row_per_account_day(spark, empty_dir):
    ledger = [
        make_trade(ticket, "2025-09-01 12:00", login=ticket % 100)
        for ticket in range(800)
    ]
    repartitioned_df = create_table_df(spark, "trade_ledger", ledger).repartition(
        8, "ticket"
    )
    daily_df = aggregate_daily_signals(
        get_current_trades(repartitioned_df), read_distinct_flows(spark, empty_dir)
    )
    assert get_shuffle_row_counts(daily_df)[0] == 100
    assert sorted(collect_tuples(daily_df.select("login", "trades"))) == [
        (login, 8) for login in range(100)
    ]


def test_robot_discovery_finds_the_tracked_robot(spark, sample_dir):
    rows = learning.robot_family_discovery(spark, sample_dir).collect()
    tracked_families = {
        (row.family, row.is_robot) for row in rows if row.template.startswith("期迹")
    }
    assert len(tracked_families) == 1 and tracked_families.pop()[1]
    assert not any(
        row.is_robot for row in rows if row.template in ("mobile", "web", "x期迹")
    )


def test_anomalies_are_scored_against_account_baseline(spark, tmp_path):
    rng = Random(9)
    days = [datetime(2025, 9, 1, 12) + timedelta(days=n) for n in range(20)]
    baseline_activity = [
        (login, day)
        for login in range(30)
        for day in days
        for _ in range(rng.randint(2, 4))
    ]
    # Login 99 has a high trade count every day, while login 3 spikes on a single day.
    high_activity = [(99, day) for day in days for _ in range(40)] + [(3, days[5])] * 40
    ledger = [
        make_trade(ticket, str(day), profit=str(rng.randint(-9, 9)), login=login)
        for ticket, (login, day) in enumerate(baseline_activity + high_activity)
    ]
    large_withdrawal = {
        "withdrawal_id": 1,
        "login": 4,
        "account_type": 1,
        "usd_amount": Decimal(90_000),
    }
    withdrawals = [large_withdrawal | {"completion_time": days[7]}]
    data_dir = write_tables(tmp_path, trade_ledger=ledger, withdrawals=withdrawals)

    top_anomalies = (
        learning.account_day_anomalies(spark, data_dir)
        .where("anomaly_rank = 1")
        .collect()
    )
    top_by_day = {row.trading_day: row for row in top_anomalies}
    assert len(top_anomalies) == len(days) and top_by_day[date(2025, 9, 6)].login == 3
    assert top_by_day[date(2025, 9, 8)].main_signal == "total_withdraw"
    assert {
        row.login for row in sorted(top_anomalies, key=lambda row: -row.score)[:2]
    } == {3, 4}


JOBS = [
    learning.abusive_account_classifier,
    learning.hidden_robot_trades,
    learning.trading_style_clusters,
    learning.robot_family_discovery,
    learning.account_day_anomalies,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, job):
    result_pdf = job(spark, awkward_dir).toPandas()
    predictions = result_pdf[
        [name for name in ("score", "cluster", "family") if name in result_pdf]
    ]
    assert len(predictions) > 0 and predictions.notna().all(axis=None)
    assert collect_tuples(job(spark, empty_dir)) == []


def test_identical_trades_yield_base_rate_and_single_cluster(spark, tmp_path):
    identical_trades = [
        make_trade(ticket, "2025-09-01 12:00:00", login=ticket % 2)
        for ticket in range(18)
    ]
    data_dir = write_tables(tmp_path, trade_ledger=identical_trades)
    assert {
        row.score for row in learning.hidden_robot_trades(spark, data_dir).collect()
    } == {0.95}
    clusters_df = learning.trading_style_clusters(spark, data_dir)
    assert [row.cluster for row in clusters_df.collect()] == [0, 0]
