"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from deskwatch.plans import (
    estimates,
    groups,
    leaderboards,
    risk,
    robots,
    statement_archive,
    surveillance,
)
from deskwatch.plans.screening import screen_files, parse_statement_files
from deskwatch.settings import FileReading, ScalpingRules
from deskwatch.sources.files import find_files
from deskwatch.sources.snapshots import read_snapshots_xlsx
from deskwatch.sources.statements import read_statements
from tests.support.plans import get_shuffled_columns
from tests.support.tables import load_files, write_files


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final plan tree and explain output."""

    def explain(df) -> tuple[str, str]:
        df.collect()
        df.explain("formatted")
        output = capsys.readouterr().out
        return output.split("== Initial Plan ==")[0].split("\n\n")[0], output

    return explain


def test_robot_scan_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir, final_plan
):
    tree, details = final_plan(robots.ea_trades_by_comment(spark, awkward_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", details)
    assert (
        "StringStartsWith(comment,期迹)" in pushed_filters
        and "GreaterThanOrEqual(close_time" in pushed_filters
    )
    assert "Exchange" not in tree and "recorded_at" not in details


def test_current_trades_are_partially_deduplicated_and_pruned_before_shuffle(
    spark, awkward_dir, final_plan
):
    _, details = final_plan(risk.account_drawdown(spark, awkward_dir))
    assert "row_number(), 1, Partial" in details
    assert "comment" not in details and "symbol" not in details


@pytest.mark.parametrize(
    "job",
    [
        surveillance.scalping_threshold_sweep,
        surveillance.rolling_scalping_flags,
        leaderboards.leaderboard_streaks,
        leaderboards.snapshot_leaderboards,
        robots.ea_lot_doubling_runs,
        robots.ea_weekly_retention,
        risk.peak_open_lots,
        risk.symbol_hourly_exposure,
        estimates.approx_active_accounts,
        estimates.approx_frequent_comments,
    ],
    ids=lambda job: job.__name__,
)
def test_input_is_scanned_once_without_cross_joins_or_python_udfs(
    spark, awkward_dir, final_plan, job
):
    tree, _ = final_plan(job(spark, awkward_dir))
    assert tree.count("Scan parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python", tree)


@pytest.mark.parametrize(
    "job",
    [
        surveillance.withdrawals_after_big_wins,
        surveillance.off_market_trades,
        statement_archive.scalping_verdicts,
        statement_archive.profit_share_labels,
        groups.group_pnl_rollup,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, awkward_dir, final_plan, job):
    tree, _ = final_plan(job(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python", tree)


def test_robot_overlap_reads_only_materialized_sketches(spark, awkward_dir, final_plan):
    tree, details = final_plan(estimates.approx_robot_overlap(spark, awkward_dir))
    assert "comment" not in details and not re.search(
        "Cartesian|NestedLoop|Python", tree
    )


def test_retracement_does_not_shuffle_or_explode_trades(spark, awkward_dir, final_plan):
    tree, _ = final_plan(risk.trade_retracement(spark, awkward_dir))
    assert not re.search(r"\bExchange|Generate|NestedLoop", tree)


def test_off_market_trades_use_broadcast_join_for_bars(spark, sample_dir, final_plan):
    tree, _ = final_plan(surveillance.off_market_trades(spark, sample_dir))
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree


@pytest.mark.parametrize(
    ("reader", "table"),
    [(read_statements, "statement_files"), (read_snapshots_xlsx, "attachment_files")],
)
def test_archive_is_decoded_once_without_shuffle(
    spark, awkward_dir, final_plan, reader, table
):
    tree, _ = final_plan(reader(spark, f"{awkward_dir}/{table}.parquet"))
    assert tree.count("MapInArrow") == 1 and not re.search("Python|Exchange", tree)


@pytest.mark.parametrize(
    "reading", [FileReading(), FileReading(2000)], ids=["whole", "blocks"]
)
def test_screening_does_not_shuffle_file_content_or_trades(
    spark, awkward_dir, tmp_path, reading
):
    input_dir = write_files(tmp_path, load_files(awkward_dir, "statement_files"))
    files = find_files(spark, input_dir, reading=reading)
    shuffled_columns = get_shuffled_columns(
        parse_statement_files(files, ScalpingRules())
    )
    assert "file_name" in shuffled_columns and shuffled_columns.isdisjoint(
        {"content", "header", "records", "ticket"}
    )
    with screen_files(files, ScalpingRules()) as result:
        assert (
            result.trades.count() > 0 and get_shuffled_columns(result.trades) == set()
        )
