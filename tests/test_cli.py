"""Tests for the command-line interface."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from deskwatch import cli
from deskwatch.plans.groups_sql import INACTIVE_ACCOUNTS_SQL
from deskwatch.plans.trading_days import DayRange
from deskwatch.settings import ScalpingRules
from tests.support.compare import (
    assert_same_rows,
    run_sql,
    read_stored_rows,
    collect_tuples,
)


def parse_job_arguments(*argv: str) -> dict:
    return cli.get_job_kwargs(cli.build_parser().parse_args(argv))


def test_every_job_has_help_and_is_in_the_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and f"`{name}`" in readme


def test_parses_threshold_options_into_rules():
    kwargs = parse_job_arguments(
        "scalping_report_mt4", "in", "--count-share", "0.3", "--keep-missing-tickets"
    )
    assert kwargs["folder"] == "in"
    assert kwargs["rules"] == ScalpingRules(
        count_share=Decimal("0.3"), keep_missing_tickets=True
    )


def test_parses_timestamps_dates_lists_and_open_ended_ranges():
    report_kwargs = parse_job_arguments(
        "ea_activity_report", "d", "--start", "2025-01-02 09:00", "--end", "none"
    )
    assert (report_kwargs["start"], report_kwargs["end"]) == (
        datetime(2025, 1, 2, 9),
        None,
    )
    daily_kwargs = parse_job_arguments(
        "ea_scheduled_daily_runs", "d", "--first-day", "2025-01-02", "--resume"
    )
    assert daily_kwargs["days"] == DayRange(date(2025, 1, 2)) and daily_kwargs["resume"]
    sweep_kwargs = parse_job_arguments(
        "scalping_threshold_sweep", "d", "--short-seconds", "30", "45"
    )
    assert sweep_kwargs["short_seconds"] == [30, 45]


def test_main_prints_or_saves_job_output(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["inactive_accounts", awkward_dir])
    assert "balance_entries" in capsys.readouterr().out
    cli.main(["inactive_accounts", awkward_dir, "--save-in", str(tmp_path)])
    expected = run_sql(INACTIVE_ACCOUNTS_SQL, awkward_dir)
    assert_same_rows(
        read_stored_rows(tmp_path / "inactive_accounts.parquet"),
        collect_tuples(expected),
    )
