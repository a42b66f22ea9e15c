"""Tests for temporary session settings and concurrent Spark actions."""

import pytest

from deskwatch.session import run_concurrently, session_settings


def test_session_settings_are_restored_on_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("desk", "north")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: context.getLocalProperty("desk")
    )
    assert results == [3, "north"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
