"""Tests that sketch estimates stay within their error bounds, even beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from functools import reduce

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.sketches import estimate_family_overlap, build_kmv_sketches
from deskwatch.plans import estimates, estimates_sql
from tests.support.compare import run_sql, collect_tuples
from tests.support.plans import get_shuffle_row_counts
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory, empty_dir) -> str:
    """Write a ledger whose login and comment cardinalities far exceed sketch capacity."""
    data_dir = write_tables(tmp_path_factory.mktemp("wide"))
    duckdb.execute(f"""
        COPY (
            FROM '{empty_dir}/trade_ledger.parquet' UNION ALL BY NAME
            SELECT n AS ticket, (hash(n) % 150000)::BIGINT AS login, 'AAA' AS symbol,
                   1::DECIMAL(18,4) AS std_lots, (hash(n, 1) % 700)::BIGINT AS ticket_time,
                   TIMESTAMP '2025-09-01 12:00:00' + to_days(n % 3 * 4) AS close_time,
                   CASE WHEN n % 200 = 0 THEN 'Edge' WHEN n % 260 = 1 THEN 'rare'
                        WHEN n % 5 = 2 THEN '期迹' WHEN n % 5 = 3 THEN 'Grid'
                        ELSE 'from #' || n END AS comment
            FROM range(400000) numbers(n)
        ) TO '{data_dir}/trade_ledger.parquet' (ROW_GROUP_SIZE 50000)""")
    return data_dir


@pytest.fixture(params=["wide_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def close_enough(estimate: int, truth: int, scale: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * scale)


def test_active_accounts(spark, data_dir):
    exact = run_sql(estimates_sql.ACTIVE_ACCOUNTS_SQL, data_dir)
    approx = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_active_accounts(spark, data_dir))
    }
    assert len(approx) == exact.num_rows
    for row in collect_tuples(exact):
        assert all(map(close_enough, approx[row[:2]], row[2:], row[2:]))


def test_hold_quantiles(spark, data_dir):
    exact = run_sql(estimates_sql.SORTED_HOLDS_SQL, data_dir)
    approx = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_hold_quantiles(spark, data_dir))
    }
    assert len(approx) == exact.num_rows
    for symbol, month, hold_times in collect_tuples(exact):
        count, *quantiles = approx[symbol, month]
        assert count == len(hold_times) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert value in hold_times
            assert bisect_left(hold_times, value) <= (probability + 0.01) * count + 1
            assert bisect_right(hold_times, value) >= (probability - 0.01) * count - 1


def test_frequent_comments(spark, data_dir):
    exact = dict(collect_tuples(run_sql(estimates_sql.COMMENT_COUNTS_SQL, data_dir)))
    total = sum(exact.values())
    approx = dict(collect_tuples(estimates.approx_frequent_comments(spark, data_dir)))
    assert approx.keys() >= {
        comment for comment, count in exact.items() if count >= 0.005 * total
    }
    for comment, count in approx.items():
        assert (
            exact[comment] >= 0.004 * total
            and abs(count - exact[comment]) <= 0.001 * total
        )


def test_robot_overlap(spark, data_dir):
    exact = run_sql(estimates_sql.FAMILY_LOGINS_SQL, data_dir)
    family_logins = {family: set(logins) for family, logins in collect_tuples(exact)}
    approx = collect_tuples(estimates.approx_robot_overlap(spark, data_dir))
    assert sorted(row[:2] for row in approx) == sorted(
        (a, b) for a in family_logins for b in family_logins if a < b
    )
    for a, b, approx_union, approx_intersection in approx:
        exact_union = len(family_logins[a] | family_logins[b])
        assert (
            close_enough(approx_union, exact_union, exact_union)
            and 0 <= approx_intersection <= approx_union
        )
        assert close_enough(
            approx_intersection, len(family_logins[a] & family_logins[b]), exact_union
        )


def test_overlap_includes_disjoint_pairs_for_thousands_of_families(spark):
    """Family n has logins n and n + 1, so only adjacent families overlap."""
    family_name = F.translate(F.lpad("id", 4, "0"), "0123456789", "abcdefghij").alias(
        "comment"
    )
    ledger_df = spark.range(2000).select(
        family_name, F.explode(F.expr("array(id, id + 1)")).alias("login")
    )
    pair_counts_df = (
        estimate_family_overlap(ledger_df)
        .groupBy("union_accounts", "shared_accounts")
        .count()
    )
    assert sorted(collect_tuples(pair_counts_df)) == [
        (3, 1, 1999),
        (4, 0, 2000 * 1999 // 2 - 1999),
    ]


def test_overlap_of_families_exceeding_sketch_size(spark):
    family_logins = {
        "a": range(100_000),
        "b": range(60_000, 130_000),
        "c": range(99_000, 101_000),
    }
    ledger_df = reduce(
        DataFrame.union,
        (
            spark.range(logins.start, logins.stop).select(F.lit(family), "id")
            for family, logins in family_logins.items()
        ),
    )
    for a, b, approx_union, approx_intersection in collect_tuples(
        estimate_family_overlap(ledger_df.toDF("comment", "login"))
    ):
        exact_union = len({*family_logins[a], *family_logins[b]})
        assert close_enough(approx_union, exact_union, exact_union)
        assert close_enough(
            approx_intersection,
            len(family_logins[a]) + len(family_logins[b]) - exact_union,
            exact_union,
        )


def test_kmv_sketch_avoids_shuffling_all_family_logins_to_one_task(spark):
    ledger_df = spark.range(100_000).select(
        F.lit("a").alias("comment"), F.col("id").alias("login")
    )
    sketch_df = build_kmv_sketches(ledger_df, sketch_size=9)
    assert get_shuffle_row_counts(sketch_df)[0] < 3000
    min_hashes_df = (
        ledger_df.select(F.xxhash64("login").alias("hash")).orderBy("hash").limit(9)
    )
    assert sorted(collect_tuples(sketch_df.select("hash"))) == collect_tuples(
        min_hashes_df
    )
