"""Tests for copy-link detection on skewed data and graph algorithms, against brute-force results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskwatch.operators.copy_trading import (
    find_candidate_pairs,
    find_copy_links,
    build_slot_buckets,
)
from deskwatch.operators.graphs import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from deskwatch.plans.copy_trading import (
    abuse_link_distance,
    copy_trade_rings,
    signal_leader_rank,
)
from deskwatch.plans.copy_trading_sql import COPY_LINKS_SQL
from deskwatch.settings import CopyRules
from tests.support.compare import assert_same_rows, run_sql, collect_tuples
from tests.support.plans import get_shuffle_row_counts
from tests.support.tables import create_df, write_tables

ENTRY_SCHEMA = "login long, symbol string, cmd int, open_time timestamp_ntz"
START = datetime(2025, 9, 1)


def generate_skewed_entries() -> set[tuple[int, int]]:
    """Generate (login, second) entries with skewed activity, partial copying and shared news spikes."""
    rng = Random(3)
    news_seconds = [rng.randrange(200_000) for _ in range(10)]
    seconds_by_login: dict[int, list[int]] = {}
    for login in range(70):
        own_seconds = [
            rng.randrange(200_000) for _ in range(rng.choice([0, 2, 8, 20, 60, 150]))
        ]
        leader_seconds = seconds_by_login.get(rng.randrange(login + 1), [])
        copied_seconds = rng.sample(
            leader_seconds, int(len(leader_seconds) * rng.choice([0.1, 0.2, 0.25, 0.6]))
        )
        repeats = rng.choice([1, 1, 3])
        lagged_seconds = [
            second + rng.randrange(4)
            for second in copied_seconds
            for _ in range(repeats)
        ]
        seconds_by_login[login] = (
            own_seconds + lagged_seconds + rng.sample(news_seconds, rng.randrange(8))
        )
    return {
        (login, second)
        for login, seconds in seconds_by_login.items()
        for second in seconds
    }


def brute_force_links(entries: set[tuple[int, int]], rules: CopyRules) -> list[tuple]:
    entry_counts = Counter(login for login, _ in entries)
    logins_by_second = defaultdict(set)
    for login, second in entries:
        logins_by_second[second].add(login)
    match_counts = Counter(
        (follower, leader)
        for follower, second in entries
        for leader in set().union(
            *(logins_by_second[second - lag] for lag in range(rules.lag_seconds + 1))
        )
        if leader != follower
    )
    return [
        (follower, leader, count, entry_counts[follower], entry_counts[leader])
        for (follower, leader), count in match_counts.items()
        if count >= rules.min_followed
        and count * rules.one_in >= max(entry_counts[follower], entry_counts[leader])
    ]


@pytest.mark.parametrize(
    ("rules", "crowd_limit"),
    [(CopyRules(), 1000), (CopyRules(), 3), (CopyRules(), 1), (CopyRules(1, 3, 8), 2)],
)
def test_links_match_brute_force_for_any_hot_key_threshold(spark, rules, crowd_limit):
    entries = generate_skewed_entries()
    rows = [
        (login, "AAA", 1, START + timedelta(seconds=second))
        for login, second in entries
    ]
    expected = brute_force_links(entries, rules)
    assert len(expected) > 20
    links_df = find_copy_links(create_df(spark, ENTRY_SCHEMA, rows), rules, crowd_limit)
    assert_same_rows(collect_tuples(links_df), expected)


def test_hot_key_does_not_cause_pair_explosion(spark):
    """Pairing all 60,000 logins on their one shared second would produce 3.6 billion rows."""
    login, entry_index = F.col("id"), F.col("turn")
    second = F.when(entry_index == 0, 0).otherwise(
        (F.greatest(login, F.lit(1)) * 5 + entry_index) * 10
    )
    ledger_df = (
        spark.range(60_000)
        .withColumn("turn", F.explode(F.lit([0, 1, 2, 3, 4])))
        .withColumn("open_time", F.timestamp_seconds(second).cast("timestamp_ntz"))
        .withColumns({"login": login, "symbol": F.lit("AAA"), "cmd": F.lit(1)})
    )
    assert sorted(collect_tuples(find_copy_links(ledger_df))) == [
        (0, 1, 5, 5, 5),
        (1, 0, 5, 5, 5),
    ]


def test_candidate_pairs_scale_linearly_with_accounts_over_fixed_period(spark):
    """Each login trades at four shared news seconds and twelve others; one in ten copies those twelve."""

    def count_candidate_pairs(num_logins: int) -> int:
        login, entry_index = F.col("id"), F.col("turn")
        source_login = F.when(login % 10 == 1, login - 1).otherwise(login)
        hashed_second = 100 + F.pmod(
            F.xxhash64(source_login, entry_index), F.lit(20_000)
        )
        second = F.when(entry_index < 4, entry_index * 10).otherwise(hashed_second)
        ledger_df = (
            spark.range(num_logins)
            .withColumn("turn", F.explode(F.lit(list(range(16)))))
            .withColumn("open_time", F.timestamp_seconds(second).cast("timestamp_ntz"))
            .withColumns({"login": login, "symbol": F.lit("AAA"), "cmd": F.lit(1)})
        )
        rules = CopyRules(min_followed=8)
        return find_candidate_pairs(build_slot_buckets(ledger_df, rules), rules).count()

    assert (
        400 <= count_candidate_pairs(2000) <= 420
        and 1600 <= count_candidate_pairs(8000) <= 1680
    )


def create_entries_df(spark, entries: set[tuple[int, int]]):
    rows = [
        (login, "AAA", 1, START + timedelta(seconds=second))
        for login, second in entries
    ]
    return create_df(spark, ENTRY_SCHEMA, rows)


def generate_dense_entries(num_logins: int) -> set[tuple[int, int]]:
    """Generate 20 same-day entries per login, with every tenth login copying the previous one."""
    rng = Random(5)
    seconds_by_login = {
        login: rng.sample(range(80_000), 20) for login in range(num_logins)
    }
    seconds_by_login |= {
        login: [s + 1 for s in seconds_by_login[login - 1]]
        for login in range(1, num_logins, 10)
    }
    return {
        (login, second)
        for login, seconds in seconds_by_login.items()
        for second in seconds
    }


@pytest.mark.parametrize("logins", [500, 4000])
def test_entries_are_shuffled_once_regardless_of_density(spark, logins):
    entries = generate_dense_entries(logins)
    rules = CopyRules()
    pairs_df = find_candidate_pairs(
        build_slot_buckets(create_entries_df(spark, entries), rules), rules
    )
    assert sum(get_shuffle_row_counts(pairs_df)) <= 1.1 * len(entries)
    assert_same_rows(
        collect_tuples(pairs_df), [(n, n - 1, 20, 20) for n in range(1, logins, 10)]
    )


@pytest.mark.parametrize(
    ("rules", "crowd_limit"),
    [
        (CopyRules(), 1000),
        (CopyRules(), 14),
        (CopyRules(0, 3, 4), 5),
        (CopyRules(5, 4, 3), 25),
    ],
)
def test_links_match_brute_force_for_bursts_in_and_near_hot_slots(
    spark, rules, crowd_limit
):
    rng = Random(8)
    entries = {
        (login, start + offset)
        for login in range(120)
        for start in rng.sample(range(700), rng.choice([1, 2, 4, 8, 16, 40]))
        for offset in range(rng.choice([1, 1, 3, 6]))
    }
    entries |= {
        (login, news_second)
        for news_second in (95, 96, 400)
        for login in rng.sample(range(120), 60)
    }
    expected = brute_force_links(entries, rules)
    assert len(expected) > 20
    links_df = find_copy_links(create_entries_df(spark, entries), rules, crowd_limit)
    assert_same_rows(collect_tuples(links_df), expected)


def test_minimum_match_count_creates_link_at_any_block_offset(spark):
    """Each leader's two entries match five follower entries, at every offset within a time block."""
    start_by_leader = {2 * n: 1001 * n for n in range(96)}
    entries = {
        (login, start + offset)
        for login, start in start_by_leader.items()
        for offset in (0, 3)
    }
    entries |= {
        (login + 1, start + offset)
        for login, start in start_by_leader.items()
        for offset in range(1, 6)
    }
    links_df = find_copy_links(create_entries_df(spark, entries))
    assert_same_rows(
        collect_tuples(links_df),
        [(login + 1, login, 5, 5, 2) for login in start_by_leader],
    )


def test_timestamp_modulo_collisions_do_not_drop_or_add_links(spark):
    modulus = 2**30
    shared = [0, 10, 20, 30, modulus + 30]
    colliding = [0, modulus + 10, modulus + 20, modulus + 30, 2 * modulus + 30]
    entries = {
        (login, second)
        for login, seconds in enumerate([shared, shared, colliding])
        for second in seconds
    }
    links_df = find_copy_links(create_entries_df(spark, entries))
    assert_same_rows(collect_tuples(links_df), [(0, 1, 5, 5, 5), (1, 0, 5, 5, 5)])


def test_connected_components_with_long_chain_and_hub(spark):
    chain = Random(1).sample(range(-150, 150), 300)
    hub_edges = [(999, spoke) for spoke in range(1000, 1200)]
    mutual_edges = [(501, 500), (500, 501)]
    edges_df = create_df(
        spark, "src long, dst long", [*zip(chain, chain[1:]), *hub_edges, *mutual_edges]
    )
    expected = [(n, -150) for n in chain] + [(n, 999) for n in range(999, 1200)]
    assert_same_rows(
        collect_tuples(connected_components(edges_df)),
        [*expected, (500, 500), (501, 500)],
    )


def test_nearest_sources_break_ties_by_lowest_login(spark):
    edges_df = create_df(
        spark, "src long, dst long", [(9, 1), (2, 1), (2, 3), (3, 7), (1, 3), (20, 21)]
    )
    sources_df = create_df(spark, "login long", [(9,), (7,), (50,)])
    expected = [(9, 0, 9), (7, 0, 7), (50, 0, 50), (1, 1, 9), (3, 1, 7), (2, 2, 7)]
    assert_same_rows(
        collect_tuples(find_nearest_sources(edges_df, sources_df)), expected
    )


def test_nearest_sources_with_long_chain_and_hub(spark):
    chain_edges = [(node, node + 1) for node in range(40)]
    spokes = range(1000, 2500)
    edges_df = create_df(
        spark, "src long, dst long", [*chain_edges, *((12, spoke) for spoke in spokes)]
    )
    nearest_df = find_nearest_sources(
        edges_df, create_df(spark, "login long", [(0,), (40,)])
    )
    expected_chain = [
        (node, min(node, 40 - node), 0 if node <= 20 else 40) for node in range(41)
    ]
    assert_same_rows(
        collect_tuples(nearest_df),
        [*expected_chain, *((spoke, 13, 0) for spoke in spokes)],
    )


def solve_exact_page_rank(edges: list[tuple]) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport),
        )
    )


def test_page_rank_with_cycles_hub_and_dangling_nodes(spark):
    cycle_edges = [(node, (node + 1) % 7, 1) for node in range(7)]
    hub_edges = [(spoke, 0, spoke) for spoke in range(10, 40)]
    edges = [*cycle_edges, *hub_edges, (10, 50, 30), (60, 61, 1), (61, 60, 2)]
    scores = dict(
        collect_tuples(
            page_rank(create_df(spark, "src long, dst long, weight long", edges))
        )
    )
    assert scores == pytest.approx(solve_exact_page_rank(edges), rel=0.005)


def test_leader_rank(spark, sample_dir):
    edges = [link[:3] for link in collect_tuples(run_sql(COPY_LINKS_SQL, sample_dir))]
    ranks = collect_tuples(signal_leader_rank(spark, sample_dir))
    follower_counts = Counter(leader for _, leader, _ in edges)
    assert all(count == follower_counts[login] for login, count, _ in ranks)
    assert {login: score for login, _, score in ranks} == pytest.approx(
        solve_exact_page_rank(edges), rel=0.01
    )
    assert sum(score for _, _, score in ranks) == pytest.approx(1)


def test_leader_rank_without_links(spark, empty_dir):
    assert signal_leader_rank(spark, empty_dir).count() == 0


def run_on_dense_entries(
    spark, job, folder: Path, num_logins: int
) -> tuple[list[tuple], float]:
    """Run a job with login 0 labelled abusive and return its rows and scratch bytes per entry."""
    ledger = [
        {"ticket": n, "login": login, "symbol": "AAA", "cmd": 1, "recorded_at": START}
        | {"open_time": START + timedelta(seconds=second)}
        for n, (login, second) in enumerate(generate_dense_entries(num_logins))
    ]
    reviews = [{"login": 0, "abusive": True, "reviewed_at": START}]
    data_dir = write_tables(folder, trade_ledger=ledger, account_reviews=reviews)
    scratch_dir = folder / "scratch"
    with patch("deskwatch.scratch._shared_folder", return_value=str(scratch_dir)):
        rows = collect_tuples(job(spark, data_dir))
    scratch_bytes = sum(file.stat().st_size for file in scratch_dir.rglob("part-*"))
    return rows, scratch_bytes / len(ledger)


def test_abuse_link_distance_scratch_usage_is_bounded_on_dense_data(spark, tmp_path):
    rows, bytes_per_entry = run_on_dense_entries(
        spark, abuse_link_distance, tmp_path, 3000
    )
    assert_same_rows(rows, [(0, 0, 0), (1, 1, 0)])
    assert 0 < bytes_per_entry < 16


def test_leader_rank_scratch_usage_is_bounded_on_dense_data(spark, tmp_path):
    rows, bytes_per_entry = run_on_dense_entries(
        spark, signal_leader_rank, tmp_path, 3000
    )
    edges = [(login + 1, login, 20) for login in range(0, 3000, 10)]
    assert {login: score for login, _, score in rows} == pytest.approx(
        solve_exact_page_rank(edges), rel=0.01
    )
    assert 0 < bytes_per_entry < 16


def test_copy_trade_rings_scratch_usage_is_bounded_on_dense_data(spark, tmp_path):
    rows, bytes_per_entry = run_on_dense_entries(
        spark, copy_trade_rings, tmp_path, 3000
    )
    assert_same_rows(
        rows,
        [
            (ring_id + n, ring_id, 2, 0)
            for ring_id in range(0, 3000, 10)
            for n in (0, 1)
        ],
    )
    assert 0 < bytes_per_entry < 16
