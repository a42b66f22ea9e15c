"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from deskwatch.llm.documents import deterministic_uniform
from deskwatch.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.session import session_settings
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_span_range_partitions(spark):
    groups = {"hot": range(1, 400), None: range(5, 60), "one": [7]}
    df = create_df(
        spark, "name string, n long", [(g, n) for g in groups for n in groups[g]]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_tuples(
            with_prefix_sums(df, ["n"], {"before": F.col("n")}, within=["name"])
        )
    expected = [
        (name, *row)
        for name, values in groups.items()
        for row in zip(values, accumulate(values, initial=0))
    ]
    assert_same_rows(actual, expected)


def test_weights_are_assigned_in_source_code_point_order(spark):
    names = ["Z", "a", "é", "￮", "😀", None]
    docs = make_documents(
        spark, [(n, "x", None, name) for n, name in enumerate(names[::-1] * 2)]
    )
    assert dict(collect_tuples(assign_round_robin_weights(docs, (5, 2, 1)))) == dict(
        zip(names, [5, 2, 1] * 2)
    )


def test_excess_from_capped_sources_is_redistributed(spark):
    """With 1000 words, source a is capped first, raising b's share from 250 to 647 (cap: 300)."""
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 0}
    docs = make_documents(
        spark, [(n, "w " * sizes[name], None, name) for n, name in enumerate(sizes)]
    )
    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 5.0), ("b", 2.0), ("c", 1.0)])
    plan = plan_mix(docs, weights).select("source", "source_size", "target")
    expected = [
        ("a", 10, 30.0),
        ("b", 100, 300.0),
        ("c", 890, 670.0),
        ("unweighted", 0, 0.0),
    ]
    assert_same_rows(collect_tuples(plan), expected)


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = Random(1)
    sources = rng.choices(["a", "b", "hot", None], [3, 2, 8, 1], k=900)
    rows = [
        (n, "word\t" * int(rng.expovariate(0.02)), None, s)
        for n, s in enumerate(sources)
    ]
    docs = make_documents(spark, rows)
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    with session_settings(spark, NO_COALESCE_CONF):
        plan = plan_mix(docs, weights).collect()
    for source in set(sources):
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 3 for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )
    copy_counts = assert_rows_are_unchanged(
        mix_sources(docs.repartition(3), weights), docs
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan})
    assert (
        assert_rows_are_unchanged(mix_sources(docs, weights, seed=1), docs)
        != copy_counts
    )


def test_copy_counts_match_sequential_systematic_sampling(spark):
    """The sources contain 600 and 300 words, with targets of 225 and 675."""
    rows = [(n, "w " * (n % 5 + 1), None, "aab"[n % 3]) for n in range(300)]
    docs = make_documents(spark, rows)
    rates = {"a": Fraction(3, 8), "b": Fraction(9, 4)}
    offsets = docs.select("source", deterministic_uniform(F.struct("source"), F.lit(0)))
    totals = {source: Fraction(offset) for source, offset in collect_tuples(offsets)}
    expected = []
    sorted_rows = sorted(
        collect_tuples(
            docs.select(F.length("text"), F.xxhash64("text"), "doc_id", "source")
        )
    )
    for *_, doc_id, source in sorted_rows:
        previous_total, totals[source] = totals[source], totals[source] + rates[source]
        expected.append((doc_id, int(totals[source]) - int(previous_total)))
    plan = plan_mix(docs, create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 3.0)]))
    assert_same_rows(collect_tuples(plan.select("doc_id", "copies")), expected)


def test_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows(Random(2)))
    )
    weights = assign_round_robin_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights).filter("NOT source <=> 'books'")
    web_rows = [(-1, 0, 3), (-2, 0, 3), (-5, 40, 3), (-5, 40, 3), (None, 30, 3)]
    null_source_rows = [(-3, 0, 0), (None, 0, 0)]
    assert_same_rows(
        collect_tuples(plan.select("doc_id", "size", "copies")),
        web_rows + null_source_rows,
    )
    assert assert_rows_are_unchanged(mix_sources(docs, weights), docs)[-5] == 6
    assert (
        mix_sources(
            docs.limit(0), assign_round_robin_weights(docs.limit(0), (1,))
        ).collect()
        == []
    )
