"""Test joining results to documents under skew, where one ID or null covers over a third of the rows."""

from collections import Counter

from pyspark.sql import functions as F

from deskwatch.llm.documents import join_document_columns, document_key
from deskwatch.llm.mixing import mix_sources
from deskwatch.llm.simhash_dedup import drop_near_duplicates
from deskwatch.scratch import materialize
from deskwatch.session import session_settings
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    make_documents,
    with_conflicting_columns,
)
from tests.support.plans import get_shuffle_row_counts
from tests.support.tables import create_df

DUPLICATE_COUNTS = {
    (None, "no id"): 1200,
    (7, "one id"): 1200,
    (7, "same id"): 2,
    (8, "two rows"): 2,
}
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_duplicate_documents(spark):
    return with_conflicting_columns(
        make_documents(spark, Counter(DUPLICATE_COUNTS).elements())
    ).repartition(12)


def test_skewed_rows_are_numbered_consecutively_across_partitions(spark):
    docs = make_duplicate_documents(spark)
    lookup_df = docs.select(
        document_key().alias("key"), F.upper("text").alias("loud")
    ).distinct()
    with session_settings(spark, MANY_TASKS_CONF):
        joined_df = join_document_columns(
            docs, document_key(), lookup_df, lambda e, n: {"loud": e["loud"], "nth": n}
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert joined_df.columns == [*docs.columns, "loud", "nth"]
    assert all(row.loud == row.text.upper() for row in rows)
    expected = Counter(
        (*key, n) for key, count in DUPLICATE_COUNTS.items() for n in range(count)
    )
    assert Counter((row.doc_id, row.text, row.nth) for row in rows) == expected
    assert max(Counter((row.text, row.task) for row in rows).values()) <= 600


def test_mixing_and_deduplication_handle_skewed_keys(spark):
    docs = make_duplicate_documents(spark)
    weights = create_df(spark, "source string, weight double", [(None, 1.0)])
    sampled_counts = assert_rows_are_unchanged(
        mix_sources(docs, weights, share=0.5), docs
    )
    assert sampled_counts == {None: 600, 7: 601, 8: 1}
    assert assert_rows_are_unchanged(drop_near_duplicates(docs), docs) == {
        None: 1,
        7: 2,
        8: 1,
    }


def test_documents_are_shuffled_once(spark):
    docs = make_documents(spark, [(n, f"text {n % 50}") for n in range(100)] * 2)
    lookup_df = materialize(docs.select(document_key().alias("key")).distinct()).hint(
        "merge"
    )
    joined_df = join_document_columns(
        docs, document_key(), lookup_df, lambda _, nth: {"nth": nth}
    )
    assert sorted(get_shuffle_row_counts(joined_df)) == [100, 200]
