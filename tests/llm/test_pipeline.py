"""Test the pipeline on synthetic cases and the jobs on a data directory."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskwatch.llm import queries
from deskwatch.llm.documents import in_fold
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_df, load_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, data_dir, docs, labels: list, benchmark_items: list) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    clean = [generate_text(rng, rng.randint(100, 900)) for _ in range(90)]
    duplicates = [clean[0], clean[1].replace(" ", "  ", 3)]
    contaminated = [
        f"{generate_text(rng, 150)} {benchmark_text} {generate_text(rng, 150)}"
    ]
    # Deliberately corrupted prose.
    low_quality = [generate_text(rng, 200).replace(" ", "$$$ ") for _ in range(30)]
    texts = clean + duplicates + contaminated + low_quality
    rows = [(n, text, None, "ab"[n % 10 == 0]) for n, text in enumerate(texts)]
    labels = [
        (n, int(text not in low_quality)) for n, text in enumerate(texts) if n % 3
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + rows[2:3]))
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, [(0, benchmark_text)])
    )

    actual = result.collect()
    copy_counts = Counter(row.doc_id for row in actual)
    word_counts = Counter(row.source for row in actual for _ in row.text.split())
    assert set(copy_counts) <= set(range(90)) and all(
        copy_counts[n] == 3 for n in range(0, 90, 10)
    )
    assert word_counts.total() == pytest.approx(len(" ".join(clean).split()), rel=0.05)
    # Source b is too small for its 2/7 share of the mix, so it is capped at three times its size.
    assert word_counts["b"] == 3 * len(" ".join(clean[::10]).split())
    assert {row.shard for row in actual} == set(range(24))
    assert len({(row.shard, row.slot) for row in actual}) == len(actual)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, None)]], ids=["empty", "blank"]
)
def test_empty_or_blank_corpus_returns_no_rows(spark, tmp_path, rows):
    data_dir = write_corpus(spark, tmp_path, make_documents(spark, rows), [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", {-1: 1, -2: 1, -3: 1, -4: 1, -5: 2, None: 2}),
        ("near_dedup", {-3: 1, -4: 1, -5: 1, None: 1}),
        ("decontamination", {-1: 1, -2: 1, -3: 1, -5: 2, None: 2}),
        ("mixing", {-1: 3, -2: 3, -4: 1, -5: 6, None: 3}),
        ("sharding", {-1: 1, -2: 1, -3: 1, -4: 1, -5: 2, None: 2}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    rows = make_edge_case_rows(Random(2))
    docs = with_conflicting_columns(make_documents(spark, rows)).drop(
        "size", "shard", "slot"
    )
    suffix = " ".join(rows[3][1].split()[-25:])
    data_dir = write_corpus(spark, tmp_path, docs, [], [(0, suffix), (1, "ka")])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert assert_rows_are_unchanged(result.select(docs.columns), docs) == kept


@pytest.mark.parametrize(
    ("job", "table", "truth", "answer", "hold_out", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (5, 0), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (4, 2), 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.97),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_accuracy_with_corrupted_held_out_labels(
    spark, sample_dir, tmp_path, job, table, truth, answer, hold_out, accuracy
):
    for name in ("documents", "labels"):
        df = queries.read_corpus_table(spark, sample_dir, name)
        if name == table:
            corrupted_label = F.lit("zz") if truth == "lang" else 1 - F.col(truth)
            df = df.withColumn(
                truth,
                F.when(in_fold(*hold_out), corrupted_label).otherwise(F.col(truth)),
            )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    predictions = job(spark, str(tmp_path)).collect()
    num_folds, fold = hold_out
    assert len(predictions) == len(load_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in predictions
    )
    true_labels = {row["doc_id"]: row[truth] for row in load_rows(sample_dir, table)}
    eval_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        sum(row[answer] == true_labels[row.doc_id] for row in eval_rows)
        / len(eval_rows)
        >= accuracy
    )
