"""Test the CNN toxicity classifier's gradients, held-out accuracy and threshold calibration."""

import re
from random import Random

import numpy as np
import pytest

from deskwatch.llm.sampling import (
    SampleLimits,
    deduplicate_labels,
    sample_labelled_documents,
)
from deskwatch.llm.text_cnn import Batch, train_text_cnn
from deskwatch.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.tables import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["blorgface", "blorgish", "snarfwit", "zuxpig"]


def generate_example(rng: Random, toxic: bool, words: int = 60) -> str:
    tokens = generate_text(rng, words).split()
    for _ in range(2 * toxic):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs = make_documents(
        spark,
        [(n, generate_example(rng, n % 4 == 0)) for n in range(240)]
        + make_edge_case_rows(rng),
    )
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (-1, 0),
        (-2, None),
        (None, 1),
        (0, 0),
    ]
    return fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))


def test_gradients_match_finite_differences():
    rng, labels = Random(2), np.array([1, 0, 1, 0])
    texts = [generate_example(rng, label, words=12) for label in labels]
    network = train_text_cnn(texts * 3, np.tile(labels, 3), np.ones(12), 0)
    batch = Batch(texts)
    flipped_labels = 1 - labels

    def estimate_gradient(params: np.ndarray, index: tuple) -> float:
        original, losses = params[index], []
        for delta in (1e-3, -1e-3):
            params[index] = original + delta
            losses.append(-np.log(np.abs(labels - network.predict(texts))).sum())
        params[index] = original
        return (losses[0] - losses[1]) / 2e-3

    rows, (embedding_grads, *dense_grads) = network.gradients(
        batch, batch.sequence, flipped_labels, np.ones(4)
    )
    embeddings, *layers = vars(network).values()
    for params, gradient in zip(layers, dense_grads):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            estimate_gradient(params, index), rel=0.01
        )
    row = rows[np.abs(embedding_grads[:, 0]).argmax()]
    assert embedding_grads[rows == row, 0].sum() == pytest.approx(
        estimate_gradient(embeddings, (row, 0)), rel=0.01
    )


def test_scores_match_reference_convolution_for_any_chunk_size(model):
    text = f"... {generate_example(Random(5), True, 30)} 1 2 3 4 5 6 ka\u0301to ?!?!?!"
    buckets = (
        Batch([word]).buckets[:, 0]
        for word in re.findall(r"[a-z\u0301]+", text.lower())
    )
    vectors = np.pad(
        [model.embeddings[word_buckets].sum(axis=0) for word_buckets in buckets],
        [(2, 2), (0, 0)],
    )
    windows = [np.concatenate(vectors[i : i + 3]) for i in range(len(vectors) - 2)]
    max_pooled = np.array(
        [max(kernel @ window for window in windows) for kernel in model.filters]
    )
    features = np.maximum(max_pooled + model.filter_biases, 0)
    expected_logit = model.output_weights @ features + model.output_bias
    for chunk_chars in (1, 2, 9, 40, len(text)):
        probability = model.predict([text], chunk_chars)
        assert np.log(probability / (1 - probability)) == pytest.approx(
            expected_logit, rel=1e-5
        )


def test_classifies_held_out_texts(spark, model):
    rng = Random(3)
    rows = [(n, generate_example(rng, n % 2)) for n in range(100)]
    rows.append((101, f"{generate_text(rng, 50_000)} BLORGFACE!"))
    scored = score_toxicity(make_documents(spark, rows), model).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 2) for row in scored)


def test_edge_case_rows_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows(Random(4)))
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert all(0 <= score < 0.3 for score in scores)
    assert scores[0] == scores[1] == scores[2] == scores[7] and scores[4] == scores[5]
    assert score_toxicity(docs.limit(0), model).collect() == []
    untrained_model = fit_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, []))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {
        0.5
    }


def test_thresholds_are_calibrated_per_language(spark):
    cases = {
        "high": [(0.55, 0), (0.615, 0), (0.7, 1), (0.9, 1)],
        "low": [(0.02, 0), (0.125, 1), (0.2, 1)],
        "plain": [(0.1, 0), (0.8, 1), (0.9, 1)],
        "rare": [(0.05, 1)],
        None: [(0.4, 1), (0.2, 1)],
    }
    rows = list(
        enumerate(
            (lang, *case) for lang, lang_cases in cases.items() for case in lang_cases
        )
    )
    scored = create_df(
        spark, "doc_id long, lang string, score double", [(n, *r) for n, r in rows]
    )
    labels = create_df(spark, LABELS_SCHEMA, [(n, row[2]) for n, row in rows])
    thresholds = calibrate_thresholds(scored, labels, default=0.3, min_toxic=2)
    assert dict(collect_tuples(thresholds)) == {"high": 0.62, "low": 0.12, "plain": 0.3}
    flagged = flag_toxic(with_conflicting_columns(scored), thresholds, 0.3).filter(
        "flagged"
    )
    assert {row.doc_id for row in flagged.collect()} == {2, 3, 5, 6, 8, 9, 11}


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_documents(spark, [(n, f"{n:0100}") for n in range(1000)])
    labels = deduplicate_labels(
        create_df(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(1000)]),
        "toxic",
    )
    sample = sorted(
        collect_tuples(sample_labelled_documents(docs, labels, SampleLimits(100, 6000)))
    )
    assert len(sample) == 60 and 20 < sum(label for _, label, _, _ in sample) < 40
    assert sum(weight for _, _, weight, _ in sample) == pytest.approx(1000)
    repartitioned_sample = sample_labelled_documents(
        docs.repartition(5), labels, SampleLimits(60, 10**6)
    )
    assert sorted(collect_tuples(repartitioned_sample)) == sample
