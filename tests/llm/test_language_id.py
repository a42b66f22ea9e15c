"""Test the conditional random field against enumeration, and on held-out and code-switched texts."""

import tracemalloc
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from deskwatch.llm.chain_crf import Posterior
from deskwatch.llm.language_id import fit_language_model, identify_languages
from deskwatch.llm.words import TokenizedTexts
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return fit_language_model(make_documents(spark, rows + make_edge_case_rows(rng)))


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths, positions = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        scores = [
            emissions[positions, list(path)].sum()
            + sum(transitions[step] for step in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, list(path)] += probability
            for step in pairwise(path):
                transition_counts[step] += probability
    posterior = Posterior(emissions, transitions, lengths)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_word_hashes_ignore_case_and_context():
    tokens = TokenizedTexts(["Öl, 12 öl𐐀 ÖL", "", "x öl"])
    assert tokens.counts.tolist() == [3, 0, 2]
    assert list(zip(tokens.starts, tokens.ends)) == [
        (0, 2),
        (7, 10),
        (11, 13),
        (0, 1),
        (2, 4),
    ]
    assert tokens.kinds.tolist() == [0, 1, 0, 2, 0]
    assert (
        tokens.whole_buckets(20)[0]
        == TokenizedTexts(["another öl"]).whole_buckets(20)[1]
    )


def test_chunking_preserves_labels_and_bounds_memory(model):
    rng = Random(7)
    text = " - 12345678 - ".join(
        f"{generate_text(rng, 4, lang)} q x" for lang in [*SYLLABLES] * 3
    )
    expected = model.label([text]).to_pylist()
    assert all(
        model.label([text], chunk_size).to_pylist() == expected
        for chunk_size in (1, 5, 30, 200)
    )
    peak_bytes = []
    for repeats in (10, 100):
        tracemalloc.start()
        model.label([f"{generate_text(rng, 150)} " * repeats], 5000)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 2 * peak_bytes[0]


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 1 + n % 20, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_code_switched_text_is_split_into_spans(spark, model):
    rng = Random(3)
    segments = [
        (generate_text(rng, num_words, lang), lang)
        for num_words, lang in [(5, "ka"), (30, "sv"), (5, "ру")]
    ]
    text = " -- ".join(segment for segment, _ in segments)
    (row,) = identify_languages(make_documents(spark, [(1, text)]), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("sv", pytest.approx(0.75, abs=0.02))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_long_text_is_not_truncated(spark, model):
    rng = Random(4)
    text = f"{generate_text(rng, 20_000, 'ka')} {generate_text(rng, 30_000, 'sv')}"
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "sv"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(Random(5)), (7, "12 + 3 ́!")]
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["ka"] * 4 + [
        "und"
    ] * 2
    assert all(
        (row.score, row.spans) == (0, [])
        for row in predictions
        if row.lang_pred == "und"
    )


def test_handles_empty_tables(spark, model):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    untrained_predictions = identify_languages(
        make_documents(spark, [(1, "kato")]), fit_language_model(empty_df)
    )
    assert untrained_predictions.first().lang_pred == "und"
