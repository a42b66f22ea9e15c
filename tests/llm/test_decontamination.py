"""Test benchmark leak detection against a brute-force reference."""

import re
from collections import Counter
from math import ceil, log1p
from random import Random

import pytest

from deskwatch.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_benchmark_leaks,
    with_item_frequency,
)
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.upper())


def extract_shingles(text: str) -> set[tuple]:
    words = tokenize_words(text)
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("max_index_rows", [DecontaminationConfig.max_index_rows, 10])
def test_quoted_items_of_any_length_are_found_at_any_offset(spark, max_index_rows):
    config = DecontaminationConfig(max_index_rows=max_index_rows)
    rng = Random(2)
    lengths = [1, 2, 4, 5, 6, 9, 13, 14, 20, 28, 29, 41, 59, 83, 400]
    items = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))
        for num_words in lengths
    ]
    injected_leaks = [
        (item_id, offset)
        for item_id in range(len(items))
        for offset in [*range(26), 95]
    ]
    rows = [
        (
            n,
            f"{generate_text(rng, offset)} {items[item_id]} {generate_text(rng, n % 3)}",
        )
        for n, (item_id, offset) in enumerate(injected_leaks)
    ]
    clean_rows = [(-n, generate_text(rng, 200)) for n in range(1, 30)]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks = find_benchmark_leaks(
        make_documents(spark, rows + clean_rows), benchmark, config
    )
    expected = [
        (n, item_id, offset, lengths[item_id], 1.0)
        for n, (item_id, offset) in enumerate(injected_leaks)
    ]
    assert_same_rows(collect_tuples(leaks), expected)


def test_detects_leaks_with_single_word_edit_at_any_position(spark):
    rng = Random(5)
    items = [generate_text(rng, num_words, "sv").split() for num_words in (30, 40, 58)]
    rows = [
        (
            item_id,
            " ".join(
                [
                    generate_text(rng, rng.randrange(30)),
                    *item[:i],
                    *edit,
                    *item[i + 1 :],
                ]
            ),
        )
        for item_id, item in enumerate(items)
        for i in range(len(item))
        for edit in ([], ["changed"], ["added", item[i]])
    ]
    docs = make_documents(spark, [(n, text) for n, (_, text) in enumerate(rows)])
    leaks = find_benchmark_leaks(
        docs, create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    )
    expected = [(n, item_id) for n, (item_id, _) in enumerate(rows)]
    assert_same_rows(collect_tuples(leaks.select("doc_id", "item_id")), expected)


def test_keeps_short_item_matches_and_detects_leaks_in_unsegmented_text(spark):
    question = "下列哪一种金属在常温下是液体"
    texts = [
        "Plan A works.",
        "A cat, a dog",
        f"老师问{question}请回答",
        "下列哪一种动物会飞",
    ]
    docs = make_documents(spark, enumerate(texts))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(None, "A."), (1, f"{question}？")])
    leaks = with_item_frequency(find_benchmark_leaks(docs, benchmark))
    expected = [(0, None, 1, 1, 1.0, 2), (1, None, 0, 1, 1.0, 2), (2, 1, 3, 14, 1.0, 1)]
    assert_same_rows(collect_tuples(leaks), expected)
    assert set(assert_rows_are_unchanged(drop_contaminated(docs, benchmark), docs)) == {
        0,
        1,
        3,
    }


def test_similarity_is_exact_and_downweights_common_shingles(spark):
    rng = Random(3)
    shared_prefix = generate_text(rng, 12, "sv")
    items = [f"{shared_prefix} {generate_text(rng, 50, 'sv')} Straße" for _ in range(8)]
    words = items[0].split()
    passages = {
        "shouted": "!! ".join(words).upper(),
        "edited": " ".join([*words[:55], "changed", *words[56:]]),
        "without the shared opening": " ".join(words[14:]),
        "without its own ending": " ".join(words[:-14]),
        "shuffled": " ".join(rng.sample(words, len(words))),
    }
    shingle_counts = Counter(
        shingle for item in items for shingle in extract_shingles(item)
    )
    weights = {
        shingle: ceil(1000 * log1p(8 / shingle_counts[shingle]))
        for shingle in extract_shingles(items[0])
    }
    similarities = [
        sum(weights.get(shingle, 0) for shingle in extract_shingles(text))
        / sum(weights.values())
        for text in passages.values()
    ]
    assert [similarity >= 0.8 for similarity in similarities] == [
        True,
        True,
        True,
        False,
        False,
    ]
    rows = [
        (n, f"{generate_text(rng, 70)} {text} kato")
        for n, text in enumerate(passages.values())
    ]
    leaks = find_benchmark_leaks(
        make_documents(spark, rows),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    expected = [(n, 0, similarity) for n, similarity in enumerate(similarities[:3])]
    assert_same_rows(
        collect_tuples(leaks.select("doc_id", "item_id", "similarity")), expected
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["changed"], ["added", words[i]]])
    return words


def best_similarity(text: str, item: str, weights: dict[tuple, int]) -> float:
    words = tokenize_words(text)
    item_shingles = extract_shingles(item)
    item_length = len(tokenize_words(item))
    shingles = list(zip(*(words[offset:] for offset in range(5))))
    if item_shingles.isdisjoint(shingles):
        return 0.0
    windows = (
        shingles[i : i + item_length + item_length // 8 * 2 - 4]
        for i in range(len(shingles))
    )
    max_matched_weight = max(
        sum(map(weights.get, item_shingles.intersection(window))) for window in windows
    )
    return max_matched_weight / sum(map(weights.get, item_shingles))


@pytest.mark.parametrize("max_index_rows", [DecontaminationConfig.max_index_rows, 100])
def test_edited_quotations_match_brute_force(spark, max_index_rows):
    """The benchmark items and the edits applied to their quotations are synthetic."""
    rng = Random(6)
    shared_prefix = generate_text(rng, 8, "sv")
    items = [
        f"{shared_prefix} {generate_text(rng, n - 8, 'sv')}"
        for n in (12, 20, 59, 83, 120, 170, 240, 400)
    ]
    quotes = []
    for words in map(str.split, items):
        half = len(words) // 2
        quotes += [
            apply_random_edits(rng, words, num_edits)
            for num_edits in range(1, 13)
            for _ in range(4)
        ]
        quotes += [
            [*words[:half], *["aside"] * gap, *words[half:]]
            for gap in (half // 2, half)
        ]
        quotes += [words[half:] + words[:half], words[:half] * 3, words[2:], words[:-2]]
    texts = [
        " ".join([generate_text(rng, rng.randrange(90)), *quote, generate_text(rng, 9)])
        for quote in quotes
    ]
    shingle_counts = Counter(
        shingle for item in items for shingle in extract_shingles(item)
    )
    weights = {
        shingle: ceil(1000 * log1p(len(items) / count))
        for shingle, count in shingle_counts.items()
    }
    expected = [
        (n, item_id, similarity)
        for n, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := best_similarity(text, item, weights)) >= 0.8
    ]
    assert 200 < len(expected) < len(texts)
    docs = make_documents(spark, enumerate(texts))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    leaks = find_benchmark_leaks(
        docs, benchmark, DecontaminationConfig(max_index_rows=max_index_rows)
    )
    actual = collect_tuples(leaks.select("doc_id", "item_id", "similarity"))
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = make_edge_case_rows(Random(4))
    suffix = " ".join(rows[3][1].split()[-25:])
    items = [
        (1, suffix),
        (2, rows[4][1]),
        (2, rows[4][1]),
        (None, rows[6][1]),
        (3, None),
        (4, "?"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (9, f"{suffix} {suffix}")])
    )
    benchmark = with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    leaks = find_benchmark_leaks(docs, benchmark).select(
        "doc_id", "item_id", "first_word"
    )
    assert_same_rows(
        collect_tuples(leaks), [(-4, 1, 59_975), (-5, 2, 0), (None, None, 0), (9, 1, 0)]
    )
    retained_counts = assert_rows_are_unchanged(
        drop_contaminated(docs, benchmark), docs
    )
    assert retained_counts == {-1: 1, -2: 1, -3: 1, None: 1}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 9
    assert find_benchmark_leaks(docs.limit(0), benchmark).collect() == []
