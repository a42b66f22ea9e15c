"""Test SimHash fingerprints, covering masks and connected components against brute force."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from deskwatch.llm.simhash_dedup import (
    build_covering_masks,
    drop_near_duplicates,
    find_similar_fingerprints,
    simhash,
    find_simhash_components,
)
from tests.llm.corpus import (
    assert_rows_are_unchanged,
    make_documents,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import collect_tuples
from tests.support.tables import create_df

ALL_BITS = 2**64 - 1


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\x0bB",
        "É é x \x1c y z",
        "a b c d",
        "a a a a b",
        "x y " * 40_000,
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode(), 3) & ALL_BITS == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance(distance):
    for shared_bits in (0, build_covering_masks(max(distance, 1))[0]):
        masks = build_covering_masks(distance, shared_bits)
        free_bits = [1 << n for n in range(64) if not shared_bits >> n & 1]
        assert all(mask & shared_bits == shared_bits != mask for mask in masks)
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, distance)
        )


@pytest.mark.parametrize("bucket_limit", [1000, 4])
def test_finds_all_similar_pairs_regardless_of_bucket_limit(spark, bucket_limit):
    rng = Random(1)
    bits = [*(1 << n for n in range(0, 63, 3)), -(1 << 63)]
    centres = [rng.getrandbits(63) for _ in range(3)]
    values = {rng.choice(centres) ^ sum(rng.sample(bits, n % 4)) for n in range(500)}
    expected = {
        (b, a)
        for a, b in combinations(sorted(values), 2)
        if hamming_distance(a, b) <= 2
    }
    fingerprints = create_df(spark, "fingerprint long", [(value,) for value in values])
    assert (
        set(collect_tuples(find_similar_fingerprints(fingerprints, 2, bucket_limit)))
        == expected
    )


def test_components_match_brute_force(spark):
    rng, texts = Random(2), []
    for _ in range(6):
        words = generate_text(rng, 700).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(700)] = "edited"
    rows = list(enumerate(rng.sample(texts + texts[:1] * 40, len(texts) + 40)))
    fingerprint_by_text = {text: reference_simhash(text) for text in texts}
    fingerprints = {n: fingerprint_by_text[text] for n, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = reference_connected_components(fingerprints, edges)
    assert 6 <= len(set(expected.values())) < len(set(fingerprints.values()))
    actual = collect_tuples(find_simhash_components(make_documents(spark, rows)))
    assert {
        n: (fingerprint & ALL_BITS, component) for n, fingerprint, component in actual
    } == {n: (fingerprints[n], expected[n]) for n in fingerprints}


def test_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows(Random(3)))
    )
    actual = sorted(
        (
            (n, component)
            for n, _, component in collect_tuples(find_simhash_components(docs))
        ),
        key=str,
    )
    blank_rows = [(-1, -3), (-2, -3), (-3, -3)]
    assert actual == [
        *blank_rows,
        (-4, -4),
        (-5, -5),
        (-5, -5),
        (None, -3),
        (None, None),
    ]
    retained_counts = assert_rows_are_unchanged(drop_near_duplicates(docs), docs)
    assert retained_counts == {-3: 1, -4: 1, -5: 1, None: 1}
    assert drop_near_duplicates(docs.limit(0)).collect() == []
