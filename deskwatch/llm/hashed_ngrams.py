"""Compute the CRC-32 of every word n-gram in a batch of texts using Arrow kernels.

N-grams are never built as strings. Words are dictionary-encoded, n-grams are formed from shifted
copies of the indices, and each distinct n-gram's checksum is combined from those of its parts.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# All ASCII characters except digits, letters and the space.
_PUNCTUATION = r"\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Small enough that the allocator reuses a chunk's arrays instead of releasing them to the OS.
CHUNK_BYTES = 1 << 18


class Ngrams(NamedTuple):
    """A batch of n-grams of the same length, in text order."""

    words: int
    # For each occurrence, the index of its text and its index into ``checksums``.
    texts: np.ndarray
    kinds: np.ndarray
    checksums: np.ndarray


def _apply_crc_table(table: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    octets = checksums.astype("<u4").view(np.uint8).reshape(*checksums.shape, 4)
    low, second, third, high = (
        table[byte_index].take(octets[..., byte_index]) for byte_index in range(4)
    )
    return low ^ second ^ third ^ high


def _build_crc_shift_tables() -> np.ndarray:
    """Build lookup tables that advance each of a checksum's four bytes by 1, 2, 4, 8, ... bytes."""
    initial_crcs = [
        [value << shift for value in range(256)] for shift in (0, 8, 16, 24)
    ]
    one_byte_table = [
        [zlib.crc32(b"\0", crc) ^ zlib.crc32(b"\0") for crc in row]
        for row in initial_crcs
    ]
    tables = [np.array(one_byte_table, np.uint32)]
    while len(tables) < 32:
        tables.append(_apply_crc_table(tables[-1], tables[-1]))
    return np.array(tables)


_CRC_SHIFT_TABLES = _build_crc_shift_tables()


def crc32_combine(
    prefix_crcs: np.ndarray, suffix_crcs: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Combine prefix and suffix checksums into the CRC-32 of each concatenation, using linearity."""
    shifted_crcs = prefix_crcs.copy()
    for bit in range(int(suffix_lengths.max(initial=0)).bit_length()):
        indices = np.flatnonzero(suffix_lengths & (1 << bit) != 0)
        shifted_crcs[indices] = _apply_crc_table(
            _CRC_SHIFT_TABLES[bit], shifted_crcs.take(indices)
        )
    return shifted_crcs ^ suffix_crcs


def _iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield chunks of about ``chunk_bytes`` bytes, each with the index of its first text.

    A chunk may end inside a text, but only at a word boundary. Chunks are zero-copy slices.
    """
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    separator = re.compile(f"[ {_PUNCTUATION}]".encode())
    start = bounds[0]
    while start < bounds[-1]:
        target_stop = min(start + chunk_bytes, bounds[-1])
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, target_stop)
        separator_match = separator.search(content, target_stop, bounds[last])
        stop = separator_match.end() if separator_match else bounds[last]
        chunk_offsets = bounds[first : last + 1].clip(start, stop) - start
        buffers = [
            None,
            pa.py_buffer(chunk_offsets),
            content.slice(start, stop - start),
        ]
        yield first, pa.Array.from_buffers(pa.large_string(), last - first, buffers)
        start = stop


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, with their text indices. Splits bytes to tolerate malformed UTF-8.

    Regex matches are expensive, so spaces, which are frequent, are handled by a literal split.
    """
    lowered = pc.ascii_lower(texts).view(pa.large_binary())
    phrases = pc.split_pattern_regex(lowered, f"[{_PUNCTUATION}]+")
    token_lists = pc.split_pattern(pc.list_flatten(phrases), " ")
    tokens = pc.list_flatten(token_lists)
    text_indices = pc.list_parent_indices(phrases).take(
        pc.list_parent_indices(token_lists)
    )
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return tokens.filter(is_word), text_indices.filter(is_word).to_numpy()


def _iter_ngrams(
    words: pa.Array, text_indices: np.ndarray, max_n: int, seen: int
) -> Iterator[Ngrams]:
    """Yield the n-grams that end after the first ``seen`` words and do not cross a text boundary."""
    encoded = pc.dictionary_encode(words)
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy(False)
    word_lengths = pc.binary_length(encoded.dictionary).to_numpy()
    word_crcs = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
    space_prefixed_crcs = crc32_combine(
        np.full_like(word_crcs, zlib.crc32(b" ")), word_crcs, word_lengths
    )
    yield Ngrams(1, text_indices[seen:], word_ids[seen:], word_crcs)

    ngram_ids, checksums = word_ids, word_crcs
    for shift in range(1, min(max_n, len(words))):
        pairs = pc.dictionary_encode(
            ngram_ids[:-1].astype(np.int64) << 32 | word_ids[shift:]
        )
        ngram_ids = pairs.indices.to_numpy()
        distinct_pairs = pairs.dictionary.to_numpy()
        prefix_ids = distinct_pairs >> 32
        suffix_ids = distinct_pairs & 0xFFFFFFFF
        checksums = crc32_combine(
            checksums[prefix_ids],
            space_prefixed_crcs[suffix_ids],
            word_lengths[suffix_ids] + 1,
        )
        is_valid = text_indices[:-shift] == text_indices[shift:]
        is_valid[: max(0, seen - shift)] = False
        yield Ngrams(
            shift + 1, text_indices[shift:][is_valid], ngram_ids[is_valid], checksums
        )


def iter_hashed_ngrams(
    texts: pa.Array, max_n: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Ngrams]:
    """Yield hashes for every occurrence of an n-gram of 1 to ``max_n`` words, joined by one space.

    A word is a sequence of digits, ASCII letters (lowercased) and non-ASCII characters. A null text
    has no words. Memory use depends on ``chunk_bytes`` and the longest word rather than on text
    length, and chunking does not affect the result.
    """
    overlap_words = pa.array([], pa.large_binary())
    overlap_text_indices = np.empty(0, np.int64)
    for first_text_index, chunk in _iter_text_chunks(texts, chunk_bytes):
        words, text_indices = _tokenize(chunk)
        words = pa.concat_arrays([overlap_words, words])
        text_indices = np.concatenate(
            [overlap_text_indices, text_indices + first_text_index]
        )
        yield from _iter_ngrams(words, text_indices, max_n, seen=len(overlap_words))
        overlap_start = max(0, len(words) - max_n + 1)
        overlap_words = words[overlap_start:]
        overlap_text_indices = text_indices[overlap_start:]
