"""Vectorized word tokenization, and feature hashing of the distinct words and their substrings."""

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from deskwatch.llm.numerics import run_offsets

# Approximate number of characters that the models process at a time.
CHUNK_CHARS = 1_000_000
_NO_LETTER = re.compile(r"[\W\d_]")
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 texts and yield them in chunks, treating nulls as empty strings.

    Texts are never split. A text longer than ``CHUNK_CHARS`` gets its own chunk.
    """
    chunk, num_chars = [], 0
    for text in ((value.as_py() or b"").decode(errors="replace") for value in texts):
        if chunk and num_chars + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, num_chars = [], 0
        chunk.append(text)
        num_chars += len(text)
    yield chunk


def iter_split_bounds(text: str, chunk_chars: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for chunks of ``chunk_chars`` characters, extended to a word boundary."""
    start = 0
    while start < len(text):
        non_letters = _NO_LETTER.finditer(text, start + chunk_chars)
        stops = (
            match.end()
            for match in non_letters
            if unicodedata.category(match[0])[0] != "M"
        )
        yield start, (start := next(stops, len(text)))


def _lowercase_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and map all other code points to 0."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup):
        char = chr(code_point)
        lookup[code_point] = (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        )
    return lookup[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """A batch of texts tokenized into words, in order. A word is a case-insensitive run of letters.

    ``counts`` holds the word count of each text. For each word, ``kinds`` holds its vocabulary id,
    and ``starts`` and ``ends`` its character offsets in its text. The vocabulary is stored in one
    contiguous buffer, with each word's offset in ``firsts`` and its length in ``lengths``.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined = " ".join([*texts, ""]).encode("utf-32-le")
        lowercased = _lowercase_letters(np.frombuffer(joined, "<u4"))
        in_word = lowercased != 0
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        text_starts = run_offsets(np.array([len(text) + 1 for text in texts]))
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        base_offsets = np.repeat(text_starts[:-1], self.counts)
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets

        buffers = [
            None,
            pa.py_buffer(4 * run_offsets(ends - starts)),
            pa.py_buffer(lowercased[in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.kinds = encoded.indices.to_numpy()
        _, vocab_offsets, vocab_data = encoded.dictionary.buffers()
        vocab_offsets = (
            np.frombuffer(vocab_offsets, np.int64, len(encoded.dictionary) + 1) // 4
        )
        self.firsts = vocab_offsets[:-1]
        self.lengths = np.diff(vocab_offsets)
        code_points = np.frombuffer(vocab_data, np.uint32, vocab_offsets[-1])
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * _powers(_HASH_BASE, len(code_points)), out=self._sums[1:]
        )
        self._shifts = _powers(_HASH_BASE_INVERSE, len(code_points))

    def buckets(
        self, offsets: np.ndarray, lengths: np.ndarray, salt: int, bits: int
    ) -> np.ndarray:
        """Hash substrings of the vocabulary buffer into ``2**bits`` buckets."""
        hashes = (self._sums[offsets + lengths] - self._sums[offsets]) * self._shifts[
            offsets
        ]
        hashes = (hashes + np.uint64(salt << 40)) * np.uint64(_HASH_BASE)
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)
        return (hashes >> np.uint64(64 - bits)).astype(np.int32)

    def whole_buckets(self, bits: int) -> np.ndarray:
        """Return the hash bucket of each distinct word."""
        return self.buckets(self.firsts, self.lengths, 0, bits)

    def prefix_buckets(self, n: int, bits: int) -> np.ndarray:
        """Hash the first ``n`` characters of each distinct word, or the whole word if shorter."""
        return self.buckets(self.firsts, np.minimum(self.lengths, n), 100 + n, bits)

    def suffix_buckets(self, n: int, bits: int) -> np.ndarray:
        """Hash the last ``n`` characters of each distinct word, or the whole word if shorter."""
        suffix_lengths = np.minimum(self.lengths, n)
        return self.buckets(
            self.firsts + self.lengths - suffix_lengths, suffix_lengths, 200 + n, bits
        )

    def gram_buckets(self, n: int, bits: int) -> np.ndarray:
        """Hash the character n-gram starting at each position, truncated at the end of its word."""
        word_ends = np.repeat(self.firsts + self.lengths, self.lengths)
        offsets = np.arange(len(word_ends))
        return self.buckets(offsets, np.minimum(word_ends - offsets, n), 300 + n, bits)
