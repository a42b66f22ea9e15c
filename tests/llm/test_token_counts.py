"""Test that document offsets and lengths are recovered from flat token files."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from deskwatch.llm.token_counts import count_document_tokens
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import write_files

SEPARATOR_TOKEN_ID = 0x0102


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 16), ("<u4", 50), (">u2", 10**6)]
)
def test_round_trip(spark, tmp_path, token_type, block_tokens):
    """Documents end at, before and after block boundaries. Other ids contain the separator's bytes."""
    rng = Random(1)
    lengths_by_file = {
        "a.bin": [15, 0, 14, 16, 0, 0, 700, 1],
        "_b c:1.bin": rng.choices(range(40), k=30),
    }
    files, expected = {}, []
    for name, lengths in lengths_by_file.items():
        tokens = [
            token
            for length in lengths
            for token in [0x0201] * length + [SEPARATOR_TOKEN_ID]
        ]
        files[name] = np.array(tokens, token_type).tobytes()
        offsets = accumulate((length + 1 for length in lengths), initial=0)
        expected += [
            (name, n, *span, True) for n, span in enumerate(zip(offsets, lengths))
        ]
    token_dir = write_files(tmp_path, files)
    counts = count_document_tokens(
        spark, token_dir, SEPARATOR_TOKEN_ID, token_type, block_tokens=block_tokens
    )
    assert_same_rows(collect_tuples(counts), expected)


def test_edge_case_files_and_empty_directory(spark, tmp_path):
    assert (
        count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).collect() == []
    )
    files = {
        "empty.bin": b"",
        "half_an_id.bin": b"\x07",
        "open_end.bin": np.array([5, SEPARATOR_TOKEN_ID, 6, 7, 8], "<u2").tobytes()
        + b"\x02",
        "no_separator.bin": np.arange(9, dtype="<u2").tobytes(),
        "notes.txt": b"not tokens",
    }
    counts = count_document_tokens(
        spark, write_files(tmp_path, files), SEPARATOR_TOKEN_ID, block_tokens=2
    )
    unterminated_file_rows = [
        ("open_end.bin", 0, 0, 1, True),
        ("open_end.bin", 1, 2, 3, False),
    ]
    assert_same_rows(
        collect_tuples(counts),
        [*unterminated_file_rows, ("no_separator.bin", 0, 0, 9, False)],
    )
