"""Record boundary detection for arbitrary chunks of CSV text or an HTML table.

A line break may be inside a quoted field and a ``<tr`` inside a comment, so a chunk's boundaries
depend on the parser state at its start. There are only a few states, and each scan returns its end
state, so chunks can be scanned independently and the results chained afterwards.
"""

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terminal state after the last record. The end of that record is the final boundary.
ENDED = "ended"
# Bytes needed past the end of a chunk to recognise a tag that starts inside it.
LOOKAHEAD = len("</table>")

_TAG = re.compile(rb"(?i)<(?:!(?=--)|(?:/?table|tr)\b)|-->")
_TAG_TRANSITIONS = {
    ("preamble", b"<!"): "preamble_comment",
    ("preamble", b"<table"): "table",
    ("preamble_comment", b"-->"): "preamble",
    ("table", b"<!"): "table_comment",
    ("table", b"</table"): ENDED,
    ("table_comment", b"-->"): "table",
}

# A quote opens a quoted field only at the field's start. Inside it, doubled quotes are escapes and
# an unpaired quote closes the field.
_QUOTED_OR_BREAK = re.compile(
    rb'"(?<![^,\r\n]")(?:[^"]++|"")*+("?)|\r[\r\n]*|\n[\r\n]*'
)
# One-byte prefixes that put the scanner in each state. A quote right after a closing quote reopens
# the field, just as it would after a comma, so both cases use "field_start".
_STATE_PREFIXES = {
    "line_start": b"\n",
    "field_start": b",",
    "unquoted": b"a",
    "quoted": b'"',
}


class Scan(NamedTuple):
    """The record boundary offsets in a chunk and the parser state at its end."""

    borders: list[int]
    state: str


def _scan_table(text: bytes, length: int, state: str) -> Scan:
    boundaries = []
    for match in _TAG.finditer(text):
        if match.start() >= length or state == ENDED:
            break
        tag = match[0].lower()
        if state == "table" and tag in (b"<tr", b"</table"):
            boundaries.append(match.start())
        state = _TAG_TRANSITIONS.get((state, tag), state)
    return Scan(boundaries, state)


def _scan_csv(text: bytes, length: int, state: str) -> Scan:
    prefixed_text = _STATE_PREFIXES[state] + text[:length]
    boundaries = []
    state = "field_start" if prefixed_text.endswith(b",") else "unquoted"
    for match in _QUOTED_OR_BREAK.finditer(prefixed_text):
        if match.end() == len(prefixed_text):
            state = {None: "line_start", b"": "quoted", b'"': "field_start"}[match[1]]
        elif match[1] is None:
            boundaries.append(match.end() - 1)
    return (
        Scan(boundaries, state)
        if length < len(text)
        else Scan([*boundaries, length], ENDED)
    )


class Dialect(NamedTuple):
    """The record boundary scanner and parser states for one text format."""

    # Takes a chunk including its lookahead, the length excluding lookahead, and the start state.
    scan: Callable[[bytes, int, str], Scan]
    opening_state: str
    # States that can occur within or between records. The first is the state at a record's start.
    inner_states: tuple[str, ...]


# HTML: only the first table is read, and only if it is closed. CSV: empty lines are skipped.
DIALECTS = {
    "html": Dialect(_scan_table, "preamble", ("table", "table_comment")),
    "csv": Dialect(_scan_csv, "line_start", tuple(_STATE_PREFIXES)),
}
