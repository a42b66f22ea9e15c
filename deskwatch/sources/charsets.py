"""Detect a text file's encoding from its leading bytes."""

import codecs
import re
import sys
from collections.abc import Iterable
from contextlib import suppress

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML requires the charset declaration within the first 1,024 bytes, but not all exports comply.
DECLARATION_BYTES = 16 << 10

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
_UTF16_DTYPES = {"utf-16le": "<u2", "utf-16be": ">u2"}
_DECLARATION = re.compile(
    rb"""(?is)<!(?=--).*?-->|<meta\s[^<>]*?charset\s*=[\s"']*([\w.:-]+)"""
)
# Exports that declare one of these encodings actually use its superset.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gbk",
    "euc_kr": "cp949",
}
# Safe to split as bytes: no byte of another character collides with markup, a comma, a quote or a
# line break.
_SPLITTABLE_ENCODINGS = re.compile(
    r"utf-8|gb(k|18030)|big5.*|shift_jis.*|euc_j.*|cp(866|874|9..|125.)|iso8859-.*|koi8-.|tis-620"
)


def codec_name(label: str) -> str | None:
    """Return the Python codec name for a byte-oriented encoding, or None if it is unsupported."""
    with suppress(LookupError):
        name = codecs.lookup(re.sub(r"\Awindows-", "cp", label.removeprefix("x-"))).name
        if _SPLITTABLE_ENCODINGS.fullmatch(name := _ENCODING_SUPERSETS.get(name, name)):
            return name
    return None


def detect_encoding(
    prefix: bytes, check_meta_charset: bool, fallback: str
) -> tuple[str, int]:
    """Return a file's encoding and the byte offset where its text starts.

    Precedence: byte order mark, first supported encoding in a ``meta`` tag, then ``fallback``.
    """
    for bom, encoding in _BOM_ENCODINGS.items():
        if prefix.startswith(bom):
            return encoding, len(bom)
    labels = (
        label.decode().lower()
        for label in _DECLARATION.findall(prefix)
        if check_meta_charset
    )
    return next(filter(codec_name, labels), fallback.lower()), 0


def decode_all(chunks: Iterable[bytes], encoding: str) -> list[str]:
    """Decode each chunk, substituting the replacement character for malformed bytes."""
    codec = encoding if encoding in _UTF16_DTYPES else codec_name(encoding)
    return [chunk.decode(codec, "replace") for chunk in chunks]


def code_unit_size(encoding: str) -> int:
    """Return the size in bytes of one code unit, i.e. of an ASCII character."""
    return 2 if encoding in _UTF16_DTYPES else 1


def narrow_code_units(content: bytes, encoding: str) -> bytes:
    """Narrow each code unit to one byte so ASCII can be searched without decoding."""
    if encoding not in _UTF16_DTYPES:
        return content
    units = np.frombuffer(content, _UTF16_DTYPES[encoding], len(content) // 2)
    return units.clip(max=0xFF).astype(np.uint8).tobytes()
