"""Decoding of text in encodings other than UTF-8."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALL_BYTES = bytes(range(256))


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode raw bytes that Spark's text reader passed through without validation.

    Spark supports Latin-1, which maps each byte to the code point of the same value. Other single-byte encodings, such
    as ISO-8859-15 or Windows-1252, are decoded as Latin-1 and the characters that differ are then translated.
    """
    if codecs.lookup(encoding).name.startswith("utf-8"):
        return raw
    charset = _ALL_BYTES.decode(encoding, "replace")
    if len(charset) != len(_ALL_BYTES) or not charset.startswith(
        _ALL_BYTES[:128].decode()
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character."
        )
    replacements = {
        chr(byte): char for byte, char in enumerate(charset) if char != chr(byte)
    }
    latin1 = F.decode(raw.cast("binary"), "ISO-8859-1")
    return (
        F.translate(latin1, "".join(replacements), "".join(replacements.values()))
        if replacements
        else latin1
    )
