"""Parsing of delimited text files with a single ASCII character as the separator."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def first_line(content: Column) -> Column:
    """Return the first line of a file without its byte order mark, or an empty string if the content is null."""
    line = F.substring_index(F.coalesce(content, F.lit("")), "\n", 1)
    return F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def allows_quoting(separator: str, quoted: bool | None = None) -> bool:
    """Return whether fields may be double-quoted: ``quoted`` if set, otherwise true for any separator except tab."""
    return separator != "\t" if quoted is None else quoted


def split_fields(line: Column, separator: str, quoted: bool | None = None) -> Column:
    """Split a line into fields. Inside a quoted field, ``""`` is an escaped quote."""
    escaped_sep = re.escape(separator)
    simple_split = F.split(line, escaped_sep)
    if not allows_quoting(separator, quoted):
        return simple_split
    # A field ends at the next unquoted separator; an unclosed quote consumes the rest of the line.
    pattern = f'{escaped_sep}((?:[^"{escaped_sep}]++|"[^"]*+"?)*+)'
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        simple_split
    )


def _strip_quoted_text(line: Column) -> Column:
    return F.regexp_replace(line, '"[^"]*+"', "")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def field_count(line: Column, separator: str, quoted: bool | None = None) -> Column:
    """Count the fields in a line without splitting it."""
    return (
        _count_occurrences(
            _strip_quoted_text(line) if allows_quoting(separator, quoted) else line,
            separator,
        )
        + 1
    )


def has_unclosed_quote(
    line: Column, separator: str, quoted: bool | None = None
) -> Column:
    """Return true if quoting is enabled and the line has an unclosed quote."""
    return (
        _count_occurrences(line, '"') % 2 == 1
        if allows_quoting(separator, quoted)
        else F.lit(False)
    )


def _field_pattern(escaped_sep: str) -> str:
    return f'(?:"{_QUOTED_TEXT_PATTERN}"|[^"{escaped_sep}]*+)'


def opens_multiline_field(line: Column, separator: str) -> Column:
    """Return true if the line can start a record and ends inside a quoted field."""
    escaped_sep = re.escape(separator)
    return line.rlike(
        rf'\A(?:{_field_pattern(escaped_sep)}{escaped_sep})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def closes_multiline_field(line: Column, separator: str) -> Column:
    """Return true if the line can close an open quoted field and complete the record."""
    escaped_sep = re.escape(separator)
    return line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}"(?:{escaped_sep}{_field_pattern(escaped_sep)})*+\z'
    )


def line_error_reason(
    line: Column, separator: str, header_field_count: Column
) -> Column:
    """Return the reason a line is malformed or does not match its header, or null if it is valid."""
    has_wrong_count = field_count(line, separator) != header_field_count
    return F.when(has_unclosed_quote(line, separator), "unclosed_quote").when(
        has_wrong_count, "wrong_field_count"
    )
