"""Locale-independent string normalization and formatting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    translate,
    trim,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for pure ASCII strings."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def normalize_match_key(text: Column | str, *placeholders: str) -> Column:
    """Trim and ASCII-lowercase a key for record matching. Empty strings and placeholders become null."""
    normalized = ascii_lower(trim(text))
    return when(~normalized.isin("", *placeholders), normalized)


def sanitize_field(text: Column | str, separator: str) -> Column:
    """Replace line breaks and separators with spaces so that the field is safe in delimited output."""
    return translate(text, f"{separator}\r\n", "   ")


def to_delimited_line(fields: list[Column], separator: str) -> Column:
    """Concatenate fields into a delimited line, writing nulls as empty fields to preserve column positions."""
    return concat_ws(
        separator, *(coalesce(field.cast("string"), lit("")) for field in fields)
    )
