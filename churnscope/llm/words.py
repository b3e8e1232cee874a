"""Words of a text as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-cased text: ASCII without digits and letters


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is. Plain ``lower`` is faster and right for ASCII texts."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NO_WORD), "")
