"""Cutting texts into words without touching letters beyond ASCII."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII character that is neither a letter nor a digit separates terms.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    col = F.col(text) if isinstance(text, str) else text
    only_ascii = F.octet_length(col) == F.char_length(col)
    return F.when(only_ascii, F.lower(col)).otherwise(F.translate(col, string.ascii_uppercase, string.ascii_lowercase))


def terms(text: Column | str) -> Column:
    """The terms of a text in order, repeats included; none for a null."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), _SEPARATORS), "")
