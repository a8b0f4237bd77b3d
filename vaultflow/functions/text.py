"""Text helpers for message analysis, all built-in (JVM-side) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text; (?U) makes \s cover Unicode white space and \z is
# the very end of the text.
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"
# A word is a maximal run of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text: Column | str) -> Column:
    """The text without white space (spaces, newlines, tabs ...) at both ends."""
    return F.regexp_replace(_col(text), EDGE_WHITESPACE, "")


def normalize_text(text: Column | str) -> Column:
    """Trimmed and lower-cased text, for comparing message bodies."""
    return F.lower(strip_whitespace(text))


def words(text: Column | str) -> Column:
    """Lower-cased words of a text as an array, in order of appearance.

    Each letter is mapped on its own: a dotted capital I gives a plain i, and a capital
    sigma the same small one everywhere.
    """
    return F.regexp_extract_all(F.lower(F.translate(_col(text), "İΣ", "iσ")), F.lit(WORD), 0)


def char_length(text: Column | str) -> Column:
    """Length in Unicode characters (code points)."""
    return F.char_length(_col(text))
