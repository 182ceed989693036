"""Tokenisers and whitespace handling, implemented with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    trim,
)

ASCII_SPACE = " \t\n\x0b\f\r"

# A term spans the first to the last a-z letter of a word. Words are delimited by space, tab, LF, CR and FF.
TERM_PATTERN = r"[a-z](?:[^ \t\n\r\f]*[a-z])?"

# A token is a maximal run of ASCII letters, digits, underscores and hyphens.
TOKEN_PATTERN = "[A-Za-z0-9_-]+"

# The only non-ASCII letters whose lowercase form contains an ASCII letter. They must be excluded from tokens.
_LOWER_CASE_IS_ASCII = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")


def rstrip(text: Column | str) -> Column:
    """Remove trailing ASCII whitespace."""
    return rtrim(text, lit(ASCII_SPACE))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return trim(text, lit(ASCII_SPACE))


def terms(text: Column | str) -> Column:
    """Split text into lowercase words, trimming non-letters from both ends: ``'(3D) it's'`` gives ``d, it's``.

    Used by the keyword index. Null text returns an empty array.
    """
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens: ``'(3D) it's'`` gives ``3d, it, s``.

    Used for corpus exploration, where numbers and codes also matter. Null text returns an empty array.
    """
    text = coalesce(text, lit(""))
    for letter in _LOWER_CASE_IS_ASCII:
        text = replace(text, lit(letter), lit(" "))
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)
