"""Text normalization for matching names and contact details."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, translate, trim, when

# No code point at or above this one decomposes into a letter from a to z.
_END_OF_LATIN = 0x2200


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_digits(text: str) -> Column:
    """Extract the digits of a phone number or tax code; NULL for placeholders like "000", "N/A"."""
    return when(col(text).rlike("[1-9]"), regexp_replace(text, "[^0-9]+", ""))


def normalize_email(text: str) -> Column:
    """Trim and lowercase an email address; NULL if it has no @."""
    return when(col(text).contains("@"), ascii_lower(trim(text)))


def normalize_text(text: str) -> Column:
    """Fold case and accents, reducing `text` to single-spaced ASCII alphanumeric words."""
    without_marks = regexp_replace(text, r"\p{M}+", "")
    return trim(
        regexp_replace(
            translate(without_marks, *_build_ascii_folding_map()), "[^a-z0-9]+", " "
        )
    )


@cache
def _build_ascii_folding_map() -> tuple[str, str]:
    """Build the `translate` arguments that map uppercase and accented letters to a-z.

    Spark has no Unicode decomposition, so the mapping is precomputed for each character.
    """
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0].lower().replace("đ", "d")
        for char in map(chr, range(_END_OF_LATIN))
    }
    folding_map = {
        char: base
        for char, base in base_chars.items()
        if "a" <= base <= "z" and base != char
    }
    return "".join(folding_map), "".join(folding_map.values())
