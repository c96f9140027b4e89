"""Case- and accent-insensitive text comparison."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# No script beyond this code point has case or accents.
_MAX_LETTER_CODE_POINT = 0x1EFFF


@cache
def _build_normalization_map() -> dict[str, str]:
    """Map each letter that needs normalizing to its unaccented lowercase form."""
    char_map = {"ς": "σ"}
    for letter in map(chr, range(_MAX_LETTER_CODE_POINT + 1)):
        base, *marks = unicodedata.normalize("NFD", letter.lower())
        if (
            base != letter
            and (letter.isalpha() or letter.isupper())
            and all(map(unicodedata.combining, marks))
        ):
            char_map[letter] = base
    return char_map


def fold(text: Column) -> Column:
    """Lowercase the text and strip accents, preserving whitespace.

    The result is a plain string, so joins and aggregations on it hash bytes instead of using a collation.
    """
    char_map = _build_normalization_map()
    is_ascii = octet_length(text) == length(text)
    normalized = translate(
        regexp_replace(text, r"\p{Mn}", ""),
        "".join(char_map),
        "".join(char_map.values()),
    )
    return when(is_ascii, lower(text)).otherwise(normalized)


def equals_ignore_case(text: Column, value: str) -> Column:
    return text.rlike(rf"(?iu)\A{re.escape(value)}\z")
