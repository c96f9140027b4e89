"""Strict parsing of incoming JSON text into typed values.

Spark's built-in casts accept padding, exponents and partial dates. That is too lenient for a ledger,
so text must match its type's format exactly before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    transform,
    when,
)

from ledgerlake.functions.text import fold
from ledgerlake.model import Field

# Regex patterns for the accepted format of each type.
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
FORMATS = {
    "bigint": "[0-9]+",
    "int": "-?[0-9]+",
    "decimal": "-?[0-9]+([.][0-9]+)?",
    "date": _DAY,
    "timestamp_ntz": _DAY + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_BARE_NUMBER = rf'\G((?:{_JSON_STRING}|[^"\d-]++)*+)({_JSON_NUMBER})(?=\s*[,}}\]])'


def parse_json_object(payload: Column) -> Column:
    """Parse a JSON object into a string map. Return null unless the payload is exactly one object.

    Bare numbers are quoted first, because the parser would read them as doubles and lose precision.
    The parser also ignores trailing content after a complete value. To detect it, the payload is wrapped
    in a two-element array ending in a sentinel with the payload's digest, which the payload cannot forge.
    """
    has_bare_number = payload.rlike(r'"\s*:\s*[-0-9]')
    quoted = when(
        has_bare_number, regexp_replace(payload, _NEXT_BARE_NUMBER, '$1"$2"')
    ).otherwise(payload)
    digest = md5(payload)
    wrapped = concat(lit("["), quoted, lit(',{"end":"'), digest, lit('"}]'))

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)["end"] == digest), get(items, 0)
        )

    return get(
        transform(
            array(from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)),
            unwrap_if_valid,
        ),
        0,
    )


def matches_type_format(text: Column, field: Field) -> Column:
    """Check whether the text matches the format of the field's type. The value's range is not checked."""
    return text.rlike(rf"\A{FORMATS[field.type.partition('(')[0]]}\z")


def in_domain(text: Column, field: Field) -> Column:
    """Check the text against the field's allowed values or maximum length. Return null for null input."""
    if field.allowed:
        return fold(text).isin([code.lower() for code in field.allowed])
    return length(text) <= field.max_length


def cast_to_field_type(text: Column, field: Field) -> Column:
    """Cast text to the field's type, rounding decimals to its scale. Return null if invalid or out of range."""
    if field.type != "string":
        return when(matches_type_format(text, field), text.try_cast(field.type))
    return (
        when(in_domain(text, field), text)
        if field.allowed or field.max_length
        else text
    )
