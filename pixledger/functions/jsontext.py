"""Strict parsing of JSON objects stored in string columns.

By default, Spark's JSON functions accept single quotes and trailing garbage, coerce any value to a string, reformat
numbers and treat missing keys as null. All of these distinctions matter for service responses and EXIF tags.
This module preserves number formatting at any nesting depth. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    rlike,
    rtrim,
    size,
    split,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pixledger.functions.structs import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_SENTINEL_KEY = f"end {secrets.token_hex(4)}"

# These patterns consume entire string literals, so string contents are never mistaken for JSON syntax. Possessive
# quantifiers keep matching linear and avoid stack overflows on long input.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches a string value (capturing only its quotes) or a key (capturing all of it).
_VALUE_OR_KEY_PATTERN = (
    rf'("){_STRING_BODY_PATTERN}(")(?!\s*:)|("{_STRING_BODY_PATTERN}")'
)
# In order: any number, numbers the parser would reformat, and a cheap pre-check that skips most input without them.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_REFORMATTED_NUMBER_PATTERN = rf"(?=-0|-?\d++[.eE]){_NUMBER_PATTERN}"
_MAYBE_REFORMATTED_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Numbers pass through the parser as strings prefixed with this random marker.
_NUMBER_MARKER = f"number {secrets.token_hex(4)} "


def _quote_numbers(text: Column | str, number_pattern: str) -> Column:
    next_number_pattern = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"|(?!{number_pattern})[\d-][\d.eE+-]*+)*+)({number_pattern})(?!\s*+:)'
    return regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def _unquote_numbers(value: Column) -> Column:
    unquoted = regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), unquoted).otherwise(value)


def _parse_strict_object(text: Column | str, schema: DataType) -> Column:
    """Parse exactly one JSON object, wrapping it in an array with a random sentinel to detect trailing garbage."""
    text = coalesce(
        when(
            rlike(text, lit(_MAYBE_REFORMATTED_PATTERN)),
            _quote_numbers(text, _REFORMATTED_NUMBER_PATTERN),
        ),
        text,
    )
    json_array = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    return let(
        from_json(json_array, ArrayType(schema), _STRICT_JSON_OPTIONS),
        lambda items: when(
            (size(items) == 2) & (get(items, 1)[_SENTINEL_KEY] == ""), get(items, 0)
        ),
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def parse_json_map(text: Column | str) -> Column:
    """Return a map of top-level keys to string values, or null unless the entire input is a JSON object."""
    entries = map_entries(
        _parse_strict_object(text, MapType(StringType(), StringType()))
    )
    return transform_values(
        map_from_entries(let(entries, _deduplicate_keys)),
        lambda _, value: _unquote_numbers(value),
    )


def json_value_types(text: Column | str) -> Column:
    """Map each top-level key of a valid JSON object to its value type: 'string', 'object', 'null' or 'other'."""
    blanked_json = regexp_replace(text, _VALUE_OR_KEY_PATTERN, "$1$2$3")
    return transform_values(
        parse_json_map(blanked_json),
        lambda _, value: (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.startswith("{"), "object")
            .otherwise("other")
        ),
    )


def extract_json_fields(text: Column | str, keys: Mapping[str, str]) -> Column:
    """Extract only the selected top-level values as a struct of strings. `keys` maps field names to JSON keys."""
    schema = StructType(
        [StructField(key, StringType()) for key in (*keys.values(), _SENTINEL_KEY)]
    )

    def select_fields(parsed: Column) -> Column:
        return struct(
            *(_unquote_numbers(parsed[key]).alias(name) for name, key in keys.items())
        )

    return let(_parse_strict_object(text, schema), select_fields)


def _canonicalize_json(text: Column) -> Column:
    """Canonicalize JSON by sorting keys and normalizing values. Numbers become significant digits plus an exponent."""

    def normalize_segment(segment: Column, index: Column) -> Column:
        pattern = r"(?s)\A(-?)(\d+)\.?(\d*)[eE]?([-+\d]*)(.*)"
        sign, integer_part, fraction, exponent_text, rest = (
            regexp_extract(segment, pattern, group) for group in range(1, 6)
        )
        digits = ltrim(concat(integer_part, fraction), lit("0"))
        exponent = when(exponent_text == "", 0).otherwise(
            exponent_text.try_cast("decimal(36,0)")
        )
        normalized_exponent = exponent + length(digits) - length(fraction)
        number = concat(
            sign,
            rtrim(digits, lit("0")),
            lit("e"),
            coalesce(normalized_exponent.cast("string"), segment),
        )
        return (
            when(index == 0, segment)
            .when(digits == "", rest)
            .otherwise(concat(number, rest))
        )

    return transform(
        split(
            to_json(try_parse_json(_quote_numbers(text, _NUMBER_PATTERN))),
            _NUMBER_MARKER,
        ),
        normalize_segment,
    )


def json_equals(left: Column, right: Column) -> Column:
    """Compare two JSON strings for null-safe equality, ignoring key order, whitespace and escaping."""
    return left.eqNullSafe(right) | coalesce(
        _canonicalize_json(left) == _canonicalize_json(right), lit(False)
    )
