"""Strict JSON parsing. By default, Spark accepts single quotes, NaN and trailing text."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

CORRUPT_RECORD_COLUMN = "_misfit"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def parse_json_with_corrupt_record(text: Column, fields: str) -> Column:
    """Parse JSON into a struct, preserving map key order. A type mismatch sets the ``CORRUPT_RECORD_COLUMN`` field."""
    return from_json(
        text, f"{fields}, {CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def parse_json_strict(text: Column, *fields: str) -> Column:
    """Parse JSON into a struct. Return null unless the text is a single JSON object matching the field types.

    Spark's parser stops after the first value and ignores trailing text, so the input is wrapped in an array between
    two sentinel objects. They contain the input's hash, so the input cannot close the array early and forge them.
    """
    sentinel = concat(lit('{"_seal":"'), md5(text), lit('"}'))
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = parse_json_with_corrupt_record(
        wrapped, f"parts array<struct<{', '.join([*fields, '_seal string'])}>>"
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        sentinels = envelope["parts"]["_seal"]
        sentinels_match = (
            (array_size(sentinels) == 3)
            & (get(sentinels, 0) == md5(text))
            & (get(sentinels, 0) == get(sentinels, 2))
        )
        return when(
            envelope[CORRUPT_RECORD_COLUMN].isNull() & sentinels_match,
            get(envelope["parts"], 1),
        )

    return transform(array(parsed), unwrap_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object. The result is never null."""
    return parse_json_strict(text).isNotNull()


def parse_json_lenient(text: Column, fields: str) -> Column:
    """Parse JSON into a struct of the given fields. Return null unless the text is a single JSON object.

    A field or array element with a mismatched type becomes null without affecting the others.
    """
    schema = f"struct<{fields}>"
    parsed = try_variant_get(try_parse_json(text), "$", schema)
    # Variants do not support objects with duplicate keys, so fall back to ``from_json``.
    return when(is_json_object(text), coalesce(parsed, from_json(text, schema)))


def variant_to_string(value: Column) -> Column:
    """Cast a variant to a string if it holds a JSON string, otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_to_long(value: Column) -> Column:
    """Cast a variant to a long if it holds a JSON integer that fits in 64 bits, otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)
