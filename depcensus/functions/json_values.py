"""Strict JSON parsing on top of Spark's lenient parser.

Spark ignores trailing content after the first value and coerces types implicitly. These
expressions accept only complete, well-formed documents and values of the requested type.
"""

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from depcensus.functions.binding import let

# Matches a string literal. Possessive quantifiers avoid a regex stack overflow on long input.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# Generated randomly per process so that input cannot spoof it and close the wrapper object early.
_END_SENTINEL = secrets.token_hex(8)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate variant keys, keeping the last value. Spark can only set this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strictly(text: Column, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null unless it is exactly one compatible JSON value.

    The text is wrapped as the first member of an object, followed by a sentinel key. The sentinel
    is parsed as the second member only if the value has no trailing content.
    """
    wrapped = F.concat(
        F.lit('{"frame":{"text":'), text, F.lit(f',"{_END_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        wrapped, f"frame map<string,{sql_type}>, bad string", _STRICT_OPTIONS
    )

    def unwrap(wrapper: Column) -> Column:
        has_expected_keys = F.map_keys(wrapper.frame) == F.lit(["text", _END_SENTINEL])
        return F.when(wrapper.bad.isNull() & has_expected_keys, wrapper.frame["text"])

    return let(parsed, unwrap)


def parse_json_fields(
    text: Column, *variant_fields: str, **typed_fields: str
) -> Column:
    """Parse selected top-level fields into a struct; null unless `text` is exactly one JSON object.

    Other fields are validated but not materialized, which avoids most of the parsing cost.
    Duplicate fields keep their last value.
    """
    fields = dict.fromkeys(variant_fields, "variant") | typed_fields
    return parse_strictly(text, f"struct<{','.join(map(':'.join, fields.items()))}>")


def get_variant_field(value: Column, field_name: str) -> Column:
    """Return a field of a variant object, or SQL null if it is missing."""
    return F.try_variant_get(value, f"$.{field_name}", "variant")


def is_object(value: Column) -> Column:
    """Check whether a variant is an object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_string(value: Column) -> Column:
    """Return a variant's string value, or null for any other type."""
    return _get_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Return a variant's integer value, or null for any other type."""
    return _get_if_type(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Return a variant's boolean value, or null for any other type."""
    return _get_if_type(value, "BOOLEAN")


def remove_outside_strings(text: Column, pattern: str) -> Column:
    """Remove all matches of `pattern` outside string literals."""
    return F.regexp_replace(text, f"({STRING_LITERAL})|{pattern}", "$1")


def quote_numbers(text: Column) -> Column:
    """Convert every number in JSON text to a string, preserving its original digits."""
    return F.regexp_replace(
        text, rf'\G((?:{STRING_LITERAL}|[^"\d-]++)*+)([\d.eE+-]++)', '$1"$2"'
    )


def _get_if_type(value: Column, sql_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )
