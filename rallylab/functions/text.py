"""Strict string parsers. Spark's casts alone would also accept padding, plus signs and partial dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign. Return null for other input or if ``data_type`` overflows."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Return null for other input."""
    return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset. Return null for other input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a field as a string, boolean, timestamp or integer type. Return null if it is empty or malformed."""
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    if data_type == "boolean":
        return parse_boolean(text)
    return (
        parse_timestamp(text)
        if data_type == "timestamp"
        else parse_integer(text, data_type)
    )


def parse_json_object(line: Column, schema: str, **options: str) -> Column:
    """Parse a line that contains exactly one JSON object into a struct. Return null for other input.

    ``from_json`` alone ignores trailing text and can accept input that is truncated inside a nested object.
    """
    is_single_object = line.rlike(r'\A\s*\{\s*["}]') & (
        F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    )
    return F.when(
        is_single_object, F.from_json(line, schema, _STRICT_JSON_OPTIONS | options)
    )


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in checks.items()
        ]
    )
