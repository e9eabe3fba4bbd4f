"""JSON parsing that accepts exactly one RFC 8259 value and distinguishes missing keys from null."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    rlike,
    struct,
    to_json,
    transform,
    when,
)

# Randomly generated per process so that it cannot collide with input data.
_SENTINEL = f"seal_{secrets.token_hex(12)}"
# Spark's parser rejects numbers over 1,000 digits long and values nested over 1,000 levels deep.
_PARSER_LIMITS_PATTERN = r"[0-9]{1000}|(?:[\[{][^\[\]{}]*+){990}"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_strict(text: Column | str, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one JSON value of that type.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input,
    so the text is wrapped in an object and followed by a sentinel key. The parser reaches the
    sentinel without error only if the text is one complete value, which allows validation and
    type conversion in a single pass.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} map<string, {data_type}>, corrupt string",
        _PARSER_OPTIONS,
    )

    def extract_value(result: Column) -> Column:
        members = result[_SENTINEL]
        has_expected_keys = map_keys(members) == lit(["value", _SENTINEL])
        return when(result["corrupt"].isNull() & has_expected_keys, members["value"])

    # Bind the parse result to a lambda variable to avoid re-evaluating it for each reference.
    return transform(array(parsed), extract_value)[0]


def exceeds_parser_limits(text: Column | str) -> Column:
    """Check whether unparsable text may be valid JSON over the nesting or number length limits."""
    return rlike(text, lit(_PARSER_LIMITS_PATTERN))


def string_or_default(field: Column, default: str) -> Column:
    """Cast a ``variant`` field to string, using ``default`` if missing. A JSON null stays null."""
    return when(field.isNull(), default).otherwise(field.cast("string"))


def to_json_with_nulls(*fields: Column | str) -> Column:
    """Serialise the fields as single-line JSON, including null fields at every nesting level."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
