"""Strict parsing of JSON text and the numbers and timestamps it contains.

``from_json`` accepts the unquoted ``NaN`` that the feeds send; ``parse_json`` does not. Both stop after
the first value and ignore trailing content. The text is therefore parsed inside a wrapper that ends with a
sentinel key, and the wrapper keeps its structure only if the text is exactly one value::

    {"parts": {"value": [<text>], "<end of value>": []}}

Functions ending in ``_sql`` accept and return SQL strings, because the silver view is stored as SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "<end of value>"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true', 'columnNameOfCorruptRecord', 'fault')"

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"
_ISO_DATE_TIME = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_QUOTED_NON_FINITE = r'(?<![^:,\[])"(NaN|-?Infinity)"(?![^,\]}])'

# Maps the prefix of the type name Spark reports for a variant to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating the value only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def let_sql(name: str, value: str, body: str) -> str:
    """Return the SQL equivalent of ``let``, binding ``value`` to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_value_sql(text: str, schema: str = "variant") -> str:
    """Return SQL that parses ``text``, yielding null unless it is exactly one valid JSON value matching ``schema``."""
    wrapped = (
        f"""concat('{{"parts":{{"value":[', {text}, '],"{_END_SENTINEL}":[]}}}}')"""
    )
    parsed = f"from_json({wrapped}, 'parts map<string, array<{schema}>>, fault string', {_STRICT_JSON_OPTIONS})"
    is_wrapper_intact = f"map_keys(parsed.parts) = array('value', '{_END_SENTINEL}') AND size(parsed.parts.value) = 1"
    return let_sql(
        "parsed",
        parsed,
        f"CASE WHEN parsed.fault IS NULL AND {is_wrapper_intact} THEN parsed.parts.value[0] END",
    )


def parse_value(column: str, schema: str = "variant") -> Column:
    """Parse the named column with ``parse_value_sql``."""
    return F.expr(parse_value_sql(column, schema))


def parse_elements(column: str, schema: str = "variant") -> Column:
    """Parse the named column as a JSON array, wrapping any other value in a single-element array.

    Returns null unless the text is exactly one valid JSON value and every element matches ``schema``.
    """
    is_array = rf"startswith({column}, '[') OR startswith(trim(LEADING ' \t\r\n' FROM {column}), '[')"
    parsed = F.expr(
        parse_value_sql(
            f"if({is_array}, {column}, concat('[', {column}, ']'))", f"array<{schema}>"
        )
    )
    return let(
        parsed,
        lambda elements: F.when((F.size(elements) == 1) | F.expr(is_array), elements),
    )


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant, or null if the input is SQL NULL."""
    type_map = F.expr(
        "map("
        + ", ".join(f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items())
        + ")"
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(variant), 1, 3))


def may_contain_non_finite(text: Column) -> Column:
    """Return whether JSON text may contain NaN or an infinity. Spark always quotes these when writing JSON."""
    return text.contains("NaN") | text.contains("Infinity")


def has_floats(variant: Column) -> Column:
    """Return whether a variant may contain floating-point numbers, including NaN and infinities."""
    return F.schema_of_variant(variant).rlike("DOUBLE|VARIANT")


def unquote_non_finite(text: Column) -> Column:
    """Remove the quotes around NaN and infinities in JSON written by Spark."""
    return F.regexp_replace(text, _QUOTED_NON_FINITE, "$1")


def json_text(variant: Column) -> Column:
    """Serialize a variant to JSON, unquoting NaN and infinities if it contains floating-point numbers."""

    def unquote_if_needed(text: Column) -> Column:
        return F.when(
            may_contain_non_finite(text) & has_floats(variant), unquote_non_finite(text)
        ).otherwise(text)

    return let(F.to_json(variant), unquote_if_needed)


def decimal_number_sql(text: str) -> str:
    """Return SQL that casts a decimal string to a double, or null if invalid. Decimal commas are not accepted."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_NUMBER}' THEN try_cast({text} AS double) END"


def decimal_number(text: Column) -> Column:
    """Return the Column equivalent of ``decimal_number_sql``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with a ``T`` or space separator, or return null. A missing offset means UTC."""
    # Spark only parses an offset when seconds are present.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.when(text.rlike(_ISO_DATE_TIME), with_seconds.try_cast("timestamp"))
