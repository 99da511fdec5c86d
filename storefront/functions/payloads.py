"""Parse the JSON lines emitted by the shop's producers.

Producers write missing values as an unquoted ``NaN``, which ``parse_json`` rejects, so lines are
parsed with ``from_json``. They also write ids as floats, so ids are read as variants, which
distinguish the number ``5.0`` from the string ``"5.0"``.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    rint,
    when,
)

from storefront.functions import ColumnOrName, as_column

_JSON_OPTIONS = {
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The key is random so that input lines cannot forge the envelope they are parsed in.
_SENTINEL_SUFFIX = f"_{secrets.token_hex(6)}"

# Allowing NaN also allows Infinity and INF. No other JSON token has an I outside a string.
_UNQUOTED_INFINITY_PATTERN = r'(?s)^(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
_UNQUOTED_NAN_PATTERN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def parse_line(
    line: ColumnOrName, id_keys: Sequence[str] = (), text_keys: Sequence[str] = ()
) -> Column:
    """Parse the given top-level keys from a JSON line; pass the result to ``get_parsed_object``."""
    fields = [f"`{key}`: variant" for key in id_keys] + [
        f"`{key}`: string" for key in text_keys
    ]
    line = as_column(line)
    without_nan = regexp_replace(line, _UNQUOTED_NAN_PATTERN, "$1null")
    line = when(line.contains("\\"), without_nan).otherwise(line) if text_keys else line
    return _parse(
        line, f"struct<{', '.join([*fields, f'{_SENTINEL_SUFFIX}: boolean'])}>"
    )


def parse_line_as_map(line: ColumnOrName) -> Column:
    """Like ``parse_line``, but parse all top-level keys into a map of variants."""
    return _parse(line, "map<string, variant>")


def _parse(line: ColumnOrName, object_type: str) -> Column:
    # Spark ignores content after the first JSON value. To detect it, wrap the line in an array and
    # append a sentinel, which is the second element only if the line is exactly one value.
    line = as_column(line)
    envelope = concat(
        lit(f'{{"{_SENTINEL_SUFFIX}":['),
        line,
        lit(f',{{"{_SENTINEL_SUFFIX}":true}}]}}'),
    )
    # Run the cheapest check first; it short-circuits for most lines.
    may_have_infinity = line.contains("I") & (
        line.contains("Inf") | line.contains("INF")
    )
    has_infinity = may_have_infinity & line.rlike(_UNQUOTED_INFINITY_PATTERN)
    schema = f"{_SENTINEL_SUFFIX} array<{object_type}>, broken string"
    return from_json(when(~has_infinity, envelope), schema, _JSON_OPTIONS)


def get_parsed_object(parsed: ColumnOrName) -> Column:
    """Return the object in a one-element array; null unless the line is exactly one JSON object."""
    parsed = as_column(parsed)
    values = parsed[_SENTINEL_SUFFIX]
    is_single_object = (
        get(values, 0).isNotNull() & get(values, 1)[_SENTINEL_SUFFIX].isNotNull()
    )
    return when(parsed["broken"].isNull() & is_single_object, F.slice(values, 1, 1))


def json_text(field: ColumnOrName, line: ColumnOrName) -> Column:
    """Return a string field parsed from ``line``, mapping quoted or unquoted NaN to null.

    Spark returns an unquoted NaN wrapped in quotes. A real string can only have that value if the
    line contains an escape, in which case unquoted NaNs were already replaced before parsing.
    """
    field = as_column(field)
    is_unquoted_nan = (field == '"NaN"') & ~as_column(line).contains("\\")
    return when((field != "NaN") & ~is_unquoted_nan, field)


def parse_id_as_string(literal: ColumnOrName) -> Column:
    """Parse a JSON literal as a string id, formatting whole numbers as plain digits."""
    literal = as_column(literal)
    number = literal.try_cast("double")
    digits = when(
        number == rint(number), number.try_cast("decimal(38,0)").cast("string")
    )
    return (
        when(literal.isin('"NaN"', "null"), None)
        .when(literal.startswith('"'), get_json_object(literal, "$"))
        # A variant renders 5.0 as 5; only numbers written with an exponent keep the decimal point.
        .when(literal.contains("."), coalesce(digits, literal))
        .otherwise(literal)
    )


def parse_id_as_long(literal: ColumnOrName) -> Column:
    """Parse a JSON literal as a bigint; null unless it is a whole number or a string of digits."""
    literal = as_column(literal)
    text = parse_id_as_string(literal)
    is_integer = text.rlike(r"^-?[0-9]+\z") & ~literal.startswith('"-')
    return when(is_integer, text.try_cast("bigint"))
