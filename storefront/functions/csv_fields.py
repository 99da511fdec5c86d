"""Column expressions for parsing and validating CSV fields.

Fields are comma-delimited, and quoted fields may contain commas, line breaks and doubled quotes.
Records are split with an expression rather than ``from_csv`` because the field count is unknown
before validation, and because a quoted empty field must be distinguished from an unquoted one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from storefront.functions import ColumnOrName, as_column

# Null markers used in the CSV exports.
NULL_FIELDS = ("", "NULL", "null", '"NULL"', '"null"')

# Any integer of up to this many digits fits into 64 bits.
_SAFE_DIGITS = 18

# Possessive quantifiers match fields of any length without backtracking.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ANY_FIELD = rf"(?>{_CLOSED_FIELD}|[^,]*+)"
_NULL_FIELD = rf"(?:{'|'.join(NULL_FIELDS)})(?=,|\z)"
_NUMBER_FIELD = '(?: *+{0} *+|" *+{0} *+")'
_INTEGER_FIELD = _NUMBER_FIELD.format("[+-]?[0-9]++")
_SAFE_INTEGER_FIELD = _NUMBER_FIELD.format(f"[+-]?[0-9]{{1,{_SAFE_DIGITS}}}+")
_DECIMAL_FIELD = _NUMBER_FIELD.format(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)

_SAFE_FIELDS = {
    StringType(): _CLOSED_FIELD,
    LongType(): f"(?:{_SAFE_INTEGER_FIELD}|{_NULL_FIELD})",
    DoubleType(): f"(?:{_DECIMAL_FIELD}|{_NULL_FIELD})",
}


def split_record(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    record = as_column(record)
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_ANY_FIELD})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def parse_header(record: ColumnOrName) -> Column:
    """Parse a header into column names, stripping the byte-order mark and enclosing quotes."""
    return transform(split_record(regexp_replace(record, "^\ufeff", "")), unquote)


def matches_schema_fast(record: ColumnOrName, schema: StructType) -> Column:
    """Check a record against the schema with one regex, which is much cheaper than splitting it.

    False negatives are possible, for example for a valid 19-digit integer.
    """
    pattern = ",".join(_SAFE_FIELDS[column.dataType] for column in schema)
    return as_column(record).rlike(rf"^{pattern}\z")


def count_null_fields(record: ColumnOrName) -> Column:
    """Count the fields in a record that are null markers."""
    next_null_pattern = rf"\G(?:,(?!{_NULL_FIELD}){_ANY_FIELD})*+,{_NULL_FIELD}"
    return regexp_count(concat(lit(","), record), lit(next_null_pattern))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def is_null_field(field: Column) -> Column:
    """Return whether the field is a null marker."""
    return field.isin(*NULL_FIELDS)


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if the field is a null marker."""
    return when(~is_null_field(field), unquote(field))


def is_integer_field(field: Column) -> Column:
    """Return whether the field is a valid 64-bit integer."""
    return (
        field.rlike(rf"^{_INTEGER_FIELD}\z")
        & unquote(field).try_cast("bigint").isNotNull()
    )


def is_decimal_field(field: Column) -> Column:
    """Return whether the field is numeric, with an optional decimal point and exponent."""
    return field.rlike(rf"^{_DECIMAL_FIELD}\z")
