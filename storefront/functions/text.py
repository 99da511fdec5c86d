"""Column helpers for names, URLs and ids stored as strings or floats."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, rint, substring_index, when

from storefront.functions import ColumnOrName, as_column

# The highest Unicode whitespace code point is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters as a regex class, which matches faster than an explicit list.
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return as_column(text).rlike(f"[^{SPACE_PATTERN}]")


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def page_path(url: ColumnOrName) -> Column:
    """Strip the query string from a URL."""
    return substring_index(url, "?", 1)


def id_from_text(text: ColumnOrName) -> Column:
    """Cast a canonical integer string to bigint; null for '05', ' 5' or non-numeric text."""
    text = as_column(text)
    # Validate first: each failed cast throws internally, and half of all clicks are anonymous.
    return when(text.rlike(r"^(?:0|-?[1-9][0-9]{0,18})\z"), text.try_cast("bigint"))


def id_from_float(number: ColumnOrName) -> Column:
    """Cast a float to bigint; null if it cannot be represented exactly."""
    number = as_column(number)
    return when(number == rint(number), number.try_cast("bigint"))
