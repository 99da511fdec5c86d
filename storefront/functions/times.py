"""Column helpers for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestampdiff`` convert these
through the session time zone, which shifts values that fall into a daylight-saving gap, so the
helpers here use interval arithmetic instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    substr,
    trunc,
    unix_micros,
    when,
)

from storefront.functions import ColumnOrName, as_column

_TIMESTAMP_NTZ_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?"
_ZONE_SUFFIX_PATTERN = r" ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)"
_TIMESTAMP_PATTERN = rf"^\s*({_TIMESTAMP_NTZ_PATTERN})(?:{_ZONE_SUFFIX_PATTERN})?\s*$"
_WHOLE_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")

# No parseable timestamp precedes this origin, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a string as ``timestamp_ntz``, ignoring any time zone suffix; null if invalid."""
    text = as_column(text)
    # Fast path: most values are whole seconds in UTC, and substr is far cheaper than the regex.
    suffix = substr(text, lit(_WHOLE_SECONDS_LENGTH + 1))
    is_common_format = suffix.isin("+00:00", " UTC", "Z") & (text >= "1000")
    ntz_text = when(is_common_format, text.substr(1, _WHOLE_SECONDS_LENGTH)).otherwise(
        regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    )
    return ntz_text.try_cast("timestamp_ntz")


def to_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant, such as ``current_timestamp()``, to a ``timestamp_ntz`` in UTC."""
    seconds = unix_micros(instant).cast("decimal(18,0)") / 1_000_000
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(secs=seconds)


def timestamp_ntz_literal(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal, defaulting to the current UTC time."""
    return lit((timestamp or datetime.now(UTC)).isoformat()).cast("timestamp_ntz")


def to_whole_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since ``_ORIGIN``; differences count the second boundaries crossed."""
    return (as_column(time) - expr(_ORIGIN)).cast("bigint")


def cut_time(time: ColumnOrName, seconds: int = 1) -> Column:
    """Truncate a timestamp to a multiple of ``seconds``, e.g. 3600 for the start of the hour."""
    periods = call_function("div", to_whole_seconds(time), lit(seconds))
    return expr(_ORIGIN) + (periods * seconds).cast("interval second")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional hours."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def day_of(time: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(day_of(time), "month")
