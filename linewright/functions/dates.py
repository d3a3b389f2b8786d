"""Date and time expressions that don't depend on the session's time zone or parser policy."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    trim,
    trunc,
    unix_micros,
    when,
)

from linewright.functions.text import full_match

# Date formats found in shop exports.
ISO_DATE = "yyyy-MM-dd"
MONTH_FIRST = "MM/dd/yyyy"
YEAR_FIRST = "yyyy/MM/dd"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Year 0 is invalid, although Spark's cast accepts it.
_FIELDS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}


def has_layout(text: Column, *layouts: str) -> Column:
    """Check whether trimmed `text` matches the digit and separator positions of any layout."""
    patterns = (re.sub("[yMd]", "[0-9]", re.escape(layout)) for layout in layouts)
    return full_match(trim(text), "|".join(patterns))


def parse_date(text: Column, layouts: Sequence[str]) -> Column:
    """Parse `text` as a date, or return null if it matches no layout or is not a valid date.

    A layout is a date format made of `yyyy`, `MM`, `dd` and fixed separators. The text is rewritten
    in ISO format and cast, which is several times faster than a date formatter.
    """
    trimmed = trim(text)

    def to_iso_format(layout: str) -> Column:
        pattern = re.sub(
            "|".join(_FIELDS), lambda match: _FIELDS[match[0]], re.escape(layout)
        )
        reordered = regexp_replace(trimmed, pattern, "${year}-${month}-${day}")
        return when(
            full_match(trimmed, pattern), trimmed if layout == ISO_DATE else reordered
        )

    return coalesce(*map(to_iso_format, layouts)).try_cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of its month. Cheaper to group by than `month_label`."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. `2023-03`."""
    return date_format(date, "yyyy-MM")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    hours = floor_divide(unix_micros(timestamp), MICROS_PER_HOUR)
    return timestamp_micros(hours * MICROS_PER_HOUR)
