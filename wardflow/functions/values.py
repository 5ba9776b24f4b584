"""Strict timestamp and number parsers, UTC time arithmetic, and column expression helpers.

Nothing here raises on invalid input or depends on the session time zone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_DECIMAL_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"


def identifier(*path: str) -> str:
    """Return the backtick-quoted name of a column or nested field, escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to avoid deep nesting."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas and filters. Aggregating an empty
    array passes the initial value to the finish function, the cheapest way to bind a value.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a large list or mapping, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def regex_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing leading and trailing spaces.

    Returns null for anything else, such as ``NaN`` or ``7,31``.
    """
    number = text.try_cast("double")
    return F.when(
        regex_full_match(text, _DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, returning null if invalid."""
    return F.when(regex_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC. Returns null if invalid."""
    return (
        F.when(
            regex_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(
            regex_full_match(text, _DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(
            regex_full_match(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z"))
        )
        .try_cast("timestamp_ltz")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string in UTC, without a zone suffix.

    The six fractional digits are omitted when they are all zero.
    """
    microsecond = F.make_dt_interval(secs=F.lit(0.000001))
    utc_ntz = F.lit("1970-01-01").cast("timestamp_ntz") + microsecond * F.unix_micros(
        timestamp
    )
    return let(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")),
        lambda text: F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text),
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_offset(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the timestamp's offset from the start of its period, in microseconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(to_microseconds(duration)))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    start_micros = F.unix_micros(timestamp) - period_offset(timestamp, duration)
    return F.call_function("div", start_micros, F.lit(to_microseconds(duration)))


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(period_index * to_microseconds(duration))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(HOUR)
