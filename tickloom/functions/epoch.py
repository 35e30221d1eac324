"""Arithmetic on epoch milliseconds. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Windows support event times within 142,000 years of 1970. This range still fits a timestamp when made positive.
MAX_EVENT_MS = 2**52

# A Spark timestamp is a 64-bit count of microseconds.
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down (toward negative infinity) to a multiple of ``step``."""
    value = _to_column(value)
    return value - pmod(value, lit(step))


def minute_end(ms: Column | str) -> Column:
    """Return the exclusive end of the minute containing ``ms``."""
    return floor_to(ms, MINUTE_MS) + MINUTE_MS


def format_duration(ms: int) -> str:
    """Format ``ms`` as a duration string for Spark windows and watermarks."""
    return f"{ms} milliseconds"


def to_instant(ms: Column | str) -> Column:
    """Convert ``ms`` to a timestamp, or null if it is out of range."""
    ms = _to_column(ms)
    return timestamp_millis(when(ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), ms))


def utc_date(ms: Column | str) -> Column:
    """Return the UTC date of ``ms``."""
    return date_from_unix_date(floor(_to_column(ms) / DAY_MS).try_cast("int"))


def utc_hour(ms: Column | str) -> Column:
    """Return the UTC hour of ``ms``, from 0 to 23."""
    return (pmod(_to_column(ms), lit(DAY_MS)) / HOUR_MS).cast("int")


def utc_text(ms: Column | str) -> Column:
    """Format ``ms`` as a UTC timestamp string, such as ``2025-03-01 00:08:07.250``."""
    ms = _to_column(ms)
    # Casting a TIMESTAMP_NTZ avoids the session time zone, which ``date_format`` would apply.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    truncated_ts = timestamp_add("SECOND", unix_seconds(to_instant(ms)), epoch)
    fraction = lpad(pmod(ms, lit(SECOND_MS)).cast("string"), 3, "0")
    return concat(truncated_ts.cast("string"), lit("."), fraction)


def parse_utc_text(text: Column | str) -> Column:
    """Parse ``text`` to epoch milliseconds; null unless it is a valid time in the exact :func:`utc_text` format."""
    text = _to_column(text)
    ms = unix_millis(concat(text, lit("Z")).try_cast("timestamp"))
    return when((length(text) == len(_TIMESTAMP_FORMAT)) & (utc_text(ms) == text), ms)
