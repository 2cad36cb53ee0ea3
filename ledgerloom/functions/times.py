"""SQL expressions for timestamps. Every table stores them as ``ts``, in Unix epoch milliseconds.

Dates and hours are in UTC regardless of the session time zone.
"""

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR


def floor_to_multiple(number: str, step: int) -> str:
    """Round a number down to the nearest multiple of ``step``."""
    return f"({number} - pmod({number}, {step}))"


def seconds_to_ms(seconds: str) -> str:
    """Convert seconds to milliseconds, returning null on overflow."""
    return f"try_multiply({seconds}, 1000L)"


def nanos_to_ms(nanos: str) -> str:
    """Convert nanoseconds of any exact numeric type to milliseconds, rounding down."""
    return f"try_cast(floor({nanos} / 1000000BD) AS bigint)"


def iso_to_ms(text: str) -> str:
    """Parse an ISO 8601 UTC timestamp such as ``2025-03-03T10:00:00Z`` to epoch milliseconds."""
    is_valid = rf"{text} RLIKE r'^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z'"
    return f"if({is_valid}, unix_millis(try_cast({text} AS timestamp)), NULL)"


def utc_date(ms: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(try_cast({floor_to_multiple(ms, MS_PER_DAY)} DIV {MS_PER_DAY} AS int))"


def utc_hour(ms: str) -> str:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return f"int(pmod({ms}, {MS_PER_DAY}) DIV {MS_PER_HOUR})"
