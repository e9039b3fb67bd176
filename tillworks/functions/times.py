"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Fixed processing time used when replaying stored input, so that results are deterministic.
REPLAY_CLOCK = datetime(2024, 6, 1, 12, 0, 0, 123456, tzinfo=UTC)


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` since the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_micros(timestamp), lit(DAY)) / HOUR).cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of whole weeks from ``start_date`` to ``end_date``."""
    return (datediff(end_date, start_date) / 7).cast("int")


def processing_time(clock: datetime | None = None) -> Column:
    """Return the load timestamp for history rows: ``clock`` or now, truncated to milliseconds."""
    return floor_timestamp(
        current_timestamp() if clock is None else lit(clock), MILLISECOND
    )
