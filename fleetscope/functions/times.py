"""UTC time arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the Unix epoch."""
    duration = as_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def floor_micros(micros: Column, interval: timedelta) -> Column:
    """Round microseconds down to a multiple of ``interval``."""
    return micros - F.pmod(micros, F.lit(to_micros(interval)))


def floor_time(moment: datetime, interval: timedelta) -> datetime:
    """Round a datetime down to the start of its epoch-aligned interval."""
    return as_utc(moment) - (as_utc(moment) - EPOCH) % interval


def bucket_start(ts: Column | str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``ts``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), interval))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def in_trailing_window(ts: str, end: datetime, duration: timedelta) -> Column:
    """Check whether ``ts`` is in ``(end - duration, end]``."""
    return (F.col(ts) > instant(as_utc(end) - duration)) & (F.col(ts) <= instant(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def second_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps, so 0.9 s to 1.1 s returns 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_text(ts: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, such as ``2024-03-01 09:30:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-01T09:30:00Z``; null for invalid values or other formats."""
    return F.when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), text.try_cast("timestamp")
    )


def duration_text(seconds: Column) -> Column:
    """Format whole seconds as ``[days.]HH:mm:ss``, returning null for negative values."""
    days = F.floor(seconds / SECONDS_PER_DAY)
    time_parts = [
        F.floor(seconds / 3600) % 24,
        F.floor(seconds / 60) % 60,
        seconds % 60,
    ]
    time_text = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    )
    days_text = F.when(days > 0, days.cast("string"))
    return F.when(seconds >= 0, F.concat_ws(".", days_text, time_text))
