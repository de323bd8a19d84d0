"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime | None) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, and None as the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_midnight(day: date) -> datetime:
    """Return the start of a UTC calendar day."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``ts`` as elapsed time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period of length ``duration`` that contains ``ts``."""
    return timestamp_micros(_floor_micros(ts, duration))


def period_end(ts: Column | str, duration: timedelta) -> Column:
    """Return the first period boundary strictly after ``ts``."""
    return timestamp_micros(_floor_micros(ts, duration) + to_micros(duration))


def period_number(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods from the epoch to ``ts``; negative before 1970."""
    return call_function("div", _floor_micros(ts, duration), lit(to_micros(duration)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(period_number(ts, HOUR), 24).cast("int")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day).cast("long") * to_micros(DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from ``start`` to a later ``end``."""
    return call_function("div", micros_between(start, end), lit(to_micros(MINUTE)))


def format_utc(ts: Column | str, *, millis: bool = False) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncated to seconds or milliseconds."""
    since_epoch = expr("INTERVAL '1' SECOND") * unix_seconds(ts)
    formatted = (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
        "string"
    )
    if not millis:
        return formatted
    fraction = lpad(pmod(unix_millis(ts), 1000).cast("string"), 3, "0")
    return concat(formatted, lit("."), fraction)


def _floor_micros(ts: Column | str, duration: timedelta) -> Column:
    if duration <= timedelta(0):
        raise ValueError(f"a period must have a positive length, not {duration}")
    epoch_micros = unix_micros(ts)
    return epoch_micros - pmod(epoch_micros, to_micros(duration))
