"""Timestamp arithmetic that is independent of the session time zone."""

import math
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.columns import as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_OFFSET_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"


def epoch_micros(dt: datetime | date) -> int:
    """Return microseconds since the Unix epoch. Dates are treated as UTC midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime | date) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds of elapsed time to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * SECOND_MICROS
    )


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add hours of elapsed time to a timestamp."""
    return add_seconds(ts, hours * HOUR_SECONDS)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from start to end, or 0 if the result is negative or either timestamp is null."""
    return F.greatest(
        integer_divide(F.unix_micros(end) - F.unix_micros(start), SECOND_MICROS),
        F.lit(0),
    )


def epoch_hour(micros: Column) -> Column:
    """Convert epoch microseconds to hours since the Unix epoch, rounding down."""
    return integer_divide(micros - F.pmod(micros, F.lit(HOUR_MICROS)), HOUR_MICROS)


def hour_start(hour_index: Column | str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(as_column(hour_index) * HOUR_SECONDS)


def floor_timestamp(ts: Column | str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds``."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def to_local_time(ts: Column | str, timezone: str) -> Column:
    """Shift a timestamp so that, read as UTC, it shows the wall-clock time in ``timezone``."""
    return F.from_utc_timestamp(ts, timezone)


def format_utc_timestamp(
    ts: Column | str, separator: str = "T", suffix: str = "Z"
) -> Column:
    """The instant as UTC text, by default like ``2026-03-20T12:00:00Z``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit(separator)), F.lit(suffix)
    )


def format_offset_timestamp(ts: Column | str, timezone: str) -> Column:
    """The instant as local text with its offset, like ``2026-03-20T20:00:00+08:00``."""
    local_ts = to_local_time(ts, timezone)
    offset_minutes = integer_divide(F.unix_seconds(local_ts) - F.unix_seconds(ts), 60)
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    offset = F.format_string(
        "%s%02d:%02d",
        sign,
        integer_divide(F.abs(offset_minutes), 60),
        F.abs(offset_minutes) % 60,
    )
    return F.concat(format_utc_timestamp(local_ts, suffix=""), offset)


def parse_offset_time(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:MM`` or ``-HH:MM``; return null otherwise.

    Timestamps without an offset are rejected: guessing the time zone could silently shift them by hours.
    """
    text = as_column(text)
    local_ts = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    offset = (
        F.substring(text, 21, 2).try_cast("int") * HOUR_SECONDS
        + F.substring(text, 24, 2).try_cast("int") * 60
    )
    sign = F.substring(text, 20, 1)
    correction = F.when(sign == "Z", 0).when(sign == "+", -offset).otherwise(offset)
    return F.when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), add_seconds(local_ts, correction)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; return null otherwise."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Extract the hour, weekday (Monday is 0) and month of a timestamp returned by :func:`to_local_time`."""
    hour = F.pmod(epoch_hour(F.unix_micros(ts)), F.lit(24)).cast("int")
    return {
        "local_hour": hour,
        "local_weekday": F.weekday(to_utc_date(ts)),
        "local_month": F.month(to_utc_date(ts)),
    }


def encode_cyclic(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical feature as sine and cosine so the end of the cycle is adjacent to its start."""
    angle = value * (2 * math.pi) / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
