"""UTC time arithmetic that does not depend on the session time zone.

Dates and hours are derived from epoch microseconds, so a job gives the same calendar
days whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def unix_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def week_start(date_col) -> Column:
    """Monday that starts the ISO week of a date."""
    d = _col(date_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def to_utc_datetime(value) -> datetime:
    """Parse an ISO date or timestamp (naive values are UTC) into an aware datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def micros_of(value) -> int:
    """Epoch microseconds of an ISO date/timestamp (UTC when no zone is given)."""
    dt = to_utc_datetime(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_timestamp(value) -> Column:
    """Timestamp literal for an ISO date/timestamp; naive values are read as UTC."""
    return F.timestamp_micros(F.lit(micros_of(value)))


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (negative when end precedes start)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def interval_from_micros(micros) -> Column:
    """Day-time interval from a number of microseconds."""
    return F.expr("INTERVAL '0.000001' SECOND") * _col(micros).cast("bigint")


def interval_micros(interval) -> Column:
    """Microseconds of a day-time interval, exactly."""
    return (_col(interval).cast("decimal(24,6)") * F.lit(MICROS_PER_SECOND)).cast("bigint")


def zero_interval() -> Column:
    return F.expr("INTERVAL '0' SECOND").cast("interval day to second")


def parse_timestamp(col, strict: bool = False, fmt: str | None = None) -> Column:
    """Text to timestamp. Lenient parsing gives null for bad input; strict parsing raises.

    Text without a zone is read as UTC, whatever the session's time zone.

    Text must start with a date: a bare time of day would otherwise be read as that time today.
    """
    c = _col(col)
    dated = c.rlike(r"^\s*\d{4}-\d{2}-\d{2}")
    zoned = c.rlike(r"\d:\d{2}.*([zZ]|[+-]\d{1,2}(:?\d{2})*|[A-Za-z]{3,}[A-Za-z/_+-]*\d*)\s*\z")
    utc = lambda parsed: F.when(zoned, parsed).otherwise(F.from_utc_timestamp(parsed, F.current_timezone()))
    if strict:
        parsed = F.to_timestamp(c, fmt) if fmt else F.to_timestamp(c)
        return F.when(c.isNull(), F.lit(None)).otherwise(F.when(dated, utc(parsed)).otherwise(F.raise_error(F.concat(F.lit("not a timestamp: "), c))))
    parsed = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return F.when(dated, utc(parsed))


def duration_minutes(interval) -> Column:
    """Total minutes of a day-time interval, fractions kept, as an exact decimal."""
    return _col(interval).cast("decimal(24,6)") / F.lit(60)
