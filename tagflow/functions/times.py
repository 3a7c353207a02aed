"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Matches exactly yyyy-MM-dd HH:mm:ss; year zero is invalid.
_CHANGE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def to_utc(moment: str | datetime) -> datetime:
    """Convert an ISO string or datetime to an aware UTC datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def instant(moment: str | datetime) -> Column:
    """Return a timestamp literal. Naive values are treated as UTC."""
    return F.lit(to_utc(moment))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "month")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def parse_change_time(column: str) -> Column:
    """Parse a tag record's change time; return null unless it is a valid timestamp in the expected format."""
    text = F.col(column)
    return F.when(
        text.rlike(_CHANGE_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
