"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | date | str
Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for tables."""
    return datetime.now(UTC)


def as_instant(moment: TimestampLike) -> datetime:
    """Convert ``moment`` to an aware datetime. The time defaults to midnight, the zone to UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_or_now(moment: TimestampLike | None) -> Column:
    """Return ``moment`` as a timestamp literal, or ``current_timestamp()`` if it is None."""
    return F.current_timestamp() if moment is None else F.lit(as_instant(moment))


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, truncated to whole seconds."""
    return _to_utc_ntz(timestamp).cast("string")
