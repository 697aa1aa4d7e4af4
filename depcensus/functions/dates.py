"""Date and timestamp helpers. All values are in UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_ISO_INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


@dataclass(frozen=True)
class DaySpan:
    """A date range, inclusive of both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a span needs at least one day: {self.first} to {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, num_days: int) -> "DaySpan":
        """Create a span of `num_days` days ending on `end_date`."""
        return cls(end_date - timedelta(days=num_days - 1), end_date)

    @property
    def days(self) -> list[date]:
        """All dates in the span, in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - _EPOCH).days


def midnight_epoch_seconds(day: date) -> int:
    """Return the start of `day` (00:00) in epoch seconds."""
    return to_epoch_day(day) * SECONDS_PER_DAY


def ceil_to_epoch_day(epoch_seconds: Column) -> Column:
    """Return the first epoch day that starts at or after `epoch_seconds`."""
    return F.ceil(epoch_seconds / SECONDS_PER_DAY)


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY))


def format_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def iso_millis(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with Z or an offset to epoch milliseconds; null otherwise."""
    timestamp = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), F.unix_millis(timestamp))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
    return F.lit(_EPOCH).cast("timestamp_ntz") + since_epoch


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the start of `hour` on `day` as a `timestamp_ntz`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return timestamp_at_hour(timestamp.cast("date"), F.hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` (both `timestamp_ntz`), rounded down."""
    return F.floor((end - start).cast("decimal(24,6)")).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole epoch seconds."""
    return seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), timestamp)
