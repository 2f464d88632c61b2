"""Business days, date ranges and parsers for the feeds' date and time formats.

The shop's local time is UTC+9, so business day D ends at 15:00 UTC on D.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
DAY_END = time(15)
DAY_END_SUFFIX = f"T{DAY_END.isoformat()}"

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(cls, day: date) -> "DateRange":
        """Create a single-day range."""
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """Parse a range such as ``2022-06-01`` or ``2022-06-01/2022-06-07``."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        )


def business_day_end(day: date, days_back: int = 0) -> datetime:
    """Return the UTC end time of the business day ``days_back`` days before ``day``."""
    return datetime.combine(day - timedelta(days_back), DAY_END, UTC)


def local_seconds(instant: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00 in the shop's local time."""
    return unix_seconds(instant) + (24 - DAY_END.hour) * SECONDS_PER_HOUR


def business_day(instant: Column) -> Column:
    """Return the business day of a timestamp. The next day starts at 15:00:00 UTC."""
    return date_from_unix_date(
        floor(local_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def send_day(last_sent: Column) -> Column:
    """Return the business day of a send. Both bounds are exclusive, so 15:00:00 UTC yields null."""
    return when(
        local_seconds(last_sent) % SECONDS_PER_DAY != 0, business_day(last_sent)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Unlike interval arithmetic, this is unaffected by DST."""
    return unix_micros(end) - unix_micros(start)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def utc_midnight(day: Column) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_compact_day(text: Column) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def format_compact_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return translate(day.cast("string"), "-", "")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, applying its offset if present and assuming UTC otherwise."""
    with_seconds = regexp_replace(text, r"\A(.{11}\d{2}:\d{2})(?!:)", "$1:00")
    datetime_pattern = rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
    with_timezone = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"{datetime_pattern}{_TIMEZONE_PATTERN}\z"), with_seconds)
        .when(text.rlike(rf"{datetime_pattern}\z"), concat(with_seconds, lit("Z")))
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def parse_send_time(text: Column) -> Column:
    """Parse a second-precision timestamp followed by ``Z`` or any six characters as UTC.

    Send reports use the wall-clock time as written, so the offset suffix is ignored.
    """
    is_valid = text.rlike(rf"(?s)\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(Z|.{{6}})\z")
    return when(is_valid, concat(text.substr(1, 19), lit("Z")).try_cast("timestamp"))
