"""Column expressions for wall-clock timestamps.

Transaction timestamps have no time zone. These expressions use ``timestamp_ntz`` and avoid calling
``date_format`` and ``unix_timestamp`` on timestamps, because both convert through the session time
zone and would shift values that fall in a daylight saving time (DST) transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.text import WHITE_SPACE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The two export timestamp formats: year-month-day hour:minute:second, and day/month/year hour:minute.
ISO_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
DAY_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A[{WHITE_SPACE}]*+{pattern}[{WHITE_SPACE}]*+\z"


def parse_export_time(text: Column) -> Column:
    """Parse an export timestamp, returning null if it matches neither format or is not a valid date and time."""
    day_first_regex = _anchor_pattern(DAY_FIRST_PATTERN)
    iso_text = (
        F.when(text.rlike(rf"\A{ISO_PATTERN}\z"), text)
        .when(
            text.rlike(day_first_regex),
            F.regexp_replace(text, day_first_regex, "$3-$2-$1 $4:0"),
        )
        .otherwise(F.regexp_extract(text, _anchor_pattern(f"({ISO_PATTERN})"), 1))
    )
    return iso_text.try_cast("timestamp_ntz")


def matched_format(text: Column, parsed: Column) -> Column:
    """Return the format ``text`` was parsed with, 'iso' or 'day_first', or null if ``parsed`` is null."""
    return F.when(
        parsed.isNotNull(), F.when(text.contains("/"), "day_first").otherwise("iso")
    )


def to_date_id(timestamp: Column) -> Column:
    """Format a date or timestamp as a yyyyMMdd key."""
    date_int = (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )
    return F.lpad(date_int.cast("string"), 8, "0")


def time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return F.substring(timestamp.cast("string"), 12, 8)


def from_date_id(date_id: Column) -> Column:
    """Convert a yyyyMMdd key to a date."""
    date_int = date_id.cast("int")
    return F.make_date(
        (date_int / 10_000).cast("int"),
        (date_int / 100).cast("int") % 100,
        date_int % 100,
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def to_wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01, ignoring time zones and DST."""
    return (timestamp - _epoch()).cast("long")


def from_wall_clock_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds to a timestamp. Inverse of ``to_wall_clock_seconds``."""
    return _epoch() + seconds.cast("interval second")


def wall_clock_hour(seconds: Column) -> Column:
    """Extract the hour of the day, 0 to 23, from wall-clock seconds."""
    return (F.pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def fact_epoch_days() -> Column:
    """Return a fact row's ``date_id`` as days since 1970-01-01."""
    return F.unix_date(from_date_id(F.col("date_id")))


def fact_wall_clock_seconds() -> Column:
    """Combine a fact row's ``date_id`` and ``transaction_time`` into wall-clock seconds; null if either is null."""
    hour, minute, second = (
        F.substring("transaction_time", start, 2).cast("long") for start in (1, 4, 7)
    )
    return ((fact_epoch_days() * 24 + hour) * 60 + minute) * 60 + second


def day_name(timestamp: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(timestamp))


def is_weekend(timestamp: Column) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= DAY_NAMES.index("Saturday")
