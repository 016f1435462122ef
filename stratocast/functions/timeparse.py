"""Parsing of event times and history dates.

Both parsers return NULL for text they do not accept, never an error, whatever the
ANSI setting, and the event-time parser reads the text as UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event times: a date, then T or a space, hours and minutes, optional seconds
# with an optional fraction, and an optional trailing Z. Groups: year, month, day,
# hour, minute, second, first six fraction digits.
EVENT_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6})\d*)?)?Z?\z"
)
# Accepted history dates: exactly yyyy-MM-dd.
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_event_time(text: Column | str) -> Column:
    """ISO date-time text -> TIMESTAMP in UTC, or NULL when the text is not accepted
    or names an impossible date or time (month 13, 30 February, hour 24, second 60).

    One regular expression validates the layout; the fields then sit at fixed
    positions, and the instant is computed as microseconds since the epoch, so the
    result does not depend on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text

    def digits(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).try_cast("int")

    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hour, minute = digits(12, 2), digits(15, 2)
    has_seconds = F.substring(c, 17, 1) == ":"
    second = F.when(has_seconds, digits(18, 2)).otherwise(F.lit(0))
    fraction = F.regexp_extract(c, r"\.(\d{1,6})", 1)
    micros_of_second = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(fraction, 6, "0").try_cast("int"))
    micros = (F.unix_date(day).cast("bigint") * 86_400_000_000
              + hour.cast("bigint") * 3_600_000_000 + minute.cast("bigint") * 60_000_000
              + second.cast("bigint") * 1_000_000 + micros_of_second)
    valid = (c.rlike(EVENT_TIME_PATTERN) & day.isNotNull()
             & (hour < 24) & (minute < 60) & (second < 60))
    return F.when(valid, F.timestamp_micros(micros))


def parse_day(text: Column | str) -> Column:
    """yyyy-MM-dd text -> DATE, NULL for anything else or an impossible calendar date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def calendar_month(c: Column | str) -> Column:
    """Calendar month 1-12 of a date or timestamp (timestamps in the session zone)."""
    return F.month(c)


def calendar_year(c: Column | str) -> Column:
    return F.year(c)
