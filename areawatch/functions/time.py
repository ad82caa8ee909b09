"""Event-time parsing and calendar parts, free of any time-zone shift.

The feed writes local wall-clock times. Parsing through a zoned timestamp
would move times that fall into a daylight-saving gap of the session zone, so
times are read as ``timestamp_ntz``; impossible values (month 13, hour 25) give
null. One regular expression tells whether a text has a known layout; its parts
then stand at fixed places and are cut out there, which is much faster than
matching once more for each part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd'T'HH:mm:ss.SSS
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}$"
# MM/dd/yyyy hh:mm:ss a (12-hour clock)
US_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9] [AP]M$"


def _part(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def _iso(c: Column) -> Column:
    return F.substring(c, 1, 23).try_cast("timestamp_ntz")


def _us(c: Column) -> Column:
    h12 = _part(c, 12, 2)
    pm = F.substring(c, 21, 2) == F.lit("PM")
    hour = F.when(h12.between(1, 12), (h12 % 12) + F.when(pm, 12).otherwise(0))
    return F.try_make_timestamp_ntz(
        _part(c, 7, 4), _part(c, 1, 2), _part(c, 4, 2), hour, _part(c, 15, 2), _part(c, 18, 2).cast("decimal(16,6)"))


def parse_event_time(c: Column | str, formats: tuple[str, ...] = ("iso", "us")) -> Column:
    """Feed event-time text as ``timestamp_ntz``; unreadable text gives null.

    ``formats`` picks the accepted layouts: 'iso' (yyyy-MM-dd'T'HH:mm:ss.SSS)
    and 'us' (MM/dd/yyyy hh:mm:ss a).
    """
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("timestamp_ntz")
    for fmt in reversed(formats):
        pattern, build = (ISO_TEXT, _iso) if fmt == "iso" else (US_TEXT, _us)
        out = F.when(c.rlike(pattern), build(c)).otherwise(out)
    return out


def calendar_columns(date: str = "date") -> dict[str, Column]:
    """year, month, day, hour, English weekday name and first day of month."""
    d = F.col(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "hour": F.hour(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "month_start": F.trunc(d, "month"),
    }
