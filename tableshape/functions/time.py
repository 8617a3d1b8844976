"""Dates, local wall-clock times and instants.

All results here are independent of the session time zone: local text is parsed as if it
were UTC (an explicit ``Z`` is appended, so the session zone is never consulted) and the
fixed offset of the local clock is then subtracted; UTC text is formatted with integer
arithmetic. Each parse is guarded by a regular expression for the exact accepted shape,
and the parsers are strict, so a date or time that does not exist gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshape.functions._util import as_column

# Pacific/Honolulu keeps UTC-10 all year (no daylight saving since 1947).
HONOLULU_OFFSET_SECONDS = -10 * 3600

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Month, day and hour take one or two digits; the year two (meaning 20yy) or four.
_LOCAL_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"
_LOCAL_DATE_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4}) [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"


def strict_date(c) -> Column:
    """Text exactly ``yyyy-MM-dd`` naming a real day, as a date; anything else is NULL."""
    col = as_column(c)
    return F.when(col.rlike(_ISO_DATE), col.try_cast("date"))


def local_date(c) -> Column:
    """Local date text ``M/d/yy`` or ``M/d/yyyy`` (``yy`` means 20yy) as a date, else NULL."""
    col = as_column(c)
    parsed = F.coalesce(F.try_to_date(col, "M/d/yy"), F.try_to_date(col, "M/d/yyyy"))
    return F.when(col.rlike(_LOCAL_DATE), parsed)


def join_date_time(date_text, time_text) -> Column:
    """Date text and time text joined by one space, a NULL part skipped."""
    return F.concat_ws(" ", as_column(date_text), as_column(time_text))


def _local_text_to_epoch(text: Column, offset_seconds: int) -> Column:
    as_utc = F.concat(text, F.lit(" Z"))
    parsed = F.coalesce(F.try_to_timestamp(as_utc, F.lit("M/d/yy H:mm:ss XXX")),
                        F.try_to_timestamp(as_utc, F.lit("M/d/yyyy H:mm:ss XXX")))
    return F.when(text.rlike(_LOCAL_DATE_TIME), F.unix_seconds(parsed) - F.lit(offset_seconds))


def local_to_epoch(date_text, time_text, offset_seconds: int = HONOLULU_OFFSET_SECONDS) -> Column:
    """Epoch seconds of a local date and time of day.

    The two parts are joined by one space (a NULL part is skipped) and read as
    ``M/d/yy H:mm:ss`` or ``M/d/yyyy H:mm:ss``; ``yy`` means 20yy. The local clock is
    ``offset_seconds`` from UTC (Honolulu by default). Text that does not parse, or names
    a date or time that does not exist (``2/30/17``, ``24:00:00``, ``12:61:00``), is NULL.
    """
    return _local_text_to_epoch(join_date_time(date_text, time_text), offset_seconds)


def epoch_to_utc_text(epoch) -> Column:
    """Epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    e = as_column(epoch).cast("long")
    secs = F.pmod(e, F.lit(86400))
    day = F.date_from_unix_date(((e - secs) / 86400).cast("int"))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                            ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    return F.when(e.isNotNull(), F.concat_ws(" ", day.cast("string"), clock))


def local_to_utc_text(date_text, time_text, offset_seconds: int = HONOLULU_OFFSET_SECONDS) -> Column:
    """UTC wall-clock text of a local date and time, e.g. ``7/4/17 1:05:09`` -> ``2017-07-04 11:05:09``."""
    return epoch_to_utc_text(local_to_epoch(date_text, time_text, offset_seconds))


def local_hour(epoch, offset_seconds: int = HONOLULU_OFFSET_SECONDS) -> Column:
    """Local hour of day 0..23 of an instant given in epoch seconds."""
    e = as_column(epoch).cast("long")
    return (F.pmod(e + F.lit(offset_seconds), F.lit(86400)) / 3600).cast("int")


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    s = F.unix_seconds(as_column(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    s = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / 86400).cast("int"))


def local_day(ts, offset_seconds: int = HONOLULU_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant on a clock ``offset_seconds`` from UTC (Honolulu by default)."""
    return F.date_from_unix_date(
        F.floor((F.unix_seconds(as_column(ts)) + F.lit(offset_seconds)) / 86400).cast("int"))


def days_between(end, start) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(as_column(end), as_column(start))


def age_years(days) -> Column:
    """Days / 365 rounded to the nearest whole year, halves away from zero, as a double."""
    return F.round(as_column(days).cast("double") / F.lit(365.0), 0)
