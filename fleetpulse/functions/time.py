"""Event-time expressions.

Telemetry carries its event time as text.  Most reports key on the text
itself: the date is the first ten characters and the hour characters 12-13,
whatever follows, so a local-offset time counts under the date written in
it.  Outage analysis instead needs an instant, parsed by
:func:`parse_instant`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or space, HH:mm:ss, optional fraction, optional Z or +-HH:MM.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date_text(c: str | Column) -> Column:
    """Characters 1-10 of the time text (NULL stays NULL)."""
    return F.substring(_col(c), 1, 10)


def event_hour_text(c: str | Column) -> Column:
    """Characters 12-13 of the time text (NULL stays NULL)."""
    return F.substring(_col(c), 12, 2)


def folder_date(blob_hour: str | Column) -> Column:
    """'yyyy/MM/dd/HH' storage folder to its 'yyyy-MM-dd' date."""
    return F.replace(F.substring(_col(blob_hour), 1, 10), F.lit("/"), F.lit("-"))


def is_valid_date_text(c: str | Column) -> Column:
    """True when the text is exactly a real calendar date 'yyyy-MM-dd'."""
    c = _col(c)
    return F.coalesce(
        c.rlike(DATE_PATTERN) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).isNotNull(),
        F.lit(False),
    )


def parse_instant(c: str | Column) -> Column:
    """Parse ISO-like time text to a timestamp, NULL when it is not one.

    Accepts ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
    fraction and an optional ``Z`` or ``+-HH:MM`` offset; text without a zone
    is UTC.  Impossible dates and times give NULL.  The zone is made explicit
    before casting, so the result does not depend on the session zone.
    """
    c = _col(c)
    # Past the pattern check a zone is either a final 'Z' or '+-HH:MM'.
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_date_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd' of a timestamp in UTC (the session is pinned to UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def event_date(c: str | Column) -> Column:
    """The date in the first ten characters; NULL if they are no date, or one in 1970, where unset clocks start."""
    text = event_date_text(c)
    return F.when(is_valid_date_text(text) & ~text.startswith("1970"), text.try_cast("date"))


def clock_is_set(t: str | Column) -> Column:
    """False for instants in 1970 (UTC): devices whose clock was never set start there."""
    return F.year(_col(t)) != 1970


def set_clock(time_text: str | Column = "timestamp") -> Column:
    """The instant in a time text; NULL if there is none or it lies in 1970, where unset clocks start."""
    t = parse_instant(time_text)
    return F.when(clock_is_set(t), t)


def typed_id(c: str | Column) -> Column:
    """An id without the upper case and outer spaces that people and some firmware put into it."""
    return F.lower(F.trim(_col(c)))
