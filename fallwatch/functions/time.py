"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 calendar date, optionally followed by a time of day with an
# explicit offset (``Z`` or a numeric offset).  A local time without offset
# is not an instant.
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_TIME = r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
ISO_INSTANT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME}{_OFFSET}$"
ISO_DATE_OR_INSTANT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({_TIME}{_OFFSET})?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """The text read as an instant, null unless it is ISO-8601 with an offset."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def iso_date(text: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date written at the start of an ISO date or instant.

    Taken from the text itself, so the result never depends on a time zone.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_OR_INSTANT),
                  F.substring(text, 1, 10).try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def plausible_time(event: str, seen: str, ahead: str = "2 days") -> Column:
    """The event's time, or when it was seen if the event claims to be from after that.

    Watermarks follow the latest event time.  On this column, one record dated far in
    the future does not make all later ones late.
    """
    return F.when(F.col(event) <= F.col(seen) + F.expr(f"INTERVAL {ahead}"), F.col(event)).otherwise(F.col(seen))


def utc_midnight(ts: Column | str) -> Column:
    """The start of a timestamp's UTC calendar day, as a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))
