"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_start(ts: Column | str, seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``.

    Intervals are aligned to the epoch (1970-01-01 00:00 UTC) shifted by
    ``offset_seconds``, so hours are UTC hours whatever the session zone.
    """
    step = seconds * MICROS_PER_SECOND
    shift = (offset_seconds % seconds) * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts).cast("timestamp"))
    return F.timestamp_micros(us - F.pmod(us - F.lit(shift), F.lit(step)))


def utc_day(ts: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts).cast("timestamp")) / 86400).cast("int"))


def utc_timestamp(text: Column | str) -> Column:
    """A text that is exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp.

    Anything else (date only, ISO form with ``T``, slashes, trailing text or an
    impossible date) gives null.
    """
    c = _col(text)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
