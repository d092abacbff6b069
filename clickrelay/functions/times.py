"""Time expressions that give the same answer whatever the session time zone.

All wall-clock text and dates the library produces are UTC.  Spark renders a
``timestamp`` in the session zone, so these helpers first move the instant to a
``timestamp_ntz`` holding its UTC wall clock and format that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_DATE = "yyyy-MM-dd"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: Column | str) -> Column:
    """``timestamp_ntz`` holding the UTC wall clock of instant ``ts``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_text(ts: Column | str, pattern: str = ISO_MILLIS) -> Column:
    """Text of ``ts`` in UTC by a Spark datetime pattern (default ISO-8601 with ms)."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of instant ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of instant ``ts`` as a long."""
    return F.unix_millis(_col(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
