"""UTC time arithmetic that does not depend on the session time zone.

Batches, days and refresh intervals are computed from epoch microseconds with
integer arithmetic, so a job gives the same keys whatever
``spark.sql.session.timeZone`` a caller has set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _micros(seconds: float) -> int:
    return int(round(seconds * MICROS_PER_SECOND))


def floor_to(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    width = F.lit(_micros(seconds))
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, width))


def interval_end(ts: Column, seconds: float) -> Column:
    """End (exclusive) of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    width = _micros(seconds)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)) + F.lit(width))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of ``ts`` as a double (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    # Built from epoch values: local clocks skip an hour each spring and repeat one each autumn.
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(ts) / MICROS_PER_SECOND).cast("decimal(18,6)"))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string").substr(1, 19)


def parse_utc_instant(text: Column) -> Column:
    """Instant of ``yyyy-MM-ddTHH:mm:ssZ`` or ``yyyy-MM-dd`` (midnight UTC) text.

    Other shapes, and impossible dates such as February 30, give NULL.
    """
    full = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    bare = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(full, text).when(bare, F.concat(text, F.lit("T00:00:00Z"))).try_cast("timestamp")
