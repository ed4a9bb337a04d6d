"""UTC time arithmetic that never depends on the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``to_timestamp`` follow
``spark.sql.session.timeZone``.  These helpers work on microseconds since
1970-01-01 00:00:00 UTC instead, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# 'yyyy-MM-dd HH:mm:ss', the only accepted form of a text timestamp.
DATETIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Start of the ``step_micros``-wide bucket aligned to the epoch holding ts."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    us = _micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_utc_datetime(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC instant; any other form gives null."""
    parts = [F.regexp_extract(text, DATETIME_TEXT, i).cast("int") for i in range(1, 7)]
    made = F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(DATETIME_TEXT), made)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_text(ts: Column, micros: bool = False) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (optionally '.SSSSSS') of an instant, in UTC."""
    us = _micros(ts)
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    secs = (tod / F.lit(MICROS_PER_SECOND)).cast("long")
    parts = [
        utc_day(ts).cast("string"),
        F.lit(" "),
        _two(F.floor(secs / 3600)),
        F.lit(":"),
        _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        _two(F.pmod(secs, F.lit(60))),
    ]
    if micros:
        parts += [F.lit("."), F.lpad(F.pmod(tod, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")]
    return F.concat(*parts)
