"""Time parsing and formatting expressions (UTC session clock assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event-time text format of metric messages: day first, two-digit year 20yy.
DAY_FIRST_FORMAT = "dd/MM/yy-HH:mm:ss"
#: The exact shape accepted: every field two digits.
_DAY_FIRST_SHAPE = r"^\d{2}/\d{2}/\d{2}-\d{2}:\d{2}:\d{2}$"

# Epoch-millisecond bounds of years 0001..9999, the range TIMESTAMP can hold.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def parse_day_first(text: Column) -> Column:
    """Timestamp of ``dd/MM/yy-HH:mm:ss`` text, or NULL.

    Anything else - unpadded fields, epoch numbers, ISO text, impossible
    dates such as 31 February, a missing value - gives NULL.
    """
    return F.when(text.rlike(_DAY_FIRST_SHAPE),
                  F.try_to_timestamp(text, F.lit(DAY_FIRST_FORMAT)))


def second_floor(ts: Column) -> Column:
    """Timestamp truncated to the whole second."""
    return F.date_trunc("second", ts)


def day_label(ts: Column) -> Column:
    """``yyyyMMdd`` text of the UTC date of ``ts``."""
    return F.date_format(ts, "yyyyMMdd")


def millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; NULL outside years 1-9999."""
    return F.when(ms.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(ms))


def epoch_seconds_floor(ms: Column) -> Column:
    """Whole epoch seconds of epoch milliseconds, rounded down (exact)."""
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")
