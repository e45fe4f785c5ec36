"""Epoch arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Epoch milliseconds from year 1 to year 9999, the range of Spark's dates and timestamps.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """``floor(value / divisor)`` for a bigint column, computed without rounding error."""
    value = _col(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor).cast("bigint"))


def storable_ms(ms) -> Column:
    """Epoch milliseconds ``ms`` where a date or timestamp can hold them, else NULL."""
    ms = _col(ms)
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def epoch_ms_to_day(ms, zone: str = "UTC") -> Column:
    """Calendar day (``yyyy-MM-dd``) of epoch milliseconds ``ms`` in time zone ``zone``.

    The zone offset is taken at the instant itself, so daylight-saving changes are handled;
    the session time zone plays no part.  Instants before year 1 or after 9999 give NULL.
    """
    ms = storable_ms(ms)
    if zone.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        ms = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int")).cast("string")


def interval_index(ts, interval_seconds: int) -> Column:
    """Index of the fixed interval since the epoch that holds timestamp ``ts``."""
    return floor_div(F.unix_micros(_col(ts)), interval_seconds * 1_000_000)
