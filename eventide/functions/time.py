"""Epoch arithmetic kept in long integers until the final projection.

Window placement is done on epoch seconds or microseconds with ``pmod`` so it
stays inside whole-stage code generation and is exact for negative values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_seconds_to_ts(col: Column) -> Column:
    return F.timestamp_seconds(col)


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def ts_to_micros(col: Column) -> Column:
    return F.unix_micros(col)


def floor_to(col: Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of width ``size`` containing ``col``."""
    return col - F.pmod(col, F.lit(size))


def local_day(epoch_seconds: Column, utc_offset_hours: int = 8) -> Column:
    """Calendar date at a fixed UTC offset (UTC+8 by default).

    Pure epoch arithmetic, so the session time zone does not matter.
    """
    local = epoch_seconds + F.lit(utc_offset_hours * 3600)
    days = (local - F.pmod(local, F.lit(86400))) / F.lit(86400)
    return F.date_from_unix_date(days.cast("int"))
