"""UTC helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a time-zone-free timestamp."""
    # Counted from the epoch: local wall time would be ambiguous when clocks go back.
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def floor_to(ts: Column, micros: int) -> Column:
    """Round an instant down to a multiple of ``micros`` since the epoch (UTC)."""
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding the instant."""
    return floor_to(ts, MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` in UTC; the fraction is left out when zero."""
    wall = utc_wall(ts)
    fraction = F.when(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) != 0,
                      F.concat(F.lit("."), F.date_format(wall, "SSSSSS"))).otherwise(F.lit(""))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def utc_literal(text: str) -> Column:
    """An instant written as UTC wall-clock text, e.g. ``'2024-04-01 00:00:00'``."""
    instant = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((instant - EPOCH) // dt.timedelta(microseconds=1)))
