"""Time-zone conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmint.settings import INDIA_ZONE, LAUNCH_CUTOFF_HOUR, PACIFIC_ZONE

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant_to_utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP (an instant) as UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_to_zone_wall_clock(utc_ntz: Column, zone: str) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ to the wall clock of ``zone`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def zone_date(utc_ntz: Column, zone: str) -> Column:
    """Calendar date of a UTC wall-clock time in ``zone``."""
    return F.to_date(utc_to_zone_wall_clock(utc_ntz, zone))


def launch_date(utc_ntz: Column, home: str = PACIFIC_ZONE, ahead: str = INDIA_ZONE,
                cutoff: int = LAUNCH_CUTOFF_HOUR) -> Column:
    """Campaign launch date: the ``ahead`` date once the ``home`` hour exceeds ``cutoff``, else the home date."""
    local = utc_to_zone_wall_clock(utc_ntz, home)
    return F.when(F.hour(local) > F.lit(cutoff), zone_date(utc_ntz, ahead)).otherwise(F.to_date(local))


def run_dates(instant: Column) -> dict[str, Column]:
    """All run dates derived from one UTC instant."""
    utc = instant_to_utc_wall_clock(instant)
    pacific = utc_to_zone_wall_clock(utc, PACIFIC_ZONE)
    return {
        "utc": utc,
        "pacific": pacific,
        "india_date": zone_date(utc, INDIA_ZONE),
        "pacific_date": F.to_date(pacific),
        "launch_date": launch_date(utc),
    }
