"""Date and time helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Shanghai"


def _utc_wall(seconds: Column) -> Column:
    """Epoch seconds, with fractions, to UTC wall-clock time. No step depends on the session's zone and its clock changes."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def to_local_time(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """A zoned instant (``timestamp``) to ``zone`` wall-clock time without zone."""
    seconds = F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_wall(seconds))


def local_to_epoch(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` to whole epoch seconds (fractions dropped)."""
    since = F.convert_timezone(F.lit(zone), F.lit("UTC"), local) - F.lit("1970-01-01").cast("timestamp_ntz")
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return F.floor(sum(F.extract(F.lit(part), since) * seconds for part, seconds in parts.items())).cast("bigint")


def epoch_to_local(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds to ``zone`` wall-clock time without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_wall(seconds))


def format_time(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(ts, pattern)


def parse_time(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to ``timestamp_ntz``; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def shift_year_month(ym: Column, months: int) -> Column:
    """``yyyyMM`` plus ``months`` as ``yyyyMM``; '' for NULL, short, non-numeric or bad-month input."""
    ok = ym.isNotNull() & (F.length(ym) >= 6) & ym.rlike("^[0-9]{6}")
    month = F.substring(ym, 5, 2).try_cast("int")
    valid = ok & (month >= 1) & (month <= 12)
    start = F.try_to_date(F.concat(F.substring(ym, 1, 6), F.lit("01")), "yyyyMMdd")
    shifted = F.date_format(F.add_months(start, months), "yyyyMM")
    return F.when(valid, F.coalesce(shifted, F.lit(""))).otherwise(F.lit(""))


def pad_clock_time(text: Column, sep: str = ":") -> Column:
    """Each ``sep``-separated part left-padded with '0' to two digits: ``8:1:56`` to ``08:01:56``."""
    return F.array_join(
        F.transform(F.split(text, sep), lambda p: F.when(F.length(p) < 2, F.lpad(p, 2, "0")).otherwise(p)), sep)
