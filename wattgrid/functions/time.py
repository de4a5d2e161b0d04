"""Time expressions.

Stored ``time`` columns are UTC instants (``TIMESTAMP``). Local wall-clock
time is a ``TIMESTAMP_NTZ`` derived with a named zone; it is never stored.
The conversion goes through the instant's epoch offset, so it does not depend
on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Berlin"


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def to_local(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def elapsed_seconds(earlier: Column, later: Column) -> Column:
    """True elapsed seconds between two instants, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def wall_seconds(earlier: Column, later: Column) -> Column:
    """Wall-clock seconds between two local (NTZ) times, as DOUBLE.

    Across a clock change this differs from the elapsed time: in spring
    01:30 to 03:30 counts as two hours.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000.0)


def hour_label(hour: Column) -> Column:
    """Hour of day as an unpadded string label, '0' to '23'."""
    return hour.cast("string")


def log_stamp(local_ts: Column) -> Column:
    """Local time as the probe log writes it: yyyy-MM-dd--HH-mm-ss."""
    return format_time(local_ts, "log")


def row_stamp(ts: Column) -> Column:
    """A poll's row time: the instant truncated to whole seconds."""
    return F.date_trunc("second", ts)


def format_time(ts: Column, style: str = "row") -> Column:
    """Text stamps: 'row' yyyy-MM-dd HH:mm:ss, 'log' yyyy-MM-dd--HH-mm-ss,
    'day' yyyy-MM-dd (of the time as given; pass local time for local stamps)."""
    patterns = {"row": "yyyy-MM-dd HH:mm:ss", "log": "yyyy-MM-dd--HH-mm-ss", "day": "yyyy-MM-dd"}
    return F.date_format(ts, patterns[style])


def mean_time_of_day(local_ts: Column) -> Column:
    """Aggregate: the mean local time of day of a group, as its hour."""
    secs = F.hour(local_ts) * 3600 + F.minute(local_ts) * 60 + F.second(local_ts)
    return F.floor(F.avg(secs) / 3600).cast("int")
