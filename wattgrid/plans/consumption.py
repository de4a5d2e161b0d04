"""Consumption per local hour and day, and hour-of-day profiles.

All buckets are Europe/Berlin local time by default; in autumn both 02:00
hours share one bucket, and in spring the skipped hour has none. On a store that keeps
hourly totals, reports that need no more read those instead of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE, hour_label
from wattgrid.operators.counters import (
    bucket_close,
    bucket_open,
    close_to_close,
    consumption_definitions,
    continued_close,
    hour_of_day_profile,
    with_local_calendar,
    open_to_open,
    range_consumption,
    regular_intervals,
)
from wattgrid.operators.decoding import to_long
from wattgrid.schema import ENERGY_COUNTERS
from wattgrid.session import ensure_utc
from wattgrid.sources.maintained import stored_totals
from wattgrid.sources.tables import read_table, scan_readings

TOTALS = ["total_energy_1", "total_energy_2"]
PHASES_2 = ["l1_energy_2", "l2_energy_2", "l3_energy_2"]


def _kept_hours(spark: SparkSession, tables: str, tz: str) -> DataFrame | None:
    """The store's hourly totals, if it keeps them in this zone."""
    return stored_totals(spark, tables) if tz == LOCAL_ZONE else None


def _close_to_close(spark, tables, grain, tz):
    ensure_utc(spark)
    order = ["date", "hour"] if grain == "hour" else ["date"]
    hours = _kept_hours(spark, tables, tz)
    if hours is None:
        buckets = bucket_close(scan_readings(spark, tables, ["site_id", "time", *TOTALS]), TOTALS,
                               grain=grain, tz=tz)
    else:
        buckets = hours.groupBy("site_id", *order).agg(*[F.max(f"max_{c}").alias(c) for c in TOTALS])
    rises = close_to_close(buckets, TOTALS, order)
    return rises.select("site_id", *order, F.col("total_energy_1").alias("heat_pump"),
                        F.col("total_energy_2").alias("household"))


def hourly_consumption(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Heat-pump and household kWh per local hour: the rise of each hour's
    highest counter value over the previous hour that has data.

    An hour after an outage carries the whole outage; a counter reset shows
    as a negative value.
    """
    return _close_to_close(spark, tables, "hour", tz)


HOURLY_CONSUMPTION_SQL = """
WITH b AS (
  SELECT site_id,
         CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         CAST(hour(timezone('Europe/Berlin', time)) AS INTEGER) AS hour,
         max(total_energy_1) AS c1, max(total_energy_2) AS c2
  FROM readings GROUP BY 1, 2, 3)
SELECT site_id, date, hour,
       c1 - lag(c1) OVER w AS heat_pump, c2 - lag(c2) OVER w AS household
FROM b WINDOW w AS (PARTITION BY site_id ORDER BY date, hour)
"""


def consumption_between_resets(spark: SparkSession, tables: str,
                               tz: str = LOCAL_ZONE) -> DataFrame:
    """:func:`hourly_consumption` on counters that run on over meter replacements.

    A replaced meter's successor starts at 0, so its values continue from the highest
    value of the meters before it. Drops without a recorded replacement stay negative.
    """
    ensure_utc(spark)
    closes = continued_close(scan_readings(spark, tables, ["site_id", "time", *TOTALS]),
                             read_table(spark, tables, "meter_replacements"),
                             {1: "total_energy_1", 2: "total_energy_2"}, tz=tz)
    rises = close_to_close(closes, TOTALS, ["date", "hour"])
    return rises.withColumnsRenamed({"total_energy_1": "heat_pump", "total_energy_2": "household"})


CONSUMPTION_BETWEEN_RESETS_SQL = """
WITH c AS (SELECT DISTINCT site_id, meter_id, replaced_at FROM meter_replacements),
v AS (
  SELECT site_id, time, 1 AS meter_id, total_energy_1 AS e FROM readings
  UNION ALL SELECT site_id, time, 2, total_energy_2 FROM readings),
s AS (
  SELECT v.*, (SELECT count(*) FROM c WHERE c.site_id = v.site_id AND c.meter_id = v.meter_id
               AND c.replaced_at <= v.time) AS seg
  FROM v),
m AS (SELECT site_id, meter_id, seg, coalesce(max(e), 0) AS top FROM s GROUP BY 1, 2, 3),
o AS (SELECT site_id, meter_id, seg, coalesce(sum(top) OVER (
        PARTITION BY site_id, meter_id ORDER BY seg
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM m),
b AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         CAST(hour(timezone('Europe/Berlin', time)) AS INTEGER) AS hour,
         max(CASE WHEN meter_id = 1 THEN e + base END) AS c1,
         max(CASE WHEN meter_id = 2 THEN e + base END) AS c2
  FROM s JOIN o USING (site_id, meter_id, seg) GROUP BY 1, 2, 3)
SELECT site_id, date, hour, c1 - lag(c1) OVER w AS heat_pump, c2 - lag(c2) OVER w AS household
FROM b WINDOW w AS (PARTITION BY site_id ORDER BY date, hour)
"""


def daily_consumption(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Heat-pump and household kWh per local day: the rise of each day's
    highest counter value over the previous day with data."""
    return _close_to_close(spark, tables, "day", tz)


DAILY_CONSUMPTION_SQL = """
WITH b AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         max(total_energy_1) AS c1, max(total_energy_2) AS c2
  FROM readings GROUP BY 1, 2)
SELECT site_id, date, c1 - lag(c1) OVER w AS heat_pump, c2 - lag(c2) OVER w AS household
FROM b WINDOW w AS (PARTITION BY site_id ORDER BY date)
"""


def hourly_consumption_profile(spark: SparkSession, tables: str,
                               tz: str = LOCAL_ZONE) -> DataFrame:
    """Mean heat-pump and household kWh per hour of day, over all days."""
    return hour_of_day_profile(hourly_consumption(spark, tables, tz), ["heat_pump", "household"])


HOURLY_CONSUMPTION_PROFILE_SQL = f"""
SELECT site_id, hour, avg(heat_pump) AS heat_pump, avg(household) AS household
FROM ({HOURLY_CONSUMPTION_SQL}) GROUP BY 1, 2
"""


def consumption_long_format(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Hourly and daily consumption stacked as ``(grain, date, hour, loc, kwh)`` rows.

    Both grains come from one scan and one aggregate: grouping sets of
    (site, date, hour) and (site, date) give each bucket's close, and one
    window per site and grain takes the rise over the previous bucket.
    """
    ensure_utc(spark)
    hours = _kept_hours(spark, tables, tz)
    if hours is None:
        local = with_local_calendar(scan_readings(spark, tables, ["site_id", "time", *TOTALS]), tz)
    else:
        local = hours.select("site_id", "date", "hour", *[F.col(f"max_{c}").alias(c) for c in TOTALS])
    closes = local.groupingSets([["site_id", "date", "hour"], ["site_id", "date"]],
                                "site_id", "date", "hour").agg(
        *[F.max(c).alias(c) for c in TOTALS], F.grouping_id().alias("_gid"))
    graded = closes.withColumn("grain", F.when(F.col("_gid") == 0, "hour").otherwise("day"))
    rises = close_to_close(graded, TOTALS, ["date", "hour"], keys=["site_id", "grain"])
    both = rises.select("site_id", "grain", "date", "hour",
                        F.col("total_energy_1").alias("heat_pump"),
                        F.col("total_energy_2").alias("household"))
    stacked = to_long(both, ["site_id", "grain", "date", "hour"],
                      {"heat_pump": "heat_pump", "household": "household"})
    return stacked.select("site_id", "grain", "date", "hour", "loc", "kwh")


CONSUMPTION_LONG_FORMAT_SQL = f"""
WITH h AS ({HOURLY_CONSUMPTION_SQL}), d AS ({DAILY_CONSUMPTION_SQL}),
both_grains AS (
  SELECT site_id, 'hour' AS grain, date, hour, heat_pump, household FROM h
  UNION ALL
  SELECT site_id, 'day' AS grain, date, CAST(NULL AS INTEGER) AS hour, heat_pump, household FROM d)
SELECT site_id, grain, date, hour, 'heat_pump' AS loc, heat_pump AS kwh FROM both_grains
UNION ALL
SELECT site_id, grain, date, hour, 'household' AS loc, household AS kwh FROM both_grains
"""


def daily_range_consumption(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Each energy counter's maximum minus minimum within every local day."""
    ensure_utc(spark)
    hours = _kept_hours(spark, tables, tz)
    if hours is None:
        out = range_consumption(scan_readings(spark, tables, ["site_id", "time", *ENERGY_COUNTERS]),
                                ENERGY_COUNTERS, tz=tz)
    else:
        out = hours.groupBy("site_id", "date").agg(*[
            (F.max(f"max_{c}") - F.min(f"min_{c}")).alias(c) for c in ENERGY_COUNTERS])
    order = ["total_energy_1", "l1_energy_1", "l2_energy_1", "l3_energy_1",
             "total_energy_2", "l1_energy_2", "l2_energy_2", "l3_energy_2"]
    return out.select("site_id", "date", *order)


DAILY_RANGE_CONSUMPTION_SQL = """
SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
  max(total_energy_1) - min(total_energy_1) AS total_energy_1,
  max(l1_energy_1) - min(l1_energy_1) AS l1_energy_1,
  max(l2_energy_1) - min(l2_energy_1) AS l2_energy_1,
  max(l3_energy_1) - min(l3_energy_1) AS l3_energy_1,
  max(total_energy_2) - min(total_energy_2) AS total_energy_2,
  max(l1_energy_2) - min(l1_energy_2) AS l1_energy_2,
  max(l2_energy_2) - min(l2_energy_2) AS l2_energy_2,
  max(l3_energy_2) - min(l3_energy_2) AS l3_energy_2
FROM readings GROUP BY 1, 2
"""


def _phase_profile(spark, tables, tz, day_key, counters=PHASES_2):
    ensure_utc(spark)
    hours = _kept_hours(spark, tables, tz) if day_key == "date" else None
    if hours is None:
        buckets = bucket_open(scan_readings(spark, tables, ["site_id", "time", *counters]),
                              counters, tz=tz, day_key=day_key)
    else:
        buckets = hours.select("site_id", "date", "hour", F.col("first_at").alias("t_min"),
                               *[F.col(f"min_{c}").alias(c) for c in counters])
    pairs = regular_intervals(open_to_open(buckets, counters))
    names = [c.split("_")[0] for c in counters]
    profile = pairs.groupBy("site_id", "hour").agg(
        *[F.avg(c).alias(n) for c, n in zip(counters, names)])
    return profile.select("site_id", hour_label(F.col("hour")).alias("hour"), *names)


def hourly_phase_profile(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Mean hourly household kWh per phase by hour of day.

    Each local (date, hour) bucket contributes the rise of its counter
    minimums to the next bucket, credited to its own hour, if the two
    buckets' earliest local times are one hour apart (3595 s < gap < 3605 s,
    in wall-clock time). A pair across the spring skipped hour fails, and the
    autumn 02:00 bucket's rise spans two real hours.
    """
    return _phase_profile(spark, tables, tz, "date")


def hourly_phase_profile_by_day_of_month(spark: SparkSession, tables: str,
                                         tz: str = LOCAL_ZONE) -> DataFrame:
    """The hourly phase profile with buckets of day of month and hour, which
    merges the same day number across months."""
    return _phase_profile(spark, tables, tz, "dom")


def hourly_phase_profile_total(spark: SparkSession, tables: str,
                               tz: str = LOCAL_ZONE) -> DataFrame:
    """Mean hourly household kWh by hour of day from the total counter, over the
    same bucket pairs as :func:`hourly_phase_profile`."""
    return _phase_profile(spark, tables, tz, "date", ["total_energy_2"])


HOURLY_PHASE_PROFILE_TOTAL_SQL = """
WITH l AS (SELECT site_id, timezone('Europe/Berlin', time) AS lt, total_energy_2 FROM readings),
b AS (SELECT site_id, hour(lt) AS hour, min(lt) AS t_min, min(total_energy_2) AS e
      FROM l GROUP BY site_id, CAST(lt AS DATE), hour(lt)),
p AS (SELECT site_id, lag(hour) OVER w AS hour, epoch(t_min) - epoch(lag(t_min) OVER w) AS gap,
             e - lag(e) OVER w AS d
      FROM b WINDOW w AS (PARTITION BY site_id ORDER BY t_min))
SELECT site_id, CAST(hour AS VARCHAR) AS hour, avg(d) AS total
FROM p WHERE gap > 3595 AND gap < 3605 GROUP BY site_id, hour
"""


_PHASE_PROFILE_SQL = """
WITH l AS (
  SELECT site_id, timezone('Europe/Berlin', time) AS lt, l1_energy_2, l2_energy_2, l3_energy_2
  FROM readings),
b AS (
  SELECT site_id, hour(lt) AS hour, min(lt) AS t_min,
         min(l1_energy_2) AS e1, min(l2_energy_2) AS e2, min(l3_energy_2) AS e3
  FROM l GROUP BY site_id, {day}, hour(lt)),
p AS (
  SELECT site_id, lag(hour) OVER w AS hour,
         epoch(t_min) - epoch(lag(t_min) OVER w) AS gap,
         e1 - lag(e1) OVER w AS d1, e2 - lag(e2) OVER w AS d2, e3 - lag(e3) OVER w AS d3
  FROM b WINDOW w AS (PARTITION BY site_id ORDER BY t_min))
SELECT site_id, CAST(hour AS VARCHAR) AS hour, avg(d1) AS l1, avg(d2) AS l2, avg(d3) AS l3
FROM p WHERE gap > 3595 AND gap < 3605 GROUP BY site_id, hour
"""

HOURLY_PHASE_PROFILE_SQL = _PHASE_PROFILE_SQL.format(day="CAST(lt AS DATE)")
HOURLY_PHASE_PROFILE_BY_DAY_OF_MONTH_SQL = _PHASE_PROFILE_SQL.format(day="day(lt)")


def hourly_consumption_definitions(spark: SparkSession, tables: str,
                                   tz: str = LOCAL_ZONE) -> DataFrame:
    """The four consumption definitions side by side per local hour of the
    heat-pump counter: range, close-to-close, open-to-open and summed row
    deltas."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", "total_energy_1"])
    return consumption_definitions(readings, "total_energy_1", tz=tz)


HOURLY_CONSUMPTION_DEFINITIONS_SQL = """
WITH r AS (
  SELECT site_id, time, total_energy_1 AS e,
         total_energy_1 - lag(total_energy_1) OVER (
           PARTITION BY site_id ORDER BY time, total_energy_1 NULLS FIRST) AS d
  FROM readings),
b AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         CAST(hour(timezone('Europe/Berlin', time)) AS INTEGER) AS hour,
         max(e) AS hi, min(e) AS lo, sum(d) AS row_delta_kwh
  FROM r GROUP BY 1, 2, 3)
SELECT site_id, date, hour, hi - lo AS range_kwh,
       hi - lag(hi) OVER w AS close_to_close_kwh,
       lead(lo) OVER w - lo AS open_to_open_kwh,
       row_delta_kwh
FROM b WINDOW w AS (PARTITION BY site_id ORDER BY date, hour)
"""


def daily_consumption_definitions(spark: SparkSession, tables: str,
                                  tz: str = LOCAL_ZONE) -> DataFrame:
    """The four consumption definitions per local day of the heat-pump
    counter, to size what each misses: the range loses the rise between days,
    close-to-close moves an outage into one day, open-to-open has no value
    for the last day, and summed row deltas count every row's increase."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", "total_energy_1"])
    return consumption_definitions(readings, "total_energy_1", tz=tz, grain="day")


DAILY_CONSUMPTION_DEFINITIONS_SQL = """
WITH r AS (
  SELECT site_id, time, total_energy_1 AS e,
         total_energy_1 - lag(total_energy_1) OVER (
           PARTITION BY site_id ORDER BY time, total_energy_1 NULLS FIRST) AS d
  FROM readings),
b AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         max(e) AS hi, min(e) AS lo, sum(d) AS row_delta_kwh
  FROM r GROUP BY 1, 2)
SELECT site_id, date, hi - lo AS range_kwh,
       hi - lag(hi) OVER w AS close_to_close_kwh,
       lead(lo) OVER w - lo AS open_to_open_kwh,
       row_delta_kwh
FROM b WINDOW w AS (PARTITION BY site_id ORDER BY date)
"""
