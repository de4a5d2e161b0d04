"""The overview dashboard's result sets: trends, extremes and current values.

Each panel is a plain DataFrame; ordered outputs are sorted only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE
from wattgrid.operators.series import (
    band,
    bucket_extremes,
    flag_time_of_day,
    latest_values,
    time_range,
)
from wattgrid.schema import CURRENT_SIGNALS, READINGS_COLUMNS
from wattgrid.session import ensure_utc
from wattgrid.sources.maintained import latest_or_all
from wattgrid.sources.tables import scan_readings

TEMPS_5 = ["outdoor_temp", "flow_temp", "return_temp", "hot_water_temp", "circ_return_temp"]
TEMPS_6 = TEMPS_5 + ["boiler_room_temp"]


def latest_micros(readings: DataFrame) -> int | None:
    """The greatest stored time in microseconds since 1970 UTC; None without rows.
    Of a store partitioned by ``day``, only the newest day is read."""
    if "day" in readings.columns:
        readings = readings.filter(F.col("day") == F.lit(readings.agg(F.max("day")).first()[0]))
    return readings.agg(F.unix_micros(F.max("time"))).first()[0]


def outdoor_trend_recent(spark: SparkSession, tables: str, now: dt.datetime | None = None,
                         hours: float = 6) -> DataFrame:
    """Outdoor temperature of the trailing ``hours`` up to ``now`` (both ends
    inclusive), in site and time order. ``now`` defaults to the latest stored
    time; the bounds are literals, so they reach the Parquet scan. A naive ``now``
    is UTC. Without stored rows there is no trend."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables)
    if now is None:
        end = latest_micros(readings)
    else:
        aware = now if now.tzinfo else now.replace(tzinfo=dt.UTC)
        end = (aware - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)
    columns = ["site_id", "time", "outdoor_temp"]
    if end is None:
        return readings.select(*columns)
    start = end - round(hours * 3_600_000_000)
    return (time_range(readings, F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
            .select(*columns).orderBy("site_id", "time"))


OUTDOOR_TREND_RECENT_SQL = """
SELECT site_id, time, outdoor_temp FROM readings
WHERE time BETWEEN (SELECT max(time) FROM readings) - INTERVAL 6 HOUR
               AND (SELECT max(time) FROM readings)
"""


def temperatures_with_heat_pump_power(spark: SparkSession, tables: str) -> DataFrame:
    """All six temperatures with the heat pump's total power, in site and time order."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", *TEMPS_6, "total_power_1"])
    return (readings.select("site_id", "time", *TEMPS_6,
                            F.col("total_power_1").alias("heat_pump_power"))
            .orderBy("site_id", "time"))


TEMPERATURES_WITH_HEAT_PUMP_POWER_SQL = """
SELECT site_id, time, outdoor_temp, flow_temp, return_temp, hot_water_temp, circ_return_temp,
       boiler_room_temp, total_power_1 AS heat_pump_power FROM readings
"""


def daily_extremes(spark: SparkSession, tables: str, col: str = "outdoor_temp") -> DataFrame:
    """Minimum and maximum outdoor temperature per site and UTC day (epoch-aligned)."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", col])
    return bucket_extremes(readings, col, "1 day")


DAILY_EXTREMES_SQL = """
SELECT site_id, time_bucket(INTERVAL 1 DAY, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS day,
       min(outdoor_temp) AS min_outdoor, max(outdoor_temp) AS max_outdoor
FROM readings GROUP BY 1, 2
"""


def current_values(spark: SparkSession, tables: str) -> DataFrame:
    """Per site, the latest row's time and the stat panel's seven signals.

    Values come from that row even when NULL. Rows sharing the latest time
    are ranked by the larger counters, NULL lowest. A store that keeps its
    latest rows is not searched.
    """
    ensure_utc(spark)
    readings = latest_or_all(spark, tables, ["site_id", "time", "total_energy_1",
                                             "total_energy_2", *CURRENT_SIGNALS])
    return latest_values(readings, ["time", *CURRENT_SIGNALS])


CURRENT_VALUES_SQL = """
SELECT site_id, time, """ + ", ".join(CURRENT_SIGNALS) + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY time DESC,
    total_energy_1 DESC NULLS LAST, total_energy_2 DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1
"""


def latest_row_per_site(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent stored row of every site, all columns unchanged."""
    ensure_utc(spark)
    readings = latest_or_all(spark, tables, READINGS_COLUMNS)
    return latest_values(readings, READINGS_COLUMNS[1:]).select(*READINGS_COLUMNS)


LATEST_ROW_PER_SITE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY time DESC,
    total_energy_1 DESC NULLS LAST, total_energy_2 DESC NULLS LAST) AS rn
  FROM readings) WHERE rn = 1
"""


def daytime_flagged_temperatures(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE,
                                 start: str = "04:00:00", end: str = "20:00:00") -> DataFrame:
    """Five temperatures over time, each row flagged when its local time of day
    is in ``[start, end)``; in site and time order."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", *TEMPS_5])
    return flag_time_of_day(readings, start, end, tz).orderBy("site_id", "time")


DAYTIME_FLAGGED_TEMPERATURES_SQL = """
SELECT site_id, time, outdoor_temp, flow_temp, return_temp, hot_water_temp, circ_return_temp,
  CAST(timezone('Europe/Berlin', time) AS TIME) >= TIME '04:00:00'
  AND CAST(timezone('Europe/Berlin', time) AS TIME) < TIME '20:00:00' AS daytime
FROM readings
"""


def threshold_bands(spark: SparkSession, tables: str, threshold: float = 80.0) -> DataFrame:
    """Each current value banded 'red' at or above ``threshold``, else 'green'."""
    current = current_values(spark, tables)
    long = current.unpivot(["site_id"], CURRENT_SIGNALS, "signal", "value")
    return long.select("site_id", "signal", "value", band(F.col("value"), threshold).alias("band"))


THRESHOLD_BANDS_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
l AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR signal IN ({", ".join(CURRENT_SIGNALS)})))
SELECT site_id, signal, value,
  CASE WHEN value >= 80 THEN 'red' WHEN value < 80 THEN 'green' END AS band
FROM l
"""


def overview(spark: SparkSession, tables: str, now: dt.datetime | None = None
             ) -> dict[str, DataFrame]:
    """The dashboard's five result sets, each sorted for display."""
    return {
        "outdoor_trend": outdoor_trend_recent(spark, tables, now),
        "temperatures": temperatures_with_heat_pump_power(spark, tables),
        "daily_extremes": daily_extremes(spark, tables).orderBy("site_id", "day"),
        "current_values": current_values(spark, tables).orderBy("site_id"),
        "daytime": daytime_flagged_temperatures(spark, tables),
    }
