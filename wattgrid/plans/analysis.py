"""Daily summaries and the temperature analyses.

One daily aggregate is computed once and stacked into locations, instead of
aggregating the same grouping once per location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import LOCAL_ZONE
from wattgrid.operators.counters import active_days, daily_summary, with_local_calendar
from wattgrid.operators.series import running_periods, rising_runs
from wattgrid.operators.series import temperature_drift as drift
from wattgrid.operators.stats import linear_fit, with_fitted
from wattgrid.session import ensure_utc
from wattgrid.sources.tables import scan_readings

GAUGES = ["outdoor_temp", "flow_temp", "return_temp", "hot_water_temp", "circ_return_temp",
          "boiler_room_temp", "total_power_1", "total_power_2"]

# Location label and the readings column holding its temperature.
LOCATIONS = {"outdoor": "outdoor_temp", "boiler_room": "boiler_room_temp"}


def daily_gauge_summary(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Per site and local day: rows, unweighted mean of each temperature and
    total power gauge, and the range of both total energy counters."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables,
                             ["site_id", "time", *GAUGES, "total_energy_1", "total_energy_2"])
    return daily_summary(readings, GAUGES, ["total_energy_1", "total_energy_2"], tz=tz)


DAILY_GAUGE_SUMMARY_SQL = """
SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date, count(*) AS rows,
  avg(outdoor_temp) AS outdoor_temp, avg(flow_temp) AS flow_temp,
  avg(return_temp) AS return_temp, avg(hot_water_temp) AS hot_water_temp,
  avg(circ_return_temp) AS circ_return_temp, avg(boiler_room_temp) AS boiler_room_temp,
  avg(total_power_1) AS total_power_1, avg(total_power_2) AS total_power_2,
  min(total_energy_1) AS min_total_energy_1, max(total_energy_1) AS max_total_energy_1,
  min(total_energy_2) AS min_total_energy_2, max(total_energy_2) AS max_total_energy_2
FROM readings GROUP BY 1, 2
"""


def daily_temperature_consumption(spark: SparkSession, tables: str, tz: str = LOCAL_ZONE,
                                  min_use: float = 1.0) -> DataFrame:
    """Per site and local day, the mean outdoor and boiler-room temperature as
    two locations beside the heat pump's consumption (max minus min of its
    counter that day). Only active days: consumption above ``min_use`` and a
    known temperature."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", "total_energy_1",
                                             *LOCATIONS.values()])
    daily = with_local_calendar(readings, tz).groupBy("site_id", "date").agg(
        (F.max("total_energy_1") - F.min("total_energy_1")).alias("consumption"),
        *[F.avg(c).alias(loc) for loc, c in LOCATIONS.items()],
    )
    stacked = daily.unpivot(["site_id", "date", "consumption"], list(LOCATIONS),
                            "location", "temperature")
    return active_days(stacked, min_use=min_use).select(
        "site_id", "date", "location", "temperature", "consumption")


DAILY_TEMPERATURE_CONSUMPTION_SQL = """
WITH d AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', time) AS DATE) AS date,
         max(total_energy_1) - min(total_energy_1) AS consumption,
         avg(outdoor_temp) AS outdoor, avg(boiler_room_temp) AS boiler_room
  FROM readings GROUP BY 1, 2),
s AS (
  SELECT site_id, date, 'outdoor' AS location, outdoor AS temperature, consumption FROM d
  UNION ALL
  SELECT site_id, date, 'boiler_room', boiler_room, consumption FROM d)
SELECT * FROM s WHERE consumption > 1.0 AND temperature IS NOT NULL
"""


def temperature_consumption_fit(spark: SparkSession, tables: str,
                                tz: str = LOCAL_ZONE) -> DataFrame:
    """Per site and location: n, Pearson correlation, least-squares slope and
    intercept, and r2 of daily consumption on daily mean temperature."""
    days = daily_temperature_consumption(spark, tables, tz)
    fit = linear_fit(days, "temperature", "consumption", ["site_id", "location"])
    return fit.select("site_id", "location", "n", "correlation", "slope", "intercept", "r2")


TEMPERATURE_CONSUMPTION_FIT_SQL = f"""
WITH d AS ({DAILY_TEMPERATURE_CONSUMPTION_SQL}),
f AS (
  SELECT site_id, location, count(*) AS n,
         regr_sxx(consumption, temperature) AS sxx, regr_syy(consumption, temperature) AS syy,
         regr_sxy(consumption, temperature) AS sxy,
         avg(temperature) AS mx, avg(consumption) AS my
  FROM d GROUP BY 1, 2)
SELECT site_id, location, n,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS correlation,
  CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM f
"""


def temperature_consumption_fitted(spark: SparkSession, tables: str,
                                   tz: str = LOCAL_ZONE) -> DataFrame:
    """Each active day's consumption beside the value its site and location's
    least-squares temperature line predicts, and the residual."""
    days = daily_temperature_consumption(spark, tables, tz)
    out = with_fitted(days, "temperature", "consumption", ["site_id", "location"])
    return out.select("site_id", "date", "location", "temperature", "consumption", "fitted",
                      "residual")


TEMPERATURE_CONSUMPTION_FITTED_SQL = f"""
WITH d AS ({DAILY_TEMPERATURE_CONSUMPTION_SQL}),
f AS (
  SELECT *, regr_sxx(consumption, temperature) OVER g AS sxx,
         regr_sxy(consumption, temperature) OVER g AS sxy,
         avg(temperature) OVER g AS mx, avg(consumption) OVER g AS my
  FROM d WINDOW g AS (PARTITION BY site_id, location))
SELECT site_id, date, location, temperature, consumption,
  CASE WHEN sxx > 0 THEN my + sxy / sxx * (temperature - mx) END AS fitted,
  CASE WHEN sxx > 0 THEN consumption - (my + sxy / sxx * (temperature - mx)) END AS residual
FROM f
"""


def temperature_drift(spark: SparkSession, tables: str, col: str = "hot_water_temp",
                      limit: float = 0.1) -> DataFrame:
    """Smoothed hot-water temperature, its slope in K per minute, the slope
    with implausible values masked, and the smoothed masked slope."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", col])
    return drift(readings, col=col, limit=limit)


TEMPERATURE_DRIFT_SQL = """
WITH o AS (
  SELECT site_id, time, hot_water_temp AS value,
         row_number() OVER (PARTITION BY site_id ORDER BY time, hot_water_temp NULLS FIRST) AS rn
  FROM readings),
s AS (
  SELECT *,
    CASE WHEN epoch(time) - epoch(lag(time) OVER w) <> 0
         THEN (value - lag(value) OVER w) / ((epoch(time) - epoch(lag(time) OVER w)) / 60.0)
    END AS slope,
    CASE WHEN count(value) OVER w5 = 5 THEN avg(value) OVER w5 END AS smoothed
  FROM o
  WINDOW w AS (PARTITION BY site_id ORDER BY rn),
         w5 AS (PARTITION BY site_id ORDER BY rn ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
m AS (SELECT *, CASE WHEN abs(slope) <= 0.1 THEN slope END AS masked_slope FROM s)
SELECT site_id, time, value, smoothed, slope, masked_slope,
  CASE WHEN count(masked_slope) OVER w60 >= 55 THEN avg(masked_slope) OVER w60 END
    AS smoothed_masked
FROM m
WINDOW w60 AS (PARTITION BY site_id ORDER BY rn ROWS BETWEEN 30 PRECEDING AND 29 FOLLOWING)
"""


def hot_water_cycles(spark: SparkSession, tables: str, per_minute: float = 0.1,
                     min_rise: float = 2.0) -> DataFrame:
    """When each site heated its hot water, by how much, and what the heat pump used.

    A cycle is an unbroken run of rises above ``per_minute`` kelvins a minute that reach
    ``min_rise`` kelvins together. Missing values and the probes' error values 85.0 and
    -127.0 are passed over; of several values at one time the largest counts.
    """
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", "hot_water_temp", "total_energy_1"])
    water = F.when(~F.col("hot_water_temp").isin(85.0, -127.0), F.col("hot_water_temp"))
    times = (readings.groupBy("site_id", "time")
             .agg(F.max(water).alias("temp"), F.max("total_energy_1").alias("energy"))
             .filter(F.col("temp").isNotNull()))
    return rising_runs(times, "temp", "energy", per_minute, min_rise).select(
        "site_id", "started_at", "ended_at", F.col("start_value").alias("start_temp"),
        F.col("end_value").alias("end_temp"),
        (F.col("end_carried") - F.col("start_carried")).alias("heat_pump_kwh"))


HOT_WATER_CYCLES_SQL = """
WITH t AS (
  SELECT site_id, time, max(total_energy_1) AS e,
         max(hot_water_temp) FILTER (WHERE hot_water_temp NOT IN (85.0, -127.0)) AS v
  FROM readings GROUP BY 1, 2),
p AS (
  SELECT *, CAST(round(v * 1000) AS BIGINT) AS m,
         CAST(round(lag(v) OVER w * 1000) AS BIGINT) AS pm, lag(time) OVER w AS pt
  FROM t WHERE v IS NOT NULL WINDOW w AS (PARTITION BY site_id ORDER BY time)),
r AS (
  SELECT *, sum(CASE WHEN (m - pm) * 60000000 > 100 * (epoch_us(time) - epoch_us(pt)) THEN 0
                     ELSE 1 END) OVER (PARTITION BY site_id ORDER BY time) AS run
  FROM p)
SELECT site_id, min(time) AS started_at, max(time) AS ended_at, arg_min(v, time) AS start_temp,
       arg_max(v, time) AS end_temp,
       arg_max_null(e, time) - arg_min_null(e, time) AS heat_pump_kwh
FROM r GROUP BY site_id, run HAVING arg_max(m, time) - arg_min(m, time) >= 2000
"""


def heat_pump_runs(spark: SparkSession, tables: str, min_power: float = 2.0) -> DataFrame:
    """Every run of each site's heat pump, to find pumps that switch on and off too often.

    A run is a row of power readings of at least ``min_power`` kW, at most an hour apart.
    Missing readings are passed over; of several at one time the largest counts.
    """
    ensure_utc(spark)
    times = (scan_readings(spark, tables, ["site_id", "time", "total_power_1", "total_energy_1"])
             .groupBy("site_id", "time")
             .agg(F.max("total_power_1").alias("power"), F.max("total_energy_1").alias("energy"))
             .where("power IS NOT NULL"))
    return running_periods(times, "power", "energy", min_power).select(
        "site_id", "started_at", "ended_at", "readings", F.col("peak").alias("peak_power"),
        (F.col("end_energy") - F.col("start_energy")).alias("heat_pump_kwh"))


HEAT_PUMP_RUNS_SQL = """
WITH t AS (
  SELECT site_id, time, max(total_power_1) AS p, max(total_energy_1) AS e FROM readings
  GROUP BY 1, 2 HAVING max(total_power_1) IS NOT NULL),
b AS (
  SELECT *, p >= 2 AND coalesce(lag(p) OVER w >= 2
              AND epoch(time) - epoch(lag(time) OVER w) <= 3600, false) AS goes_on
  FROM t WINDOW w AS (PARTITION BY site_id ORDER BY time)),
r AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
        PARTITION BY site_id ORDER BY time) AS run FROM b)
SELECT site_id, min(time) AS started_at, max(time) AS ended_at, count(*) AS readings,
       max(p) AS peak_power, arg_max_null(e, time) - arg_min_null(e, time) AS heat_pump_kwh
FROM r WHERE p >= 2 GROUP BY site_id, run
"""


def setting_change_effect(spark: SparkSession, tables: str, changed_on: str = "2024-10-24",
                          tz: str = LOCAL_ZONE) -> DataFrame:
    """Whether a change of the heating settings on the local day ``changed_on`` saved energy.

    The days before give each site's line of heat-pump consumption by outdoor temperature.
    What it predicts for the temperatures since is compared with what was used. Without
    two different temperatures before, or without a day since, there is no comparison.
    """
    days = daily_temperature_consumption(spark, tables, tz).where("location = 'outdoor'")
    before = F.col("date") < F.lit(changed_on).cast("date")
    old, new = ({c: F.when(when, F.col(c)) for c in ("temperature", "consumption")}
                for when in (before, ~before))
    sites = days.groupBy("site_id").agg(
        F.count_if(before).alias("days_before"), F.count_if(~before).alias("days_since"),
        F.when(F.min(old["temperature"]) < F.max(old["temperature"]),
               F.regr_slope(old["consumption"], old["temperature"])).alias("slope"),
        F.avg(old["temperature"]).alias("mean_temperature"),
        F.avg(old["consumption"]).alias("mean_consumption"),
        F.avg(new["temperature"]).alias("temperature_since"),
        F.sum(new["consumption"]).alias("actual_kwh"))
    expected = F.col("days_since") * (F.col("mean_consumption") + F.col("slope") * (
        F.col("temperature_since") - F.col("mean_temperature")))
    return sites.withColumn("expected_kwh", expected).select(
        "site_id", "days_before", "days_since", "expected_kwh", "actual_kwh",
        (F.col("actual_kwh") - F.col("expected_kwh")).alias("difference_kwh"))


SETTING_CHANGE_EFFECT_SQL = f"""
WITH d AS (SELECT *, date < DATE '2024-10-24' AS old FROM ({DAILY_TEMPERATURE_CONSUMPTION_SQL})
           WHERE location = 'outdoor'),
l AS (
  SELECT site_id, regr_slope(consumption, temperature) AS slope,
         regr_intercept(consumption, temperature) AS intercept
  FROM d WHERE old GROUP BY 1 HAVING count(DISTINCT temperature) > 1),
s AS (
  SELECT site_id, count(*) FILTER (WHERE old) AS days_before,
         count(*) FILTER (WHERE NOT old) AS days_since,
         sum(intercept + slope * temperature) FILTER (WHERE NOT old) AS expected_kwh,
         sum(consumption) FILTER (WHERE NOT old) AS actual_kwh
  FROM d LEFT JOIN l USING (site_id) GROUP BY 1)
SELECT *, actual_kwh - expected_kwh AS difference_kwh FROM s
"""
