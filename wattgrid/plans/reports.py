"""Readings on a common time grid, and how far the grid voltage strays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import to_local
from wattgrid.operators.alignment import at_instants
from wattgrid.operators.stats import merged_summaries, value_summaries
from wattgrid.plans.cleaning import PROBE_ERRORS
from wattgrid.plans.ingest import written
from wattgrid.schema import METERS, TEMPERATURES
from wattgrid.session import ensure_utc, new_work_dir
from wattgrid.sources.tables import scan_readings

GRID_COLUMNS = [*TEMPERATURES, "total_power_1", "total_power_2", "total_energy_1", "total_energy_2"]
VOLTAGES = [f"l{phase}_voltage_{meter}" for meter in METERS for phase in (1, 2, 3)]


def readings_on_quarter_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Temperatures, total powers and total counters of every site at the same quarter hours.

    Sites are polled at different times; on common instants they can be compared, and joined
    with tariffs or weather. Values lie on the line between the readings around an instant,
    unless those are over an hour apart. Probe errors are left out.
    """
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", *GRID_COLUMNS])
    return at_instants(readings.select("site_id", "time", *[
        F.when(~F.col(c).isin(*PROBE_ERRORS), F.col(c)).alias(c) if c in TEMPERATURES else F.col(c)
        for c in GRID_COLUMNS]), GRID_COLUMNS)


_GRID_LIST = ", ".join(GRID_COLUMNS)
READINGS_ON_QUARTER_HOURS_SQL = f"""
WITH v AS (
  SELECT site_id, time, signal, max(value) AS value
  FROM (UNPIVOT (SELECT site_id, time, {_GRID_LIST} FROM readings)
        ON {_GRID_LIST} INTO NAME signal VALUE value)
  WHERE NOT (signal LIKE '%_temp' AND value IN (85.0, -127.0)) GROUP BY 1, 2, 3),
p AS (SELECT *, coalesce(lag(time) OVER w, time) AS pt, lag(value) OVER w AS pv
      FROM v WINDOW w AS (PARTITION BY site_id, signal ORDER BY time)),
q AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL '15 minutes', pt), time,
                                       INTERVAL '15 minutes')) AS instant FROM p)
SELECT site_id, instant AS time, """ + ", ".join(
    f"max(CASE WHEN signal = '{c}' THEN CASE WHEN instant = time THEN value ELSE pv + (value - pv)"
    f" * (epoch(instant) - epoch(pt)) / (epoch(time) - epoch(pt)) END END) AS {c}"
    for c in GRID_COLUMNS) + """
FROM q WHERE instant = time OR (instant > pt AND time - pt <= INTERVAL '1 hour') GROUP BY 1, 2
"""


def voltage_quantiles(summaries: DataFrame, *period: str) -> DataFrame:
    """Voltages per site, signal and ``period`` columns, from stored monthly summaries.

    Without a period, each site's whole time is one.
    """
    return merged_summaries(summaries, ["site_id", *period, "signal"],
                            {"p05": 0.05, "median": 0.5, "p95": 0.95})


def voltage_report(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """How far each site's grid voltage strays per local month and phase.

    Monthly summaries are stored in ``work/voltages``. They can be merged, so that
    :func:`voltage_quantiles` also answers for longer periods without reading the readings.
    """
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", *VOLTAGES])
    months = readings.withColumn("month", F.trunc(F.to_date(to_local("time")), "month"))
    work = work or new_work_dir(spark, "voltage-report")
    return voltage_quantiles(written(value_summaries(months, ["site_id", "month"], VOLTAGES),
                                     f"{work}/voltages"), "month")
