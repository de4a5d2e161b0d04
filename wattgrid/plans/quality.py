"""Row deltas, outages and the data-quality report of stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.schema import METER_COLUMNS, TEMPERATURES
from wattgrid.operators.catalog import route
from wattgrid.operators.counters import row_deltas as deltas
from wattgrid.operators.quality import counter_resets as resets
from wattgrid.operators.quality import poll_gaps as gaps
from wattgrid.operators.quality import poll_schedule
from wattgrid.operators.quality import poll_quality_report as report
from wattgrid.operators.series import nearest_values
from wattgrid.session import ensure_utc
from wattgrid.sources.tables import read_table, scan_readings

TOTALS = ["total_energy_1", "total_energy_2"]


def row_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Elapsed seconds and total-energy increases between consecutive stored
    rows of each site, recomputed from the stored times."""
    ensure_utc(spark)
    readings = scan_readings(spark, tables, ["site_id", "time", *TOTALS])
    return deltas(readings, TOTALS).select(
        "site_id", "time", "elapsed", "delta_total_energy_1", "delta_total_energy_2")


ROW_DELTAS_SQL = """
SELECT site_id, time,
  epoch(time) - epoch(lag(time) OVER w) AS elapsed,
  total_energy_1 - lag(total_energy_1) OVER w AS delta_total_energy_1,
  total_energy_2 - lag(total_energy_2) OVER w AS delta_total_energy_2
FROM readings
WINDOW w AS (PARTITION BY site_id ORDER BY time, total_energy_1 NULLS FIRST,
             total_energy_2 NULLS FIRST)
"""


def poll_gaps(spark: SparkSession, tables: str, min_seconds: int = 3600) -> DataFrame:
    """Outages: consecutive distinct polls of a site more than an hour apart."""
    ensure_utc(spark)
    return gaps(scan_readings(spark, tables, ["site_id", "time"]), min_seconds)


POLL_GAPS_SQL = """
WITH t AS (SELECT DISTINCT site_id, time FROM readings),
p AS (SELECT site_id, lag(time) OVER (PARTITION BY site_id ORDER BY time) AS gap_start,
             time AS gap_end FROM t)
SELECT site_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS seconds
FROM p WHERE epoch(gap_end) - epoch(gap_start) > 3600
"""


def poll_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per site: rows, repeated rows, time span, short intervals, outages,
    missing values and counter drops."""
    ensure_utc(spark)
    return report(scan_readings(spark, tables))


POLL_QUALITY_REPORT_SQL = """
WITH base AS (
  SELECT site_id, count(*) AS rows, min(time) AS first_time, max(time) AS last_time,
         count(*) FILTER (WHERE delta_time < 30) AS short_intervals,
         count(*) FILTER (WHERE outdoor_temp IS NULL) AS null_outdoor,
         count(*) FILTER (WHERE """ + " OR ".join(f"{c} IS NULL" for c in METER_COLUMNS) + """)
           AS incomplete_meter_rows
  FROM readings GROUP BY site_id),
d AS (SELECT site_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM readings) GROUP BY 1),
t AS (SELECT site_id, time, max(total_energy_1) AS e1, max(total_energy_2) AS e2
      FROM readings GROUP BY 1, 2),
p AS (SELECT site_id, epoch(time) - epoch(lag(time) OVER w) AS sec,
             e1, lag(e1) OVER w AS p1, e2, lag(e2) OVER w AS p2
      FROM t WINDOW w AS (PARTITION BY site_id ORDER BY time)),
s AS (SELECT site_id, count(*) FILTER (WHERE sec > 3600) AS gaps_over_hour,
             count(*) FILTER (WHERE e1 < p1 OR e2 < p2) AS counter_drops
      FROM p GROUP BY 1)
SELECT site_id, rows, rows - n_distinct AS repeated_rows, first_time, last_time,
       short_intervals, coalesce(gaps_over_hour, 0) AS gaps_over_hour, null_outdoor,
       incomplete_meter_rows, coalesce(counter_drops, 0) AS counter_drops
FROM base JOIN d USING (site_id) LEFT JOIN s USING (site_id)
"""


def counter_resets(spark: SparkSession, tables: str) -> DataFrame:
    """Where each site's total energy counters fall between consecutive polls:
    the meter was replaced or reset, and consumption reports should be split
    there rather than show a negative hour or day."""
    ensure_utc(spark)
    return resets(scan_readings(spark, tables, ["site_id", "time", *TOTALS]))


COUNTER_RESETS_SQL = """
WITH t AS (SELECT site_id, time, max(total_energy_1) AS e1, max(total_energy_2) AS e2
           FROM readings GROUP BY 1, 2),
p AS (SELECT site_id, time, lag(time) OVER w AS previous_time, e1, lag(e1) OVER w AS p1,
             e2, lag(e2) OVER w AS p2
      FROM t WINDOW w AS (PARTITION BY site_id ORDER BY time))
SELECT site_id, time, previous_time, 'total_energy_1' AS counter, p1 AS previous, e1 AS value,
       p1 - e1 AS "drop" FROM p WHERE e1 < p1
UNION ALL
SELECT site_id, time, previous_time, 'total_energy_2', p2, e2, p2 - e2 FROM p WHERE e2 < p2
"""


def poll_schedule_check(spark: SparkSession, tables: str, tolerance: float = 0.1) -> DataFrame:
    """Every catalogued site's polling against its nominal period: polls, mean
    interval, and intervals on schedule, too short (double polls) or too long
    (outages); sites that never reported show zero polls."""
    ensure_utc(spark)
    return poll_schedule(scan_readings(spark, tables, ["site_id", "time"]),
                         read_table(spark, tables, "sites"), tolerance=tolerance)


POLL_SCHEDULE_CHECK_SQL = """
WITH t AS (SELECT DISTINCT site_id, time FROM readings),
p AS (SELECT site_id, epoch(time) - epoch(lag(time) OVER (PARTITION BY site_id ORDER BY time))
             AS sec FROM t),
g AS (SELECT p.site_id,
             count(*) FILTER (WHERE abs(sec - s.poll_seconds) <= s.poll_seconds * 0.1) AS on_schedule,
             count(*) FILTER (WHERE sec < s.poll_seconds * 0.5) AS short_intervals,
             count(*) FILTER (WHERE sec > s.poll_seconds * 1.5) AS long_intervals
      FROM p JOIN sites s USING (site_id) WHERE sec IS NOT NULL GROUP BY 1),
a AS (SELECT site_id, count(*) AS polls, min(time) AS first_poll, max(time) AS last_poll
      FROM t GROUP BY 1)
SELECT s.site_id, s.name, s.feed, s.poll_seconds, s.commissioned_at,
       coalesce(a.polls, 0) AS polls, a.first_poll, a.last_poll,
       CASE WHEN a.polls >= 2 THEN (epoch(a.last_poll) - epoch(a.first_poll)) / (a.polls - 1)
       END AS mean_interval,
       CASE WHEN s.poll_seconds IS NOT NULL THEN coalesce(g.on_schedule, 0) END AS on_schedule,
       CASE WHEN s.poll_seconds IS NOT NULL THEN coalesce(g.short_intervals, 0) END
         AS short_intervals,
       CASE WHEN s.poll_seconds IS NOT NULL THEN coalesce(g.long_intervals, 0) END
         AS long_intervals
FROM sites s LEFT JOIN a USING (site_id) LEFT JOIN g USING (site_id)
"""


def compare_probe_paths(spark: SparkSession, tables: str, within: int = 60) -> DataFrame:
    """Whether probe messages and stored readings agree on the same temperatures.

    Each distinct message is compared with the stored value nearest in time, at most
    ``within`` seconds away. Per site and measurement: messages, those with such a value,
    and the mean and largest absolute difference.
    """
    ensure_utc(spark)
    messages = (route(read_table(spark, tables, "sensor_messages"),
                      read_table(spark, tables, "topic_rules"))
                .filter(F.col("measurement").isin(TEMPERATURES) & F.col("value").isNotNull())
                .select("site_id", "time", "measurement", "value").distinct())
    readings = scan_readings(spark, tables, ["site_id", "time", *TEMPERATURES])
    stored = (readings.groupBy("site_id", "time").agg(*[F.max(c).alias(c) for c in TEMPERATURES])
              .unpivot(["site_id", "time"], TEMPERATURES, "measurement", "value")
              .filter(F.col("value").isNotNull()))
    apart = F.abs(F.col("value") - F.col("nearest"))
    return (nearest_values(messages, stored, ["site_id", "measurement"], within)
            .groupBy("site_id", "measurement")
            .agg(F.count("*").alias("messages"), F.count("nearest").alias("matched"),
                 F.avg(apart).alias("mean_difference"), F.max(apart).alias("max_difference")))


COMPARE_PROBE_PATHS_SQL = """
WITH m AS (
  SELECT DISTINCT s.site_id, s.time, r.measurement, s.payload
  FROM sensor_messages s JOIN topic_rules r USING (topic)
  WHERE s.payload IS NOT NULL AND r.measurement IN (""" + ", ".join(
      f"'{c}'" for c in TEMPERATURES) + """)),
v AS (""" + " UNION ALL ".join(
    f"SELECT site_id, time, '{c}' AS measurement, max({c}) AS value FROM readings "
    f"WHERE {c} IS NOT NULL GROUP BY 1, 2" for c in TEMPERATURES) + """),
n AS (
  SELECT m.*, v.value,
         row_number() OVER (PARTITION BY m.site_id, m.time, m.measurement, m.payload
                            ORDER BY abs(epoch_us(v.time) - epoch_us(m.time)), v.time) AS k
  FROM m LEFT JOIN v ON v.site_id = m.site_id AND v.measurement = m.measurement
    AND v.time BETWEEN m.time - INTERVAL 60 SECOND AND m.time + INTERVAL 60 SECOND)
SELECT site_id, measurement, count(*) AS messages, count(value) AS matched,
       avg(abs(payload - value)) AS mean_difference, max(abs(payload - value)) AS max_difference
FROM n WHERE k = 1 GROUP BY 1, 2
"""
