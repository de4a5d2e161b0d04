"""A clean copy of the stored readings for analysis, and what was left out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import elapsed_seconds
from wattgrid.operators.ingest import COUNTERS, conform
from wattgrid.operators.sequence import with_previous
from wattgrid.plans.ingest import written
from wattgrid.schema import DELTAS, METER_COLUMNS, READINGS_COLUMNS, TEMPERATURES, WIDE_SIGNALS
from wattgrid.session import ensure_utc, new_work_dir
from wattgrid.sources.sinks import append_readings, read_appended_readings
from wattgrid.sources.tables import scan_readings

#: What a probe reports after a power loss and when it does not answer.
PROBE_ERRORS = (85.0, -127.0)


def _fault(signal: str) -> Column:
    """Why a value cannot be right; NULL for a good or missing one."""
    no_number = F.when(F.isnan(signal), "not a number")
    return no_number.when(F.col(signal).isin(*PROBE_ERRORS), "probe error") if (
        signal in TEMPERATURES) else no_number


def _listed(reasons: dict[str, Column]) -> Column:
    """One (signal, value, reason) for every signal with a reason."""
    return F.inline(F.array_compact(F.array(*[
        F.when(reason.isNotNull(), F.struct(F.lit(s).alias("signal"), F.col(s).alias("value"),
                                            reason.alias("reason")))
        for s, reason in reasons.items()])))


def merged_readings(readings: DataFrame) -> DataFrame:
    """One row per site and time with each signal's largest good value, and the number of ``rows``."""
    return readings.groupBy("site_id", "time").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.max(F.when(_fault(s).isNull(), F.col(s))).alias(s) for s in WIDE_SIGNALS])


def removed_values(readings: DataFrame, merged: DataFrame) -> DataFrame:
    """Values of ``readings`` that ``merged`` does not hold, with the reason."""
    faulty = readings.select("site_id", "time", _listed({s: _fault(s) for s in WIDE_SIGNALS}))
    kept = merged.where("rows > 1").select(
        "site_id", "time", *[F.col(s).alias(f"_{s}") for s in WIDE_SIGNALS])
    reasons = {s: F.when(_fault(s).isNull() & (F.col(s) < F.col(f"_{s}")), "larger value at this time")
               for s in WIDE_SIGNALS}
    return faulty.unionByName(readings.join(kept, ["site_id", "time"]).select(
        "site_id", "time", _listed(reasons)))


def with_own_deltas(rows: DataFrame, min_seconds: float = 30) -> DataFrame:
    """Deltas against the site's previous row, NULL if it is under ``min_seconds`` earlier."""
    rows = with_previous(rows, COUNTERS)
    seconds = elapsed_seconds(F.col("prev_time"), F.col("time"))
    deltas = [seconds, *[F.col(c) - F.col(f"prev_{c}") for c in COUNTERS]]
    return rows.withColumns({name: F.when(seconds >= min_seconds, delta)
                             for name, delta in zip(DELTAS, deltas, strict=True)})


def clean_readings(spark: SparkSession, tables: str, work: str | None = None,
                   min_seconds: float = 30) -> DataFrame:
    """A copy of the readings with one row per site and time, no probe errors and true deltas.

    The stored readings stay as they are. The copy goes to ``work/readings.parquet``, so
    that ``work`` serves analyses as a tables folder, and removed values go to
    ``work/removed`` with their reason. Nothing is guessed: missing values stay NULL, and a
    counter that starts afresh shows as a negative delta.
    """
    ensure_utc(spark)
    work = work or new_work_dir(spark, "clean-readings")
    readings = scan_readings(spark, tables)
    merged = written(merged_readings(readings), f"{work}/merged")
    removed_values(readings, merged).write.parquet(f"{work}/removed")
    append_readings(conform(with_own_deltas(merged, min_seconds)), f"{work}/readings.parquet")
    return read_appended_readings(spark, f"{work}/readings.parquet")


def _good_sql(signal: str) -> str:
    errors = f" AND {signal} NOT IN (85.0, -127.0)" if signal in TEMPERATURES else ""
    return f"max({signal}) FILTER (WHERE NOT isnan({signal}){errors}) AS {signal}"


CLEAN_READINGS_SQL = f"""
WITH m AS (SELECT site_id, time, {", ".join(map(_good_sql, METER_COLUMNS + TEMPERATURES))}
           FROM readings GROUP BY 1, 2),
d AS (SELECT *, epoch(time) - epoch(lag(time) OVER w) AS delta_time,
             total_energy_1 - lag(total_energy_1) OVER w AS delta_total_energy_1,
             total_energy_2 - lag(total_energy_2) OVER w AS delta_total_energy_2
      FROM m WINDOW w AS (PARTITION BY site_id ORDER BY time))
SELECT {", ".join(READINGS_COLUMNS[:-3])},
       {", ".join(f"CASE WHEN delta_time >= 30 THEN {c} END AS {c}" for c in DELTAS)} FROM d
"""
