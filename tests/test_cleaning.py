"""Clean readings and what is set aside, on readings made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import spark_rows
from wattgrid.plans import analysis, cleaning
from wattgrid.schema import READINGS_COLUMNS


def _readings(spark, rows, path):
    start = dt.datetime(2024, 11, 1, 10)
    own = ["outdoor_temp", "total_power_1", "total_energy_1"]
    frame = spark.createDataFrame(
        [(1, start + dt.timedelta(seconds=s), *values) for s, *values in rows],
        "site_id long, time timestamp, " + ", ".join(f"{c} double" for c in own))
    frame.select(*[c if c in frame.columns else F.lit(None).cast("double").alias(c)
                   for c in READINGS_COLUMNS]).write.parquet(f"{path}/readings.parquet")


def test_clean_copy_and_removed_values(spark, tmp_path):
    _readings(spark, [(0, 85.0, 1.0, 10.0), (0, 3.0, 2.0, 10.0), (0, 3.0, 2.0, 10.0), (10, 4.0, 1.0, 11.0),
                      (70, -127.0, float("nan"), 2.0), (130, None, 1.0, None)], tmp_path)
    work = str(tmp_path / "clean")
    clean = cleaning.clean_readings(spark, str(tmp_path), work=work)
    assert [tuple(r) for r in clean.orderBy("time").select(
        "outdoor_temp", "total_power_1", "delta_time", "delta_total_energy_1").collect()] == [
        (3.0, 2.0, None, None), (4.0, 1.0, None, None), (None, None, 60.0, -9.0), (None, 1.0, 60.0, None)]
    removed = spark.read.parquet(f"{work}/removed").select("signal", "reason").collect()
    assert sorted(map(tuple, removed)) == [
        ("outdoor_temp", "probe error"), ("outdoor_temp", "probe error"),
        ("total_power_1", "larger value at this time"), ("total_power_1", "not a number")]
    again = cleaning.clean_readings(spark, work)
    assert spark_rows(again) == spark_rows(clean)


def test_heat_pump_runs_end_below_the_power_or_after_an_hour(spark, tmp_path):
    _readings(spark, [(0, None, 2.5, 1.0), (300, None, 3.0, 1.5), (600, None, 1.0, 1.6), (900, None, 2.0, 1.7),
                      (1000, None, None, 9.0), (4501, None, 4.0, None)], tmp_path)
    runs = analysis.heat_pump_runs(spark, str(tmp_path)).orderBy("started_at").collect()
    assert [(r["readings"], r["peak_power"], r["heat_pump_kwh"]) for r in runs] == [
        (2, 3.0, 0.5), (1, 2.0, 0.0), (1, 4.0, None)]
    assert (runs[0]["ended_at"] - runs[0]["started_at"]).seconds == 300
