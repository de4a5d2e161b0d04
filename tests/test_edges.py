"""Empty inputs, existing targets and odd bytes; the rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import spark_rows
from wattgrid.functions.decode import log_temperature_text, probe_temperature
from wattgrid.plans import analysis, consumption, decoding, ingest, overview, quality
from wattgrid.schema import READINGS_SCHEMA
from wattgrid.sources.sinks import append_readings
from wattgrid.streaming import jobs


def empty_copy(spark, tables, folder, *emptied):
    """A tables folder in which the named tables have no rows."""
    for name in ("readings", "registers", "sensors", "register_frames", "probe_dumps",
                 "measurements", "meter_replacements", "buffer_frames", "sensor_messages", "topic_rules", "frame_fields"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        (rows.limit(0) if name in emptied else rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_jobs_without_landed_or_stored_rows_return_nothing(spark, sf001, tmp_path):
    tables = empty_copy(spark, sf001, tmp_path, "readings", "register_frames", "probe_dumps",
                        "measurements", "meter_replacements", "buffer_frames", "sensor_messages")
    for job in (jobs.stream_ingest_polls, jobs.stream_assemble_polls, jobs.stream_row_deltas,
                jobs.stream_route_messages, jobs.stream_register_decode, jobs.stream_probe_log,
                jobs.live_current_values, jobs.live_daily_extremes, ingest.update_readings_store,
                analysis.hot_water_cycles, quality.compare_probe_paths,
                consumption.consumption_between_resets, ingest.ingest_polls, ingest.ingest_measurements, ingest.write_measurement_series,
                decoding.probe_log_lines, overview.outdoor_trend_recent):
        assert job(spark, tables).count() == 0, job.__name__


def test_carriage_return_is_no_temperature(spark):
    dump = "aa : crc=aa YES\naa bb cc dd ee ff gg hh ii t=23125\r"
    row = spark.createDataFrame([(dump,)], "raw string").select(
        probe_temperature("raw"), log_temperature_text("raw")).first()
    assert tuple(row) == (None, "")


def test_append_keeps_the_layout_and_the_stored_rows(spark, tmp_path):
    target = str(tmp_path / "readings")
    row = {f.name: None for f in READINGS_SCHEMA} | {"site_id": 1, "time": dt.datetime(2024, 11, 1)}
    rows = spark.createDataFrame([row], READINGS_SCHEMA)
    rows.write.parquet(target)
    append_readings(rows.withColumn("site_id", F.lit(2).cast("long")), target)
    assert {r["site_id"] for r in spark.read.parquet(target).collect()} == {1, 2}


def test_second_ingest_returns_its_own_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "store")
    first = ingest.ingest_polls(spark, sf001, target).count()
    again = ingest.ingest_polls(spark, sf001, target)
    assert first == again.count() > 0
    assert spark.read.parquet(target).count() == 2 * first


def test_landing_again_adds_nothing_and_analyses_read_the_store(spark, sf001, tmp_path):
    first = ingest.update_readings_store(spark, sf001, work=str(tmp_path / "a"))
    rows = spark_rows(first)
    assert len(rows) > spark.read.parquet(f"{sf001}/readings.parquet").count()
    again = ingest.update_readings_store(spark, sf001, work=str(tmp_path / "a"))
    assert spark_rows(again) == rows
    other_cut = ingest.update_readings_store(spark, sf001, "2024-11-25 06:00:00",
                                             work=str(tmp_path / "b"))
    assert spark_rows(other_cut) == rows
    trend = overview.outdoor_trend_recent(spark, f"{tmp_path}/a/store")
    assert trend.count() > 0
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    latest = overview.latest_row_per_site(spark, f"{tmp_path}/a/store")
    assert {r.time for r in latest.collect()} <= {r.time for r in first.collect()}
